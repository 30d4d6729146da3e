"""Run any job from the command line: ``python -m fadeaway JOB DATA_DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from fadeaway.config import MODELS, RULES, ModelConfig, Rules
from fadeaway.jobs.catalog import discover_jobs
from fadeaway.session import open_session


def _parse_json_fields(text: str) -> dict:
    """Parse JSON into dataclass fields, converting lists to tuples and numeric keys (seasons or horizons) to ints."""

    def convert(pairs):
        return {
            int(key) if key.isdigit() else key: tuple(v) if isinstance(v, list) else v
            for key, v in pairs
        }

    return json.loads(text, object_pairs_hook=convert)


def rules(text: str) -> Rules:
    """Return the default rules with overrides from a JSON object."""
    return replace(RULES, **_parse_json_fields(text))


def config(text: str) -> ModelConfig:
    """Return the default model config with JSON overrides. Any ``settings`` overrides apply to every horizon."""
    overrides = _parse_json_fields(text)
    settings = overrides.pop("settings", {})
    return replace(
        MODELS, **overrides, settings=replace(MODELS.settings, **settings)
    ).overriding(**settings)


def _option_type(parameter: inspect.Parameter) -> Callable[[str], object]:
    if parameter.annotation in (str, str | None):
        return str
    return {Rules: rules, ModelConfig: config}.get(parameter.annotation, json.loads)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fadeaway", description="Run a job on a data folder with Spark."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder to read from")
        command.add_argument(
            "--where",
            metavar="SQL",
            default="true",
            help="keep only the rows that meet this",
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            parse = _option_type(parameter)
            metavar = None if parse is str else "JSON"
            command.add_argument(
                option, type=parse, default=argparse.SUPPRESS, metavar=metavar
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job from ``offered``, which defaults to the forecasting jobs."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job, predicate, output_path, num_rows = (
        options.pop(name) for name in ("job", "where", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fadeaway").setLevel(logging.INFO)
    result = job(open_session(), **options).filter(predicate)
    if output_path:
        result.write.parquet(output_path)
    else:
        rank_cols = [
            name
            for name in ("board_rank", "league_rank", "list_no")
            if name in result.columns
        ]
        result.orderBy(
            *(result[name].asc_nulls_last() for name in rank_cols + result.columns[:3])
        ).show(num_rows)
