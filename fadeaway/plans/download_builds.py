"""Build and publish one run per download date, using only a folder of CSV files."""

import hashlib
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.config import ModelConfig, Rules
from fadeaway.operators.columns import derive_columns, summarize
from fadeaway.plans import builds
from fadeaway.plans.merged_inputs import MergedInputs
from fadeaway.sources import downloads
from fadeaway.sources.runs import PublishedRun
from fadeaway.sources.tables import RAW_INPUT_TABLES
from fadeaway.sources.versions import VersionedFolder
from fadeaway.workspace import materialize

_REQUIRED_KINDS = {
    kind.name
    for kind in (
        downloads.GAME_LOG_FILES,
        downloads.BASE_RATING_FILES,
        downloads.IMPACT_FILES,
    )
}

_log = logging.getLogger(__name__)


def _compute_build_fingerprints(
    files_df: DataFrame, file_filter: str, settings: str
) -> dict[str, str]:
    """Map each date to a hash of the settings and all files up to it. Skip dates until all required kinds exist."""
    agg_exprs = {
        "kinds": f"collect_set(if({file_filter}, kind, NULL))",
        "content": f"bit_xor(if({file_filter}, xxhash64(file_path, fingerprint), 0))",
    }
    fingerprints = {}
    seen_kinds = set()
    cumulative_hash = 0
    for day in sorted(summarize(files_df, ["download_date"], agg_exprs).collect()):
        seen_kinds = seen_kinds | set(day.kinds)
        cumulative_hash = cumulative_hash ^ day.content
        if missing_kinds := _REQUIRED_KINDS - seen_kinds:
            _log.info(
                "No build for %s: no %s files yet",
                day.download_date,
                " or ".join(sorted(missing_kinds)),
            )
        else:
            fingerprints[day.download_date] = hashlib.sha256(
                f"{cumulative_hash} {settings}".encode()
            ).hexdigest()
    return fingerprints


def build_by_date(
    lines: DataFrame,
    out_dir: str,
    config: ModelConfig,
    rules: Rules,
    all_dates: bool = True,
) -> Iterator[tuple[str, PublishedRun]]:
    """Yield each date (or only the latest) with the run built from all files up to it.

    The latest date's run ends up as the current version. Each manifest records a build fingerprint, so existing
    runs are reused: repeated calls are idempotent, and an interrupted backfill resumes where it stopped.
    """
    spark = lines.sparkSession
    store = MergedInputs(spark, f"{out_dir}/downloaded", RAW_INPUT_TABLES, rules)
    files_df = materialize(
        derive_columns(
            downloads.list_files(lines),
            {"download_date": "substring_index(file_path, '/', 1)"},
        )
    )
    fingerprints = list(
        _compute_build_fingerprints(
            files_df, store.wanted(), repr((config, rules))
        ).items()
    )
    runs_newest_first = [
        PublishedRun.at(version)
        for version in VersionedFolder(spark, out_dir).history()
    ]
    for date, fingerprint in fingerprints if all_dates else fingerprints[-1:]:
        candidate_runs = (
            runs_newest_first[:1]
            if fingerprint == fingerprints[-1][1]
            else runs_newest_first
        )
        run = next(
            (run for run in candidate_runs if run.sources.get("recipe") == fingerprint),
            None,
        )
        if run is None:
            _log.info("Building from the downloads up to %s", date)
            store.merge(lines, only=files_df.filter(F.col("download_date") <= date))
            sources = {"download_date": date, "recipe": fingerprint}
            run = builds.rebuild(
                store.alone(), VersionedFolder(spark, out_dir), config, sources
            )
            runs_newest_first.insert(0, run)
        yield date, run
