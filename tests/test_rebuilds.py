"""Tests for builds from downloads and stored tables, rollbacks, ceilings and replays. All downloads are synthetic.

Scenarios run concurrently because each runs several builds that spend most of their time in Spark query planning.
"""

import shutil
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from fadeaway.sources.downloads import read_downloads
from fadeaway.sources.tables import RAW_INPUT_TABLES
from tests.comparing import assert_same_rows, run_reference_sql

SCENARIOS: dict[str, Callable] = {}
FORECAST_COLUMNS = ["pred_impact_1y", "pred_actual_1y"]


def scenario(func: Callable) -> Callable:
    SCENARIOS[func.__name__] = func
    return func


@pytest.fixture(scope="module")
def outcomes(
    spark, league, quick_models, tmp_path_factory, side_by_side, selected_names
):
    config = replace(quick_models, horizons=(1,)).overriding(
        n_estimators=4, max_depth=2, parallel_trees=8
    )
    work_dirs = {name: tmp_path_factory.mktemp("scenario") for name in selected_names}
    return side_by_side(
        {
            name: partial(SCENARIOS[name], spark, league, work_dirs[name], config)
            for name in work_dirs
        }
    )


def copy_league_with_changes(
    league: str, output_dir: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> Path:
    """Copy a data directory, applying each transform to the table of the same name."""
    shutil.copytree(
        league,
        output_dir,
        ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in transforms)),
    )
    for name, transform in transforms.items():
        pq.write_table(
            transform(pq.read_table(f"{league}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def where(condition: pc.Expression) -> Callable[[pa.Table], pa.Table]:
    return lambda table: table.filter(condition)


def assert_selected_columns_match_sql(df, name: str, data_dir) -> None:
    columns, rows = run_reference_sql(name, data_dir)
    assert rows
    assert_same_rows(
        df, [tuple(row[columns.index(column)] for column in df.columns) for row in rows]
    )


def list_files_recursively(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*"))


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(outcomes, name):
    outcomes[name].result()
