"""Data written by refresh jobs is picked up by the next build. All downloads are synthetic."""

import shutil
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fadeaway.jobs.catalog import discover_jobs
from fadeaway.sources.tables import IMPACT_COLUMNS
from tests.comparing import collect_rows
from tests.test_downloads import write_files

JOBS = discover_jobs()


@pytest.fixture
def one_model(quick_models):
    return replace(quick_models, targets=("impact",), horizons=(1,))


def write_weekly_data(league, output_dir, files: dict[str, list[str]]) -> str:
    """Copy the league, adding height and games columns to base ratings and replacing the downloads with ``files``."""
    shutil.copytree(
        league,
        output_dir,
        ignore=shutil.ignore_patterns("download_lines*", "base_ratings*"),
    )
    base = pq.read_table(f"{league}/base_ratings.parquet")
    extended = base.append_column("height", pa.repeat(2.01, len(base))).append_column(
        "games", pa.repeat(-1, len(base))
    )
    pq.write_table(extended, output_dir / "base_ratings.parquet")
    return write_files(output_dir, files)


def test_import_can_be_rerun_and_preserves_extra_columns(spark, tmp_path):
    logs = ["PLAYER_ID,SEASON_YEAR,GAME_ID,MIN,PTS", "1,2025-26,22500001,20,10"]
    write_files(
        tmp_path,
        {
            "1/game_logs.csv": logs,
            "1/base_ratings.csv": ["player_id,season,hand", "1,2026,left"],
        },
    )
    for day, impact in ((1, 0.5), (2, 1.5)):
        write_files(
            tmp_path,
            {
                f"{day}/impact data (2).csv": [
                    "player_id,season,impact",
                    f"1,2026,{impact}",
                ]
            },
        )
        JOBS["import_downloads"](spark, tmp_path, tmp_path / "data")
    assert collect_rows(
        JOBS["training_table"](spark, tmp_path / "data").select("impact_now", "hand")
    ) == [(1.5, "left")]
