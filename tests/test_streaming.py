"""Streaming tables match their batch results regardless of arrival order, batch size or restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fadeaway.jobs.inputs import streams
from fadeaway.sources.tables import stream_table
from tests.comparing import assert_matches_sql
from tests.dirty_league import make_game


def write_stream_input(table, data_dir: Path, table_name: str) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def simulate_crash_before_commit(out_dir: Path, batch: int) -> Path:
    """Copy a job's outputs without the batch's commit files, simulating a crash between write and commit."""

    def ignore_commit_files(directory, names):
        return [str(batch), f".{batch}.crc"] if directory.endswith("commits") else []

    return shutil.copytree(
        out_dir, out_dir.with_name("restarted"), ignore=ignore_commit_files
    )


@pytest.fixture(scope="module")
def logs(league):
    return pq.read_table(f"{league}/game_logs.parquet").filter(
        pc.field("season_year") >= "2022"
    )


@pytest.fixture(scope="module")
def restarts(spark, league, logs, tmp_path_factory, side_by_side, selected_names):
    def check_crash_recovery(job_name, work_dir):
        job = getattr(streams, job_name)
        data_dir = work_dir / "data"
        midpoint = logs.num_rows // 2
        shutil.copytree(
            league, data_dir, ignore=shutil.ignore_patterns("game_logs.parquet")
        )
        write_stream_input(logs.slice(0, midpoint), data_dir, "game_logs")
        assert_matches_sql(job(spark, data_dir, work_dir / "out"), job_name, data_dir)

        out_dir = simulate_crash_before_commit(work_dir / "out", batch=0)
        write_stream_input(logs.slice(midpoint), data_dir, "game_logs")
        assert_matches_sql(job(spark, data_dir, out_dir), job_name, data_dir)
        assert max(out_dir.glob("*/table/v*")).name == "v00000003"

    work_dirs = {name: tmp_path_factory.mktemp(name) for name in selected_names}
    return side_by_side(
        {
            name: partial(check_crash_recovery, name, work_dir)
            for name, work_dir in work_dirs.items()
        }
    )


def test_correction_can_remove_a_players_only_game(spark, logs, tmp_path):
    original = make_game(1, "22400001")
    correction = original | {
        "min": 3.0,
        "pulled_at": original["pulled_at"].replace(year=2026),
    }
    row_counts = []
    for record in (original, correction, original):
        write_stream_input(
            logs.from_pylist([record], logs.schema), tmp_path, "game_logs"
        )
        row_counts.append(
            streams.stream_corrected_box_stats(
                spark, tmp_path, tmp_path / "out"
            ).count()
        )
    assert row_counts == [1, 0, 0]
