"""Tests for reading downloaded files from a directory and handling missing inputs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fadeaway.jobs.catalog import discover_jobs
from fadeaway.jobs.inputs import downloads, ratings
from fadeaway.plans.inputs import Inputs
from fadeaway.plans.panels import training_table
from fadeaway.plans.ratings import MissingInputError
from fadeaway.sources.downloads import IMPACT_FILES, parse_files, read_downloads
from fadeaway.sources.versions import SnapshotTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)


def write_files(data_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = data_dir / "downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(data_dir)


@pytest.fixture(scope="module")
def csv_folder(league, tmp_path_factory) -> str:
    """Create a data directory containing only the league's downloads as raw files."""
    files = {}
    for row in (
        pq.read_table(f"{league}/download_lines.parquet").sort_by("line_id").to_pylist()
    ):
        files.setdefault(row["file_path"], []).append(row["line"])
    return write_files(tmp_path_factory.mktemp("csv") / "a b", files)


@pytest.mark.parametrize(
    "name", ["download_audit", "load_base_rating_files", "load_impact_files"]
)
def test_files_split_across_partitions_match_reference_sql(
    spark, league, csv_folder, setting, name
):
    with setting("spark.sql.files.maxPartitionBytes", "2000"), setting(
        "spark.sql.files.openCostInBytes", "1"
    ):
        assert_matches_sql(discover_jobs()[name](spark, csv_folder), name, league)


def test_preserves_file_paths_and_line_order(spark, tmp_path, setting):
    path = "2026/é 50% +1/impact data (2).csv"
    data_dir = write_files(
        tmp_path, {path: ["season,player_id", *(f"2025,{i}" for i in range(3000))]}
    )
    with setting("spark.sql.files.maxPartitionBytes", "1000"), setting(
        "spark.sql.files.openCostInBytes", "1"
    ):
        parsed_df = parse_files(read_downloads(spark, data_dir), IMPACT_FILES).orderBy(
            "line_id"
        )
        assert collect_rows(parsed_df.select("file_path", "player_id")) == [
            (path, i) for i in range(3000)
        ]


def test_unrelated_files_are_not_read(spark, tmp_path):
    # The synthetic archive is deliberately corrupt: reading it would fail the job.
    data_dir = write_files(
        tmp_path,
        {
            "impact data (2).csv": ["season,player_id", "2025,1"],
            "other.gz": ["no archive"],
        },
    )
    assert downloads.load_impact_files(spark, data_dir).count() == 1


def test_actual_files_are_used_when_present(spark, league, tmp_path):
    actuals_dir = write_files(
        tmp_path,
        {"season stats.csv": ["player_id,season,seasontype,tot", "1,2025,2,0.75"]},
    )
    training_df = discover_jobs()["training_table_without_actuals"](
        spark, league, actuals_dir=actuals_dir
    )
    assert collect_rows(
        training_df.select("player_id", "season", "actual_now").dropna()
    ) == [(1, 2025, 0.75)]


def test_rejected_lines_are_quarantined_with_file_and_reason(spark, league, tmp_path):
    accepted_count = downloads.load_game_log_files(spark, league, tmp_path).count()
    rejected_df = SnapshotTable(spark, tmp_path / "rejected" / "logs").read()
    expected = [
        row
        for row in run_reference_sql("rejected_lines", league)[1]
        if row[1] == "logs"
    ]
    assert_same_rows(
        rejected_df.selectExpr("file_path", "'logs'", "line_id", "reason", "line"),
        expected,
    )
    data_line_count = sum(
        row[4]
        for row in run_reference_sql("download_audit", league)[1]
        if row[1] == "logs"
    )
    assert expected and accepted_count + len(expected) == data_line_count


def test_impact_files_are_required_and_actual_files_are_optional(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"impact data (1).csv": ["player_id,season,impact", "1,2025,0.5"]}
    )
    with pytest.raises(MissingInputError, match="numbered 2 or more"):
        downloads.load_impact_files(spark, data_dir)
    assert downloads.load_actual_files(spark, data_dir).isEmpty()
    assert ratings.actual_ratings(spark, data_dir).isEmpty()


def test_extra_base_rating_columns_pass_through_to_panel(spark, league):
    inputs = Inputs.in_folder(spark, league)
    extended = inputs.replacing(
        base_ratings=inputs.base_ratings.selectExpr(
            "*", "upper(player_name) AS `jersey name`"
        )
    )
    panel_df = training_table(extended, ["player_name", "jersey name"], labels=False)
    assert_same_rows(
        panel_df.select("jersey name"), panel_df.selectExpr("upper(player_name)")
    )


def test_raises_when_all_exports_are_stale(spark, league, tmp_path):
    exports_df = spark.read.parquet(f"{league}/impact_exports.parquet")
    exports_df.filter("file_name = 'impact data (1).csv'").write.parquet(
        f"{tmp_path}/impact_exports.parquet"
    )
    with pytest.raises(MissingInputError):
        ratings.impact_ratings(spark, tmp_path)


def test_import_builds_usable_data_dir_from_raw_files(
    spark, league, csv_folder, tmp_path
):
    assert_matches_sql(
        downloads.import_downloads(spark, csv_folder, tmp_path),
        "import_downloads",
        league,
    )
    imported_df = ratings.impact_ratings(spark, tmp_path).drop("file_number")
    assert_same_rows(
        imported_df,
        [row[:-1] for row in run_reference_sql("load_impact_files", league)[1]],
    )
    assert not discover_jobs()["season_panel"](spark, tmp_path).isEmpty()
