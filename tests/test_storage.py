"""Stored outputs survive interrupted writes and are replaced atomically. Writers never delete files they do not own."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fadeaway.jobs.inputs.upserts import game_log_upsert, impact_download_merge
from fadeaway.jobs.runs.reports import leaderboard_export, open_stored_runs
from fadeaway.operators.joins import upsert
from fadeaway.plans.games import open_game_log
from fadeaway.sources import versions
from fadeaway.sources.tables import read_table
from fadeaway.sources.versions import MergeOnReadTable, CopyOnWriteTable, SnapshotTable
from fadeaway.workspace import OwnedFolder, ScratchFolder, get_checkpoint_root
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    table.write(spark.range(2))
    with pytest.raises(InterruptedError), table.replace() as version:
        spark.range(5, 9).write.parquet(f"{version.path}/rows")
        raise InterruptedError
    assert_same_rows(table.read(), [(0,), (1,)])
    assert_same_rows(SnapshotTable(spark, tmp_path).write(spark.range(7, 8)), [(7,)])


def test_writer_removes_only_its_own_outdated_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    SnapshotTable(spark, tmp_path).write(spark.range(1))
    table = SnapshotTable(spark, tmp_path)
    for _ in range(4):
        table.write(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "v00000001",
        "v00000004",
        "v00000005",
    ]


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, tmp_path)


def test_scratch_folder_is_under_checkpoint_root(spark):
    assert ScratchFolder(spark, "test").path.startswith(get_checkpoint_root(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, value string")

    table = CopyOnWriteTable(spark, tmp_path, make_df().schema, F.expr("key DIV 10"))
    table.replace_parts(make_df((1, "a"), (2, "b"), (11, "c"), (21, "d")))
    for changes in [
        make_df((2, "x")),
        make_df(),
        make_df((2, "y")),
        make_df((2, "z"), (3, "new")),
    ]:
        table.merge(
            changes, lambda existing, updates: upsert(existing, updates, ["key"])
        )
    assert_same_rows(
        table.read(), [(1, "a"), (2, "z"), (3, "new"), (11, "c"), (21, "d")]
    )
    assert len(list(Path(table.current().path).glob("rows/part=*"))) == 1
    assert [Path(path).name for path in table.outdated()] == ["v00000004"]


def test_single_correction_writes_one_row_and_one_deletion_bit_and_reads_without_shuffle(
    spark, league, tmp_path, capsys
):
    initial_count = game_log_upsert(spark, league, tmp_path).count()
    log = open_game_log(spark, f"{tmp_path}/game_log")
    correction = {"pts": F.lit(99.0), "pulled_at": F.expr("TIMESTAMP_NTZ '2030-01-01'")}
    log.append(log.read().filter("player_id = 8").withColumns(correction))
    written = spark.read.parquet(f"{log.current().path}/rows").selectExpr(
        "layer", "bit_count(_bits)"
    )
    assert_same_rows(written, [("added", None), ("deleted", 1)])
    log.read().explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "partitioning" not in plan
        and "Aggregate" not in plan
        and "BroadcastHashJoin LeftAnti" in plan
    )
    assert (
        log.read().count(),
        collect_rows(log.read().filter("player_id = 8").select("pts")),
    ) == (initial_count, [(99.0,)])


def test_only_partitions_exceeding_max_layers_are_compacted(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, value int")

    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    monkeypatch.setattr(versions, "_MAX_LAYERS", 2)
    table = MergeOnReadTable(
        spark,
        tmp_path,
        make_df().schema,
        F.expr("key DIV 10"),
        ["key"],
        get_max_per_key,
    )
    for changes in [
        make_df((1, 1), (2, 1), (11, 1), (None, 1)),
        make_df((2, 5), (None, 2)),
        make_df((2, 3), (3, 1)),
    ]:
        table.append(changes)
    assert_same_rows(table.read(), [(1, 1), (2, 5), (3, 1), (11, 1), (None, 2)])
    assert_same_rows(
        table.read_matching(make_df((2, 0), (None, 0)), ["key"]), [(2, 5), (None, 2)]
    )
    assert spark.read.parquet(f"{table.current().path}/rows/layer=whole").count() == 4


def test_deletion_vectors_too_large_to_broadcast_still_apply_and_are_then_compacted(
    spark, tmp_path, monkeypatch
):
    def make_df(step, value):
        return spark.range(0, 300, step).selectExpr("id", f"{value} AS value")

    monkeypatch.setattr(versions, "_MAX_VECTOR_BYTES", 0)
    table = MergeOnReadTable(spark, tmp_path, make_df(1, 0).schema, F.lit(0), ["id"])
    table.append(make_df(1, 1))
    _, snapshot = table.pinned()
    table.append(make_df(3, 2))
    assert_same_rows(table.read(), [(key, 1 if key % 3 else 2) for key in range(300)])
    assert_same_rows(snapshot.read(), make_df(1, 1))
    table.append(make_df(3, 1))
    assert_same_rows(
        spark.read.parquet(f"{table.current().path}/rows/layer=whole").select(
            "id", "value"
        ),
        make_df(1, 1),
    )


def test_game_log_upsert_is_idempotent_across_batch_splits(spark, league, tmp_path):
    game_log_upsert(spark, league, tmp_path)
    assert_matches_sql(
        game_log_upsert(spark, league, tmp_path, "2011-03-01"),
        "game_log_upsert",
        league,
    )


def test_impact_download_merge_is_idempotent(spark, league, tmp_path):
    first = collect_rows(impact_download_merge(spark, league, tmp_path).drop("action"))
    second = impact_download_merge(spark, league, tmp_path)
    assert_same_rows(second.drop("action"), first)
    assert_same_rows(second.select("action").distinct(), [("kept",), ("unchanged",)])


def test_opening_run_without_forecasts_raises_clear_error(spark, league, tmp_path):
    with pytest.raises(FileNotFoundError, match="No forecasts have been published"):
        open_stored_runs(spark, tmp_path)
    empty_run_id = (
        open_stored_runs(spark, league).filter("status = 'no_forecasts'").first().run_id
    )
    with pytest.raises(
        FileNotFoundError, match=f"Run {empty_run_id} .* has no forecasts"
    ):
        open_stored_runs(spark, league, run_id=empty_run_id)


def test_exports_have_header_and_are_sorted_by_rank_across_files(
    spark, league, tmp_path, setting
):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        leaderboard_export(spark, league, tmp_path, horizons=[3])
    leaderboard_dirs = list(tmp_path.glob("leaderboards/*/horizon=3/run_id=*/target=*"))
    assert any(
        len(list(leaderboard_dir.glob("*.csv"))) > 1
        for leaderboard_dir in leaderboard_dirs
    )
    for leaderboard_dir in leaderboard_dirs:
        ranks = []
        for csv_path in sorted(leaderboard_dir.glob("*.csv")):
            with csv_path.open(newline="", encoding="utf-8") as csv_file:
                header, *rows = csv.reader(csv_file)
            assert header == [
                "Rank",
                "Player",
                "Team",
                "Age",
                "Impact now",
                "Proj 3y",
                "Change",
            ]
            ranks.extend(int(row[0]) for row in rows)
        assert ranks == list(range(1, len(ranks) + 1))
