"""Large game logs are audited, stored and aggregated without a full shuffle. These tests use synthetic games."""

import pytest
from pyspark.sql import functions as F

from fadeaway.jobs.inputs import streams, upserts
from fadeaway.operators import sieves
from fadeaway.operators.joins import BROADCAST_BYTES_SETTING, upsert
from fadeaway.operators.keys import find_duplicate_keys
from fadeaway.plans import games
from fadeaway.plans.downloads import upsert_raw_input
from fadeaway.plans.inputs import Inputs
from fadeaway.sources.tables import TABLE_COLUMNS, read_table
from tests.comparing import assert_same_rows
from tests.measuring import measure_shuffle_bytes

GAMES, CORRECTIONS = 110_000, 500
# A full shuffle of the log costs over 100 bytes per game.
SMALL_BYTE_LIMIT = 25 * GAMES


@pytest.fixture(scope="module")
def large_league(spark, data_root, tmp_path_factory) -> str:
    """Return the smallest dataset with a large 100-player game log whose first games are corrected by a later pull."""
    data_dir = tmp_path_factory.mktemp("large_league")
    for table_path in (data_root / "sf0.001").glob("*.parquet"):
        if table_path.stem != "game_logs":
            (data_dir / table_path.name).symlink_to(table_path.resolve())
    column_exprs = {
        "player_id": "id % 100",
        "season_year": "'2024-25'",
        "game_id": f"'0022' || (3 + id % 2) || lpad(string(id % {GAMES} DIV 100), 5, '0')",
        "game_date": "'2025-01-01'",
        "team_abbreviation": "'AAA'",
        "wl": "'W'",
        "pulled_at": f"if(id < {GAMES}, TIMESTAMP_NTZ '2025-01-02', TIMESTAMP_NTZ '2026-01-02')",
    }
    columns = (
        column_exprs.get(name, f"40 * rand({i})") + f" AS {name}"
        for i, name in enumerate(TABLE_COLUMNS["game_logs"])
    )
    spark.range(GAMES + CORRECTIONS, numPartitions=2).selectExpr(
        *columns
    ).write.parquet(f"{data_dir}/game_logs.parquet")
    return str(data_dir)


def test_find_duplicate_keys_shuffles_only_duplicate_rows(spark, large_league):
    logs = read_table(spark, large_league, "game_logs")
    duplicates = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: duplicates.extend(
                find_duplicate_keys(logs, games.GAME_KEYS).collect()
            ),
        )
        < SMALL_BYTE_LIMIT
    )
    assert [(row.copies, row.variants) for row in duplicates] == [(2, 2)] * CORRECTIONS


def test_saturated_prefilter_keeps_duplicates_of_null_and_skewed_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(sieves, "_WORDS", 1)
    key_expr = "CASE WHEN id IN (0, 119999) THEN NULL WHEN id % 2 = 1 THEN -1 WHEN id = 119998 THEN 2 ELSE id END"
    df = spark.range(120_000, numPartitions=3).select(F.expr(key_expr).alias("key"))
    assert_same_rows(
        find_duplicate_keys(df, ["key"]), [(None, 2, 1), (-1, 59_999, 1), (2, 2, 1)]
    )


def test_upsert_does_not_shuffle_backlog_or_stored_log(spark, large_league, setting):
    results = []
    checksum_exprs = ("count(*) AS games", "bit_xor(xxhash64(*)) AS content")
    with setting(BROADCAST_BYTES_SETTING, "0"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: results.append(upserts.game_log_upsert(spark, large_league)),
            )
            < SMALL_BYTE_LIMIT
        )
    expected = games.latest_pulls(
        games.to_stored_log_schema(read_table(spark, large_league, "game_logs"))
    )
    assert (
        results[0].selectExpr(*checksum_exprs).first()
        == expected.selectExpr(*checksum_exprs).first()
    )


def test_corrected_box_stats_do_not_shuffle_the_log(spark, large_league, setting):
    results = []
    with setting(BROADCAST_BYTES_SETTING, "0"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: results.append(
                streams.stream_corrected_box_stats(spark, large_league)
            ),
        )
    assert shuffle_bytes < SMALL_BYTE_LIMIT
    latest = games.latest_pulls(
        games.to_stored_log_schema(read_table(spark, large_league, "game_logs"))
    )
    assert_same_rows(results[0], games.season_box_stats(latest))


def test_live_forecasts_do_not_shuffle_the_log(spark, large_league, setting):
    with setting(BROADCAST_BYTES_SETTING, "0"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        assert (
            measure_shuffle_bytes(
                spark, lambda: streams.stream_live_forecasts(spark, large_league)
            )
            < SMALL_BYTE_LIMIT
        )


def test_upserting_corrections_shuffles_mostly_corrected_games(
    spark, large_league, setting
):
    logs = read_table(spark, large_league, "game_logs")
    results = []
    changes = logs.filter("year(pulled_at) = 2026")
    checksum_exprs = ("count(*) AS games", "bit_xor(xxhash64(*)) AS content")

    def apply_corrections():
        results.append(
            upsert_raw_input(logs, changes, "game_logs")
            .selectExpr(*checksum_exprs)
            .first()
        )

    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert measure_shuffle_bytes(spark, apply_corrections) < SMALL_BYTE_LIMIT / 10
    assert results == [
        upsert(logs, changes, games.GAME_KEYS).selectExpr(*checksum_exprs).first()
    ]
    assert results[0].games == GAMES
