"""Test distributed alternatives to single-task windows and percentiles against brute force on skewed data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fadeaway.operators import ranking
from fadeaway.operators.joins import BROADCAST_BYTES_SETTING, join_lookup, upsert
from fadeaway.operators.quantiles import estimated_quantiles, exact_quantiles
from fadeaway.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows

ROWS = 30_000


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate skewed data with about half of the rows in one group and a third tied on one value."""
    rng = np.random.default_rng(3)
    tied_values = np.where(
        rng.random(ROWS) < 1 / 3, 0.25, rng.normal(size=ROWS).round(3)
    )
    return pd.DataFrame(
        {
            "id": rng.permutation(ROWS),
            "club": np.where(rng.random(ROWS) < 0.5, 0, rng.integers(1, 40, ROWS)),
            "tied": np.where(rng.random(ROWS) < 0.05, np.nan, tied_values),
            "wild": rng.standard_cauchy(ROWS) ** 3,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(table)).repartition(7)
    )


def get_largest_partition_fraction(df) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / ROWS


@pytest.mark.parametrize("fraction", [0, 0.05, 0.5, 0.4001, 1])
@pytest.mark.parametrize("sort_limit", [2, 100_000])
def test_exact_quantiles_match_numpy(rows, table, fraction, sort_limit):
    actual = exact_quantiles(rows, ["tied", "wild", "club"], fraction, sort_limit)
    assert actual == pytest.approx(
        {column: np.nanquantile(table[column], fraction) for column in actual},
        rel=1e-12,
    )


def test_exact_quantiles_handle_small_and_all_null_columns(spark):
    values = [(1, 7, None), (2, None, None), (4, None, None), (10, None, None)]
    df = spark.createDataFrame(values, "a int, b int, c int")
    assert exact_quantiles(df, ["a", "b", "c"], 0.05) == {
        "a": pytest.approx(1.15),
        "b": 7,
        "c": None,
    }


def test_estimated_quantiles_are_within_rank_error_bound(rows, table):
    estimate = estimated_quantiles(rows, ["wild"], 0.05)["wild"]
    assert abs((table.wild <= estimate).sum() - 0.05 * ROWS) <= ROWS / 10_000 + 1


def test_row_numbers_match_builtin_window_function(rows):
    expected_df = rows.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY club ORDER BY -tied, id))"
    )
    assert_same_rows(
        ranking.add_row_number(rows, ["club"], ["-tied", "id"], "place"), expected_df
    )


@pytest.mark.parametrize("groups", [["club"], []])
def test_ranks_with_ties_match_pandas(rows, table, groups):
    expected = (table.groupby("club") if groups else table).tied.rank(
        method="min", ascending=False
    )
    ranked_pdf = (
        ranking.rank_descending(rows, groups, "tied", ["id"], "place")
        .toPandas()
        .set_index("id")
    )
    np.testing.assert_array_equal(ranked_pdf.place[table.id], expected)


def test_count_higher_with_and_without_ties(spark):
    ref_df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), (None, 5.0)],
        "g string, v double",
    )
    query_rows = [(1, "a", 2.0), (2, "a", 0.0), (3, "b", 0.0), (4, None, 1.0)]
    query_df = spark.createDataFrame(query_rows, "id int, g string, v double")
    for include_ties, expected in [
        (False, {1: 0, 2: 3, 3: 0, 4: 1}),
        (True, {1: 2, 2: 3, 3: 0, 4: 1}),
    ]:
        counts_df = ranking.count_higher(
            query_df, ref_df, ["g"], "v", ["id"], "higher", include_ties
        )
        assert dict(collect_rows(counts_df.select("id", "higher"))) == expected


def test_row_numbering_distributes_single_tied_group_across_partitions(rows, setting):
    with setting("spark.sql.adaptive.enabled", "false"):
        assert (
            get_largest_partition_fraction(
                ranking.add_row_number(rows, [], ["0", "id"], "place")
            )
            < 1 / 3
        )


def test_estimated_ranks_are_within_tolerance_and_monotonic(rows, table):
    ranked_pdf = ranking.estimate_rank_descending(
        rows, ["club"], "tied", ["id"], "estimate", "size"
    ).toPandas()
    assert len(ranked_pdf) == ROWS
    assert ranked_pdf.estimate.isna().equals(ranked_pdf.tied.isna())
    for _, group in ranked_pdf.dropna().sort_values("tied").groupby("club"):
        assert set(group["size"]) == {len(group)}
        assert group.estimate.between(1, len(group)).all()
        assert (
            group.estimate - group.tied.rank(method="min", ascending=False)
        ).abs().max() <= len(group) / 200 + 1
        assert group.estimate.is_monotonic_decreasing
        assert group.groupby("tied").estimate.nunique().max() == 1


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_lookup_join_matches_builtin_join(spark, rows, setting, how, limit):
    fact_df = rows.selectExpr("nullif(club, 1) AS club", "id")
    dim_df = spark.createDataFrame(
        [(0, "hot"), (0, "twice"), (2, "rare"), (None, "none")],
        "club bigint, name string",
    )
    with setting(BROADCAST_BYTES_SETTING, limit):
        assert_same_rows(
            join_lookup(fact_df, dim_df, ["club"], ["id"], how),
            fact_df.join(dim_df, "club", how),
        )


def test_anti_join_with_empty_lookup_keeps_all_rows(rows):
    assert (
        join_lookup(
            rows, rows.select("club").limit(0), ["club"], ["id"], "left_anti"
        ).count()
        == ROWS
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(rows, setting):
    with (
        setting(BROADCAST_BYTES_SETTING, "10"),
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.enabled", "false"),
    ):
        assert (
            get_largest_partition_fraction(
                join_lookup(rows, rows.groupBy("club").count(), ["club"], ["id"])
            )
            < 0.15
        )


def test_upsert_replaces_only_matching_keys_and_is_idempotent(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")], "key int, value string"
    )
    updates_df = spark.createDataFrame([(None, 1), ("new", 3)], "value string, key int")
    merged_df = upsert(target_df, updates_df, ["key"])
    assert_same_rows(
        merged_df, [(1, None), (2, "c"), (2, "c"), (None, "d"), (3, "new")]
    )
    assert_same_rows(upsert(merged_df, updates_df, ["key"]), merged_df)
