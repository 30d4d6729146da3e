"""Ranks and running totals over groups that are too large for one task.

A standard window sorts each group in a single task. This module splits the sort order into range buckets at
sampled pivots, processes each bucket separately, and adds the preceding buckets' totals as an offset. Pivots are
precomputed and include the tie-breakers, so task retries get the same buckets and tied values do not cause skew.

A sort order is a list of ascending SQL expressions that uniquely identify a row; negate a number to sort it
descending. The input is scanned three times, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fadeaway.functions.numeric import count_at_most
from fadeaway.operators.columns import derive_columns, summarize
from fadeaway.operators.joins import join_lookup
from fadeaway.operators.quantiles import coalesce_for_sketching

_RANGE_BUCKETS_PER_PARTITION = 4
_MAX_PIVOTS = 8192
_RANK_KNOTS = 256


def _pivots(keyed_df: DataFrame, max_pivots: int) -> Column:
    """Sample up to ``max_pivots`` keys as a constant sorted array, taking the lowest-hash key of each hash bucket."""
    bucketed_df = derive_columns(
        keyed_df, {"_lot": f"pmod(xxhash64(_key), {max_pivots})"}
    )
    sampled_df = summarize(
        bucketed_df, ["_lot"], {"_key": "min_by(_key, xxhash64(_key))"}
    )
    (pivots_json,) = sampled_df.selectExpr(
        "to_json(sort_array(collect_list(_key)))"
    ).first()
    return F.from_json(F.lit(pivots_json), ArrayType(keyed_df.schema["_key"].dataType))


def add_range_buckets(rows: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Add each row's sort key (``_key``) and range bucket index (``_slice``)."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_pivots = min(shuffle_partitions * _RANGE_BUCKETS_PER_PARTITION, _MAX_PIVOTS)
    fields = ", ".join(f"{expr} AS part{index}" for index, expr in enumerate(sort_key))
    keyed_df = derive_columns(rows, {"_key": f"struct({fields})"})
    with_pivots_df = keyed_df.withColumn("_pivots", _pivots(keyed_df, max_pivots))
    return with_pivots_df.withColumn(
        "_slice", count_at_most("_pivots", "_key", max_pivots)
    ).drop("_pivots")


def add_running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name``: the cumulative sum of ``value`` within each group, including the current row."""
    group_expr = f"struct({', '.join(group_by) or '0'})"
    bucketed_df = derive_columns(
        add_range_buckets(rows, [*group_by, *order_by]), {"_group": group_expr}
    )
    bucket_keys = ["_group", "_slice"]
    offsets_df = summarize(
        bucketed_df, bucket_keys, {"_total": f"sum({value})"}
    ).selectExpr(
        *bucket_keys,
        "sum(_total) OVER (PARTITION BY _group ORDER BY _slice) - _total AS _offset",
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = bucketed_df.withColumn("_within", F.sum(F.expr(value)).over(window))
    return partial_df.join(offsets_df, bucket_keys, "left").select(
        *rows.columns, F.expr(f"_offset + _within AS {name}")
    )


def add_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name``: consecutive row numbers within each group, starting at 1."""
    return add_running_total(rows, group_by, order_by, "1", name)


def count_higher(
    rows: DataFrame,
    reference_df: DataFrame,
    group_by: Sequence[str],
    value: str,
    row_key: Sequence[str],
    name: str,
    or_equal: bool = False,
) -> DataFrame:
    """Add column ``name``: the number of ``reference_df`` rows in the same group with a higher ``value``.

    Avoids a pairwise join by unioning ``rows`` with the reference counts per distinct value and taking a running total.
    """
    counts_df = summarize(
        reference_df.filter(f"{value} IS NOT NULL"),
        [*group_by, value],
        {"_rivals": "count(*)"},
    )
    unioned_df = derive_columns(rows, {"_rivals": "0L"}).unionByName(
        counts_df, allowMissingColumns=True
    )
    tie_breaker = "-_rivals" if or_equal else "_rivals"
    cumulative_df = add_running_total(
        unioned_df, group_by, [f"-{value}", tie_breaker, *row_key], "_rivals", name
    )
    return cumulative_df.filter("_rivals = 0").drop("_rivals")


def rank_descending(
    rows: DataFrame,
    group_by: Sequence[str],
    value: str,
    row_key: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name``: the descending rank of ``value`` per group. Ties share the minimum rank; nulls get null."""
    counted_df = count_higher(rows, rows, group_by, value, row_key, name)
    return derive_columns(counted_df, {name: f"if({value} IS NULL, NULL, {name} + 1)"})


def estimate_rank_descending(
    rows: DataFrame,
    group_by: Sequence[str],
    value: str,
    row_key: Sequence[str],
    name: str,
    count_name: str,
) -> DataFrame:
    """Approximate `rank_descending` to within 0.5% of the group size, using a quantile sketch instead of a sort.

    Also adds ``count_name``, the exact number of non-null values in the group.
    """
    fractions = ", ".join(
        f"{(knot + 0.5) / _RANK_KNOTS}D" for knot in range(_RANK_KNOTS)
    )
    agg_exprs = {
        count_name: f"count({value})",
        "_knots": f"percentile_approx({value}, array({fractions}))",
    }
    sketches_df = summarize(coalesce_for_sketching(rows), group_by, agg_exprs)
    bucketed_df = join_lookup(rows, sketches_df, group_by, row_key).withColumn(
        "_passed", count_at_most("_knots", value, _RANK_KNOTS)
    )
    rank_expr = f"least({count_name}, 1 + {count_name} * ({_RANK_KNOTS} - _passed) DIV {_RANK_KNOTS})"
    return derive_columns(
        bucketed_df, {name: f"if({value} IS NULL, NULL, {rank_expr})"}
    ).drop("_knots", "_passed")
