"""Exact column quantiles at any scale.

Spark's exact ``percentile`` collects every distinct value in one task. This module uses a quantile sketch to
bound the target rank, narrows the interval by a factor of a few hundred per pass, and sorts only the few
values that remain in it. No rows are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_ACCURACY = 10_000
_KNOTS = 1_000
_SORT_LIMIT = 100_000


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one wave of tasks, so the sketch count scales with cluster size rather than data size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(max(shuffle_partitions, spark.sparkContext.defaultParallelism))


@dataclass
class _QuantileSearch:
    """Search state for one column's quantile, which lies between ``low`` and ``high`` inclusive."""

    column: str
    fraction: float
    sort_limit: int
    low: float = -math.inf
    high: float = math.inf
    few_inside: bool = False
    done: bool = False
    result: float | None = None

    def question(self) -> str:
        """Return the SQL aggregate expression for the next pass."""
        low = f"double('{self.low!r}')"
        high = f"double('{self.high!r}')"
        in_range_expr = f"if({self.column} > {low} AND {self.column} < {high}, double({self.column}), NULL)"
        if self.few_inside:
            values_expr = f"sort_array(collect_list({in_range_expr}))"
        else:
            fractions = ",".join(str(knot / _KNOTS) for knot in range(_KNOTS + 1))
            values_expr = f"percentile_approx({in_range_expr}, CAST(split('{fractions}', ',') AS ARRAY<DOUBLE>), {_ACCURACY})"
        return (
            f"struct(count({self.column}) AS total, count_if({self.column} <= {low}) AS before, "
            f"count({in_range_expr}) AS inside, {values_expr} AS ordered) AS {self.column}"
        )

    def learn(self, stats: Row) -> None:
        """Use one pass's statistics to narrow the search interval or compute the final result."""
        if stats.total == 0:
            self.done = True
            return
        global_rank, weight = divmod(self.fraction * (stats.total - 1), 1)
        rank = int(global_rank) - stats.before
        if self.few_inside or stats.inside == 0:
            padded = [self.low, *(stats.ordered or []), self.high]
            lower, upper = (
                padded[min(max(index + 1, 0), len(padded) - 1)]
                for index in (rank, rank + 1)
            )
            self.result = lower + (upper - lower) * weight if weight else lower
            self.done = True
            return
        # The sketch's rank error is at most a tenth of the knot spacing, so a one-knot margin on each side is enough.
        low_knot = rank * _KNOTS // stats.inside - 1
        high_knot = (rank + 2) * _KNOTS // stats.inside + 2
        if low_knot >= 0:
            self.low = stats.ordered[min(low_knot, _KNOTS)]
        if high_knot <= _KNOTS:
            self.high = stats.ordered[max(high_knot, 0)]
        self.few_inside = stats.inside * 5 <= self.sort_limit * _KNOTS


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    fraction: float,
    sort_limit: int = _SORT_LIMIT,
) -> dict[str, float | None]:
    """Return each column's linearly interpolated quantile, ignoring nulls, or None if the column has no values.

    Takes two passes over ``rows`` for up to 20 million values, plus one for every further 200-fold increase.
    """
    searches = [_QuantileSearch(column, fraction, sort_limit) for column in columns]
    while pending := [search for search in searches if not search.done]:
        stats_row = (
            coalesce_for_sketching(rows)
            .selectExpr(*(search.question() for search in pending))
            .first()
        )
        for search, stats in zip(pending, stats_row):
            search.learn(stats)
    return {search.column: search.result for search in searches}


def estimated_quantiles(
    rows: DataFrame, columns: Sequence[str], fraction: float
) -> dict[str, float | None]:
    """Return each column's approximate quantile in a single pass, with a relative rank error of at most 1/10,000."""
    agg_exprs = (
        f"percentile_approx(double({name}), {fraction}D, {_ACCURACY}) AS {name}"
        for name in columns
    )
    return coalesce_for_sketching(rows).selectExpr(*agg_exprs).first().asDict()


def compute_quantiles(
    rows: DataFrame, columns: Sequence[str], fraction: float, exact: bool
) -> dict[str, float | None]:
    """Call `exact_quantiles` if ``exact`` is true, otherwise `estimated_quantiles`."""
    return (exact_quantiles if exact else estimated_quantiles)(rows, columns, fraction)


def impute_median(
    rows: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Fill each column's nulls with the median of its non-null values."""
    medians = compute_quantiles(rows, columns, 0.5, exact)
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(median)) for name, median in medians.items()}
    )
