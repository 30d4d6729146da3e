"""Aggregate an event log by entity or group and period. All operators also accept streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.functions.numeric import stable_mean
from fadeaway.operators.columns import derive_columns, summarize


def filter_exposure(
    events: DataFrame, exposure_col: str, min_exposure: float
) -> DataFrame:
    """Keep events with an exposure of at least ``min_exposure``, so that their rates are meaningful."""
    return events.filter(
        f"{exposure_col} >= {min_exposure}D AND NOT isnan({exposure_col})"
    )


def add_exposure_rates(
    events: DataFrame, rates: Mapping[str, str], exposure_col: str, scale: float
) -> DataFrame:
    """Add rate columns, each expressing a count column per ``scale`` units of exposure."""
    return derive_columns(
        events,
        {
            name: f"try_divide({count_col}, {exposure_col}) * {scale}D"
            for name, count_col in rates.items()
        },
    )


def add_safe_ratios(
    events: DataFrame, ratios: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add ratio columns from (numerator, denominator) pairs. A zero denominator gives null."""
    return derive_columns(
        events,
        {
            name: f"try_divide({numerator}, {denominator})"
            for name, (numerator, denominator) in ratios.items()
        },
    )


def compute_period_means(
    events: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Compute unweighted column means and conditional counts per key in a single aggregation."""
    return events.groupBy(*keys).agg(
        *(stable_mean(column).alias(name) for name, column in means.items()),
        *(
            F.expr(f"int(count_if({condition})) AS {name}")
            for name, condition in counts.items()
        ),
    )


def get_latest_event(
    events: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest event per key. Null times count as latest; ``columns`` break ties in order."""
    latest = summarize(
        events,
        keys,
        {
            "latest": f"max(struct({time_col} IS NULL, {time_col}, {', '.join(columns)}))"
        },
    )
    return latest.selectExpr(*keys, *(f"latest.{column}" for column in columns))


def compute_group_success_rate(
    events: DataFrame,
    keys: Sequence[str],
    outcome_cols: Sequence[str],
    success_condition: str,
) -> DataFrame:
    """Compute ``outcomes``, ``successes`` and ``success_rate`` per key.

    Every member of a group reports the same outcome, so events are first deduplicated on ``keys`` and ``outcome_cols``.
    """
    outcomes = events.select(*keys, *outcome_cols).distinct()
    counts = summarize(
        outcomes,
        keys,
        {"outcomes": "count(*)", "successes": f"count_if({success_condition})"},
    )
    return derive_columns(counts, {"success_rate": "successes / outcomes"})
