"""Expanding-window cross-validation folds and backtest error metrics.

Folds are computed on a table with one row per series and period, so their size depends on the number of periods
rather than the number of entities. Examples are later joined to the folds on the period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fadeaway.functions.numeric import recency_weight, stable_mean
from fadeaway.operators.columns import derive_columns


def assign_fold_roles(
    periods: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    test_periods: int,
    min_train_periods: int,
) -> DataFrame:
    """Explode ``periods`` into one row for each ``fold`` that uses the period, with a ``role`` of train or test.

    The first third of each series, and at least ``min_train_periods``, is used only for training. The rest is split
    into test windows of ``test_periods``, and each fold trains on all periods before its window. ``test_from`` holds
    the fold's first test period.
    """
    partition_by = ", ".join(series_keys)
    indexed = derive_columns(
        periods,
        {
            "_place": f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {period_col}) - 1",
            "_count": f"count(*) OVER (PARTITION BY {partition_by})",
        },
    )
    initial_train_size = f"greatest({min_train_periods}, _count DIV 3)"
    fold_ranges = derive_columns(
        indexed.filter(f"_count > {initial_train_size}"),
        {
            "_tested_in": f"int(floor((_place - {initial_train_size}) / {test_periods}))",
            "_last_fold": f"int((_count - 1 - {initial_train_size}) DIV {test_periods})",
        },
    )
    exploded = derive_columns(
        fold_ranges, {"fold": "explode(sequence(greatest(_tested_in, 0), _last_fold))"}
    )
    return exploded.selectExpr(
        *periods.columns,
        "fold",
        "if(fold = _tested_in, 'test', 'train') AS role",
        f"min(if(fold = _tested_in, {period_col}, NULL)) OVER (PARTITION BY {partition_by}, fold) AS test_from",
    )


def add_recency_weights(
    fold_roles: DataFrame,
    model_keys: Sequence[str],
    period_col: str,
    half_life: float | None,
) -> DataFrame:
    """Add a recency ``weight`` to each training period, relative to its model's latest training period."""
    latest_train_period = f"max(if(role = 'train', {period_col}, NULL)) OVER (PARTITION BY {', '.join(model_keys)})"
    weighted = fold_roles.withColumn(
        "weight", recency_weight(period_col, latest_train_period, half_life)
    )
    return derive_columns(weighted, {"weight": "if(role = 'train', weight, NULL)"})


def mean_abs_error(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean absolute error (``mae``) of ``forecast`` against ``label`` per key."""
    return predictions.groupBy(*keys).agg(
        stable_mean("abs(label - forecast)").alias("mae")
    )


def compute_fold_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``train_mae``, ``cv_mae`` and their ``gap`` per key. Folds are weighted equally regardless of size."""
    errors = (
        mean_abs_error(predictions, [*keys, "fold", "role"])
        .groupBy(*keys)
        .agg(
            stable_mean("if(role = 'train', mae, NULL)").alias("train_mae"),
            stable_mean("if(role = 'test', mae, NULL)").alias("cv_mae"),
        )
    )
    return derive_columns(errors, {"gap": "cv_mae - train_mae"})
