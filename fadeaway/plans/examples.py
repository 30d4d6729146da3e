"""Training examples and the schedule that assigns train and test seasons to each model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.config import CURRENT_RATING, KEYS, MODELS, ModelConfig
from fadeaway.functions.numeric import stable_sum
from fadeaway.operators.columns import derive_columns, stack_values, summarize
from fadeaway.operators.folds import (
    compute_fold_errors,
    assign_fold_roles,
    add_recency_weights,
)
from fadeaway.operators.labels import label_name, raw_label_name

SERIES_KEYS = ["target", "horizon"]
ERROR_COLUMNS = ["train_mae", "cv_mae", "gap"]


def get_label_column(config: ModelConfig, target: str, horizon: int) -> str:
    """Return the name of the training table's label column for a target and horizon."""
    return (raw_label_name if config.survivors_only else label_name)(target, horizon)


def build_forecast_cases(
    table: DataFrame, config: ModelConfig = MODELS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per player-season, target and horizon, with its nullable ``label`` and its ``now_value``."""
    projections = (
        {
            "target": f"'{target}'",
            "horizon": horizon,
            "label": get_label_column(config, target, horizon),
            "imputed": f"{raw_label_name(target, horizon)} IS NULL",
            "now_value": CURRENT_RATING[target],
        }
        for target in config.targets
        for horizon in config.horizons
    )
    return stack_values(table, [*KEYS, *keep], projections)


def examples(cases: DataFrame) -> DataFrame:
    """Return the labeled cases, including those with missing features."""
    return cases.filter("label IS NOT NULL")


def compute_season_totals(
    cases: DataFrame, series_keys: Sequence[str] = tuple(SERIES_KEYS)
) -> DataFrame:
    """Compute the ``examples`` and ``imputed_examples`` counts and the ``label_sum`` per series and season."""
    counts = F.expr("count(*) AS examples"), F.expr(
        "count_if(imputed) AS imputed_examples"
    )
    return (
        examples(cases)
        .groupBy(*series_keys, "season")
        .agg(*counts, stable_sum("label").alias("label_sum"))
    )


def schedule(cases: DataFrame, config: ModelConfig = MODELS) -> DataFrame:
    """Return one row per model and season it uses, with the season's ``role``, ``weight`` and ``examples``.

    A model is keyed by target, horizon and ``fold``; the final model has a null fold and trains on every season.
    Season labels have two digits, so a panel has at most 100 seasons and a schedule is always small.
    """
    season_totals = compute_season_totals(cases)
    folds = assign_fold_roles(
        season_totals,
        SERIES_KEYS,
        "season",
        config.test_seasons,
        config.min_train_seasons,
    )
    if config.purge:
        folds = folds.filter("role = 'test' OR season + horizon <= test_from")
    assignments = folds.unionByName(
        derive_columns(season_totals, {"role": "'train'"}), allowMissingColumns=True
    )
    return add_recency_weights(
        assignments, [*SERIES_KEYS, "fold"], "season", config.half_life
    )


def build_scheduled_examples(
    cases: DataFrame,
    schedule_df: DataFrame,
    series_keys: Sequence[str] = tuple(SERIES_KEYS),
) -> DataFrame:
    """Join examples to the schedule, producing one row per example and model that uses it."""
    return examples(cases).join(F.broadcast(schedule_df), [*series_keys, "season"])


def build_weighted_examples(
    cases: DataFrame, config: ModelConfig = MODELS
) -> DataFrame:
    """Return the examples with the sample ``weight`` used to train the final models."""
    seasons = derive_columns(
        examples(cases).select(*SERIES_KEYS, "season").distinct(), {"role": "'train'"}
    )
    return build_scheduled_examples(
        cases, add_recency_weights(seasons, SERIES_KEYS, "season", config.half_life)
    )


def summarize_folds(
    schedule_df: DataFrame, series_keys: Sequence[str] = tuple(SERIES_KEYS)
) -> DataFrame:
    """Summarize each fold's season ranges, size and count of training labels not yet known in its first test season."""
    is_lookahead = "role = 'train' AND season + horizon > test_from"
    return summarize(
        schedule_df.filter("fold IS NOT NULL"),
        [*series_keys, "fold", "test_from"],
        {
            "train_from": "min(if(role = 'train', season, NULL))",
            "train_to": "max(if(role = 'train', season, NULL))",
            "test_to": "max(season)",
            "train_rows": "sum(if(role = 'train', examples, 0))",
            "test_rows": "sum(if(role = 'test', examples, 0))",
            "train_weight": "sum(weight * examples)",
            "lookahead_rows": f"sum(if({is_lookahead}, examples, 0))",
            "lookahead_imputed": f"sum(if({is_lookahead}, imputed_examples, 0))",
        },
    )


def assign_forecast_source(
    cases: DataFrame,
    schedule_df: DataFrame,
    series_keys: Sequence[str] = tuple(SERIES_KEYS),
) -> DataFrame:
    """Add the ``source`` model of each case's out-of-sample forecast: ``fold``, ``final`` or ``none``."""
    test_entry_sql = "if(role = 'test', struct(season, fold), NULL)"
    test_folds = summarize(
        schedule_df,
        series_keys,
        {"_tested_by": f"map_from_entries(collect_list({test_entry_sql}))"},
    )
    joined = cases.join(F.broadcast(test_folds), list(series_keys), "left")
    with_fold = derive_columns(
        joined, {"fold": "if(label IS NULL, NULL, try_element_at(_tested_by, season))"}
    )
    source_sql = """
        CASE
            WHEN fold IS NOT NULL THEN 'fold'
            WHEN label IS NULL AND _tested_by IS NOT NULL THEN 'final'
            ELSE 'none'
        END"""
    return derive_columns(with_fold, {"source": source_sql}).drop("_tested_by")


def build_series_grid(spark: SparkSession, config: ModelConfig) -> DataFrame:
    """Return one row per configured target and horizon, so that reports include series without folds."""
    projections = (
        {"target": f"'{target}'", "horizon": horizon}
        for target in config.targets
        for horizon in config.horizons
    )
    return stack_values(spark.range(1, numPartitions=1), [], projections)


def summarize_backtest(
    series_grid: DataFrame,
    schedule_df: DataFrame,
    scored: DataFrame,
    series_keys: Sequence[str] = tuple(SERIES_KEYS),
) -> DataFrame:
    """Add fold sizes and the error metrics of ``scored`` to ``series_grid``. Errors are null for unscored series."""
    aggregations = {
        "folds": "int(count(*))",
        "train_rows": "sum(train_rows)",
        "test_rows": "sum(test_rows)",
        "train_weight": "sum(train_weight)",
    }
    with_sizes = series_grid.join(
        summarize(summarize_folds(schedule_df, series_keys), series_keys, aggregations),
        list(series_keys),
        "left",
    )
    return with_sizes.fillna(0, list(aggregations)).join(
        compute_fold_errors(scored, series_grid.columns), series_grid.columns, "left"
    )


def backtest_baselines(
    cases: DataFrame, schedule_df: DataFrame, config: ModelConfig = MODELS
) -> DataFrame:
    """Backtest the two baseline forecasts: the weighted ``mean`` and ``no_change``."""
    fold_window = "OVER (PARTITION BY target, horizon, fold)"
    mean_sql = (
        f"sum(weight * label_sum) {fold_window} / sum(weight * examples) {fold_window}"
    )
    fold_means = derive_columns(
        schedule_df.filter("fold IS NOT NULL"), {"mean": mean_sql}
    )
    methods = {"'mean'": "mean", "'no_change'": "coalesce(now_value, mean)"}
    scored = stack_values(
        build_scheduled_examples(cases, fold_means),
        [*SERIES_KEYS, "fold", "role", "label"],
        (
            {"method": method, "forecast": forecast}
            for method, forecast in methods.items()
        ),
    )
    series_grid = stack_values(
        build_series_grid(cases.sparkSession, config),
        SERIES_KEYS,
        ({"method": name} for name in methods),
    )
    return summarize_backtest(series_grid, schedule_df, scored)
