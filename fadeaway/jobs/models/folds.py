"""Training examples, temporal cross-validation folds and baseline models."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.boosting.stumps import fit_stumps, stump_errors
from fadeaway.config import KEYS, MODELS, RULES, ModelConfig, Rules
from fadeaway.plans import examples, panels
from fadeaway.plans.examples import ERROR_COLUMNS, SERIES_KEYS
from fadeaway.plans.inputs import Inputs
from fadeaway.workspace import materialize

_STUMP_FEATURES = ("impact_now", "actual_now", "dpm", "age")


def _load_forecast_cases(
    spark: SparkSession, data_dir: str, config: ModelConfig, rules: Rules
) -> DataFrame:
    panel = panels.build_labelled_panel(Inputs.in_folder(spark, data_dir, rules))
    return examples.build_forecast_cases(panel, config, _STUMP_FEATURES)


def training_examples(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the labelled rows for each target and horizon, weighted by recency."""
    weighted_df = examples.build_weighted_examples(
        _load_forecast_cases(spark, data_dir, config, rules), config
    )
    return weighted_df.select(*KEYS, *SERIES_KEYS, "label", "imputed", "weight")


def temporal_folds(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the expanding-window folds per target and horizon. Test seasons always follow training seasons."""
    folds = examples.summarize_folds(
        examples.schedule(_load_forecast_cases(spark, data_dir, config, rules), config)
    )
    range_cols = ["train_from", "train_to", "test_from", "test_to"]
    return folds.select(
        *SERIES_KEYS, "fold", *range_cols, "train_rows", "test_rows", "train_weight"
    )


def forecast_routing(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Assign a forecast source to each row: a fold model, the final model, or none if all were trained on it."""
    cases = _load_forecast_cases(spark, data_dir, config, rules)
    return examples.assign_forecast_source(
        cases, examples.schedule(cases, config)
    ).select(*KEYS, *SERIES_KEYS, "source", "fold")


def fold_lookahead_audit(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Measure look-ahead leakage by counting each fold's training labels not yet known in its first test season."""
    folds = examples.summarize_folds(
        examples.schedule(_load_forecast_cases(spark, data_dir, config, rules), config)
    )
    count_cols = ["train_rows", "lookahead_rows", "lookahead_imputed"]
    share_expr = "try_divide(lookahead_rows, train_rows) AS lookahead_share"
    return folds.selectExpr(*SERIES_KEYS, "fold", "test_from", *count_cols, share_expr)


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Backtest the weighted-mean and no-change baselines that any trained model should outperform."""
    cases = _load_forecast_cases(spark, data_dir, config, rules)
    report = examples.backtest_baselines(
        cases, materialize(examples.schedule(cases, config)), config
    )
    return report.select(*SERIES_KEYS, "method", "folds", *ERROR_COLUMNS)


def boosted_stump_fit(
    spark: SparkSession,
    data_dir: str,
    stumps: int = 20,
    learning_rate: float = 0.3,
    grid: float = 0.5,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Fit boosted decision stumps on the three ratings and age, and return each round's split and training errors."""
    weighted_df = materialize(
        examples.build_weighted_examples(
            _load_forecast_cases(spark, data_dir, config, rules), config
        )
    )
    models = fit_stumps(
        weighted_df, SERIES_KEYS, _STUMP_FEATURES, stumps, learning_rate, grid
    )
    return stump_errors(weighted_df, models, SERIES_KEYS, _STUMP_FEATURES, stumps)
