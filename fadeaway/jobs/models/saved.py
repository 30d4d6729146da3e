"""Jobs that use saved models from the ``stored_trees`` table without retraining."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import KEYS, MODELS, PLAYER_SEASONS, RULES, ModelConfig, Rules
from fadeaway.operators.panel import current_rows
from fadeaway.plans import forecasting
from fadeaway.plans.examples import SERIES_KEYS
from fadeaway.plans.inputs import Inputs
from fadeaway.plans.saved_models import SavedModels
from fadeaway.sources.runs import read_saved_nodes


def _load_saved_models(
    spark: SparkSession, data_dir: str, run_dir: str | None, config: ModelConfig
) -> SavedModels:
    return SavedModels(read_saved_nodes(spark, data_dir, run_dir), config)


def score_stored_models(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Score every player-season with each saved model, or with the models published to ``run_dir`` if given."""
    models = _load_saved_models(spark, data_dir, run_dir, config)
    features_df = forecasting.build_model_table(
        Inputs.in_folder(spark, data_dir, rules), [config], labels=False
    )
    return models.score(models.cases_of(features_df)).select(
        *KEYS, *SERIES_KEYS, "forecast"
    )


def stored_model_monotonicity(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    raise_by: float = 1.0,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Check saved models for monotonicity violations, where raising a current rating lowers the forecast."""
    models = _load_saved_models(spark, data_dir, run_dir, config)
    inputs = Inputs.in_folder(spark, data_dir, rules)
    features_df = forecasting.build_model_table(
        inputs, [config], config.settings.increasing, labels=False
    )
    return models.monotonicity(features_df, raise_by)


def forecast_contributions(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute per-feature contributions to each current player's forecasts.

    Contributions are exact Shapley values. Together with ``base_value``, the model's mean forecast over all seasons,
    they sum to the forecast. Missing features also contribute, based on how the trees route missing values.
    """
    models = _load_saved_models(spark, data_dir, run_dir, config)
    features_df = forecasting.build_model_table(
        Inputs.in_folder(spark, data_dir, rules), [config], labels=False
    )
    return models.explain(
        current_rows(features_df, PLAYER_SEASONS), background=features_df
    ).drop("season")
