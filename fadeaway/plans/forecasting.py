"""Fit models on a training table once and reuse them for backtests and forecasts."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.boosting.models import (
    Model,
    add_forecast,
    add_probe_forecasts,
    key_by_model_name,
    make_forecast_udf,
    node_table,
)
from fadeaway.boosting.settings import ModelSpec
from fadeaway.boosting.training import fit_models
from fadeaway.config import CURRENT_RATING, KEYS, ModelConfig, forecast_name
from fadeaway.operators.columns import (
    derive_columns,
    quoted,
    summarize,
    make_unique_column_name,
)
from fadeaway.plans import examples, panels
from fadeaway.plans.examples import SERIES_KEYS
from fadeaway.plans.feature_arrays import feature_array_sql, stack_with_features
from fadeaway.plans.inputs import Inputs
from fadeaway.workspace import materialize, ensure_min_partitions

_VARIANT_SERIES_KEYS = ["variant", *SERIES_KEYS]
# Columns that identify a model. Final models have a null fold.
_MODEL_KEYS = [*_VARIANT_SERIES_KEYS, "fold"]


class FitScope(Enum):
    """Which models of a schedule to fit."""

    ALL = "true"
    FOLDS = "fold IS NOT NULL"
    LAST_FOLD = "fold = max(fold) OVER (PARTITION BY variant, target, horizon)"
    FINAL = "fold IS NULL"


def build_model_table(
    inputs: Inputs,
    configs: Iterable[ModelConfig],
    extra_columns: Sequence[str] = (),
    labels: bool = True,
) -> DataFrame:
    """Build the training table with the columns that ``configs`` require, materialized for reuse."""
    features = [
        name
        for config in configs
        for target in config.targets
        for name in config.features_of(target)
    ]
    return prepare_for_scoring(
        panels.training_table(inputs, [*features, *extra_columns], labels)
    )


def select_model_columns(table: DataFrame, config: ModelConfig) -> DataFrame:
    """Select the columns that the models in ``config`` require from a full training table."""
    features = (
        name for target in config.targets for name in config.features_of(target)
    )
    columns = dict.fromkeys(
        [
            *KEYS,
            *CURRENT_RATING.values(),
            *panels.IMPUTED_LABELS,
            *panels.RAW_LABELS,
            *features,
        ]
    )
    return table.select(*map(quoted, columns))


def prepare_for_scoring(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and ensure it has enough partitions to use every core.

    Scoring costs far more per byte than Spark's partition sizing assumes.
    """
    return ensure_min_partitions(materialize(table), KEYS)


def _union_variants(
    variants: Mapping[str, ModelConfig], build: Callable[[ModelConfig], DataFrame]
) -> DataFrame:
    variant_dfs = (
        build(config).withColumn("variant", F.lit(name))
        for name, config in variants.items()
    )
    return reduce(DataFrame.unionByName, variant_dfs)


def build_feature_cases(
    table: DataFrame, config: ModelConfig, keep: Sequence[str] = ()
) -> DataFrame:
    """Build cases with `examples.build_forecast_cases` and add the ``features`` array."""
    return stack_with_features(
        table,
        config,
        lambda df, array_columns: examples.build_forecast_cases(
            df, config, [*keep, *array_columns]
        ),
    )


@dataclass(frozen=True)
class FittedModels:
    """Models for one or more named configuration variants, fitted on the same training table."""

    variants: Mapping[str, ModelConfig]
    table: DataFrame
    cases: DataFrame
    schedule: DataFrame
    models: Mapping[tuple, Model]

    def cases_of(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Convert training table rows to cases for `final_forecasts`, retaining the ``keep`` columns."""
        return _union_variants(
            self.variants, lambda config: build_feature_cases(rows, config, keep)
        )

    def _fold_examples(self) -> DataFrame:
        return examples.build_scheduled_examples(
            self.cases, self.schedule.filter("fold IS NOT NULL"), _VARIANT_SERIES_KEYS
        )

    def _final_models(self) -> dict[tuple, Model]:
        return {
            key[:-1]: model for key, model in self.models.items() if key[-1] is None
        }

    def backtest(self) -> DataFrame:
        """Return fold sizes, training errors and out-of-time errors per variant, target and horizon."""
        series_grid = _union_variants(
            self.variants,
            lambda config: examples.build_series_grid(self.cases.sparkSession, config),
        )
        scored = add_forecast(self._fold_examples(), self.models, _MODEL_KEYS)
        return examples.summarize_backtest(
            series_grid, self.schedule, scored, _VARIANT_SERIES_KEYS
        )

    def out_of_fold(self) -> DataFrame:
        """Return every case with a ``forecast`` from a model that did not train on it, or null if there is none."""
        with_source = examples.assign_forecast_source(
            self.cases, self.schedule, _VARIANT_SERIES_KEYS
        )
        models_by_source = {
            (*key, "final" if key[-1] is None else "fold"): model
            for key, model in self.models.items()
        }
        return add_forecast(with_source, models_by_source, [*_MODEL_KEYS, "source"])

    def final_forecasts(self, cases: DataFrame) -> DataFrame:
        """Add the final models' ``forecast`` to ``cases``. It is null where a model had no training examples."""
        return add_forecast(cases, self._final_models(), _VARIANT_SERIES_KEYS)

    def final_responses(self, cases: DataFrame) -> DataFrame:
        """Score each case's ``probes`` with the final models and add the results as ``responses``."""
        return add_probe_forecasts(cases, self._final_models(), _VARIANT_SERIES_KEYS)

    def final_sizes(self) -> DataFrame:
        """Count the training ``examples`` per final model, omitting models with none."""
        return summarize(
            self.schedule.filter("fold IS NULL"),
            _VARIANT_SERIES_KEYS,
            {"examples": "sum(examples)"},
        )

    def final_nodes(self) -> DataFrame:
        """Return the final models as one row per tree node."""
        key_types = {"variant": "string", "target": "string", "horizon": "int"}
        return node_table(self.cases.sparkSession, self._final_models(), key_types)

    def learning_curve(self, step: int) -> DataFrame:
        """Compute the fold models' errors after every ``step`` trees."""
        staged_models = {
            (*key, num_trees): model.first_trees(num_trees)
            for key, model in self.models.items()
            for num_trees in range(0, len(model.value), step)
        }
        max_trees = max(
            (len(model.value) - 1 for model in self.models.values()), default=0
        )
        staged_examples = derive_columns(
            self._fold_examples(),
            {"trees": f"explode(sequence(0, {max_trees}, {step}))"},
        )
        errors = derive_columns(
            add_forecast(staged_examples, staged_models, [*_MODEL_KEYS, "trees"]),
            {"error": "abs(label - forecast)"},
        )
        return summarize(
            errors,
            [*_VARIANT_SERIES_KEYS, "trees", "fold"],
            {
                "train_rows": "count_if(role = 'train')",
                "test_rows": "count_if(role = 'test')",
                "weighted_mse": "sum(weight * error * error) / sum(weight)",
                "train_mae": "avg(if(role = 'train', error, NULL))",
                "test_mae": "avg(if(role = 'test', error, NULL))",
            },
        ).filter("test_mae IS NOT NULL")


def fit_schedule(
    cases: DataFrame,
    schedule: DataFrame,
    series_keys: Sequence[str],
    model_keys: Sequence[str],
    get_spec: Callable[..., ModelSpec],
) -> tuple[DataFrame, dict[tuple, Model]]:
    """Fit one model per distinct ``model_keys`` value in the schedule. Return the materialized schedule and models."""
    arrow_schedule = schedule.toArrow()
    row_keys = list(zip(*(arrow_schedule[name].to_pylist() for name in model_keys)))
    model_ids = {
        key: model_id for model_id, key in enumerate(sorted(set(row_keys), key=repr))
    }
    with_model_ids = arrow_schedule.append_column(
        "model", pa.array([model_ids[key] for key in row_keys], pa.int64())
    )
    schedule = cases.sparkSession.createDataFrame(with_model_ids)

    train_df = examples.build_scheduled_examples(
        cases, schedule.filter("role = 'train'"), series_keys
    )
    specs = {model_id: get_spec(*key) for key, model_id in model_ids.items()}
    models_by_id = fit_models(train_df.withColumn("key", F.xxhash64(*KEYS)), specs)
    return schedule, {
        key: models_by_id[model_id] for key, model_id in model_ids.items()
    }


def fit_variants(
    table: DataFrame, variants: Mapping[str, ModelConfig], scope: FitScope
) -> FittedModels:
    """Fit the models in ``scope`` for all variants together. ``table`` should come from `build_model_table`."""

    def get_spec(variant, target, horizon, fold):
        return variants[variant].spec(target, horizon)

    schedules = _union_variants(
        variants,
        lambda config: examples.schedule(
            examples.build_forecast_cases(table, config), config
        ),
    )
    scoped_schedule = (
        derive_columns(schedules, {"_wanted": scope.value})
        .filter("_wanted")
        .drop("_wanted")
    )
    cases = _union_variants(variants, lambda config: build_feature_cases(table, config))
    return FittedModels(
        variants,
        table,
        cases,
        *fit_schedule(
            cases, scoped_schedule, _VARIANT_SERIES_KEYS, _MODEL_KEYS, get_spec
        ),
    )


def fit(table: DataFrame, config: ModelConfig, scope: FitScope) -> FittedModels:
    """Run `fit_variants` for a single configuration."""
    return fit_variants(table, {"standard": config}, scope)


def add_forecasts(
    table: DataFrame, fitted: FittedModels, prefix: str = "pred"
) -> DataFrame:
    """Add a single variant's `FittedModels.out_of_fold` forecasts as ``<prefix>_<target>_<horizon>y`` columns.

    Rows are scored within their partitions, because joining the forecasts back would shuffle the whole table.
    """
    ((variant, config),) = fitted.variants.items()
    name_literals = {
        key: f"'{name}'"
        for name, key in key_by_model_name({key: key for key in fitted.models}).items()
    }
    test_seasons = (
        fitted.schedule.filter("role = 'test'").select("season", *_MODEL_KEYS).collect()
    )

    def build_model_name_expr(target, horizon):
        series_key = variant, target, horizon
        fold_clauses = (
            f"WHEN season = {row.season} THEN {name_literals[row[1:]]}"
            for row in test_seasons
            if row[1:-1] == series_key
        )
        label_column = examples.get_label_column(config, target, horizon)
        final_name = name_literals.get((*series_key, None), "NULL")
        return F.expr(
            f"string(CASE WHEN {label_column} IS NULL THEN {final_name} {' '.join(fold_clauses)} END)"
        )

    forecast_udf = make_forecast_udf(table.sparkSession, fitted.models)
    forecast_arrays = {}
    forecast_columns = {}
    for target in config.targets:
        array_column, features = make_unique_column_name(
            table, f"{prefix}_{target}"
        ), F.expr(feature_array_sql(config.features_of(target)))
        forecast_arrays[array_column] = forecast_udf(
            features,
            *(build_model_name_expr(target, horizon) for horizon in config.horizons),
        )
        forecast_columns |= {
            forecast_name(target, horizon, prefix): F.col(array_column)[index]
            for index, horizon in enumerate(config.horizons)
        }
    return (
        table.withColumns(forecast_arrays)
        .drop(*forecast_columns)
        .withColumns(forecast_columns)
        .drop(*forecast_arrays)
    )
