"""Score, explain and audit models that were saved as a table of tree nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.boosting.contributions import add_contributions, compute_node_covers
from fadeaway.boosting.models import add_forecast, add_probe_forecasts, load_models
from fadeaway.config import KEYS, ModelConfig
from fadeaway.functions.numeric import CONTENT_HASH
from fadeaway.operators.columns import stack_values, summarize
from fadeaway.plans.examples import SERIES_KEYS
from fadeaway.plans.feature_arrays import (
    feature_names_sql,
    stack_with_features,
    add_probes,
)

# Forecast decreases smaller than this are treated as floating-point error.
_TOLERANCE = 1e-9


class SavedModels:
    """One model per target and horizon. Input rows must contain the features that ``config`` lists for the target."""

    def __init__(self, nodes: DataFrame, config: ModelConfig):
        self._nodes = nodes
        self._config = config
        self._models = load_models(
            nodes, SERIES_KEYS, lambda target, _: config.features_of(target)
        )

    @property
    def features(self) -> list[str]:
        """The required input feature columns."""
        return list(
            dict.fromkeys(
                name
                for target in self._config.targets
                for name in self._config.features_of(target)
            )
        )

    def content_hash(self) -> tuple:
        """Return a fingerprint of the models and their feature names."""
        return self._nodes.selectExpr(CONTENT_HASH).first()[0], self.features

    def cases_of(
        self, table: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Expand each training table row into one model input row per saved model."""
        series = F.array(
            *(
                F.struct(F.lit(target), F.lit(horizon))
                for target, horizon in self._models
            )
        )
        series_columns = F.inline(
            series.cast("array<struct<target: string, horizon: int>>")
        )
        return stack_with_features(
            table,
            self._config,
            lambda rows, arrays: rows.select(
                *KEYS, *passthrough_columns, *arrays, series_columns
            ),
        )

    def score(self, model_inputs: DataFrame) -> DataFrame:
        """Add each row's ``forecast``, or null if no model was saved for its target and horizon."""
        return add_forecast(model_inputs, self._models, SERIES_KEYS)

    def explain(self, rows: DataFrame, background: DataFrame) -> DataFrame:
        """Return the ``feature_value`` and its ``contribution`` to the ``forecast`` for each row, model and feature.

        Contributions are relative to the ``base_value``, the model's mean forecast over the rows of ``background``.
        """
        covers = compute_node_covers(
            self.cases_of(background), self._models, SERIES_KEYS
        )
        explained = add_contributions(
            self.score(self.cases_of(rows)), self._models, covers, SERIES_KEYS
        )
        return explained.selectExpr(
            "*", f"posexplode({feature_names_sql(self._config)}) AS (at, feature)"
        ).selectExpr(
            *KEYS,
            *SERIES_KEYS,
            "feature",
            "features[at] AS feature_value",
            "contributions[at] AS contribution",
            "base_value",
            "forecast",
        )

    def monotonicity(self, table: DataFrame, increment: float) -> DataFrame:
        """Count, per model and monotonic feature, the rows whose forecast falls when only that feature is increased."""
        monotonic_features = self._config.settings.increasing
        perturbations = [
            (None, "NULL"),
            *((name, f"{name} + {increment}D") for name in monotonic_features),
        ]
        scored = add_probe_forecasts(
            add_probes(
                self.cases_of(table, monotonic_features), self._config, perturbations
            ),
            self._models,
            SERIES_KEYS,
        )
        projections = (
            {
                "feature": f"'{name}'",
                "raised": perturbed_sql,
                "forecast": f"responses[{index}]",
            }
            for index, (name, perturbed_sql) in enumerate(perturbations[1:], 1)
        )
        violation_stats = summarize(
            stack_values(
                scored, [*SERIES_KEYS, "responses[0] AS as_is"], projections
            ).filter("raised IS NOT NULL"),
            [*SERIES_KEYS, "feature"],
            {
                "rows_tested": "count(*)",
                "violations": f"count_if(as_is - forecast > {_TOLERANCE})",
                "worst_drop": f"max(if(as_is - forecast > {_TOLERANCE}, as_is - forecast, 0D))",
            },
        )
        series = self._nodes.select(*SERIES_KEYS).distinct()
        model_features = stack_values(
            series,
            SERIES_KEYS,
            ({"feature": f"'{name}'"} for name in monotonic_features),
        )
        return model_features.join(
            violation_stats, [*SERIES_KEYS, "feature"], "left"
        ).fillna(0)
