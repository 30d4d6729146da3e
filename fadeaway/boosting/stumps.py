"""Boosted decision stumps on a fixed grid: a small, interpretable model fitted exactly in one pass over the examples.

A stump ensemble is a sum of one step function per feature. The residual sum of any bin can therefore be derived from
the joint weight of each pair of bins, so one aggregation over the examples supports any number of stumps. Each
boosting round queries this bin-pair table and collects only the best split per series.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeaway.functions.numeric import stable_sum
from fadeaway.operators.columns import derive_columns, stack_values, summarize
from fadeaway.operators.joins import join_lookup
from fadeaway.workspace import materialize

_MODEL_SCHEMA = (
    "start double, stumps array<struct<position: int, feature: string, threshold: double, nulls_left: boolean, "
    "left_step: double, right_step: double>>"
)
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_NO_SPLIT = {"left_step": 0.0, "right_step": 0.0}


def _stump_prediction_sql(stump: str, value: str) -> str:
    return f"if(coalesce({value} < {stump}.threshold, {stump}.nulls_left), {stump}.left_step, {stump}.right_step)"


def _aggregate_bin_pairs(
    examples: DataFrame,
    series_cols: Sequence[str],
    features: Sequence[str],
    grid: float,
) -> DataFrame:
    """Sum weights and weighted labels per series and pair of feature bins, including each bin paired with itself."""
    bin_exprs = [f"floor({feature} / {grid}D)" for feature in features]
    pair_exprs = (
        {"one": i, "one_cell": bin_exprs[i], "other": j, "other_cell": bin_exprs[j]}
        for i, j in combinations_with_replacement(range(len(features)), 2)
    )
    keys = ["one", "one_cell", "other", "other_cell"]
    bin_pairs = (
        stack_values(examples, [*series_cols, "weight", "label"], pair_exprs)
        .groupBy(*series_cols, *keys)
        .agg(
            stable_sum("weight").alias("weight"),
            stable_sum("weight * label").alias("labels"),
        )
    )
    directions = dict(zip(keys, keys), needed="true"), dict(
        zip(keys, keys[2:] + keys[:2]), needed="one < other"
    )
    return stack_values(
        bin_pairs, [*series_cols, "weight", "labels"], directions
    ).filter("needed")


def _find_best_splits(
    bin_pairs: DataFrame, series_cols: Sequence[str], rate: float, grid: float
) -> DataFrame:
    """Return the next ``stump`` for each series, given bin pairs joined to the current models.

    Series with no split that leaves both sides non-empty are omitted. Ties are broken by earliest feature, then
    nulls on the right, then lowest threshold.
    """
    contribution = f"if(stump.position = other, {_stump_prediction_sql('stump', f'other_cell * {grid}D')}, 0)"
    prediction = f"aggregate(stumps, 0D, (total, stump) -> total + {contribution})"
    histogram = bin_pairs.groupBy(*series_cols, "one", "one_cell").agg(
        stable_sum(
            f"if(one = other, labels - start * weight, 0) - weight * {prediction}"
        ).alias("gradient"),
        F.expr("max(if(one = other, weight, NULL)) AS weight"),
    )
    window = f"PARTITION BY {', '.join(series_cols)}, one"
    window_exprs = {
        "last_cell": f"max(one_cell) OVER ({window})",
        "has_nulls": f"bool_or(one_cell IS NULL) OVER ({window})",
    }
    for stat in ("gradient", "weight"):
        window_exprs[f"lower_{stat}"] = (
            f"sum({stat}) OVER ({window} ORDER BY one_cell NULLS LAST)"
        )
        window_exprs[f"null_{stat}"] = (
            f"sum(if(one_cell IS NULL, {stat}, 0)) OVER ({window})"
        )
        window_exprs[f"all_{stat}"] = (
            f"sum({stat}) OVER ({window} ORDER BY one_cell NULLS LAST {_UNBOUNDED_FRAME})"
        )
    candidates = derive_columns(
        derive_columns(histogram, window_exprs).filter("one_cell IS NOT NULL"),
        {"nulls_left": "explode(array(false, true))"},
    )
    left_sums = {
        stat: f"lower_{stat} + if(nulls_left, null_{stat}, 0)"
        for stat in ("gradient", "weight")
    }
    valid_splits = derive_columns(
        candidates.filter("one_cell < last_cell OR has_nulls AND NOT nulls_left"),
        left_sums,
    )

    left_step = "gradient / (weight + 1)"
    right_step = "(all_gradient - gradient) / (all_weight - weight + 1)"
    score = f"gradient * {left_step} + (all_gradient - gradient) * {right_step}"
    stump = (
        f"struct(one AS position, (one_cell + 1) * {grid}D AS threshold, nulls_left, "
        f"{rate}D * {left_step} AS left_step, {rate}D * {right_step} AS right_step)"
    )
    return summarize(
        valid_splits,
        series_cols,
        {"stump": f"min_by({stump}, (-({score}), one, nulls_left, one_cell))"},
    )


def fit_stumps(
    examples: DataFrame,
    series_cols: Sequence[str],
    features: Sequence[str],
    count: int,
    rate: float,
    grid: float,
) -> DataFrame:
    """Fit ``count`` stumps per series, using the weighted mean ``label`` as the base prediction (``start``).

    Thresholds are multiples of ``grid``, and ``rate`` is the learning rate. Models are collected to the driver,
    so the number of series must be small.
    """
    bin_pairs = materialize(_aggregate_bin_pairs(examples, series_cols, features, grid))
    means = (
        bin_pairs.filter("one = 0 AND other = 0")
        .groupBy(*series_cols)
        .agg(stable_sum("labels") / stable_sum("weight"))
    )
    models = {
        tuple(key): dict(zip(series_cols, key), start=mean, stumps=[])
        for *key, mean in means.collect()
    }
    schema = to_arrow_schema(
        StructType(
            [*examples.select(*series_cols).schema, *StructType.fromDDL(_MODEL_SCHEMA)]
        ).toNullable()
    )

    def build_models_df() -> DataFrame:
        return examples.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(models.values()), schema)
        )

    for _ in range(count if models else 0):
        splits = _find_best_splits(
            bin_pairs.join(F.broadcast(build_models_df()), list(series_cols)),
            series_cols,
            rate,
            grid,
        ).collect()
        best_stumps = {
            tuple(key): stump.asDict() | {"feature": features[stump.position]}
            for *key, stump in splits
        }
        for key, model in models.items():
            model["stumps"].append(best_stumps.get(key, _NO_SPLIT))
    return build_models_df()


def stump_errors(
    examples: DataFrame,
    models: DataFrame,
    series_cols: Sequence[str],
    features: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the added stump and the resulting error metrics for each series and ``round_no`` up to ``count``."""
    rows = examples.selectExpr(
        *series_cols, "label", "weight", f"array({', '.join(features)}) AS features"
    )
    joined = join_lookup(
        rows, models, series_cols, ["label", "weight", "features"], "inner"
    )
    errors = derive_columns(joined, {"error_0": "label - start"})
    for i in range(count):
        prediction = _stump_prediction_sql(
            f"stumps[{i}]", f"features[stumps[{i}].position]"
        )
        errors = derive_columns(errors, {f"error_{i + 1}": f"error_{i} - {prediction}"})

    error_cols = ", ".join(f"error_{i}" for i in range(count + 1))
    round_errors = errors.selectExpr(
        *series_cols, "weight", f"posexplode(array({error_cols})) AS (round_no, error)"
    )
    metric_exprs = {
        "weighted_mse": "sum(weight * error * error) / sum(weight)",
        "train_mae": "avg(abs(error))",
    }
    metrics = summarize(round_errors, [*series_cols, "round_no"], metric_exprs).join(
        models, list(series_cols)
    )
    split_exprs = (
        f"get(stumps, round_no - 1).{name} AS {name}"
        for name in ("feature", "threshold", "nulls_left")
    )
    return metrics.selectExpr(*series_cols, "round_no", *split_exprs, *metric_exprs)
