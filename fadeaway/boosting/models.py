"""Scoring with fitted models, and serialization to and from a table of tree nodes."""

from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.boosting.trees import LEAF, decide_splits, traverse_trees, level

# Model size depends on the settings, not the data. A model set is broadcast in full, so it is capped at this many
# nodes (about 400 MB). A full build uses a thirteenth of the limit.
MAX_NODES = 30_000_000
NODE_FIELDS = ("tree_no", "node_no", "feature", "node_value", "missing_left")
_ROWS_AT_ONCE = 512


class Model(NamedTuple):
    """Additive tree ensemble stored as (tree, node) arrays. Node 1 is the root, and node n has children 2n and 2n + 1.

    ``value`` holds a leaf's output or a split's threshold. A row goes left if its feature value is strictly below the
    threshold. A ``feature`` index past the end of ``features`` denotes a feature that is always missing.
    """

    features: tuple[str, ...]
    feature: np.ndarray
    value: np.ndarray
    missing_left: np.ndarray

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length() - 2

    def reachable(self) -> np.ndarray:
        """Return a mask of the array slots that hold actual nodes: roots and the children of reachable splits."""
        mask = np.zeros(self.feature.shape, bool)
        mask[:, 1] = True
        for depth in range(self.depth):
            level(mask, depth + 1)[:] = (
                level(mask, depth) & (level(self.feature, depth) != LEAF)
            ).repeat(2, 1)
        return mask

    def first_trees(self, num_trees: int) -> "Model":
        """Return the model truncated to the base score tree plus the first ``num_trees`` boosted trees."""
        return Model(self.features, *(nodes[: num_trees + 1] for nodes in self[1:]))


def check_node_count(num_nodes: int) -> None:
    if num_nodes > MAX_NODES:
        raise ValueError(
            f"{num_nodes:,} tree nodes are more than the {MAX_NODES:,} of one model set; take fewer models."
        )


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix, mapping nulls to NaN."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array. Inverse of `feature_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def _compile(model: Model) -> tuple:
    """Encode splits as ranks among each feature's thresholds and propagate leaf values to the deepest level."""
    depth = model.depth
    num_columns = len(model.features) + 1
    thresholds = []
    rank = np.zeros(model.feature.shape, np.int64)
    for feature_index in range(num_columns):
        splits = model.feature == feature_index
        distinct, rank[splits] = np.unique(model.value[splits], return_inverse=True)
        thresholds.append(distinct)
    rank_type = np.min_scalar_type(rank.max() + 1)

    value = model.value.copy()
    is_leaf = model.feature == LEAF
    for parent_depth in range(depth):
        parent_is_leaf = level(is_leaf, parent_depth).repeat(2, axis=1)
        np.copyto(
            level(value, parent_depth + 1),
            level(value, parent_depth).repeat(2, axis=1),
            where=parent_is_leaf,
        )
        level(is_leaf, parent_depth + 1)[:] |= parent_is_leaf
    rank = np.where(is_leaf, np.iinfo(rank_type).max, rank)
    column = np.where(
        is_leaf, 0, model.feature + num_columns * model.missing_left
    ).astype(np.int64)
    distinct, splits = np.unique(
        (column << 32 | rank)[:, : 1 << depth], return_inverse=True
    )
    return (
        thresholds,
        distinct >> 32,
        distinct.astype(rank_type),
        splits.astype(np.int32),
        level(value, depth).copy(),
    )


def find_leaves(compiled: tuple, features: np.ndarray) -> np.ndarray:
    """Return the leaf reached for each row and tree, as a flat index into the deepest level of all trees."""
    thresholds, split_columns, max_left_ranks, splits, leaves = compiled
    columns = np.concatenate([features.T, np.full((1, len(features)), np.nan)])
    ranks = np.stack(
        [
            edges.searchsorted(column, side="right")
            for edges, column in zip(thresholds, columns)
        ]
    )
    ranks = np.concatenate([ranks, ranks * ~np.isnan(columns)]).astype(
        max_left_ranks.dtype
    )
    tree_offsets = np.arange(
        0, leaves.size, leaves.shape[1], dtype=np.min_scalar_type(leaves.size)
    )
    leaf_indices = traverse_trees(
        decide_splits(ranks, split_columns, max_left_ranks), splits, len(features)
    )
    return np.ascontiguousarray((leaf_indices + tree_offsets[:, None]).T)


def key_by_model_name[T](values: Mapping[tuple, T]) -> dict[str, T]:
    """Re-key a mapping from model key tuples to the names produced by `model_name_column`."""
    return {
        "/".join(str(part) for part in key if part is not None): value
        for key, value in values.items()
    }


def model_name_column(keys: Sequence[str]) -> Column:
    return F.expr(
        f"concat_ws('/', {', '.join(f'string({key})' for key in keys)})"
    ).alias("model_name")


def broadcast_compiled_models(
    spark: SparkSession, models: Mapping[tuple, Model]
) -> Broadcast:
    """Compile models for `find_leaves` and broadcast them keyed by name. Each tuple ends with the leaf values."""
    check_node_count(sum(model.feature.size for model in models.values()))
    return spark.sparkContext.broadcast(
        {name: _compile(model) for name, model in key_by_model_name(models).items()}
    )


def iter_model_batches(
    names: pa.Array,
    features: pa.Array,
    known_models: Container[str],
    at_once: int = _ROWS_AT_ONCE,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (model name, row indices, feature matrix) in batches of up to ``at_once`` rows, skipping unknown models."""
    encoded_names = names.dictionary_encode()
    codes = encoded_names.indices.to_numpy()
    for code, name in enumerate(encoded_names.dictionary.to_pylist()):
        row_indices = np.flatnonzero(codes == code) if name in known_models else ()
        for start in range(0, len(row_indices), at_once):
            batch_indices = row_indices[start : start + at_once]
            yield name, batch_indices, feature_matrix(features.take(batch_indices))


def add_forecast(
    rows: DataFrame, models: Mapping[tuple, Model], keys: Sequence[str]
) -> DataFrame:
    """Add a ``forecast`` column by scoring each row's ``features`` array with the model matching its ``keys``.

    The forecast is null if no model matches. Does not trigger a shuffle.
    """
    compiled = broadcast_compiled_models(rows.sparkSession, models)

    @F.arrow_udf("double")
    def apply_trees(names: pa.Array, features: pa.Array) -> pa.Array:
        forecasts = np.full(len(names), np.nan)
        for name, indices, matrix in iter_model_batches(
            names, features, compiled.value
        ):
            model = compiled.value[name]
            forecasts[indices] = model[-1].take(find_leaves(model, matrix)).sum(axis=1)
        return pa.array(forecasts, mask=np.isnan(forecasts))

    return rows.withColumn("forecast", apply_trees(model_name_column(keys), "features"))


def make_forecast_udf(
    spark: SparkSession, models: Mapping[tuple, Model]
) -> Callable[..., Column]:
    """Create a UDF that takes a feature array and model name columns and returns an array with one forecast per model.

    The forecast is null for an unknown model. Each row's features are passed to the UDF only once.
    """
    compiled = broadcast_compiled_models(spark, models)

    @F.arrow_udf("array<double>")
    def apply_models(features: pa.Array, *name_columns: pa.Array) -> pa.Array:
        forecasts = np.full((len(features), len(name_columns)), np.nan)
        for column_index, names in enumerate(name_columns):
            for name, indices, matrix in iter_model_batches(
                names.fill_null(""), features, compiled.value
            ):
                model = compiled.value[name]
                forecasts[indices, column_index] = (
                    model[-1].take(find_leaves(model, matrix)).sum(axis=1)
                )
        return _matrix_to_list_array(forecasts)

    return apply_models


def add_probe_forecasts(
    rows: DataFrame, models: Mapping[tuple, Model], keys: Sequence[str]
) -> DataFrame:
    """Like `add_forecast`, but add a ``responses`` array with one forecast for each of the row's ``probes``.

    A probe overrides the feature at index ``at`` with ``value``; a negative index is a no-op. All rows must have the
    same number of probes. Each row's features are passed to the UDF only once.
    """
    compiled = broadcast_compiled_models(rows.sparkSession, models)

    @F.arrow_udf("array<double>")
    def score_probes(
        names: pa.Array, features: pa.Array, positions: pa.Array, values: pa.Array
    ) -> pa.Array:
        positions = feature_matrix(positions)
        values = feature_matrix(values)
        forecasts = np.full(values.shape, np.nan)
        for name, indices, matrix in iter_model_batches(
            names, features, compiled.value
        ):
            model = compiled.value[name]
            for probe_index, (position, value) in enumerate(
                zip(positions[indices].T, values[indices].T)
            ):
                perturbed = np.where(
                    np.arange(matrix.shape[1]) == position[:, None],
                    value[:, None],
                    matrix,
                )
                forecasts[indices, probe_index] = (
                    model[-1].take(find_leaves(model, perturbed)).sum(axis=1)
                )
        return _matrix_to_list_array(forecasts)

    return rows.withColumn(
        "responses",
        score_probes(model_name_column(keys), "features", "probes.at", "probes.value"),
    )


def _node_lists(model: Model) -> dict:
    is_reachable = model.reachable()
    tree_no, node_no = is_reachable.nonzero()
    return {
        "names": list(model.features),
        "tree_no": tree_no,
        "node_no": node_no,
        "position": model.feature[is_reachable],
        "node_value": model.value[is_reachable],
        "missing_left": model.missing_left[is_reachable],
    }


def node_table(
    spark: SparkSession, models: Mapping[tuple, Model], keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per node with the model ``keys`` (name to type) and `NODE_FIELDS`. Leaves have a null feature."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in keys.items()) + (
        ", names array<string>, tree_no array<int>, node_no array<int>, position array<int>"
        ", node_value array<double>, missing_left array<boolean>"
    )
    records = [
        dict(zip(keys, key)) | _node_lists(model) for key, model in models.items()
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records) if records else [], schema)
        .selectExpr(
            *keys,
            "names",
            "inline(arrays_zip(tree_no, node_no, position, node_value, missing_left))",
        )
        .withColumn("feature", F.get("names", "position"))
        .select(*keys, *NODE_FIELDS)
    )


def load_models(
    nodes: DataFrame, keys: Sequence[str], get_features: Callable[..., Sequence[str]]
) -> dict[tuple, Model]:
    """Load models from a `node_table`. ``get_features`` maps a model's key values to its input feature names."""
    check_node_count(nodes.count())
    table = nodes.select(*keys, *NODE_FIELDS).toArrow()
    models = {}
    for _, rows in table.to_pandas().groupby(list(keys)):
        key = tuple(table[name][rows.index[0]].as_py() for name in keys)
        features = tuple(get_features(*key))
        tree_ids, tree_index = np.unique(rows["tree_no"], return_inverse=True)
        shape = len(tree_ids), 1 << int(rows["node_no"].max()).bit_length()
        check_node_count(shape[0] * shape[1])
        model = Model(
            features,
            np.full(shape, LEAF, np.int32),
            np.zeros(shape),
            np.zeros(shape, bool),
        )
        feature_index = (
            rows["feature"]
            .map({feature: i for i, feature in enumerate(features)})
            .fillna(len(features))
        )
        model.feature[tree_index, rows["node_no"]] = feature_index.mask(
            rows["feature"].isna(), LEAF
        )
        model.value[tree_index, rows["node_no"]] = rows["node_value"]
        model.missing_left[tree_index, rows["node_no"]] = rows["missing_left"]
        models[key] = model
    return models
