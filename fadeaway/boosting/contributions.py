"""Exact SHAP values for tree models (based on Lundberg, Erion and Lee, 2018).

The value of a feature subset is the forecast obtained when splits on those features follow the row and all other
splits average their children, weighted by cover (the number of background rows that reach a node).

This value is a sum over leaves. Each leaf's term is a product with one factor per feature on its path: a 0/1 indicator
of whether the row follows the path if the feature is in the subset, and the fraction of cover that follows it
otherwise. The Shapley value of this product is the integral of a polynomial whose degree is less than the tree depth,
so Gauss-Legendre quadrature is exact with only a few points. The result depends only on which path conditions a row
satisfies, so it is precomputed in a lookup table.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.boosting.models import (
    Model,
    key_by_model_name,
    find_leaves,
    model_name_column,
    iter_model_batches,
    broadcast_compiled_models,
)
from fadeaway.boosting.trees import LEAF, level

# Approximate number of lookup table entries built per batch of leaves, and number of rows per lookup batch.
_TABLE_CELLS = 2**17
_ROWS_AT_ONCE = 128


class _LeafPaths(NamedTuple):
    """Root-to-leaf paths indexed by leaf and step, with each leaf's ``value``. No-op steps have feature `LEAF`."""

    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    goes_left: np.ndarray
    share: np.ndarray


def compute_node_covers(
    rows: DataFrame, models: Mapping[tuple, Model], keys: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Count each model's ``rows`` that reach each node, indexed by model, tree and node. Only counts are shuffled."""
    compiled = broadcast_compiled_models(rows.sparkSession, models)

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for name, _, features in iter_model_batches(*batch.columns, compiled.value):
                leaves = find_leaves(compiled.value[name], features).ravel()
                counts[name] = counts.get(name, 0) + np.bincount(
                    leaves, minlength=compiled.value[name][-1].size
                )
        for name, leaf_counts in counts.items():
            (leaf,) = leaf_counts.nonzero()
            yield pa.record_batch(
                {
                    "name": pa.repeat(name, len(leaf)),
                    "leaf": leaf,
                    "cover": leaf_counts[leaf],
                }
            )

    partial_counts = rows.select(model_name_column(keys), "features").mapInArrow(
        count_leaf_rows, "name string, leaf bigint, cover bigint"
    )
    total_counts = partial_counts.groupBy("name", "leaf").sum("cover").toArrow()
    names, leaf, cover = (column.to_numpy() for column in total_counts.columns)
    covers = {
        key: np.zeros(model.feature.shape, np.int64) for key, model in models.items()
    }
    for (name, nodes), model in zip(key_by_model_name(covers).items(), models.values()):
        level(nodes, model.depth).flat[leaf[names == name]] = cover[names == name]
        for depth in reversed(range(model.depth)):
            level(nodes, depth)[:] = (
                level(nodes, depth + 1)[:, 0::2] + level(nodes, depth + 1)[:, 1::2]
            )
    return covers


def _extract_leaf_paths(model: Model, covers: np.ndarray) -> _LeafPaths:
    tree, leaf = (model.reachable() & (model.feature == LEAF)).nonzero()
    child = leaf[:, None] >> np.arange(model.depth)
    parent = (tree[:, None], child >> 1)
    has_parent = child > 1
    feature = model.feature[parent]
    goes_left = child % 2 == 0
    cover_ratio = np.divide(
        covers[tree[:, None], child],
        covers[parent],
        np.full(child.shape, 0.5),
        where=covers[parent] > 0,
    )
    # A split on an always-missing feature sends every row in the default direction, regardless of the feature subset.
    always_missing = has_parent & (feature >= len(model.features))
    is_feasible = ~(always_missing & (goes_left != model.missing_left[parent])).any(
        axis=1
    )
    is_active = has_parent & ~always_missing
    steps = (
        np.where(is_active, feature, LEAF),
        model.value[parent],
        model.missing_left[parent],
        goes_left,
    )
    return _LeafPaths(
        *(
            field[is_feasible]
            for field in (
                model.value[tree, leaf],
                *steps,
                np.where(is_active, cover_ratio, 1),
            )
        )
    )


def _build_shap_tables(paths: _LeafPaths) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all (leaf, path feature) pairs, sorted by feature, with their SHAP values for every path-match bitmask."""
    depth = paths.feature.shape[1]
    same_feature = paths.feature[:, :, None] == paths.feature[:, None, :]
    is_first_occurrence = (paths.feature != LEAF) & (
        same_feature.argmax(axis=2) == np.arange(depth)
    )
    feature_bitmask = (same_feature << np.arange(depth)).sum(axis=2)[..., None]
    one_fraction = (np.arange(1 << depth) & feature_bitmask) == feature_bitmask
    zero_fraction = np.where(same_feature, paths.share[:, None, :], 1).prod(axis=2)[
        ..., None
    ]

    integrals = np.zeros(one_fraction.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = np.where(
            is_first_occurrence[..., None],
            zero_fraction + (one_fraction - zero_fraction) * (point + 1) / 2,
            1,
        )
        for step in range(depth):
            integrals[:, step] += (
                weight / 2 * np.delete(factors, step, axis=1).prod(axis=1)
            )
    values = paths.value[:, None, None] * (one_fraction - zero_fraction) * integrals
    leaf, step = is_first_occurrence.nonzero()
    order = np.argsort(paths.feature[leaf, step], kind="stable")
    return leaf[order], paths.feature[leaf, step][order], values[leaf, step][order]


def _path_match_bitmasks(paths: _LeafPaths, features: np.ndarray) -> np.ndarray:
    """Return a bitmask per leaf and row, with a bit set for each path condition the row satisfies."""
    bitmasks = np.zeros((len(paths.value), len(features)), np.intp)
    for step in range(paths.feature.shape[1]):
        values = features.T[paths.feature[:, step]]
        goes_left = (values < paths.threshold[:, step, None]) | np.isnan(
            values
        ) & paths.missing_left[:, step, None]
        bitmasks |= (goes_left == paths.goes_left[:, step, None]) << step
    return bitmasks


def _shapley_values(paths: _LeafPaths, features: np.ndarray) -> np.ndarray:
    contributions = np.zeros(features.shape)
    depth = paths.feature.shape[1]
    (active_leaves,) = (paths.feature != LEAF).any(axis=1).nonzero()
    batch_size = _TABLE_CELLS // (depth + 1 << depth) + 1
    for start in range(0, len(active_leaves), batch_size):
        path_batch = _LeafPaths(
            *(field[active_leaves[start : start + batch_size]] for field in paths)
        )
        leaf, feature, table = _build_shap_tables(path_batch)
        used_features, offsets = np.unique(feature, return_index=True)
        for row in range(0, len(features), _ROWS_AT_ONCE):
            row_slice = slice(row, row + _ROWS_AT_ONCE)
            terms = np.take_along_axis(
                table,
                _path_match_bitmasks(path_batch, features[row_slice])[leaf],
                axis=1,
            )
            contributions[row_slice, used_features] += np.add.reduceat(terms, offsets).T
    return contributions


def add_contributions(
    rows: DataFrame,
    models: Mapping[tuple, Model],
    covers: Mapping[tuple, np.ndarray],
    keys: Sequence[str],
) -> DataFrame:
    """Add the model's ``base_value`` and the SHAP ``contributions`` of ``features``, which sum to the row's forecast.

    Both columns are null if no model matches the row's ``keys``. Does not trigger a shuffle.
    """
    paths = key_by_model_name(
        {
            key: tuple(_extract_leaf_paths(model, covers[key]))
            for key, model in models.items()
        }
    )
    broadcast_paths = rows.sparkSession.sparkContext.broadcast(paths)

    @F.arrow_udf("base_value double, contributions array<double>")
    def explain(names: pa.Array, features: pa.Array) -> pa.Array:
        base_values = np.full(len(names), np.nan)
        contributions = np.full(len(names), None)
        for name, indices, matrix in iter_model_batches(
            names, features, broadcast_paths.value, at_once=len(names)
        ):
            model_paths = _LeafPaths(*broadcast_paths.value[name])
            base_values[indices] = (
                model_paths.value * model_paths.share.prod(axis=1)
            ).sum()
            contributions[indices] = np.fromiter(
                _shapley_values(model_paths, matrix), object
            )
        columns = pa.array(base_values, mask=np.isnan(base_values)), pa.array(
            contributions, pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays(columns, ["base_value", "contributions"])

    explained = rows.withColumn(
        "_explained", explain(model_name_column(keys), "features")
    )
    return explained.select("*", "_explained.*").drop("_explained")
