"""Tests for Shapley values on synthetic trees, compared with brute-force enumeration of all feature subsets."""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from fadeaway.boosting import contributions
from fadeaway.boosting.contributions import add_contributions, compute_node_covers
from fadeaway.boosting.models import Model, add_forecast
from fadeaway.boosting.trees import LEAF
from fadeaway.jobs.models.saved import forecast_contributions
from tests.comparing import collect_records
from tests.test_boosting import to_list_array

FEATURE_NAMES = ("a", "b", "c", "d", "unused")


def make_random_model(depth: int, seed: int) -> Model:
    """Build unbalanced trees with repeated splits on a feature, splits on an absent feature, and unreachable nodes."""
    rng = np.random.default_rng(seed)
    shape = (4, 2 << depth)
    feature = rng.choice([LEAF, 0, 0, 1, 1, 2, 2, 3, len(FEATURE_NAMES)], shape).astype(
        np.int32
    )
    feature[:, 1 << depth :] = feature[0] = LEAF
    return Model(
        FEATURE_NAMES, feature, rng.integers(-3, 4, shape) / 2, rng.random(shape) < 0.5
    )


def get_child_node(model: Model, row: np.ndarray, tree: int, node: int) -> int:
    value = np.append(row, np.nan)[model.feature[tree, node]]
    return 2 * node + (
        not (
            model.missing_left[tree, node]
            if np.isnan(value)
            else value < model.value[tree, node]
        )
    )


def walked_covers(model: Model, rows: np.ndarray) -> np.ndarray:
    covers = np.zeros(model.feature.shape, int)
    covers[:, 1] = len(rows)
    for row in rows:
        for tree, node in enumerate([1] * len(covers)):
            while model.feature[tree, node] != LEAF:
                node = get_child_node(model, row, tree, node)
                covers[tree, node] += 1
    return covers


def compute_shapley_brute_force(
    model: Model, covers: np.ndarray, row: np.ndarray
) -> list[float]:
    """Return the base value followed by each feature's Shapley value, computed directly from the definition."""

    def compute_expectation(subset, tree, node=1):
        if (feature := model.feature[tree, node]) == LEAF:
            return model.value[tree, node]
        if feature in subset or feature == len(FEATURE_NAMES):
            return compute_expectation(
                subset, tree, get_child_node(model, row, tree, node)
            )
        left, right = (
            covers[tree, 2 * node : 2 * node + 2] if covers[tree, node] else (1, 1)
        )
        return (
            left * compute_expectation(subset, tree, 2 * node)
            + right * compute_expectation(subset, tree, 2 * node + 1)
        ) / (left + right)

    n_features = len(FEATURE_NAMES)
    subsets = [
        frozenset(indices)
        for size in range(n_features + 1)
        for indices in combinations(range(n_features), size)
    ]
    values = {
        subset: sum(compute_expectation(subset, tree) for tree in range(len(covers)))
        for subset in subsets
    }
    return [values[subsets[0]]] + [
        sum(
            (values[subset | {i}] - values[subset]) / comb(n_features - 1, len(subset))
            for subset in subsets
            if i not in subset
        )
        / n_features
        for i in range(n_features)
    ]


def test_contributions_match_brute_force_shapley_values(spark, monkeypatch):
    monkeypatch.setattr(contributions, "_TABLE_CELLS", 2000)
    monkeypatch.setattr(contributions, "_ROWS_AT_ONCE", 2)
    rng = np.random.default_rng(0)
    rows = np.where(
        rng.random((60, len(FEATURE_NAMES))) < 0.2,
        np.nan,
        rng.integers(-4, 5, (60, len(FEATURE_NAMES))) / 2,
    )
    models = {
        (depth,): make_random_model(depth, seed=depth) for depth in (0, 1, 2, 4, 7)
    }
    features_df = spark.createDataFrame(
        pa.table({"id": range(len(rows)), "features": to_list_array(rows)})
    ).repartition(3)
    cases_df = features_df.selectExpr("*", "explode(array(0, 1, 2, 4, 7, 99)) AS depth")

    covers = compute_node_covers(cases_df.filter("id >= 6"), models, ["depth"])
    scored_df = add_forecast(cases_df.filter("id < 12"), models, ["depth"])
    expected_covers = {
        key: walked_covers(model, rows[6:]) for key, model in models.items()
    }
    for case in collect_records(
        add_contributions(scored_df, models, covers, ["depth"])
    ):
        if (key := (case["depth"],)) not in models:
            assert case["base_value"] is case["contributions"] is None
            continue
        actual = [case["base_value"], *case["contributions"]]
        np.testing.assert_allclose(
            actual,
            compute_shapley_brute_force(
                models[key], expected_covers[key], rows[case["id"]]
            ),
            atol=1e-12,
        )
        np.testing.assert_allclose(sum(actual), case["forecast"], atol=1e-12)
        assert actual[-1] == 0
