"""Gradient boosting tests on synthetic data: brute-force comparisons, holdout accuracy and consistency across shards."""

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fadeaway.boosting import training
from fadeaway.boosting.fits import SHARD_ROWS_SETTING, partition_examples, plan_fits
from fadeaway.boosting.grids import (
    assign_bins,
    compute_bin_edges,
    merge_summaries,
    summarize_feature,
)
from fadeaway.boosting.models import add_forecast, load_models, node_table
from fadeaway.boosting.settings import BoostSettings, ModelSpec
from fadeaway.boosting.stumps import fit_stumps, stump_errors
from fadeaway.boosting.training import fit_models
from tests.comparing import collect_records

FEATURE_NAMES = ("rising", "wavy", "patchy", "noise")
SETTINGS = BoostSettings(
    n_estimators=60, learning_rate=0.15, max_depth=3, increasing=("rising",)
)


def sample(rows: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate features, labels and weights. Labels have one dip along ``rising`` and increase if ``patchy`` is NaN."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(rows, len(FEATURE_NAMES)))
    features[rng.random(rows) < 0.3, 2] = np.nan
    rising, wavy, patchy, _ = features.T
    signal = (
        rising
        - 2 * (np.abs(rising - 0.5) < 0.1)
        + np.sin(2 * wavy)
        + 1.5 * (np.isnan(patchy) | (patchy < -1))
    )
    return (
        features,
        signal + rng.normal(scale=0.3, size=rows),
        0.5 ** rng.integers(0, 3, rows),
    )


def to_list_array(features: np.ndarray) -> pa.Array:
    offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(features.ravel(), from_pandas=True)
    )


def make_training_df(spark, model_names, features, labels, weights):
    table = pa.table(
        {
            "id": np.arange(len(labels)),
            "label": labels,
            "weight": weights,
            "features": to_list_array(features),
        }
    )
    quoted_names = ", ".join(map(repr, model_names))
    return spark.createDataFrame(table).selectExpr(
        "*", "xxhash64(id) AS key", f"explode(array({quoted_names})) AS model"
    )


def fit(spark, data, **settings_by_model):
    specs = {
        name: ModelSpec(FEATURE_NAMES, settings)
        for name, settings in settings_by_model.items()
    }
    return fit_models(make_training_df(spark, specs, *data), specs)


def predict(spark, model, features) -> np.ndarray:
    features_df = spark.createDataFrame(
        pa.table(
            {"model": ["only"] * len(features), "features": to_list_array(features)}
        )
    )
    return (
        add_forecast(features_df, {("only",): model}, ["model"])
        .toArrow()["forecast"]
        .to_numpy()
    )


def assert_same_models(actual, expected):
    assert actual.keys() == expected.keys()
    for name in actual:
        for actual_field, expected_field in zip(actual[name], expected[name]):
            np.testing.assert_array_equal(actual_field, expected_field)


def iter_candidate_splits(features: np.ndarray):
    for column, missing_left in product(features.T, (False, True)):
        for threshold in [*np.unique(column[~np.isnan(column)])[1:], np.inf]:
            yield np.where(np.isnan(column), missing_left, column < threshold)


def fit_tree_brute_force(features, residuals, weights, depth) -> np.ndarray:
    """Fit a tree by evaluating every candidate split and return each row's leaf value."""

    def score_node(mask):
        return (weights * residuals)[mask].sum() ** 2 / (weights[mask].sum() + 1)

    valid_splits = [
        left
        for left in iter_candidate_splits(features)
        if min(weights[left].sum(), weights[~left].sum()) >= 1
    ]
    best_split = max(
        valid_splits,
        key=lambda left: score_node(left) + score_node(~left),
        default=None,
    )
    leaf_values = np.full(
        len(residuals), (weights * residuals).sum() / (weights.sum() + 1)
    )
    if (
        depth
        and best_split is not None
        and score_node(best_split) + score_node(~best_split) > score_node(slice(None))
    ):
        for side in (best_split, ~best_split):
            leaf_values[side] = fit_tree_brute_force(
                features[side], residuals[side], weights[side], depth - 1
            )
    return leaf_values


@pytest.fixture(scope="module")
def models(spark):
    return fit(
        spark,
        sample(6000, seed=1),
        monotone=SETTINGS,
        free=replace(SETTINGS, increasing=()),
        in_threes=replace(SETTINGS, increasing=(), parallel_trees=3),
        ceiling=replace(SETTINGS, quantile=0.9),
        reseeded=replace(SETTINGS, random_state=7),
        one_feature=replace(SETTINGS, colsample_bytree=0.25),
        no_trees=replace(SETTINGS, n_estimators=0),
    )


def test_trees_match_brute_force_search(spark):
    features, labels, weights = sample(500, seed=2)
    features = (features * 2).round() / 2
    settings = BoostSettings(
        n_estimators=4, learning_rate=0.5, max_depth=3, subsample=1
    )
    expected = np.full(len(labels), np.average(labels, weights=weights))
    for _ in range(settings.n_estimators):
        expected += settings.learning_rate * fit_tree_brute_force(
            features, labels - expected, weights, settings.max_depth
        )
    model = fit(spark, (features, labels, weights), only=settings)["only"]
    np.testing.assert_allclose(predict(spark, model, features), expected, atol=1e-3)


@pytest.mark.parametrize("name", ["free", "in_threes"])
def test_holdout_error_approaches_noise_floor(spark, models, name):
    features, labels, _ = sample(3000, seed=9)
    noise_floor = 0.3 * np.sqrt(2 / np.pi)
    assert (
        np.abs(predict(spark, models[name], features) - labels).mean()
        < 1.3 * noise_floor
    )


def test_base_score_is_weighted_label_mean(spark, models):
    features, labels, weights = sample(6000, seed=1)
    np.testing.assert_allclose(
        predict(spark, models["no_trees"], features[:3]),
        np.average(labels, weights=weights),
    )


@pytest.mark.parametrize(
    ("name", "monotone"), [("monotone", True), ("ceiling", True), ("free", False)]
)
def test_monotonic_constraint_holds_for_non_monotonic_labels(
    spark, models, name, monotone
):
    sweep = np.linspace(-4, 4, 161)
    features = sample(50, seed=4)[0].repeat(len(sweep), axis=0)
    features[:, 0] = np.tile(sweep, 50)
    deltas = np.diff(predict(spark, models[name], features).reshape(50, -1))
    assert (deltas.min() >= 0) == monotone


def test_quantile_model_reaches_target_coverage_on_holdout(spark, models):
    features, labels, _ = sample(3000, seed=9)
    assert (
        labels <= predict(spark, models["ceiling"], features)
    ).mean() == pytest.approx(0.9, abs=0.03)


def test_random_state_and_colsample_bytree_take_effect(models):
    assert not np.array_equal(models["monotone"].value, models["reseeded"].value)
    features_by_tree = [set(tree[tree >= 0]) for tree in models["one_feature"].feature]
    assert max(map(len, features_by_tree)) == 1
    assert len(set().union(*features_by_tree)) == len(FEATURE_NAMES)


def test_model_is_independent_of_row_order_and_other_models(spark, models):
    model_df = make_training_df(spark, ["monotone"], *sample(6000, seed=1))
    other_models_df = make_training_df(
        spark, [f"other {i}" for i in range(30)], *sample(6000, seed=5)
    )
    specs = dict.fromkeys(
        ["monotone", *(f"other {i}" for i in range(30))],
        ModelSpec(FEATURE_NAMES, SETTINGS),
    )
    fitted_models = fit_models(other_models_df.union(model_df).orderBy("label"), specs)
    assert_same_models(
        {"only": fitted_models["monotone"]}, {"only": models["monotone"]}
    )


def test_sharded_fits_exactly_match_single_shard_fits(spark, setting, monkeypatch):
    data = sample(12_000, seed=6)
    settings = replace(SETTINGS, n_estimators=5, max_depth=2)
    variants = {
        "mean": settings,
        "ceiling": replace(settings, n_estimators=3, max_depth=3, quantile=0.8),
        "in_threes": replace(settings, n_estimators=8, parallel_trees=3),
    }
    expected = fit(spark, data, **variants)
    monkeypatch.setattr(training, "_FAN_IN", 3)
    monkeypatch.setattr(training, "_TREES_PER_REWRITE", 2)
    with setting(SHARD_ROWS_SETTING, "2500"):
        assert_same_models(fit(spark, data, **variants), expected)


def test_default_model_is_parallelized_and_needs_few_passes(spark):
    spec = ModelSpec(FEATURE_NAMES, BoostSettings(learning_rate=0.01))
    (plan,) = plan_fits(
        make_training_df(spark, ["only"], *sample(100, seed=1)), {"only": spec}
    )
    assert plan.lanes == min(spark.sparkContext.defaultParallelism, 24)
    assert plan.is_complete(37) and not plan.is_complete(36)
    schedule = [
        (pass_no, *item)
        for pass_no in range(37)
        for lane in range(plan.lanes)
        for item in plan.due(pass_no, lane)
    ]
    steps = sorted(
        (tree, pass_no, depth) for pass_no, depth, trees in schedule for tree in trees
    )
    assert [(tree, depth) for tree, _, depth in steps] == list(
        product(range(1, 801), range(4))
    )
    assert all(
        plan.finished(pass_no) <= tree < plan.finished(pass_no) + 96
        for tree, pass_no, _ in steps
    )


def test_sharded_fit_recovers_from_cache_eviction(spark, setting, monkeypatch):
    data = sample(2000, seed=6)
    settings = replace(SETTINGS, n_estimators=3, max_depth=1)
    expected = fit(spark, data, only=settings)
    run_pass = training._TrainingState.run_pass

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        run_pass(*args)

    monkeypatch.setattr(training._TrainingState, "run_pass", clear_cache_and_run_pass)
    monkeypatch.setattr(training, "_TREES_PER_REWRITE", 2)
    with setting(SHARD_ROWS_SETTING, "700"):
        assert_same_models(fit(spark, data, only=settings), expected)


def test_gradient_sums_do_not_overflow_in_large_shard(spark):
    features = np.zeros((300_000, len(FEATURE_NAMES)))
    features[::2, 0] = 1
    settings = BoostSettings(n_estimators=1, learning_rate=1, subsample=1)
    model = fit(
        spark, (features, 1e6 * features[:, 0], np.ones(len(features))), only=settings
    )["only"]
    np.testing.assert_allclose(predict(spark, model, features[:2]), [1e6, 0], atol=10)


def test_tiny_sample_weights_are_not_ignored(spark):
    features = np.zeros((2000, len(FEATURE_NAMES)))
    features[::2, 0] = 1
    weights = np.where(features[:, 0], 0.5**26, 1)
    settings = BoostSettings(
        n_estimators=1, learning_rate=1, subsample=1, l2_penalty=0, min_leaf_weight=0
    )
    model = fit(spark, (1 - features, 5 * features[:, 0], weights), only=settings)[
        "only"
    ]
    np.testing.assert_allclose(
        predict(spark, model, 1 - features[:2]), [5, 0], atol=1e-4
    )


def test_isolated_label_outliers_do_not_degrade_holdout_error(spark):
    features, labels, weights = sample(6000, seed=1)
    features[:, 3], weights[:2] = 0, 1
    outlier_features = features.copy()
    outlier_labels = labels.copy()
    outlier_features[:2, 3], outlier_labels[:2] = (1, 2), (1e6, -1e6)
    test_features, test_labels, _ = sample(3000, seed=9)
    test_features[:, 3] = 0
    baseline_mae, outlier_mae = (
        np.abs(
            predict(
                spark,
                fit(spark, (*data, weights), only=BoostSettings())["only"],
                test_features,
            )
            - test_labels
        ).mean()
        for data in ((features, labels), (outlier_features, outlier_labels))
    )
    assert outlier_mae < 1.05 * baseline_mae


def test_forecasts_are_invariant_to_integer_feature_shift(spark):
    features, _, weights = sample(3000, seed=1)
    features[:, 1] = np.arange(3000) % 24
    labels = features[:, 1] % 2
    shifted_features = features + [0, 2000, 0, 0]
    settings = BoostSettings(n_estimators=14, learning_rate=1)
    variants = {"plain": features, "moved": shifted_features}
    original_df, shifted_df = (
        make_training_df(spark, [name], values, labels, weights)
        for name, values in variants.items()
    )
    fitted_models = fit_models(
        original_df.union(shifted_df),
        dict.fromkeys(variants, ModelSpec(FEATURE_NAMES, settings)),
    )
    forecasts, shifted_forecasts = (
        predict(spark, fitted_models[name], values) for name, values in variants.items()
    )
    np.testing.assert_array_equal(forecasts, shifted_forecasts)
    assert np.abs(shifted_forecasts - labels).mean() < 0.02


def test_default_binning_separates_255_adjacent_floats():
    values = 1e9 + np.arange(255) * np.spacing(1e9)
    bin_edges = compute_bin_edges([summarize_feature(values)], BoostSettings().max_bins)
    assert assign_bins(np.append(values, np.nan)[None], bin_edges).tolist() == [
        list(range(256))
    ]


def test_merged_summaries_preserve_exact_ranks_and_match_global_summary():
    shards = np.random.default_rng(0).lognormal(size=(5, 40_000))
    _, _, max_values, counts = merged = merge_summaries(map(summarize_feature, shards))
    np.testing.assert_equal(merged, summarize_feature(shards.ravel()))
    np.testing.assert_array_equal(
        np.searchsorted(np.sort(shards, axis=None), max_values, "right"),
        counts.cumsum(),
    )
    assert counts.sum() == shards.size and counts.max() < shards.size / 1000


def test_partition_sizes_stay_within_tolerance_of_shard_limit(spark, setting):
    large_df = make_training_df(spark, ["large"], *sample(10_000, seed=1))
    small_df = make_training_df(
        spark, [str(i) for i in range(40)], *sample(400, seed=1)
    )
    training_df = large_df.union(small_df)
    with setting(SHARD_ROWS_SETTING, "1000"):
        plans = plan_fits(
            training_df,
            dict.fromkeys(
                ["large", *map(str, range(40))], ModelSpec(FEATURE_NAMES, SETTINGS)
            ),
        )
    sizes = (
        partition_examples(training_df, plans)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
        .value_counts()
    )
    assert sizes.sum() == 26_000
    assert sizes.max() < 1100


def test_degenerate_training_data_produces_finite_forecasts(spark):
    features = np.full((3, len(FEATURE_NAMES)), np.nan)
    variants = {"mean": SETTINGS, "ceiling": replace(SETTINGS, quantile=0.9)}
    for model in fit(
        spark, (features, np.full(3, 2.5), np.ones(3)), **variants
    ).values():
        np.testing.assert_allclose(
            predict(spark, model, sample(5, seed=1)[0]), 2.5, atol=1e-4
        )


def test_node_table_reproduces_forecasts_when_reloaded_or_traversed(spark, models):
    features = sample(200, seed=8)[0]
    nodes_df = node_table(spark, {("only",): models["monotone"]}, {"model": "string"})
    (reloaded,) = load_models(nodes_df, ["model"], lambda _: FEATURE_NAMES).values()
    expected = predict(spark, models["monotone"], features)
    np.testing.assert_array_equal(predict(spark, reloaded, features), expected)

    nodes_by_key = {
        (node["tree_no"], node["node_no"]): node for node in collect_records(nodes_df)
    }

    def traverse_tree(row, tree, node_no=1):
        node = nodes_by_key[tree, node_no]
        if node["feature"] is None:
            return node["node_value"]
        value = row[FEATURE_NAMES.index(node["feature"])]
        goes_left = (
            node["missing_left"] if np.isnan(value) else value < node["node_value"]
        )
        return traverse_tree(row, tree, 2 * node_no + (not goes_left))

    actual = [
        sum(traverse_tree(row, tree) for tree in range(SETTINGS.n_estimators + 1))
        for row in features
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize(
    "bad", [{"subsample": 0}, {"quantile": 1}, {"max_depth": 0}, {"max_bins": 1000}]
)
def test_invalid_settings_raise_value_error(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        BoostSettings(**bad)


def test_stumps_match_brute_force_search_in_each_round(spark):
    features, labels, weights = sample(400, seed=3)
    varied_pdf = pd.DataFrame(features, columns=FEATURE_NAMES).assign(
        series="varied", label=labels, weight=weights
    )
    constant_pdf = varied_pdf.head(5).assign(
        series="flat", rising=0.1, wavy=np.nan, patchy=np.nan, noise=-0.1
    )
    training_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat([varied_pdf, constant_pdf], ignore_index=True))
    )
    stumps = fit_stumps(
        training_df, ["series"], FEATURE_NAMES, count=12, rate=0.3, grid=0.5
    )
    report = (
        stump_errors(training_df, stumps, ["series"], FEATURE_NAMES, count=12)
        .toPandas()
        .set_index(["series", "round_no"])
    )

    def score_node(mask):
        return (weights * residuals)[mask].sum() ** 2 / (weights[mask].sum() + 1)

    residuals = labels - np.average(labels, weights=weights)
    splits = [
        left
        for left in iter_candidate_splits(np.floor(features * 2))
        if left.any() and not left.all()
    ]
    for round_no in range(13):
        actual = report.loc["varied", round_no]
        if round_no:
            best_split = max(
                splits, key=lambda left: score_node(left) + score_node(~left)
            )
            column = features[:, FEATURE_NAMES.index(actual.feature)]
            np.testing.assert_array_equal(
                np.where(
                    np.isnan(column), actual.nulls_left, column < actual.threshold
                ),
                best_split,
            )
            for side in (best_split, ~best_split):
                residuals[side] -= (
                    0.3 * (weights * residuals)[side].sum() / (weights[side].sum() + 1)
                )
        assert actual.weighted_mse == pytest.approx(
            np.average(residuals**2, weights=weights), abs=1e-10
        )
        assert actual.train_mae == pytest.approx(np.abs(residuals).mean(), abs=1e-10)
    assert report.loc["flat"].feature.isna().all()
    assert np.ptp(report.loc["flat"].train_mae) < 1e-12
    assert len(report) == 26
