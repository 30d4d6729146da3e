"""Scalability tests for gradient boosting on synthetic data: aggregation, memory, shuffle and storage costs."""

import tracemalloc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from fadeaway.boosting import shards, training
from fadeaway.boosting.fits import SHARD_ROWS_SETTING, FitPlan
from fadeaway.boosting.settings import BoostSettings, ModelSpec
from fadeaway.boosting.trees import LOTS, init_trees
from fadeaway.workspace import get_checkpoint_root
from tests.measuring import measure_remaining_shuffle_files, measure_shuffle_bytes
from tests.test_boosting import (
    FEATURE_NAMES,
    SETTINGS,
    make_training_df,
    assert_same_models,
    fit,
    sample,
)


def make_shard_with_similar_trees(n_rows: int, quantile: float | None = None):
    """Return a fit plan, random rows, their shard, and 24 trees of depth 3 with slightly different thresholds."""
    rng = np.random.default_rng(0)
    settings = BoostSettings(n_estimators=24, learning_rate=0.01, quantile=quantile)
    plan = FitPlan(
        "only",
        FEATURE_NAMES,
        settings,
        0,
        1,
        1,
        rows=n_rows,
        shards=1,
        lanes=1,
        first_task=0,
    )
    sample_buckets = rng.integers(LOTS, size=n_rows, dtype=np.uint8)
    bins = rng.integers(256, size=(4, n_rows), dtype=np.uint8)
    rows = shards.ShardRows(
        sample_buckets,
        rng.normal(size=n_rows),
        rng.integers(1, 2**30, n_rows).astype(float),
        bins,
    )
    trees = init_trees(plan).numbered(range(1, 25))
    trees.feature[:, 1:8], trees.last_left_bin[:, 1:8] = [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ], rng.integers(110, 140, (24, 7))
    trees.missing_left[:, 1:8] = rng.random((24, 7)) < 0.5
    blocks = (
        shards.Block(plan, block, trees.numbered([]))
        for block in shards.split_into_blocks([rows])
    )
    return plan, rows, shards.Shard(plan, blocks), trees


def test_rows_routed_identically_across_trees_are_aggregated_once_with_exact_sums(
    monkeypatch,
):
    _, rows, shard, trees = make_shard_with_similar_trees(150_000)
    row_counts, aggregate = [], shards._add_up
    monkeypatch.setattr(
        shards,
        "_add_up",
        lambda *args: row_counts.append(len(args[3])) or aggregate(*args),
    )
    expected = np.zeros((24, 8, len(FEATURE_NAMES), 256), complex)
    for tree, histograms in enumerate(expected):
        _, residual, weight, bins = rows.take(
            np.flatnonzero(trees.drawn_lots[tree, rows.lot])
        )
        node = np.ones(len(weight), int)
        for _ in range(3):
            row_bins = bins[trees.feature[tree, node], np.arange(len(node))]
            goes_left = np.where(
                row_bins == 255,
                trees.missing_left[tree, node],
                row_bins <= trees.last_left_bin[tree, node],
            )
            node = 2 * node + ~goes_left
        for feature, feature_bins in enumerate(bins):
            np.add.at(
                histograms[:, feature],
                (node - 8, feature_bins),
                np.rint(residual * weight) + weight * 1j,
            )
    np.testing.assert_array_equal(
        shard.measure(trees, 3).reshape(expected.shape), expected.cumsum(axis=3)
    )
    assert sum(row_counts) < trees.drawn_lots[:, rows.lot].sum() / 2


def test_features_are_shuffled_as_bins(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=200)[rng.integers(200, size=(60_000, 26))]
    training_df = make_training_df(
        spark, ["only"], features, features[:, 0], np.ones(len(features))
    )
    spec = ModelSpec(tuple(map(str, range(26))), BoostSettings(n_estimators=1))
    assert measure_shuffle_bytes(
        spark, lambda: training.fit_models(training_df, {"only": spec})
    ) < 60 * len(features)


def test_fit_keeps_one_checkpoint_at_a_time_and_cleans_up(spark, monkeypatch):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("rdd-*")
        )

    get_checkpoint_root(spark)
    existing = list_checkpoints()
    snapshots = []
    run_pass = training._TrainingState.run_pass
    monkeypatch.setattr(
        training._TrainingState,
        "run_pass",
        lambda *args: run_pass(*args)
        or snapshots.append(list_checkpoints() - existing),
    )
    monkeypatch.setattr(training, "_TREES_PER_REWRITE", 1)
    fit(spark, sample(500, seed=1), only=replace(SETTINGS, n_estimators=3, max_depth=1))
    assert [len(checkpoints) for checkpoints in snapshots] == [1, 1, 1]
    assert not list_checkpoints() - existing


def test_quantile_pass_bins_each_residual_once(monkeypatch):
    plan, rows, shard, trees = make_shard_with_similar_trees(5000, quantile=0.9)
    row_counts = []
    bin_residuals = shards.residual_cells
    monkeypatch.setattr(
        shards,
        "residual_cells",
        lambda residuals: row_counts.append(len(residuals)) or bin_residuals(residuals),
    )
    weights = [
        shard.measure(trees.numbered(tree_ids), depth).sum()
        for depth, tree_ids in plan.due(5, 0)
    ]
    assert sum(weights) == (trees.drawn_lots[:, rows.lot] * rows.weight).sum()
    assert sum(row_counts) == len(rows.lot)


def test_binning_is_independent_of_rows_and_models_per_task(
    spark, setting, monkeypatch
):
    data = sample(20_000, seed=3)
    settings = replace(SETTINGS, n_estimators=1, max_depth=2)
    variants = {
        "first": settings,
        "second": replace(settings, max_bins=16),
        "third": replace(settings, random_state=1),
    }
    expected = fit(spark, data, **variants)
    monkeypatch.setattr(training, "_GATHERED_BYTES", 50_000)
    monkeypatch.setattr(training, "_SUMMARIES_PER_TASK", 2 * len(FEATURE_NAMES))
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        assert_same_models(fit(spark, data, **variants), expected)


def test_feature_summaries_use_all_cores_with_many_model_groups(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    merge = training._merged
    monkeypatch.setattr(training, "_SUMMARIES_PER_TASK", len(FEATURE_NAMES))
    monkeypatch.setattr(
        training,
        "_merged",
        lambda *args: partition_counts.append(args[0].rdd.getNumPartitions())
        or merge(*args),
    )
    fit(
        spark,
        sample(500, seed=1),
        **{f"model_{i}": BoostSettings(0) for i in range(cores)},
    )
    assert partition_counts and partition_counts[0] >= cores


def test_histogram_compression_is_lossless_and_at_least_halves_size():
    *_, shard, trees = make_shard_with_similar_trees(150_000)
    histograms = shard.measure(trees, 3)
    compressed = shards.compress_totals(histograms)
    np.testing.assert_array_equal(shards.decompress_totals(compressed), histograms)
    assert len(pa.compress(compressed.tobytes())) < 0.5 * histograms.nbytes


def test_single_shard_model_shuffles_no_histograms_when_fitted_with_sharded_model(
    spark, setting
):
    large_df, small_df = (
        make_training_df(spark, [name], *sample(n_rows, 1))
        for name, n_rows in (("large", 3000), ("small", 1500))
    )

    def measure_fit_shuffle(n_trees):
        settings_by_model = {
            "large": replace(SETTINGS, n_estimators=1),
            "small": BoostSettings(n_trees, learning_rate=0.01),
        }
        specs = {
            name: ModelSpec(FEATURE_NAMES, settings)
            for name, settings in settings_by_model.items()
        }
        return measure_shuffle_bytes(
            spark, lambda: training.fit_models(large_df.union(small_df), specs)
        )

    with setting(SHARD_ROWS_SETTING, "2000"):
        assert measure_fit_shuffle(48) == pytest.approx(
            measure_fit_shuffle(24), abs=200_000
        )


def test_histogram_peak_memory_does_not_scale_with_shard_size():
    def measure_peak_memory(n_rows):
        *_, shard, trees = make_shard_with_similar_trees(n_rows)
        tracemalloc.start()
        try:
            shard.measure(trees, 3)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1_040_000) < 1.5 * measure_peak_memory(130_000)


def test_split_shared_across_trees_is_evaluated_once(monkeypatch):
    plan, rows, _, trees = make_shard_with_similar_trees(1001, quantile=0.9)
    trees.last_left_bin[:, 1:8] = 128
    split_counts = []
    decide_splits = shards.decide_splits
    monkeypatch.setattr(
        shards,
        "decide_splits",
        lambda *args: split_counts.append(len(args[1])) or decide_splits(*args),
    )
    for tree, actual in enumerate(
        shards.Block(plan, rows, trees.numbered([])).nodes(trees, 3)
    ):
        node = np.ones(len(rows.lot), int)
        for _ in range(3):
            row_bins = rows.bins[trees.feature[tree, node], np.arange(len(node))]
            node = 2 * node + np.where(
                row_bins == 255, ~trees.missing_left[tree, node], row_bins > 128
            )
        np.testing.assert_array_equal(actual, node - 8)
    assert tree == 23 and sum(split_counts) < 10


def test_quantile_pass_builds_leaf_histograms_without_gathering_rows_per_tree(
    monkeypatch,
):
    plan, rows, shard, trees = make_shard_with_similar_trees(5000, quantile=0.9)
    expected = np.zeros((24, 16, shards.RESIDUAL_CELLS))
    residual_bins = shards.residual_cells(rows.residual)
    for tree, leaves in enumerate(
        shards.Block(plan, rows, trees.numbered([])).nodes(trees, 4)
    ):
        np.add.at(
            expected[tree],
            (leaves, residual_bins),
            rows.weight * trees.drawn_lots[tree, rows.lot],
        )
    monkeypatch.setattr(
        shards, "_add_up", lambda *_: pytest.fail("Rows were gathered.")
    )
    np.testing.assert_array_equal(
        shard.measure(trees, 4).reshape(expected.shape), expected
    )


def test_models_are_fitted_in_batches_to_limit_materialized_rows(
    spark, setting, monkeypatch
):
    data = sample(900, seed=1)
    settings = replace(SETTINGS, n_estimators=1, max_depth=1)
    cores = spark.sparkContext.defaultParallelism
    variants = {
        f"seed_{seed}": replace(settings, random_state=seed, max_bins=3 + seed)
        for seed in range(2 * cores + 1)
    }
    expected = fit(spark, data, **variants)
    row_counts = []
    bin_examples = training._binned
    monkeypatch.setattr(
        training,
        "_binned",
        lambda *args: row_counts.append(args[0].count()) or bin_examples(*args),
    )
    with setting(SHARD_ROWS_SETTING, "1000"):
        assert_same_models(fit(spark, data, **variants), expected)
    assert row_counts == [900 * cores, 900 * cores, 900]


def test_summary_and_histogram_shuffle_files_are_deleted_after_aggregation(
    spark, setting, monkeypatch
):
    data = sample(3000, seed=1)
    settings = replace(SETTINGS, n_estimators=1)
    queries = []
    merge = training._merged
    # Keep references to the queries so garbage collection cannot trigger the shuffle cleanup.
    monkeypatch.setattr(
        training, "_merged", lambda *args: queries.append(merge(*args)) or queries[-1]
    )
    with setting(SHARD_ROWS_SETTING, "2000"):
        remaining_files = measure_remaining_shuffle_files(
            spark, lambda: fit(spark, data, only=settings)
        )
    assert queries and sum(remaining_files.values()) < 10_000


def test_materialized_row_uses_ten_bytes_plus_bins(spark, monkeypatch):
    sizes, materialize = [], training.materialize

    def materialize_and_record_size(df):
        materialized_df = materialize(df)
        sizes.append(materialized_df.selectExpr("sum(length(arrays))").first()[0])
        return materialized_df

    monkeypatch.setattr(training, "materialize", materialize_and_record_size)
    monkeypatch.setattr(training, "_TREES_PER_REWRITE", 2)
    fit(
        spark, sample(5000, seed=1), only=replace(SETTINGS, n_estimators=2, max_depth=1)
    )
    assert len(sizes) == 2 and max(sizes) < 5000 * (10.5 + len(FEATURE_NAMES))


def test_shard_row_encoding_round_trips_with_distinct_weights():
    _, rows, *_ = make_shard_with_similar_trees(70_000)
    np.testing.assert_equal(
        tuple(shards.ShardRows.unstowed(rows.stowed())), tuple(rows)
    )


def test_empty_histogram_bin_compresses_to_at_most_one_bit():
    rng = np.random.default_rng(0)
    bin_sums = rng.integers(-(2**38), 2**38, (8, 26, 255)) + 1j * rng.integers(
        1, 2**38, (8, 26, 255)
    )
    for density in (0, 0.5):
        nonempty = rng.random(bin_sums.shape) < density
        histograms = (bin_sums * nonempty).cumsum(axis=2)
        compressed = shards.compress_totals(histograms)
        np.testing.assert_array_equal(shards.decompress_totals(compressed), histograms)
        assert (
            len(pa.compress(compressed.tobytes()))
            < 10.5 * nonempty.sum() + nonempty.size / 8
        )


def test_per_season_weights_add_one_shuffle_byte_per_row(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(60_000, 4)).astype(float)
    labels = rng.normal(size=60_000)

    def measure_fit_shuffle(weights):
        return measure_shuffle_bytes(
            spark,
            lambda: fit(spark, (features, labels, weights), only=BoostSettings(0)),
        )

    assert (
        measure_fit_shuffle(0.5 ** (rng.integers(25, size=60_000) / 6))
        - measure_fit_shuffle(np.ones(60_000))
        < 1.5 * 60_000
    )


def test_split_into_blocks_avoids_full_shard_copy():
    rng, n_rows = np.random.default_rng(0), 50_000
    sample_buckets = rng.integers(LOTS, size=(20, n_rows), dtype=np.uint8)
    bins = np.zeros((26, n_rows), np.uint8)
    batches = [
        shards.ShardRows(buckets, buckets + 0.5, np.ones(n_rows), bins)
        for buckets in sample_buckets
    ]
    tracemalloc.start()
    try:
        actual = [
            block.lot
            for block in shards.split_into_blocks(batches)
            if (block.residual == block.lot + 0.5).all()
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        np.concatenate(actual), np.sort(sample_buckets, axis=None)
    )
    assert peak_bytes < 0.6 * sum(field.nbytes for batch in batches for field in batch)
