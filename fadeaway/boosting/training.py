"""Train multiple gradient-boosted models together.

Examples are binned map-side, then shuffled into bounded-size shards at one byte per feature. In each pass, every
shard builds gradient histograms by tree, node, feature and bin. Spark sums them across a model's shards, and the
task holding the sum selects the splits, so only splits leave the executors. Each pass runs one job for a whole wave
(batch) of models.

Tree growth is pipelined. Each pass starts a few new trees and extends all unfinished trees by one level, using the
residuals from all trees completed so far. As a result, 800 trees of depth 4 take 37 passes rather than 3,200.
The schedule depends only on the settings and histogram entries are integers, so the trees are bitwise identical
for any number of shards.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.boosting.fits import (
    FitPlan,
    partition_examples,
    schedule_waves,
    plan_fits,
)
from fadeaway.boosting.grids import (
    assign_bins,
    compute_bin_edges,
    merge_summaries,
    summarize_feature,
)
from fadeaway.boosting.models import Model, check_node_count, feature_matrix
from fadeaway.boosting.settings import ModelSpec
from fadeaway.boosting.shards import (
    Block,
    Shard,
    ShardRows,
    compress_totals,
    decompress_totals,
    split_into_blocks,
)
from fadeaway.boosting.trees import LEAF, LOTS, Trees, grow_trees, init_trees
from fadeaway.workspace import cleanup_shuffle_files, materialize, release

# Tasks exchange arrays as messages, one per row. ``item`` distinguishes messages from the same fit and shard.
_MESSAGE_SCHEMA = "fit bigint, item bigint, shard bigint, arrays binary"
_Message = tuple[int, int, int, object]
# Maximum number of partial aggregates a task merges, regardless of a model's shard count.
_FAN_IN = 64
# Rewrite the stored residuals after this many finished trees. Until then, every pass reapplies those trees.
_TREES_PER_REWRITE = 96
# Approximate size of each task's buffer of unbinned examples, in bytes.
_GATHERED_BYTES = 48 * 2**20
# Approximate limit on feature summaries per task, across all its models. Each summary uses up to 200 KB.
_SUMMARIES_PER_TASK = 850

_AggregationStep = Callable[[Iterable], Iterator[_Message]]


def fit_models(
    examples: DataFrame, specs: Mapping[Hashable, ModelSpec]
) -> dict[Hashable, Model]:
    """Fit each model in ``specs`` that has training examples.

    Each example has a ``model`` name or number, a ``key`` (a hash of its identity that determines which trees
    sample it), a ``label``, a positive ``weight`` and a ``features`` array that may contain nulls.
    """
    check_node_count(
        sum(
            (spec.settings.n_estimators + 1) * spec.settings.tree_size
            for spec in specs.values()
        )
    )
    if not (fits := plan_fits(examples, specs)):
        return {}
    examples = examples.select("model", "key", "label", "weight", "features")
    cuts = {
        fits[fit_id].name: edges
        for fit_id, edges in _fit_bin_edges(examples, fits).items()
    }
    models = {}
    for wave in schedule_waves(examples.sparkSession, fits):
        names = [fit.name for fit in wave]
        models |= _fit_wave(
            examples.filter(F.col("model").isin(names)),
            wave,
            [cuts[name] for name in names],
        )
    return models


def _fit_wave(
    examples: DataFrame, fits: Sequence[FitPlan], cuts: Sequence[np.ndarray]
) -> dict[Hashable, Model]:
    with closing(_TrainingState(fits, _binned(examples, fits, cuts))) as state:
        for pass_no in count():
            if all(fit.is_complete(pass_no) for fit in fits):
                return {
                    fit.name: _model(fit, state.forests[fit_id], cuts[fit_id])
                    for fit_id, fit in enumerate(fits)
                }
            state.run_pass(pass_no)


def _serialize_messages(parcels: Iterable[_Message]) -> Iterator[pa.RecordBatch]:
    for fit_id, item, shard_id, arrays in parcels:
        yield pa.record_batch(
            {
                "fit": [fit_id],
                "item": [item],
                "shard": [shard_id],
                "arrays": [pickle.dumps(arrays)],
            }
        )


def _deserialize_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Message]:
    for batch in batches:
        for *key, arrays in zip(*batch.columns):
            yield *(part.as_py() for part in key), pickle.loads(arrays.as_buffer())


def _merged(parcels: DataFrame, add: Callable, then: _AggregationStep) -> DataFrame:
    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = reduce(add, (arrays for *_, arrays in _deserialize_messages(batches)))
        yield from _serialize_messages(then([(*(part.as_py() for part in key), total)]))

    grouped = parcels.withColumn("shard", F.expr(f"shard DIV {_FAN_IN}")).groupBy(
        "fit", "item", "shard"
    )
    return grouped.applyInArrow(merge, _MESSAGE_SCHEMA)


def _tree_aggregate(
    parts: Sequence[DataFrame],
    shards: Sequence[int],
    map_partition: _AggregationStep,
    add: Callable,
    finalize: _AggregationStep,
) -> Iterator[_Message]:
    """Compute partial aggregates per partition, tree-reduce them with bounded fan-in, and finalize at the root.

    Each fit uses only as many merge levels as its number of ``shards`` requires, so a single shard finalizes locally.
    """

    def make_finalizer(height: int) -> _AggregationStep:
        def finalize_if_complete(parcels):
            for fit_id, fit_messages in groupby(parcels, itemgetter(0)):
                yield from (
                    finalize(fit_messages)
                    if heights[fit_id] == height
                    else fit_messages
                )

        return finalize_if_complete

    heights = [
        next(height for height in count() if _FAN_IN**height >= num_shards)
        for num_shards in shards
    ]
    finalizer = make_finalizer(0)
    partials = (
        df.mapInArrow(
            lambda batches: _serialize_messages(finalizer(map_partition(batches))),
            _MESSAGE_SCHEMA,
        )
        for df in parts
    )
    messages = reduce(DataFrame.union, partials)
    for height in range(max(heights)):
        messages = _merged(messages, add, make_finalizer(height + 1))
    results = messages.toArrow()
    cleanup_shuffle_files(messages)
    return _deserialize_messages(results.to_batches())


def _batch_examples_by_fit(
    fits: Sequence[FitPlan], examples: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (fit index, batch) pairs from a task's examples, using a bounded buffer."""
    fit_ids = {fit.name: fit_id for fit_id, fit in enumerate(fits)}
    examples = iter(examples)
    for first_batch in examples:
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _GATHERED_BYTES
            and (batch := next(examples, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        buffer = pa.concat_batches(buffer)
        encoded = buffer["model"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        for code, name in enumerate(encoded.dictionary.to_pylist()):
            yield fit_ids[name], buffer.take(np.flatnonzero(codes == code))


def _fit_bin_edges(
    examples: DataFrame, fits: Sequence[FitPlan]
) -> dict[int, np.ndarray]:
    """Compute each model's bin edges from its own training rows to avoid test data leakage.

    Rows are summarized map-side. Each core handles one group of models, which bounds its memory use and shuffle output.
    """

    def merge_partials(left, right):
        return [merge_summaries(pair) for pair in zip(left, right)]

    def summarize_partition(batches):
        partials = {}
        for fit_id, rows in _batch_examples_by_fit(fits, batches):
            summaries = [
                summarize_feature(column)
                for column in feature_matrix(rows["features"]).T.copy()
            ]
            partials[fit_id] = (
                merge_partials(partials[fit_id], summaries)
                if fit_id in partials
                else summaries
            )
        for fit_id, summaries in partials.items():
            yield fit_id, 0, TaskContext.get().partitionId() % num_tasks, summaries

    def compute_edges(parcels):
        for fit_id, item, shard_id, summaries in parcels:
            yield fit_id, item, shard_id, compute_bin_edges(
                summaries, fits[fit_id].settings.max_bins
            )

    num_groups = min(
        math.ceil(sum(len(fit.features) for fit in fits) / _SUMMARIES_PER_TASK),
        len(fits),
    )
    # Spark runs a union of single-partition inputs as one task, so use at least two partitions per group.
    num_tasks = max(
        examples.sparkSession.sparkContext.defaultParallelism // num_groups, 2
    )
    names = [fit.name for fit in sorted(fits, key=lambda fit: fit.rows)]
    group_dfs = [
        examples.filter(F.col("model").isin(names[group::num_groups])).coalesce(
            num_tasks
        )
        for group in range(num_groups)
    ]
    return {
        fit_id: edges
        for fit_id, *_, edges in _tree_aggregate(
            group_dfs,
            [num_tasks] * len(fits),
            summarize_partition,
            merge_partials,
            compute_edges,
        )
    }


def _binned(
    examples: DataFrame, fits: Sequence[FitPlan], cuts: Sequence[np.ndarray]
) -> DataFrame:
    """Bin and shard the examples into blocks, with one partition per task. Each shard's blocks are contiguous."""

    def bin_examples(batches):
        for fit_id, batch in _batch_examples_by_fit(fits, batches):
            fit, (key, label, weight) = fits[fit_id], (
                batch[name].to_numpy() for name in ("key", "label", "weight")
            )
            bins = assign_bins(feature_matrix(batch["features"]).T, cuts[fit_id])
            rows = ShardRows(
                (key % LOTS).astype(np.uint8),
                label,
                np.ceil(weight / fit.weight_step),
                bins,
            )
            shard_ids = key % fit.shards
            order = shard_ids.argsort(kind="stable")
            shards, offsets = np.unique(shard_ids[order], return_index=True)
            arrays = [
                pickle.dumps(rows.take(indices).stowed())
                for indices in np.split(order, offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "model": batch["model"][: len(shards)],
                    "key": shards,
                    "arrays": arrays,
                }
            )

    def build_blocks(batches):
        chunks = defaultdict(list)
        for *key, arrays in _deserialize_messages(batches):
            chunks[tuple(key)].append(ShardRows.unstowed(arrays))
        for key in list(chunks):
            yield from (
                (*key, block.stowed()) for block in split_into_blocks(chunks.pop(key))
            )

    binned_df = examples.mapInArrow(
        bin_examples,
        examples.select("model", "key").schema.toNullable().add("arrays", "binary"),
    )
    return partition_examples(binned_df, fits).mapInArrow(
        lambda batches: _serialize_messages(build_blocks(batches)), _MESSAGE_SCHEMA
    )


class _TrainingState:
    """Holds the current trees and the binned shards they are trained on.

    Shards are cached on the executors and backed by shared storage, so losing an executor only costs one re-read.
    """

    def __init__(self, fits: Sequence[FitPlan], shards: DataFrame):
        self._fits, self._applied = fits, [0] * len(fits)
        self._shards = materialize(shards).persist(StorageLevel.MEMORY_ONLY)
        self.forests = [init_trees(fit) for fit in fits]

    def _recent_trees(self, pass_no: int) -> dict[int, Trees]:
        """For each unfinished fit, return the trees that have started but are not yet applied to its stored shards."""
        return {
            fit_id: Trees(
                *(
                    field[
                        applied : fit.finished(pass_no + fit.settings.passes_per_tree)
                    ]
                    for field in forest
                )
            )
            for fit_id, (fit, forest, applied) in enumerate(
                zip(self._fits, self.forests, self._applied)
            )
            if not fit.is_complete(pass_no)
        }

    def _opener(
        self, recent_trees: Mapping[int, Trees], pass_no: int
    ) -> _AggregationStep:
        """Return a function that deserializes the blocks of unfinished fits and applies all finished trees."""
        fits, applied = self._fits, self._applied

        def load_blocks(batches):
            for fit_id, lane, shard_id, arrays in _deserialize_messages(batches):
                if fit_id in recent_trees:
                    finished = recent_trees[fit_id].numbered(
                        range(applied[fit_id], fits[fit_id].finished(pass_no))
                    )
                    yield fit_id, lane, shard_id, Block(
                        fits[fit_id], ShardRows.unstowed(arrays), finished
                    )

        return load_blocks

    def _rewrite(self, pass_no: int) -> None:
        load_blocks = self._opener(self._recent_trees(pass_no), pass_no)
        stale_shards = self._shards

        def update_residuals(batches):
            return _serialize_messages(
                (*key, block.rows.stowed()) for *key, block in load_blocks(batches)
            )

        self._shards = materialize(
            stale_shards.mapInArrow(update_residuals, _MESSAGE_SCHEMA)
        ).persist(StorageLevel.MEMORY_ONLY)
        self._applied = [fit.finished(pass_no) for fit in self._fits]
        release(stale_shards)

    def run_pass(self, pass_no: int) -> None:
        """Grow each tree scheduled for this pass by one level."""
        fits = self._fits
        if any(
            fit.finished(pass_no) - applied >= _TREES_PER_REWRITE
            for fit, applied in zip(fits, self._applied)
        ):
            self._rewrite(pass_no)
        recent_trees = self._recent_trees(pass_no)
        load_blocks = self._opener(recent_trees, pass_no)

        def build_shard_histograms(fit_id, lane, shard_id, blocks):
            fit = fits[fit_id]
            shard = Shard(fits[fit_id], (block for *_, block in blocks))
            for depth, tree_ids in fit.due(pass_no, lane):
                totals = shard.measure(recent_trees[fit_id].numbered(tree_ids), depth)
                payload = totals if fit.shards == 1 else compress_totals(totals)
                yield fit_id, tree_ids[0], shard_id, (tree_ids, depth, payload)

        def build_histograms(batches):
            for key, blocks in groupby(load_blocks(batches), itemgetter(0, 1, 2)):
                yield from build_shard_histograms(*key, blocks)

        def merge_histograms(left, right):
            return *left[:-1], decompress_totals(left[-1]) + decompress_totals(
                right[-1]
            )

        def grow_level(parcels):
            for fit_id, fit_messages in groupby(parcels, itemgetter(0)):
                grown = [
                    grow_trees(
                        fits[fit_id],
                        recent_trees[fit_id].numbered(tree_ids),
                        depth,
                        decompress_totals(totals),
                    )
                    for *_, (tree_ids, depth, totals) in fit_messages
                ]
                yield fit_id, int(grown[0].number[0]), 0, tuple(
                    map(np.concatenate, zip(*grown))
                )

        for fit_id, *_, grown in _tree_aggregate(
            [self._shards],
            [fit.shards for fit in fits],
            build_histograms,
            merge_histograms,
            grow_level,
        ):
            for field, values in zip(self.forests[fit_id], grown):
                field[Trees(*grown).number] = values

    def close(self) -> None:
        release(self._shards)


def _model(fit: FitPlan, forest: Trees, cuts: np.ndarray) -> Model:
    """Build a `Model` from the trained trees, converting split bins to feature thresholds."""
    is_split = forest.feature != LEAF
    value = forest.value.copy()
    value[is_split] = np.minimum(
        cuts[forest.feature[is_split], forest.last_left_bin[is_split]],
        np.finfo(float).max,
    )
    return Model(
        fit.features, forest.feature.astype(np.int32), value, forest.missing_left
    )
