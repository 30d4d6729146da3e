"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from counts to any depth.

Each byte is decomposed into eight binary decisions, each identified by the bits before it. Every decision has a context
tree over the preceding bytes, most recent first. A node's weighted probability is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities, which yields a mixture over
all depths. Both depend only on counts, not on the order of the text.

An n-gram is a row of bytes: the predicted byte followed by its context in reverse order. Each depth has its own n-gram
table. Counts and weighted probabilities propagate up through these tables to the root, then the mixture of estimates
propagates back down. Each step only requires siblings to be co-located. Siblings are n-grams that differ only in their
first and last bytes, so a sibling set has at most 65,536 members.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import row_hashes
from fadeaway.llm.blocks import assign_buckets, pack_records, unpack_records
from fadeaway.llm.frames import Materializer, map_groups

PACKED_SCHEMA = "bucket bigint, payload binary"
CODE_LENGTH_DTYPE = np.dtype([("key", "<u8"), ("bits", "<f4")])


class _WeightedEstimates(NamedTuple):
    """The node's KT estimate of the outcome and its weight relative to the children, per n-gram and decision.

    ``log_share`` is the node's weighted log probability, divided evenly among the n-grams that pass through it.
    """

    estimate: np.ndarray
    own_weight: np.ndarray
    log_share: np.ndarray


def _level_dtype(depth: int, deepest: bool) -> np.dtype:
    """Return the dtype for an n-gram, its count and its per-decision share of any children's log probabilities."""
    child_fields = [] if deepest else [("log_children", "<f8", (8,))]
    return np.dtype([("key", "u1", (depth + 1,)), ("count", "<f8"), *child_fields])


def _mixture_dtype(depth: int) -> np.dtype:
    """Return the dtype for an n-gram, its per-decision mixture down to ``depth`` and the weight for deeper levels."""
    return np.dtype(
        [("key", "u1", (depth + 1,)), ("mixed", "<f4", (8,)), ("rest", "<f4", (8,))]
    )


def distinct_grams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams, returning the unique rows and the inverse indices."""
    inverse, hashes = pd.factorize(row_hashes(ngrams))
    unique_indices = np.empty(len(hashes), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams[unique_indices], inverse


def _log_gamma(values: np.ndarray) -> np.ndarray:
    inverse, uniques = pd.factorize(values.ravel())
    return np.array([math.lgamma(value) for value in uniques.tolist()])[
        inverse
    ].reshape(values.shape)


def _compute_weighted_estimates(level: np.ndarray) -> _WeightedEstimates:
    bit_prefixes = (level["key"][:, :1].astype(np.int64) | 256) >> np.arange(7, -1, -1)
    context_ids = pd.factorize(row_hashes(level["key"][:, 1:]))[0]
    node_ids, nodes = pd.factorize(
        (context_ids[:, None] << 8 | bit_prefixes >> 1).ravel()
    )
    outcome = (bit_prefixes & 1).ravel()
    counts = np.bincount(
        2 * node_ids + outcome, np.repeat(level["count"], 8), 2 * len(nodes)
    ).reshape(-1, 2)
    total = counts.sum(axis=1)
    log_kt = (
        _log_gamma(counts + 0.5).sum(axis=1)
        - _log_gamma(total + 1.0)
        - math.log(math.pi)
    )
    log_weighted = log_kt
    own_weight = np.ones(len(nodes))
    if "log_children" in level.dtype.names:
        log_sum = np.logaddexp(
            log_kt, np.bincount(node_ids, level["log_children"].ravel())
        )
        log_weighted = log_sum - math.log(2)
        own_weight = np.exp(log_kt - log_sum)
    fields = (
        (counts[node_ids, outcome] + 0.5) / (total[node_ids] + 1),
        own_weight[node_ids],
        (log_weighted / np.bincount(node_ids))[node_ids],
    )
    return _WeightedEstimates(*(field.reshape(-1, 8) for field in fields))


def _aggregate_to_parents(level: np.ndarray) -> np.ndarray:
    """Aggregate complete sibling sets into parent n-grams by dropping the oldest context byte."""
    ngrams, parent_ids = distinct_grams(level["key"][:, :-1])
    log_children = np.column_stack(
        [
            np.bincount(parent_ids, shares)
            for shares in _compute_weighted_estimates(level).log_share.T
        ]
    )
    dtype = _level_dtype(ngrams.shape[1] - 1, deepest=False)
    return np.rec.fromarrays(
        [ngrams, np.bincount(parent_ids, level["count"]), log_children], dtype=dtype
    )


def _extend_mixtures(
    level: np.ndarray, parent_mixtures: np.ndarray | None
) -> np.ndarray:
    """Extend the parent mixtures with this level's estimates. ``parent_mixtures`` is None at the root."""
    ngrams = level["key"]
    mixture = 0.0
    remaining_weight = 1.0
    if parent_mixtures is not None:
        parent_ids = pd.Index(row_hashes(parent_mixtures["key"])).get_indexer(
            row_hashes(ngrams[:, :-1])
        )
        mixture = parent_mixtures["mixed"][parent_ids]
        remaining_weight = parent_mixtures["rest"][parent_ids]
    estimate, own_weight, _ = _compute_weighted_estimates(level)
    fields = [
        ngrams,
        mixture + remaining_weight * own_weight * estimate,
        remaining_weight * (1 - own_weight),
    ]
    return np.rec.fromarrays(fields, dtype=_mixture_dtype(ngrams.shape[1] - 1))


def _partition_by_parent(level: np.ndarray, groups: int) -> dict:
    return pack_records(level, assign_buckets(level["key"][:, 1:-1], groups))


def pack_leaves(ngrams: np.ndarray, counts: np.ndarray, groups: int) -> pa.Table:
    """Pack n-grams and their total counts for `code_lengths`. Zero-count n-grams do not affect any probability."""
    dtype = _level_dtype(ngrams.shape[1] - 1, deepest=True)
    return pa.table(
        _partition_by_parent(np.rec.fromarrays([ngrams, counts], dtype=dtype), groups)
    )


def _propagate_up(level_df: DataFrame, dtype: np.dtype, groups: int) -> DataFrame:
    def aggregate_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _partition_by_parent(
                _aggregate_to_parents(unpack_records(pa.table(batch), dtype)), groups
            )
        )

    return map_groups(level_df, "bucket", "payload", aggregate_bucket, PACKED_SCHEMA)


def _propagate_down(
    level_df: DataFrame, dtype: np.dtype, mixtures_df: DataFrame | None, pack: Callable
) -> DataFrame:
    """Compute a level's mixtures from the parent level's ``mixtures_df`` and serialize them with ``pack``."""
    depth = dtype["key"].shape[0] - 1

    def mix_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = pa.table(batch)
        is_current_level = batch["own"].to_numpy(zero_copy_only=False)
        parent_mixtures = (
            unpack_records(table.filter(~is_current_level), _mixture_dtype(depth - 1))
            if depth
            else None
        )
        yield pa.record_batch(
            pack(
                _extend_mixtures(
                    unpack_records(table.filter(is_current_level), dtype),
                    parent_mixtures,
                )
            )
        )

    tagged_df = level_df.withColumn("own", F.lit(True))
    if depth:
        tagged_df = tagged_df.union(mixtures_df.withColumn("own", F.lit(False)))
    return map_groups(tagged_df, "bucket", "payload", mix_bucket, PACKED_SCHEMA)


def code_lengths(
    leaves: DataFrame, depth: int, groups: int, buckets: int, hold: Materializer
) -> DataFrame:
    """Compute the code length, in bits, of each n-gram's predicted byte given its context.

    ``leaves`` is the output of `pack_leaves` and must contain each n-gram once. Returns packed `CODE_LENGTH_DTYPE`
    records, keyed by the n-gram's `row_hashes` value and hash-partitioned into ``buckets`` buckets.
    """

    def pack_for_children(mixtures: np.ndarray) -> dict:
        return pack_records(mixtures, assign_buckets(mixtures["key"][:, 1:], groups))

    def pack_code_lengths(mixtures: np.ndarray) -> dict:
        bits = -np.log2(mixtures["mixed"], dtype=float).sum(axis=1)
        records = np.rec.fromarrays(
            [row_hashes(mixtures["key"]), bits], dtype=CODE_LENGTH_DTYPE
        )
        return pack_records(records, assign_buckets(mixtures["key"], buckets))

    dtypes = [_level_dtype(d, deepest=d == depth) for d in range(depth + 1)]
    levels, mixtures_df = {depth: hold(leaves)}, None
    for d in range(depth, 0, -1):
        levels[d - 1] = hold(
            _propagate_up(levels[d], dtypes[d], groups), {"compression": "zstd"}
        )
    for d in range(depth):
        mixtures_df = _propagate_down(
            levels[d], dtypes[d], mixtures_df, pack_for_children
        )
    return _propagate_down(levels[depth], dtypes[depth], mixtures_df, pack_code_lengths)
