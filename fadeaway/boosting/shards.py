"""Per-task work on a bounded shard of examples: apply finished trees and build gradient histograms."""

import struct
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fadeaway.boosting.fits import FitPlan
from fadeaway.boosting.grids import RESIDUAL_CELLS, residual_cells
from fadeaway.boosting.trees import (
    LOTS,
    Trees,
    decide_splits,
    traverse_trees,
    full_depth,
    level,
)

# Maximum rows per block. Shards are stored and processed in blocks so temporary arrays do not grow with shard size.
_BLOCK_ROWS = 65_536
# Number of (row, tree) pairs routed or accumulated per batch. Larger batches would not fit in the CPU cache.
_ROUTING_BATCH_SIZE = 262_144
_ACCUMULATION_BATCH_SIZE = 32_768
# Merging two node histograms costs about as much as accumulating this many rows.
_POOLING_COST = 80
# Smaller blocks have too few rows with identical node assignments for pooling to pay off.
_MIN_POOLED_ROWS = 20_000
# Approximate sample size per shard for estimating each tree's largest node. A wrong estimate only affects speed.
_SAMPLE_ROWS = 2048
# Header of a compressed histogram: uncompressed size, then node, feature and bin counts.
_HEADER = "<4q"


class ShardRows(NamedTuple):
    """Binned examples and their current residuals.

    ``lot`` is the hash bucket used for subsampling, ``weight`` is in units of the fit's ``weight_step``, and
    ``bins`` has one row per feature.
    """

    lot: np.ndarray
    residual: np.ndarray
    weight: np.ndarray
    bins: np.ndarray

    def take(self, rows: np.ndarray) -> "ShardRows":
        return ShardRows(*(field.take(rows, axis=-1) for field in self))

    def stowed(self) -> tuple[np.ndarray, ...]:
        """Return the arrays to serialize. Weights are dictionary-encoded because entire seasons share one value."""
        weights, weight_codes = np.unique(self.weight, return_inverse=True)
        return (
            self.lot,
            self.residual,
            weights,
            weight_codes.astype(np.min_scalar_type(len(weights))),
            self.bins,
        )

    @classmethod
    def unstowed(cls, arrays: tuple[np.ndarray, ...]) -> "ShardRows":
        lot, residual, weights, weight_codes, bins = arrays
        return cls(lot, residual, weights.take(weight_codes), bins)


def split_into_blocks(chunks: Iterable[ShardRows]) -> Iterator[ShardRows]:
    """Yield a shard's rows in evenly sized blocks, sorted by hash bucket.

    The full shard is never concatenated, which would double memory usage.
    """
    chunks = list(chunks)
    offsets = np.cumsum([0, *(len(chunk.lot) for chunk in chunks[:-1])])
    order = np.concatenate([chunk.lot for chunk in chunks]).argsort(kind="stable")
    for block_indices in map(
        np.sort, np.array_split(order, -(-len(order) // _BLOCK_ROWS))
    ):
        chunk_indices = np.split(block_indices, block_indices.searchsorted(offsets[1:]))
        selected = (
            chunk.take(idx - offset)
            for chunk, idx, offset in zip(chunks, chunk_indices, offsets)
            if len(idx)
        )
        rows = ShardRows(*map(np.hstack, zip(*selected)))
        yield rows.take(rows.lot.argsort(kind="stable"))


def _add_up(
    totals: np.ndarray,
    cells: np.ndarray,
    amounts: np.ndarray,
    rows: np.ndarray,
    groups: np.ndarray,
) -> None:
    """Accumulate the ``amounts`` of the selected ``rows`` into ``totals`` by group, feature and bin (``cells``)."""
    flat = totals.ravel()
    for start in range(0, len(rows), _ACCUMULATION_BATCH_SIZE):
        batch = slice(start, start + _ACCUMULATION_BATCH_SIZE)
        values = amounts.take(rows[batch])
        offsets = groups[batch].astype(np.intp) * totals[0].size
        for feature, bins in enumerate(cells):
            np.add.at(
                flat[feature * totals.shape[-1] :],
                offsets + bins.take(rows[batch], mode="wrap"),
                values,
            )


def _nonzero_entries(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the nonzero entries."""
    flat_idx = np.flatnonzero(matrix != 0)
    row_idx = flat_idx // matrix.shape[1]
    return row_idx, flat_idx - row_idx * matrix.shape[1], matrix.take(flat_idx)


def _pool_duplicate_columns(
    node_codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the columns of ``node_codes`` that repeat often enough to be worth pooling.

    Return the pooled patterns, each column's candidate pool ID, and a mask of the columns that match their pool.
    """
    factors = (
        np.random.default_rng(0).integers(
            1 << 16, size=(len(node_codes), 1), dtype=np.uint16
        )
        | 1
    )
    hashes = (node_codes * factors).sum(axis=0, dtype=np.uint16).astype(np.intp)
    counts = np.bincount(hashes)
    column_by_hash = np.empty(len(counts), np.intp)
    column_by_hash[hashes] = np.arange(len(hashes))
    frequent = np.flatnonzero(counts > _POOLING_COST)
    tree_counts = np.count_nonzero(node_codes[:, column_by_hash[frequent]], axis=0)
    frequent = frequent[
        counts[frequent] * (tree_counts - 1) > _POOLING_COST * (tree_counts + 1)
    ]
    patterns = node_codes.take(column_by_hash[frequent], axis=1)
    pool_by_hash = np.zeros(len(counts), np.intp)
    pool_by_hash[frequent] = np.arange(len(frequent))
    pool_ids = pool_by_hash.take(hashes)
    if not len(frequent):
        return patterns, pool_ids, np.zeros(len(pool_ids), bool)
    return (
        patterns,
        pool_ids,
        (node_codes == patterns.take(pool_ids, axis=1, mode="wrap")).all(axis=0),
    )


class Block:
    """A block of shard rows, sorted by hash bucket, with residuals updated for the ``finished_trees``."""

    def __init__(self, fit: FitPlan, rows: ShardRows, finished_trees: Trees):
        residual = rows.residual.copy()
        depth = fit.settings.max_depth
        self._fit = fit
        self.rows = rows._replace(residual=residual)
        for values, leaves in zip(
            level(finished_trees.value, depth), self.nodes(finished_trees, depth)
        ):
            residual -= values.take(leaves, mode="wrap")

    @property
    def _amounts(self) -> np.ndarray:
        quantile, (_, residual, weight, _) = self._fit.settings.quantile, self.rows
        gradient = (
            residual / self._fit.label_scale
            if quantile is None
            else quantile - (residual <= 0)
        )
        amounts = np.empty(len(weight), complex)
        amounts.real, amounts.imag = np.rint(gradient * weight), weight
        return amounts

    def nodes(self, trees: Trees, depth: int, every: int = 1) -> Iterator[np.ndarray]:
        """Yield each tree's node assignments at ``depth``, sampling rows with a stride of ``every``.

        Trees share many splits, so splits are deduplicated before evaluation.
        """
        bins = np.ascontiguousarray(self.rows.bins[:, ::every])
        shape = (2, len(self.rows.bins), 256)
        encoded = np.ravel_multi_index(
            (trees.missing_left, np.maximum(trees.feature, 0), trees.last_left_bin),
            shape,
        )
        distinct, splits = np.unique(encoded[:, : 1 << depth], return_inverse=True)
        missing_left, feature, last_left_bin = np.unravel_index(distinct, shape)
        goes_right = decide_splits(bins, feature, last_left_bin.astype(np.uint8))
        # Missing values use the last bin, so they go right unless the split sets missing_left.
        not_missing = np.packbits(bins != self._fit.settings.max_bins - 1, axis=1)
        goes_right[missing_left == 1] &= not_missing[feature[missing_left == 1]]
        batch_size = max(_ROUTING_BATCH_SIZE // bins.shape[1], 1)
        for start in range(0, len(splits), batch_size):
            yield from traverse_trees(
                goes_right, splits[start : start + batch_size], bins.shape[1]
            )

    def _marks(
        self, trees: Trees, depth: int, skipped: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the trees that sample this block and a (tree, row) matrix of their node codes.

        A code is the row's node index XOR the tree's ``skipped`` node. It is also 0 for rows the tree does not sample.
        """
        bounds = self.rows.lot.searchsorted(np.arange(LOTS + 1, dtype=np.uint8))
        active = np.flatnonzero(
            trees.drawn_lots[:, bounds[:-1] < bounds[1:]].any(axis=1)
        )
        codes = np.empty((len(active), len(self.rows.lot)), np.uint8)
        for tree_codes, nodes, node in zip(
            codes,
            self.nodes(trees.numbered(trees.number[active]), depth),
            skipped[active],
        ):
            np.bitwise_xor(nodes, node, out=tree_codes)
        for unsampled, (start, end) in zip(
            ~trees.drawn_lots[active].T, pairwise(bounds)
        ):
            codes[unsampled, start:end] = 0
        return active, codes

    def add_to_lots(self, totals: np.ndarray) -> None:
        _add_up(
            totals,
            self.rows.bins,
            self._amounts,
            np.arange(len(self.rows.lot)),
            self.rows.lot,
        )

    def add_to_nodes(
        self, totals: np.ndarray, trees: Trees, depth: int, skipped: np.ndarray
    ) -> None:
        """Accumulate sampled rows into each tree's node histograms, excluding its ``skipped`` node.

        Trees grown together have similar splits, so many rows have identical node assignments across all of them.
        These rows are pre-aggregated into a pool, whose histogram is then added to each of its nodes.
        """
        (active, node_codes), amounts = (
            self._marks(trees, depth, skipped),
            self._amounts,
        )
        skipped_nodes = (active << depth) + skipped[active]
        if len(self.rows.lot) > _MIN_POOLED_ROWS:
            patterns, pool_ids, is_pooled = _pool_duplicate_columns(node_codes)
            pool_totals = np.zeros((patterns.shape[1], *totals.shape[1:]), complex)
            rows = np.flatnonzero(is_pooled)
            rows = rows[pool_ids[rows].astype(np.uint16).argsort(kind="stable")]
            _add_up(pool_totals, self.rows.bins, amounts, rows, pool_ids[rows])
            for pool_id, tree, code in zip(*_nonzero_entries(patterns.T.copy())):
                totals[skipped_nodes[tree] ^ code] += pool_totals[pool_id]
            node_codes *= ~is_pooled
        tree, rows, code = _nonzero_entries(node_codes)
        _add_up(totals, self.rows.bins, amounts, rows, skipped_nodes[tree] ^ code)

    def add_to_leaves(self, totals: np.ndarray, trees: Trees, depth: int) -> None:
        """Accumulate the weights of sampled rows into each tree's per-leaf residual histograms."""
        bins = residual_cells(
            (self.rows.residual - (0 if depth else self._fit.label_mean))
            / self._fit.label_scale
        )
        num_leaves = 1 << depth
        tree_totals = totals.reshape(-1, num_leaves, RESIDUAL_CELLS)
        offsets = bins * (2 * num_leaves)
        for tree, node_codes in zip(
            *self._marks(trees, depth, np.full(len(trees.number), num_leaves, np.uint8))
        ):
            code_totals = np.bincount(
                offsets + node_codes, self.rows.weight, RESIDUAL_CELLS * 2 * num_leaves
            )
            tree_totals[tree] += code_totals.reshape(RESIDUAL_CELLS, -1)[
                :, num_leaves:
            ].T


class Shard:
    """Computes one shard's partial histograms for tree growth.

    Histograms are additive across a model's shards. Each entry is a complex number (real: gradient, imaginary:
    weight), so one addition updates both. Both parts are integers and sum exactly, so the resulting tree does not
    depend on row order, partitioning or pooling.
    """

    def __init__(self, fit: FitPlan, blocks: Iterable[Block]):
        self._fit, self._blocks = fit, list(blocks)
        self._grid = len(fit.features), fit.settings.max_bins

    @cached_property
    def _lot_totals(self) -> np.ndarray:
        bucket_totals = np.zeros((LOTS, *self._grid), complex)
        for block in self._blocks:
            block.add_to_lots(bucket_totals)
        return (
            bucket_totals.cumsum(axis=2, out=bucket_totals)
            .view(float)
            .reshape(LOTS, -1)
        )

    def measure(self, trees: Trees, depth: int) -> np.ndarray:
        """Return a level's cumulative gradient and weight histograms, or weighted residual histograms at the leaves."""
        if depth < full_depth(self._fit, trees):
            return self._level_totals(trees, depth)
        totals = np.zeros((len(trees.number) << depth, RESIDUAL_CELLS))
        for block in self._blocks:
            block.add_to_leaves(totals, trees, depth)
        return totals

    def _level_totals(self, trees: Trees, depth: int) -> np.ndarray:
        """Build a level's histograms, deriving each tree's largest node by subtracting the others from the root."""
        num_trees = len(trees.number)
        shape = self._grid
        first_block = self._blocks[0]
        root_totals = trees.drawn_lots.astype(float) @ self._lot_totals
        if not depth:
            return root_totals.view(complex).reshape(num_trees, *shape)
        sampled_nodes = first_block.nodes(
            trees, depth, every=len(first_block.rows.lot) // _SAMPLE_ROWS + 1
        )
        largest = np.array(
            [np.bincount(nodes).argmax() for nodes in sampled_nodes], np.uint8
        )
        totals = np.zeros((num_trees << depth, *shape), complex)
        for block in self._blocks:
            block.add_to_nodes(totals, trees, depth, largest)
        for tree_totals, remainder, node in zip(
            totals.reshape(num_trees, -1, *shape), root_totals.view(complex), largest
        ):
            for other in (*tree_totals[:node], *tree_totals[node + 1 :]):
                remainder -= other.cumsum(axis=1, out=other).ravel()
            tree_totals[node] = remainder.reshape(shape)
        return totals


def compress_totals(totals: np.ndarray) -> np.ndarray:
    """Compress cumulative histograms as a bitmap of nonzero bins plus their zigzag-encoded, byte-shuffled deltas."""
    if totals.dtype != complex:
        return totals
    deltas = np.diff(totals, prepend=0).ravel()
    nonzero = deltas != 0
    signed = deltas[nonzero].view(float).astype("<i8")
    zigzag = (signed << 1) ^ (signed >> 63)
    payload = (
        np.packbits(nonzero).tobytes()
        + zigzag.view(np.uint8).reshape(-1, totals.itemsize).T.copy().tobytes()
    )
    header = struct.pack(_HEADER, len(payload), *totals.shape)
    return np.frombuffer(header + pa.compress(payload, "zstd", asbytes=True), np.uint8)


def decompress_totals(totals: np.ndarray) -> np.ndarray:
    """Decode the output of `compress_totals`. Uncompressed input is returned unchanged."""
    if totals.dtype != np.uint8:
        return totals
    size, *shape = struct.unpack_from(_HEADER, totals)
    deltas = np.zeros(shape, complex)
    payload = np.frombuffer(
        pa.decompress(totals[struct.calcsize(_HEADER) :], size, "zstd"), np.uint8
    )
    bitmap, shuffled_bytes = np.split(payload, [-(-deltas.size // 8)])
    zigzag = shuffled_bytes.reshape(deltas.itemsize, -1).T.ravel().view("<i8")
    signed = (zigzag >> 1) ^ -(zigzag & 1)
    deltas.ravel()[np.unpackbits(bitmap, count=deltas.size).view(bool)] = signed.astype(
        float
    ).view(complex)
    return deltas.cumsum(axis=-1, out=deltas)
