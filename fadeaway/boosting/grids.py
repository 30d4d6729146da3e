"""Mergeable distribution summaries for feature binning and residual quantile estimation.

Unlike streaming sketches, these summaries are independent of row order and partitioning.
"""

from collections.abc import Iterable, Sequence

import numpy as np

# Maximum number of buckets in a feature summary. Summaries are exact up to this many distinct values.
_SUMMARY_CELLS = 8192

# (number of low-order bits that may differ within a bucket, bucket minimums, bucket maximums, bucket counts)
Summary = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _signed_grid(min_exponent: int, max_exponent: int, steps: int) -> np.ndarray:
    """Build a symmetric grid that includes zero, with ``steps`` equal intervals between consecutive powers of two."""
    positive = np.ldexp(
        1 + np.arange(steps) / steps, np.arange(min_exponent, max_exponent)[:, None]
    ).ravel()
    return np.concatenate([-positive[::-1], [0.0], positive])


_RESIDUAL_GRID = _signed_grid(-36, 20, 8)
RESIDUAL_CELLS = len(_RESIDUAL_GRID)


def _coarsen_summary(
    ignored_bits: int, mins: np.ndarray, maxs: np.ndarray, counts: np.ndarray
) -> Summary:
    """Merge sorted buckets by ignoring the fewest additional low-order bits needed to meet the bucket limit.

    A subset of rows never needs more ignored bits than the full dataset, so the result is independent of merge order.
    """
    bit_diffs = mins[1:].view(np.uint64) ^ mins[:-1].view(np.uint64)
    if len(bit_diffs) >= _SUMMARY_CELLS:
        ignored_bits = max(
            ignored_bits,
            int(np.partition(bit_diffs, -_SUMMARY_CELLS)[-_SUMMARY_CELLS]).bit_length(),
        )
    offsets = np.flatnonzero(np.append(len(mins) > 0, bit_diffs >> ignored_bits > 0))
    return (
        ignored_bits,
        mins[offsets],
        np.maximum.reduceat(maxs, offsets),
        np.add.reduceat(counts, offsets),
    )


def summarize_feature(column: np.ndarray) -> Summary:
    values, counts = np.unique(column[~np.isnan(column)] + 0.0, return_counts=True)
    return _coarsen_summary(0, values, values, counts)


def merge_summaries(summaries: Iterable[Summary]) -> Summary:
    ignored_bits, *bucket_stats = zip(*summaries)
    mins, maxs, counts = map(np.concatenate, bucket_stats)
    order = mins.argsort(kind="stable")
    return _coarsen_summary(max(ignored_bits), mins[order], maxs[order], counts[order])


def compute_bin_edges(summaries: Sequence[Summary], num_bins: int) -> np.ndarray:
    """Compute the upper edges of ``num_bins - 1`` bins per feature, padding unused edges with infinity.

    A feature with fewer distinct values than bins gets one bin per value. Otherwise, bins hold fewer rows in the
    tails, where values are sparse and outliers must remain distinguishable.
    """
    uniform_levels = np.arange(1, num_bins - 1) / (num_bins - 1)
    quantile_levels = uniform_levels * uniform_levels * (3 - 2 * uniform_levels)
    bin_edges = np.full((len(summaries), num_bins - 1), np.inf)
    for feature, (_, mins, maxs, counts) in enumerate(summaries):
        bin_ends = np.arange(len(counts))
        if len(counts) >= num_bins:
            bin_ends = np.unique(
                counts.cumsum().searchsorted(counts.sum() * quantile_levels)
            )
        bin_ends = bin_ends[bin_ends < len(counts) - 1]
        lower = np.nan_to_num(maxs[bin_ends])
        upper = np.nan_to_num(mins[bin_ends + 1])
        bin_edges[feature, : len(bin_ends)] = np.maximum(
            lower / 2 + upper / 2, np.nextafter(lower, np.inf)
        )
    return bin_edges


def assign_bins(features: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, with one row per feature. Missing values go in the bin after the last edge."""
    clipped = (np.minimum(column, np.finfo(float).max) for column in features)
    return np.stack(
        [
            edges.searchsorted(column, "right").astype(np.uint8)
            for edges, column in zip(bin_edges, clipped)
        ]
    )


def residual_cells(residuals: np.ndarray) -> np.ndarray:
    """Return the index of the grid point at or just above each residual. Residuals are in units of the label scale."""
    return np.searchsorted(_RESIDUAL_GRID, residuals).clip(1, RESIDUAL_CELLS - 1)


def residual_quantiles(weights: np.ndarray, quantile: float) -> np.ndarray:
    """Interpolate each group's quantile from its weights per `residual_cells` bucket. Empty groups yield 0."""
    cumulative_weights = weights.cumsum(axis=1)
    target_weight = quantile * cumulative_weights[:, -1]
    bucket = (cumulative_weights < target_weight[:, None]).sum(axis=1)
    indices = np.arange(len(weights)), bucket
    excess = (cumulative_weights[indices] - target_weight) / np.maximum(
        weights[indices], 1
    )
    upper = _RESIDUAL_GRID[bucket]
    lower = _RESIDUAL_GRID[bucket - 1]
    return np.where(target_weight > 0, upper - excess * (upper - lower), 0.0)
