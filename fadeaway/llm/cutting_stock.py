"""Sequence packing from a histogram of chunk lengths, using column generation (Gilmore and Gomory, 1961).

A pattern gives the number of chunks of each length in one sequence. The linear program (LP) minimises the number
of sequences needed to cover the histogram. Its dual prices assign a value to each length, and a knapsack subproblem
finds patterns with negative reduced cost. Runtime depends only on the sequence length, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, repeat

import numpy as np

# Lengths are rounded up into at most this many size classes, one per LP constraint.
_MAX_SIZE_CLASSES = 256
# Column generation stops at this proven optimality gap or after this many rounds. Stopping early is safe because
# every intermediate solution is feasible.
_OPTIMALITY_GAP = 1e-3
_MAX_PRICING_ROUNDS = 500
_TOLERANCE = 1e-7
# Chunks are split further only if the overall fill ratio, allowing two sequences of slack, would be below this.
MIN_FILL = 0.99

PackingPlan = list[tuple[Counter, int]]


def price_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best pattern containing each size, and its value, by unbounded knapsack. ``sizes`` must ascend."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes[0], capacity + 1):
        num_fitting = sizes.searchsorted(space, "right")
        candidate_values = duals[:num_fitting] + best_value[space - sizes[:num_fitting]]
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_value[space] = candidate_values[best_idx]
            best_pattern[space] = best_pattern[space - sizes[best_idx]]
            best_pattern[space, best_idx] += 1
    return (
        best_pattern[capacity - sizes] + np.eye(len(sizes)),
        best_value[capacity - sizes] + duals,
    )


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis: fill each pattern longest first and use it until one of its sizes runs out."""
    patterns = np.zeros((len(sizes), len(sizes)))
    usage = np.zeros(len(sizes))
    remaining, available = demand.copy(), list(range(len(sizes)))
    for pattern_idx, pattern in enumerate(patterns):
        space = capacity
        while pos := bisect_right(available, space, key=sizes.__getitem__):
            pattern[available[pos - 1]], space = divmod(
                space, sizes[available[pos - 1]]
            )
        limiting_idx = min(
            np.flatnonzero(pattern), key=lambda i: remaining[i] / pattern[i]
        )
        usage[pattern_idx] = max(remaining[limiting_idx] / pattern[limiting_idx], 0)
        remaining -= usage[pattern_idx] * pattern
        available.remove(limiting_idx)
    return patterns, usage


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination.

    Avoids ``np.linalg.inv``, which can deadlock in OpenBLAS after the fork that starts the JVM.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for column in range(len(matrix)):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        augmented[[column, pivot]] = augmented[[pivot, column]]
        pivot_row = augmented[column] / augmented[column, column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, len(matrix) :].copy()


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by the revised simplex method, returning patterns and their fractional sequence counts.

    Removing a chunk from a pattern gives another valid pattern, so ``demand`` is met exactly without surplus columns.
    """
    # Perturb the demand slightly to prevent cycling on degenerate vertices.
    demand = demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    patterns, usage = _greedy_basis(sizes, demand, capacity)
    basis_inv = _inverse(patterns.T)
    lower_bound = demand @ sizes / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        duals = basis_inv.sum(axis=0)
        candidates, values = price_patterns(sizes, duals, capacity)
        lower_bound = max(lower_bound, usage.sum() / values.max())
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for candidate in candidates[np.argsort(-values, kind="stable")]:
            gain = candidate @ duals - 1
            if gain <= _OPTIMALITY_GAP / 2:
                continue
            nonzero = np.flatnonzero(candidate)
            direction = basis_inv[:, nonzero] @ candidate[nonzero]
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[(usage[eligible] / direction[eligible]).argmin()]
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            duals -= gain * pivot_row
            patterns[leaving], basis_inv[leaving], usage[leaving] = (
                candidate,
                pivot_row,
                step,
            )
    return patterns.astype(np.int64), usage


def _fill_slots(
    slots: list[int], copies: int, capacity: int, remaining: Counter
) -> Iterator[tuple[Counter, int]]:
    """Fill up to ``copies`` sequences, removing their chunks from ``remaining``, and yield (pattern, count) pairs.

    Each slot takes the longest chunk that fits, including space that rounding left unused in earlier slots, and any
    trailing space is then filled. The remaining chunks only get shorter, so they still fit the other patterns.
    """
    while copies:
        lengths, pattern, used = sorted(remaining), Counter(), 0
        for limit in chain(accumulate(slots), repeat(capacity)):
            if pos := bisect_right(lengths, limit - used):
                length = lengths[pos - 1]
                pattern[length] += 1
                used += length
                if pattern[length] == remaining[length]:
                    del lengths[pos - 1]
            elif limit == capacity:
                break
        if not pattern:
            return
        repeats = min(
            copies, *(remaining[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        copies -= repeats
        yield pattern, repeats


def _best_fit(remaining: Counter, capacity: int) -> PackingPlan:
    """Pack the few chunks left over after rounding, using best-fit decreasing."""
    patterns, open_bins = [], []
    for length in sorted(remaining.elements(), reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(patterns)))
            patterns.append(Counter())
        space, pattern_idx = open_bins.pop(pos)
        patterns[pattern_idx][length] += 1
        insort(open_bins, (space - length, pattern_idx))
    return [(pattern, 1) for pattern in patterns]


def plan_sequences(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Return exact-length patterns and their sequence counts, covering every chunk in ``histogram`` exactly once."""
    remaining, plan = Counter(histogram), []
    if not remaining:
        return plan
    class_width = -(-capacity // _MAX_SIZE_CLASSES)
    scaled_capacity = capacity // class_width
    demand = Counter()
    for length, count in remaining.items():
        demand[min(-(-length // class_width), scaled_capacity)] += count
    sizes = np.array(sorted(demand))
    patterns, usage = solve_relaxation(
        sizes, np.array([demand[size] for size in sizes], float), scaled_capacity
    )
    slot_lengths = np.where(sizes == scaled_capacity, capacity, sizes * class_width)
    for pattern, copies in zip(patterns, usage.astype(np.int64).tolist()):
        plan.extend(
            _fill_slots(
                np.repeat(slot_lengths, pattern)[::-1].tolist(),
                copies,
                capacity,
                remaining,
            )
        )
    return plan + _best_fit(remaining, capacity)


def _split(length: int, capacity: int) -> list[int]:
    """Split ``length`` at the largest power-of-two fraction of ``capacity`` below it, since those sizes pack well."""
    split_point = next(
        capacity >> shift
        for shift in range(capacity.bit_length())
        if capacity >> shift < length
    )
    return [split_point, length - split_point]


def plan_with_cuts(
    histogram: dict[int, int], capacity: int, min_fill: float
) -> tuple[dict[int, list[int]], PackingPlan]:
    """Return a mapping from each split length to its parts, and the packing plan for the resulting chunks.

    While the plan has too much padding, split the longest chunk of each underfilled pattern and replan.
    """
    splits = {length: [length] for length in histogram}
    total_tokens = sum(length * count for length, count in histogram.items())
    while True:
        length_counts = Counter()
        for length, count in histogram.items():
            for part in splits[length]:
                length_counts[part] += count
        plan = plan_sequences(length_counts, capacity)
        to_split = {
            max(pattern)
            for pattern, _ in plan
            if sum(pattern.elements()) < min_fill * capacity
        } - {1}
        if not to_split or total_tokens >= min_fill * capacity * (
            sum(copies for _, copies in plan) - 2
        ):
            return {
                length: parts for length, parts in splits.items() if len(parts) > 1
            }, plan
        for length, parts in splits.items():
            splits[length] = [
                n
                for part in parts
                for n in (_split(part, capacity) if part in to_split else [part])
            ]
