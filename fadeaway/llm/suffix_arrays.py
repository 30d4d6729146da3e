"""Per-shard suffix arrays, sorted only to the required match length, and merging of their sorted runs."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fadeaway.llm.arrays import run_start_mask


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data`` sorted by their first ``depth`` bytes, zero-padded past the end.

    Ties are ordered by position. Uses Larsson-Sadakane prefix doubling: a suffix's rank is the start index of its
    group, each round sorts the groups by the rank at a later offset, and fully sorted suffixes are then skipped.
    """
    # An extra all-zero sentinel suffix reserves rank 0 for everything past the end of the data.
    size = len(data) + 1
    position_bits = size.bit_length()
    sorted_depth = min((63 - position_bits) // 8, depth)
    padded = np.append(data, np.zeros(sorted_depth, np.uint8))
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys <<= 8
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        if keys.max() >> (63 - position_bits):
            order = np.argsort(keys, kind="stable")
            keys, suffixes = keys[order], suffixes[order]
        else:
            # Sorting keys with the positions packed into their low bits is several times faster than argsort.
            packed = np.sort(keys << position_bits | suffixes)
            keys = packed >> position_bits
            suffixes = packed & 2**position_bits - 1
        suffix_array[slots] = suffixes
        if sorted_depth == depth:
            break
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = group_ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[unsorted] << position_bits | rank[step:][suffixes]
        sorted_depth += step
    return suffix_array[suffix_array < len(data)]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth`` bytes.

    As in Kasai's algorithm, values are derived incrementally in text order: when a suffix and its predecessor in
    ``suffix_array`` both advance past a matching byte, the LCP decreases by one. Only the ends of such runs need a
    direct byte comparison.
    """
    size = len(data)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array[:-1])
    padded = np.append(data, np.zeros(depth, np.uint8))
    continues_run = (np.diff(predecessor) == 1) & (data == padded[predecessor])[:-1]
    run_ends = np.flatnonzero(np.append(~continues_run, True))
    # Zero-copy view of the eight bytes at each position as a uint64.
    words = np.ndarray(
        size + depth, "<u8", np.append(padded, np.zeros(8, np.uint8)), strides=(1,)
    )
    match_lengths = np.zeros(len(run_ends), np.int64)
    active = np.arange(len(run_ends))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[offset:][run_ends[active]]
            ^ words[offset:][predecessor[run_ends[active]]]
        )
        match_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[diff_bits == 0]
    match_ends = np.repeat(run_ends + match_lengths, np.diff(run_ends, prepend=-1))
    lcp = np.minimum(match_ends - np.arange(size), depth)[suffix_array]
    lcp[:1] = 0
    return lcp


def extract_substrings(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``length`` bytes starting at each position as fixed-width strings."""
    return sliding_window_view(data, length)[positions].view(f"S{length}").ravel()


def _merge_two(
    left: tuple, right: tuple, duplicate_ranks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    (strings, ranks), (other_strings, other_ranks) = left, right
    idx = np.searchsorted(strings, other_strings)
    matched = strings[np.minimum(idx, len(strings) - 1)] == other_strings
    duplicate_ranks.append(np.maximum(ranks[idx[matched]], other_ranks[matched]))
    ranks = ranks.copy()
    ranks[idx[matched]] = np.minimum(ranks[idx[matched]], other_ranks[matched])
    return np.insert(strings, idx[~matched], other_strings[~matched]), np.insert(
        ranks, idx[~matched], other_ranks[~matched]
    )


def merge_runs(runs: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Merge sorted runs of distinct strings and their ranks pairwise, using binary search.

    Returns the ranks of the duplicates: strings that also appear in another run with a lower rank.
    """
    duplicate_ranks = [np.empty(0, np.int64)]
    while len(runs) > 1:
        unpaired = runs[len(runs) - len(runs) % 2 :]
        runs = [
            *(
                _merge_two(left, right, duplicate_ranks)
                for left, right in zip(runs[::2], runs[1::2])
            ),
            *unpaired,
        ]
    return np.concatenate(duplicate_ranks)
