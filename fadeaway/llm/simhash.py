"""SimHash fingerprints of sliding windows (Charikar, 2002), and multi-index Hamming search (Norouzi et al., 2012)."""

import numpy as np

from fadeaway.llm.arrays import find_matching_indices, concat_ranges

BITS = 64


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of ``hashes`` by a strict per-bit majority vote with integer weights."""
    covered_idx = np.unique(concat_ranges(starts, sizes))
    bits = np.unpackbits(hashes[covered_idx].view(np.uint8)).reshape(-1, BITS)
    prefix_sums = np.zeros((len(covered_idx) + 1, BITS), np.int32)
    np.cumsum(
        (2 * bits.astype(np.int32) - 1) * weights[covered_idx, None].astype(np.int32),
        axis=0,
        out=prefix_sums[1:],
    )
    start_idx = np.searchsorted(covered_idx, starts)
    return np.packbits(
        prefix_sums[start_idx + sizes] - prefix_sums[start_idx] > 0
    ).view(np.uint64)


class HammingIndex:
    """An index for finding all fingerprints in a group within Hamming distance ``radius`` of a query.

    Fingerprints are split into ``blocks`` blocks. Two fingerprints that differ in at most ``radius`` bits differ in
    at most ``radius // blocks`` bits of some block, so probing each block to that distance has no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, blocks: int
    ):
        if not 4 <= blocks <= BITS:
            raise ValueError(f"blocks must be between 4 and {BITS}.")
        self.fingerprints = fingerprints
        self.radius = radius
        self.edges = [BITS * block // blocks for block in range(blocks + 1)]
        self.tables = []
        for block in range(blocks):
            keys = self._keys(fingerprints, groups, block)
            order = np.argsort(keys)
            flip_masks = np.arange(2 ** (self.edges[block + 1] - self.edges[block]))
            self.tables.append(
                (
                    keys[order],
                    order,
                    flip_masks[np.bitwise_count(flip_masks) <= radius // blocks],
                )
            )

    def _keys(
        self, fingerprints: np.ndarray, groups: np.ndarray, block: int
    ) -> np.ndarray:
        width = self.edges[block + 1] - self.edges[block]
        return groups << width | (
            fingerprints >> self.edges[block] & 2**width - 1
        ).astype(np.int64)

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all distinct matching pairs."""
        pairs = []
        for block, (keys, order, flip_masks) in enumerate(self.tables):
            probe_idx, key_idx = find_matching_indices(
                keys,
                (self._keys(fingerprints, groups, block)[:, None] ^ flip_masks).ravel(),
            )
            query_idx = probe_idx // len(flip_masks)
            stored_idx = order[key_idx]
            within_radius = (
                np.bitwise_count(
                    fingerprints[query_idx] ^ self.fingerprints[stored_idx]
                )
                <= self.radius
            )
            pairs.append(
                query_idx[within_radius] * len(self.fingerprints)
                + stored_idx[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))
