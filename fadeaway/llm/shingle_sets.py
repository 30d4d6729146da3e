"""Word shingle sets and exact Jaccard similarity verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fadeaway.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from fadeaway.llm.set_sketch import estimate_similarity
from fadeaway.llm.words import shingles, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    The sketch has ``bands`` LSH bands of ``band_registers`` registers each. With the defaults, the probability that
    a pair shares no band is 3e-6 at the threshold and below 1e-8 at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a pair to be verified: five standard errors below the threshold."""
        threshold = self.percent / 100
        return (
            threshold
            - 5 * math.sqrt(threshold * (1 - threshold) / self.registers)
            - 1 / self.registers
        )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each ASCII-lowercased text, and the per-text offsets.

    A text with fewer than ``shingle_size`` words produces one shingle of all its words, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    hashes, offsets = shingles(word_hashes, padded_offsets, range(shingle_size))
    is_first = ~pd.Index(
        hashes + offsets_to_parent_indices(offsets).astype(np.uint64) * GOLDEN_GAMMA
    ).duplicated()
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def find_tile_edges(
    labels: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    sketches: np.ndarray,
    shingle_sets: tuple[np.ndarray, np.ndarray],
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Compare query texts with candidate texts and yield the fewest edges that connect the labels of all matches.

    Pairs already in the same component are skipped. The rest are filtered by sketch estimate, then verified exactly.
    """
    elements, offsets = shingle_sets
    labels = labels.copy()
    sizes = np.diff(offsets)
    codes = None
    for query in np.flatnonzero(is_query):
        candidates = np.flatnonzero(is_candidate & (labels != labels[query]))
        candidates = candidates[
            (candidates > query) | ~(is_query[candidates] & is_candidate[query])
        ]
        estimates = estimate_similarity(
            sketches[query], sizes[query], sketches[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= config.lowest_estimate]
        if not len(candidates):
            continue
        if codes is None:
            codes, uniques = pd.factorize(elements)
        in_query = np.zeros(len(uniques), bool)
        in_query[codes[offsets[query] : offsets[query + 1]]] = True
        overlap = list_sums(
            in_query[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        matches = candidates[
            100 * overlap
            >= config.percent * (sizes[query] + sizes[candidates] - overlap)
        ]
        for label in set(labels[matches].tolist()):
            yield int(labels[query]), label
            labels[labels == label] = labels[query]
