"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints that identical windows always share."""

from typing import NamedTuple

import numpy as np

from fadeaway.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_size,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

_PAGE_WINDOWS = 2**12
_BATCH_BYTES = 2**17


class Anchors(NamedTuple):
    """Runs of consecutive windows that share a ``key``, each with its ``text`` index, ``start`` and window ``count``.

    ``recurs`` flags runs in which the minimum-hash n-gram repeats. Only those runs can contain duplicate windows.
    """

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    recurs: np.ndarray

    @property
    def page(self) -> np.ndarray:
        """The page index of each run. Long texts are split into pages, and runs never cross a page boundary."""
        return self.start // _PAGE_WINDOWS


def _smallest_gram_hashes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum n-gram hash and whether its last n-gram has that hash (n is 2/5 of the window)."""
    ngram_size = max(window_size * 2 // 5, 1)
    span = min(ngram_size, 8)
    words = np.ndarray(
        len(data) - span + 1,
        "<u8",
        np.append(data, np.zeros(8, np.uint8)),
        strides=(1,),
    )
    hashes = (words << 8 * (8 - span)) * GOLDEN_GAMMA
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = (hashes[:-step] + (hashes[step:] ^ hashes[step:] >> 29)) * GOLDEN_GAMMA
        span += step
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    last_hashes = hashes[ngrams_per_window - 1 :]
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes, hashes == last_hashes


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Assign every window of ``window_size`` bytes within a text to exactly one run. Identical windows share a key."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    page_offsets = lengths_to_offsets(-(-window_counts // _PAGE_WINDOWS))
    text_ids = offsets_to_parent_indices(page_offsets)
    page_starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - page_offsets[text_ids]) * _PAGE_WINDOWS
    )
    page_ends = np.minimum(
        page_starts + _PAGE_WINDOWS, offsets[text_ids] + window_counts[text_ids]
    )
    results = [(np.empty(0, np.uint64), *np.empty((3, 0), np.int64), np.empty(0, bool))]
    for batch in slice_by_size(page_ends - page_starts, _BATCH_BYTES):
        base = page_starts[batch.start]
        keys, last_is_min = _smallest_gram_hashes(
            data[base : page_ends[batch.stop - 1] + window_size - 1], window_size
        )
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_boundary[page_starts[batch] - base] = is_boundary[
            page_ends[batch] - base
        ] = True
        bounds = np.flatnonzero(is_boundary) + base
        page_ids = np.searchsorted(page_starts[batch], bounds[:-1], "right") - 1
        in_page = bounds[:-1] < page_ends[batch][page_ids]
        starts = bounds[:-1][in_page]
        run_text_ids = text_ids[batch][page_ids[in_page]]
        recurs = np.logical_or.reduceat(
            last_is_min & ~is_boundary[:-1], bounds[:-1] - base
        )[in_page]
        results.append(
            (
                mix64(keys[starts - base]),
                run_text_ids,
                starts - offsets[run_text_ids],
                np.diff(bounds)[in_page],
                recurs,
            )
        )
    return Anchors(*map(np.concatenate, zip(*results)))
