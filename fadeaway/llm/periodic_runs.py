"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run is a maximal span of words that repeats at its smallest period. Short periods are found by comparing the text
with itself at each lag. Longer periods are found by seed-and-extend at doubling scales: within a run, windows one
period apart have the same minimizer, so the distance between equal minimizers gives a candidate period. Comparing
the words themselves then extends the seed to the exact run.

Every run is found, and every reported run is verified. A text of n words costs about n log n, regardless of content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fadeaway.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from fadeaway.llm.frames import BATCH_BYTES, map_texts
from fadeaway.llm.words import Words, split_words

# Periods up to this are scanned directly, as they are too short for minimizers to save work. Must be a power of two.
_SCANNED_PERIODS = 32
_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
)

# A 3 x n matrix whose rows are the starts, lengths and periods of n spans.
RunArray = np.ndarray


@dataclass(frozen=True)
class RepetitionRule:
    """Thresholds for a run: at least ``min_words`` words and at least ``min_repeats`` periods long."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError(
                "min_repeats must be at least 3, or a run need not hold two equal minimizers."
            )

    def select(
        self, starts: np.ndarray, match_lengths: np.ndarray, periods: np.ndarray | int
    ) -> RunArray:
        """Return the spans that meet both thresholds.

        ``match_lengths`` counts the consecutive words in each span that equal the word one period later.
        """
        lengths = match_lengths + periods
        periods = np.broadcast_to(periods, starts.shape)
        long_enough = lengths >= np.maximum(self.min_words, self.min_repeats * periods)
        return np.stack(
            [starts[long_enough], lengths[long_enough], periods[long_enough]]
        )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2] - edges[0::2]


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted, distinct positions of the minimum hash in each sliding ``window``, leftmost on ties."""
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima[run_start_mask(minima)] & position_mask).astype(np.int64)


def _find_seeds(
    ngram_hashes: np.ndarray, scale: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizers whose n-gram recurs at a distance in ``(scale / 2, scale]``, and those distances.

    An n-gram is at least one period long, so within a run it cannot recur less than one period later.
    """
    minimizers = find_minimizers(ngram_hashes, window)
    minimizers = minimizers[np.argsort(ngram_hashes[minimizers], kind="stable")]
    distance = np.diff(minimizers)
    is_seed = (
        (np.diff(ngram_hashes[minimizers]) == 0)
        & (distance > scale // 2)
        & (distance <= scale)
    )
    positions = minimizers[:-1][is_seed]
    periods = distance[is_seed]
    order = np.lexsort((positions, periods))
    return positions[order], periods[order]


def _extend_seeds(
    codes: np.ndarray,
    positions: np.ndarray,
    periods: np.ndarray,
    scale: int,
    window: int,
) -> tuple:
    """Compare the words around each chain of overlapping seeds. A run ends within a window of its outermost seeds."""
    is_chain_start = run_start_mask(periods) | (np.diff(positions, prepend=0) > scale)
    periods = periods[is_chain_start]
    scan_starts = np.maximum(positions[is_chain_start] - window, 0)
    scan_lengths = (
        np.minimum(
            positions[np.roll(is_chain_start, -1)] + scale + window,
            len(codes) - periods,
        )
        - scan_starts
    )
    indices = concat_ranges(scan_starts, scan_lengths)
    lags = periods.repeat(scan_lengths)
    is_match = codes[indices] == codes[indices + lags]
    is_match[scan_lengths.cumsum() - 1] = False
    starts, match_lengths = _find_true_runs(is_match)
    return indices[starts], match_lengths, lags[starts]


def _find_long_period_runs(
    codes: np.ndarray, offsets: np.ndarray, rule: RepetitionRule
) -> Iterator[RunArray]:
    """Yield runs at doubling scales, searching only the texts long enough to contain a run at each scale."""
    ngram_hashes = mix64(codes.astype(np.uint64))
    ngram_size = 1
    source_indices = np.arange(len(codes))
    sizes = np.diff(offsets)
    scale = 2 * _SCANNED_PERIODS
    while (long_enough := sizes > rule.min_repeats * scale // 2).any():
        if not long_enough.all():
            mask = long_enough.repeat(sizes)
            codes = codes[mask]
            ngram_hashes = ngram_hashes[mask]
            source_indices = source_indices[mask]
            sizes = sizes[long_enough]
        while ngram_size < scale:
            ngram_hashes[:-ngram_size] = mix64(
                ngram_hashes[:-ngram_size] * GOLDEN_GAMMA + ngram_hashes[ngram_size:]
            )
            ngram_size *= 2
        # The shortest run at this scale must contain two full windows of n-grams, one period apart.
        window = min(max((rule.min_repeats - 3) * scale // 2, 1), scale)
        positions, periods = _find_seeds(ngram_hashes, scale, window)
        if len(positions):
            starts, match_lengths, periods = _extend_seeds(
                codes, positions, periods, scale, window
            )
            yield rule.select(source_indices[starts], match_lengths, periods)
        scale *= 2


def find_word_runs(words: Words, rule: RepetitionRule) -> RunArray:
    """Return all runs in all texts, sorted by start and then period. Starts are word indices into the whole batch."""
    text_indices = np.arange(len(words.offsets))
    # Append a unique sentinel to each text so that runs cannot cross text boundaries.
    codes = np.insert(words.codes, words.offsets[1:], -text_indices[1:])
    offsets = words.offsets + text_indices
    lags = range(1, _SCANNED_PERIODS + 1)
    short_period_runs = (
        rule.select(*_find_true_runs(codes[lag:] == codes[:-lag]), lag) for lag in lags
    )
    runs = np.hstack(
        [*short_period_runs, *_find_long_period_runs(codes, offsets, rule)]
    )
    # Multiples of a run's period produce the same span, so deduplicate and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_start_mask(runs[0], runs[1])]
    runs[0] -= np.searchsorted(offsets, runs[0], "right") - 1
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _build_keep_mask(runs: RunArray, count: int) -> np.ndarray:
    start, length, period = runs
    deltas = np.bincount(start + period, minlength=count + 1) - np.bincount(
        start + length, minlength=count + 1
    )
    return deltas[:-1].cumsum() == 0


def _join_kept_words(words: Words, kept: np.ndarray) -> pa.Array:
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(kept)[words.offsets],
        words.vocabulary.take(words.codes[kept]),
    )
    return pc.binary_join(word_lists, pa.scalar(" ", words.vocabulary.type))


def _remove_words(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    """Remove words where ``kept`` is false, with their preceding whitespace. A text's first word is always kept."""
    data, offsets = get_binary_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.append(is_word_byte, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    dropped = np.flatnonzero(~kept)
    byte_mask = np.ones(len(data), bool)
    byte_mask[
        concat_ranges(
            word_ends[dropped - 1], word_ends[dropped] - word_ends[dropped - 1]
        )
    ] = False
    return to_binary_array(
        data[byte_mask], lengths_to_offsets(byte_mask)[offsets]
    ).cast(pa.string())


def find_runs_in_batch(
    texts: pa.Array, rule: RepetitionRule, keep_spacing: bool
) -> pa.StructArray:
    """Compute the `find_runs` result for one Arrow batch of texts."""
    words = split_words(texts)
    start, length, period = runs = find_word_runs(words, rule)
    run_offsets = np.searchsorted(start, words.offsets)
    run_structs = to_struct_array(
        start=start - words.offsets[:-1].repeat(np.diff(run_offsets)),
        length=length,
        period=period,
    )
    keep_mask = _build_keep_mask(runs, len(words.codes))
    collapsed = (
        _remove_words(texts, keep_mask)
        if keep_spacing
        else _join_kept_words(words, keep_mask)
    )
    return to_struct_array(
        runs=pa.ListArray.from_arrays(run_offsets, run_structs), collapsed=collapsed
    )


def find_runs(
    text: Column | str,
    rule: RepetitionRule = RepetitionRule(),
    keep_spacing: bool = True,
) -> Column:
    """Return a struct of the text's ``runs`` and the ``collapsed`` text, which omits each run after its first period.

    Words are split on ASCII whitespace and compared without normalization. A run's ``start`` is the index of its first
    word, and its ``length`` and ``period`` are in words. Runs may nest and overlap, and are sorted by start and then
    period. If ``keep_spacing`` is false, the remaining words are joined with single spaces.

    A null or empty text has no runs and collapses to an empty string. Each text is processed whole regardless of
    length, using about twenty times its size in memory. No shuffle is needed and the result depends only on the text,
    so duplicate rows get the same result, other columns are ignored and empty input gives empty output.
    """
    return map_texts(
        text,
        lambda texts: find_runs_in_batch(texts, rule, keep_spacing),
        _RESULT_SCHEMA,
        BATCH_BYTES // 2,
    )
