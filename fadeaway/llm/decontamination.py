"""Detection of benchmark items that have leaked into documents, verbatim or lightly edited.

A sliding window of each item's size is applied at every position of a text. Its SimHash is looked up among items
of that size, and each candidate is verified by exact weighted Jaccard similarity over word shingles. Windows with
too little weight in benchmark shingles to reach the threshold are pruned before fingerprinting, with no loss of recall.
The benchmark is broadcast in bounded-size shards. Shingle weights are global, so sharding does not affect results.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    find_matching_indices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
    to_struct_array,
)
from fadeaway.llm.frames import join_to_documents, digest, map_texts, share
from fadeaway.llm.simhash import HammingIndex, compute_window_fingerprints
from fadeaway.llm.words import split_normalized_words, shingles
from fadeaway.workspace import materialize

_LEAKS_SCHEMA = "array<struct<similarity double, item_id bigint, first_word bigint>>"
_PREFILTER_BITS = 24
# Weights are indexed by this many leading bits of the shingle hash, so the table is small for any benchmark.
_WEIGHT_BITS = 22
_FULL_WEIGHT = 16
# Number of shingles, summed over windows, to fingerprint per batch.
_WINDOW_BATCH = 2**15


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for the benchmark leak search.

    A window matches an item if their fingerprints are within Hamming distance ``radius`` and their similarity is at
    least ``threshold``. The benchmark is indexed in shards of about ``part_bytes`` of text, and each shard requires
    one pass over the documents.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    radius: int = 20
    blocks: int = 7
    part_bytes: int = 16 * 2**20


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_normalized_words(texts, by_character=True)
    return shingles(words.hashes(), words.offsets, range(width))


def compute_shingle_weights(items: DataFrame, width: int) -> np.ndarray:
    """Build the lookup table of IDF-style shingle weights, which downweights template boilerplate.

    A shingle in at most one item has full weight. Otherwise its weight decreases with the log of its item count.
    """

    def to_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = _extract_shingles(texts, width)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    hashed = items.select(
        F.explode(
            F.array_distinct(map_texts("text", to_shingles, "array<bigint>"))
        ).alias("shingle")
    )
    shared_counts = hashed.groupBy("shingle").count().filter("count > 1")
    bucket_counts = (
        shared_counts.groupBy(F.shiftrightunsigned("shingle", 64 - _WEIGHT_BITS))
        .max("count")
        .toArrow()
    )
    buckets, counts = (column.to_numpy() for column in bucket_counts.columns)
    weight_table = np.full(2**_WEIGHT_BITS, _FULL_WEIGHT, np.uint8)
    weight_table[buckets] = np.ceil(_FULL_WEIGHT / (1 + np.log(counts)))
    return weight_table


class BenchmarkIndex:
    """Shingle and fingerprint index for one benchmark shard, using the ``weight_table`` of the whole benchmark."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        config: LeakSearchConfig,
        weight_table: np.ndarray,
    ):
        self.search = config
        self.item_ids = item_ids
        self.weight_table = weight_table
        self.shingles, self.offsets = self.shingles_of(texts)
        sizes = np.diff(self.offsets)
        item_indices = offsets_to_parent_indices(self.offsets)
        order = np.lexsort((item_indices, sizes[item_indices], self.shingles))
        sorted_shingles = self.shingles[order]
        item_indices = item_indices[order]
        distinct_mask = run_start_mask(sorted_shingles, sizes[item_indices])
        self.sized_shingles = sorted_shingles[distinct_mask]
        self.sizes = sizes[item_indices][distinct_mask]
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[self.shingles >> (64 - _PREFILTER_BITS)] = True
        self.weights = self.weights_of(self.shingles)
        batches = np.array_split(
            np.arange(len(sizes)), len(self.shingles) // _WINDOW_BATCH + 1
        )
        simhashes = [
            compute_window_fingerprints(
                self.shingles, self.weights, self.offsets[b], sizes[b]
            )
            for b in batches
        ]
        self.hamming = HammingIndex(
            np.concatenate(simhashes), sizes, config.radius, config.blocks
        )

    def shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _extract_shingles(texts, self.search.shingle_words)

    def weights_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.weight_table[hashes >> (64 - _WEIGHT_BITS)].astype(np.int64)

    def _find(
        self, sorted_shingles: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self.sieve[hashes >> (64 - _PREFILTER_BITS)])
        candidate_indices, shingle_indices = find_matching_indices(
            sorted_shingles, hashes[candidates]
        )
        return candidates[candidate_indices], shingle_indices

    def _windows(
        self, hashes: np.ndarray, weights: np.ndarray, doc_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (size, start positions) batches of all windows that could reach the threshold for a same-size item."""
        positions, shingle_indices = self._find(self.sized_shingles, hashes)
        order = np.argsort(self.sizes[shingle_indices], kind="stable")
        positions = positions[order]
        sizes = self.sizes[shingle_indices][order]
        cum_weight = lengths_to_offsets(weights)
        bounds = run_offsets(sizes)
        for run_start, run_end in zip(bounds, bounds[1:]):
            size, hits = int(sizes[run_start]), positions[run_start:run_end]
            num_new_windows = np.minimum(np.diff(hits, prepend=-1), size)
            starts = concat_ranges(hits - num_new_windows + 1, num_new_windows)
            starts = starts[starts + size <= len(hashes)]
            cum_overlap = lengths_to_offsets(weights[hits])
            overlap = (
                cum_overlap[np.searchsorted(hits, starts + size)]
                - cum_overlap[np.searchsorted(hits, starts)]
            )
            meets_threshold = (
                overlap / (cum_weight[starts + size] - cum_weight[starts])
                >= self.search.threshold
            )
            starts = starts[
                meets_threshold & (doc_idx[starts] == doc_idx[starts + size - 1])
            ]
            batch_size = _WINDOW_BATCH // size + 1
            yield from (
                (size, starts[i : i + batch_size])
                for i in range(0, len(starts), batch_size)
            )

    def _similarity(
        self, item_idx: int, hashes: np.ndarray, weights: np.ndarray
    ) -> float:
        item_slice = slice(self.offsets[item_idx], self.offsets[item_idx + 1])
        intersection = Counter(self.shingles[item_slice].tolist()) & Counter(
            hashes.tolist()
        )
        weight_by_shingle = dict(zip(hashes.tolist(), weights.tolist()))
        overlap = sum(
            weight_by_shingle[shingle] * count
            for shingle, count in intersection.items()
        )
        return overlap / (weights.sum() + self.weights[item_slice].sum() - overlap)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's matching items with their most similar window, breaking ties by earliest position."""
        hashes, offsets = self.shingles_of(texts)
        weights = self.weights_of(hashes)
        doc_idx = offsets_to_parent_indices(offsets)
        best_matches = {}
        for size, starts in self._windows(hashes, weights, doc_idx):
            sizes = np.full(len(starts), size)
            windows, items = self.hamming.search(
                compute_window_fingerprints(hashes, weights, starts, sizes), sizes
            )
            for start, item_idx in zip(starts[windows].tolist(), items.tolist()):
                similarity = self._similarity(
                    item_idx,
                    hashes[start : start + size],
                    weights[start : start + size],
                )
                pair = int(doc_idx[start]), item_idx
                if (
                    similarity >= self.search.threshold
                    and similarity > best_matches.get(pair, (0,))[0]
                ):
                    best_matches[pair] = similarity, start - offsets[doc_idx[start]]
        matches = np.array(
            [(*pair, *best_matches[pair]) for pair in sorted(best_matches)]
        ).reshape(-1, 4)
        match_doc_idx, item_idx, _, first_word = matches.astype(np.int64).T
        structs = to_struct_array(
            similarity=matches[:, 2],
            item_id=self.item_ids.take(item_idx),
            first_word=first_word,
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(match_doc_idx, minlength=len(texts))),
            structs,
        )


def _iter_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one column of leaks per benchmark shard. An item shorter than a shingle is treated as a single shingle."""

    def get_widths(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.minimum(
                np.diff(split_normalized_words(texts, by_character=True).offsets),
                config.shingle_words,
            )
        )

    deduplicated = benchmark.selectExpr(
        "bigint(item_id)", "make_valid_utf8(coalesce(text, '')) AS text"
    ).distinct()
    items = materialize(
        deduplicated.withColumn("width", map_texts("text", get_widths, "bigint"))
    ).filter("width > 0")
    weight_table = compute_shingle_weights(items, config.shingle_words)
    for width, total_bytes in sorted(
        items.groupBy("width").agg(F.expr("sum(octet_length(text) + 8)")).collect()
    ):
        num_shards = total_bytes // config.part_bytes + 1
        for i in range(num_shards):
            shard = items.filter(
                f"width = {width} AND pmod(xxhash64(item_id, text), {num_shards}) = {i}"
            ).drop("width")
            item_ids, texts = (
                column.combine_chunks() for column in shard.toArrow().columns
            )
            index = BenchmarkIndex(
                item_ids, texts, replace(config, shingle_words=width), weight_table
            )
            yield _build_leak_column(share(items.sparkSession, index))


def _build_leak_column(index: Broadcast) -> Column:
    return map_texts("text", lambda batch: index.value.leaks(batch), _LEAKS_SCHEMA)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    name: str = "leaks",
) -> DataFrame:
    """Add an array column ``name`` with the ``similarity``, ``item_id`` and ``first_word`` of each leaked item.

    Leaks are sorted by similarity and then item id, both descending. Case and punctuation are ignored, and in scripts
    without spaces each character is a word. Items shorter than a shingle only match verbatim, and items without
    words never match. Benchmark items are deduplicated, and those without an id are reported with a null id.

    All input rows are preserved, including duplicates and texts of any length. A null or empty text has no leaks.
    """
    leak_cols = list(_iter_leak_columns(benchmark, config))
    empty_array = F.array().cast(_LEAKS_SCHEMA)
    if len(leak_cols) <= 1:
        return docs.withColumn(
            name, F.sort_array(leak_cols[0], asc=False) if leak_cols else empty_array
        )
    # Scan the documents once per shard and materialize only the matches.
    shard_matches = (
        docs.select(digest("text").alias("digest"), F.explode(leaks).alias("leak"))
        for leaks in leak_cols
    )
    all_matches = reduce(
        DataFrame.union, (materialize(df.distinct()) for df in shard_matches)
    )
    merged = all_matches.groupBy("digest").agg(
        F.sort_array(F.collect_list("leak"), asc=False).alias(name)
    )
    return join_to_documents(docs, merged, {"digest": digest("text")}).withColumn(
        name, F.coalesce(name, empty_array)
    )
