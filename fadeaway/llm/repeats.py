"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

Comparing every pair of shards would be quadratic, so the data is partitioned to co-locate equal windows:

1. Every window has an anchor, which equal windows share. Windows whose anchor occurs once in the corpus cannot be
   duplicates. The rest are routed, as excerpts, to the shard of one page that contains the anchor.
2. Each shard builds a suffix array over its excerpts. Adjacent suffixes whose common prefix covers a full window
   match, and all but the earliest occurrence are marked as repeats.
3. An anchor that is too frequent for one shard is salted across several lanes. The sorted windows that remain in
   each lane are then merged across shards by binary search.

Hashes are only used for partitioning. Matches are always determined by comparing the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.anchors import Anchors, find_anchors
from fadeaway.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    list_sums,
    mix64,
    run_start_mask,
    run_offsets,
)
from fadeaway.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    BlockResponses,
    process_requests,
    build_responses,
    unpack_records,
)
from fadeaway.llm.frames import (
    Materializer,
    join_to_documents,
    map_groups,
    scratch_tables,
)
from fadeaway.llm.suffix_arrays import (
    build_lcp_array,
    merge_runs,
    extract_substrings,
    build_suffix_array,
)

_ANCHOR_STATS_DTYPE = np.dtype([("key", "<u8"), ("page", "<u4"), ("runs", "<u4")])
_ROUTE_DTYPE = np.dtype([("page", "<u4"), ("lanes", "<u4")])
_POSITION_DTYPE = np.dtype([("rank", "<i8"), ("tie", "<i8"), ("start", "<i8")])
_EXCERPT_SCHEMA = (
    "shard bigint, split boolean, rank bigint, tie bigint, start bigint, text binary"
)
_SHARD_RESULT_SCHEMA = "rank bigint, tie bigint, start bigint, stop bigint, meeting bigint, strings binary, places binary"
_SPAN_SCHEMA = "rank bigint, tie bigint, start bigint, stop bigint"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``window`` is the minimum repeat length in bytes; the other fields only affect performance."""

    window: int = 100
    lane_runs: int = 192
    shard_bytes: int = 2**18
    block_bytes: int = BLOCK_BYTES


def _hash_documents(rows: pa.RecordBatch) -> np.ndarray:
    return mix64(rows["rank"].to_numpy().view(np.uint64)) + rows["tie"].to_numpy().view(
        np.uint64
    )


def _aggregate_anchors(rows: pa.RecordBatch, anchors: Anchors) -> np.ndarray:
    """Return the run count and minimum page hash for each distinct anchor in a block."""
    order = np.argsort(anchors.key)
    bounds = run_offsets(anchors.key[order])
    page_hashes = mix64(
        _hash_documents(rows)[anchors.text] + anchors.page.astype(np.uint64)
    ).astype(np.uint32)
    run_counts = list_sums(anchors.recurs[order] + 1, bounds)
    columns = (
        anchors.key[order[bounds[:-1]]],
        np.minimum.reduceat(page_hashes[order], bounds[:-1]),
        run_counts,
    )
    return np.rec.fromarrays(columns, dtype=_ANCHOR_STATS_DTYPE)


def _assign_routes(requests: pa.Table, lane_runs: int) -> pa.Table:
    """Assign each anchor a target page and a power-of-two lane count, or zero lanes if it occurs only once."""
    anchor_stats = unpack_records(requests, _ANCHOR_STATS_DTYPE)
    order = np.argsort(anchor_stats["key"])
    bounds = run_offsets(anchor_stats["key"][order])
    run_counts = np.add.reduceat(
        anchor_stats["runs"][order], bounds[:-1], dtype=np.int64
    )
    page_hashes = np.minimum.reduceat(anchor_stats["page"][order], bounds[:-1])
    lane_counts = 2 ** np.clip(np.ceil(np.log2(run_counts / lane_runs)), 0, 31)
    routes = np.empty(len(anchor_stats), _ROUTE_DTYPE)
    routes["page"][order] = np.repeat(page_hashes * (run_counts > 1), np.diff(bounds))
    routes["lanes"][order] = np.repeat(lane_counts * (run_counts > 1), np.diff(bounds))
    return build_responses(requests, _ANCHOR_STATS_DTYPE, routes)


def _extract_excerpts(
    rows: pa.RecordBatch, responses: BlockResponses, window: int
) -> pa.Table:
    """Extract a block's candidate duplicates, coalescing adjacent runs with the same route into one excerpt."""
    data, offsets = get_binary_buffers(rows["text"])
    anchors = find_anchors(data, offsets, window)
    keys, inverse = np.unique(anchors.key, return_inverse=True)
    routes = responses.to(keys, _ROUTE_DTYPE)[inverse]
    bounds = run_offsets(anchors.text, anchors.page, routes["page"], routes["lanes"])
    is_routed = routes["lanes"][bounds[:-1]] > 0
    first = bounds[:-1][is_routed]
    last = bounds[1:][is_routed] - 1
    text_idx = anchors.text[first]
    start = anchors.start[first]
    routes = routes[first]
    stop = anchors.start[last] + anchors.count[last] + window - 1
    lane = (
        mix64(_hash_documents(rows)[text_idx] + start.astype(np.uint64))
        % routes["lanes"]
    )
    # Copy the excerpts to bytes because Arrow never releases a memoryview it has converted.
    excerpts = [
        data[begin:end].tobytes()
        for begin, end in zip(offsets[text_idx] + start, offsets[text_idx] + stop)
    ]
    return pa.table(
        {
            "shard": (lane << 32 | routes["page"]).view(np.int64),
            "split": routes["lanes"] > 1,
            "rank": rows["rank"].take(text_idx),
            "tie": rows["tie"].take(text_idx),
            "start": start,
            "text": pa.array(excerpts, pa.binary()),
        }
    )


def _merge_windows_into_spans(
    positions: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Merge each run of consecutive windows into one byte range. ``positions`` must be sorted."""
    bounds = run_offsets(
        positions["rank"],
        positions["tie"],
        positions["start"] - np.arange(len(positions)),
    )
    first = positions[bounds[:-1]]
    return {
        **{name: first[name] for name in _POSITION_DTYPE.names},
        "stop": first["start"] + np.diff(bounds) + window - 1,
    }


def _build_shard_result_batch(columns: dict) -> pa.RecordBatch:
    """Build a batch of spans or sorted runs, filling the missing schema columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrow_types = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = (field.split() for field in _SHARD_RESULT_SCHEMA.split(", "))
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(num_rows, arrow_types[dtype]))
            for name, dtype in fields
        }
    )


def _assign_merge_buckets(strings: np.ndarray, num_buckets: int) -> np.ndarray:
    byte_matrix = strings.view(np.uint8).reshape(len(strings), strings.itemsize)
    multipliers = mix64(
        np.arange(1, strings.itemsize + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (mix64(np.einsum("ij,j->i", byte_matrix, multipliers)) % num_buckets).astype(
        np.int64
    )


def _search_shard(
    excerpts: pa.RecordBatch, window: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's repeated spans, then sorted runs of the windows that may occur earlier in other shards."""
    excerpts = excerpts.sort_by([(name, "ascending") for name in _POSITION_DTYPE.names])
    rank, tie, start = (excerpts[name].to_numpy() for name in _POSITION_DTYPE.names)
    data, offsets = get_binary_buffers(excerpts["text"])

    def to_doc_positions(positions: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(offsets, positions, "right") - 1
        return np.rec.fromarrays(
            [rank[idx], tie[idx], start[idx] + positions - offsets[idx]],
            dtype=_POSITION_DTYPE,
        )

    # Each excerpt has two segments: valid window starts, then positions too close to the end for a full window.
    segment_lengths = np.column_stack(
        [np.diff(offsets) - window + 1, np.full(len(excerpts), window - 1)]
    ).ravel()
    suffix_array = build_suffix_array(data, window)
    is_full_window = np.repeat(np.tile([True, False], len(excerpts)), segment_lengths)[
        suffix_array
    ]
    is_earliest = run_start_mask(
        np.cumsum(build_lcp_array(data, suffix_array, window) < window)[is_full_window]
    )
    suffix_array = suffix_array[is_full_window]
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[suffix_array[~is_earliest]] = True
    is_boundary = run_start_mask(is_repeat)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_repeat_run = is_repeat[bounds[:-1]]
    first = to_doc_positions(bounds[:-1][is_repeat_run])
    spans = {name: first[name] for name in _POSITION_DTYPE.names}
    yield _build_shard_result_batch(
        spans | {"stop": first["start"] + np.diff(bounds)[is_repeat_run] + window - 1}
    )

    is_split = np.repeat(
        excerpts["split"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    candidates = suffix_array[is_earliest & is_split[suffix_array]]
    for chunk in np.array_split(candidates, len(candidates) // 2**16 + 1):
        strings = extract_substrings(data, chunk, window)
        buckets = _assign_merge_buckets(strings, num_buckets)
        order = np.argsort(buckets, kind="stable")
        runs = run_offsets(buckets[order])
        packed = {
            "strings": to_binary_array(strings[order], runs),
            "places": to_binary_array(to_doc_positions(chunk[order]), runs),
        }
        yield _build_shard_result_batch(
            {"meeting": buckets[order[runs[:-1]]], **packed}
        )


def _merge_shards(runs: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    positions = get_binary_buffers(runs["places"])[0].view(_POSITION_DTYPE)
    data, offsets = get_binary_buffers(runs["strings"])
    strings = data.view(f"S{window}")
    order = np.lexsort([positions[name] for name in reversed(_POSITION_DTYPE.names)])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(ranks))
    duplicate_ranks = merge_runs(
        [
            (strings[start:end], ranks[start:end])
            for start, end in pairwise(offsets // window)
        ]
    )
    yield pa.record_batch(
        _merge_windows_into_spans(positions[order[np.sort(duplicate_ranks)]], window)
    )


def _document_sort_keys() -> dict[str, Column]:
    """Return the keys that identify and order documents: the id (nulls last) and a text hash as a tiebreaker."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return {"rank": rank, "tie": F.xxhash64("text", F.col("doc_id").isNull())}


def _deduplicate_documents(docs: DataFrame, window: int) -> DataFrame:
    """Return the distinct documents of at least ``window`` bytes. Only duplicate rows are shuffled."""
    keys = _document_sort_keys()
    texts_df = (
        docs.filter(F.octet_length("text") >= window)
        .select("doc_id", "text")
        .withColumns(keys)
    )
    duplicate_keys_df = (
        texts_df.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1")
    )
    if duplicate_keys_df.isEmpty():
        return texts_df
    joined_df = join_to_documents(
        texts_df, duplicate_keys_df, {name: F.col(name) for name in keys}
    )
    return joined_df.filter("rows IS NULL").union(
        joined_df.filter("rows > 1").dropDuplicates(list(keys))
    )


def _find_repeated_ranges(
    docs: DataFrame, config: RepeatSearchConfig, materialize: Materializer
) -> DataFrame:
    window = config.window
    lane_runs = config.lane_runs
    texts_df = _deduplicate_documents(docs, window).select(
        "rank", "tie", F.col("text").cast("binary")
    )
    blocks = TextBlocks(texts_df, materialize, config.block_bytes)
    num_buckets = 4 * blocks.buckets
    requests = blocks.ask(
        lambda rows: _aggregate_anchors(
            rows, find_anchors(*get_binary_buffers(rows["text"]), window)
        )
    )
    routes = process_requests(requests, lambda batch: _assign_routes(batch, lane_runs))
    excerpts_df = blocks.finish(
        [routes],
        lambda rows, responses: _extract_excerpts(rows, responses, window),
        _EXCERPT_SCHEMA,
    )
    shard_results_df = materialize(
        map_groups(
            excerpts_df,
            "shard",
            "text",
            lambda rows: _search_shard(rows, window, num_buckets),
            _SHARD_RESULT_SCHEMA,
            config.shard_bytes,
        )
    )
    runs_df = shard_results_df.filter("meeting IS NOT NULL").select(
        "meeting", "strings", "places"
    )
    merged_df = map_groups(
        runs_df,
        "meeting",
        "strings",
        lambda rows: _merge_shards(rows, window),
        _SPAN_SCHEMA,
    )
    return (
        shard_results_df.filter("meeting IS NULL")
        .select(*merged_df.columns)
        .union(merged_df)
    )


def find_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    name: str = "repeats",
) -> DataFrame:
    """Add column ``name``: a sorted array of the maximal repeated spans, as ``start`` and ``stop`` UTF-8 byte offsets.

    A byte is repeated if it lies in a window that also occurs earlier in the same text or in a document with a
    smaller id. Matches may overlap but never cross document boundaries. All input rows are returned; null or short
    texts have no repeats. Rows with the same id and text count as one document. Different texts with the same id
    are ordered by hash, and null ids sort last.
    """
    with scratch_tables("repeats") as materialize:
        window_spec = "PARTITION BY rank, tie ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
        spans_df = (
            _find_repeated_ranges(docs, config, materialize)
            .selectExpr("*", f"max(stop) OVER ({window_spec} 1 PRECEDING) AS reach")
            .selectExpr(
                "*", f"count_if(start > reach) OVER ({window_spec} CURRENT ROW) AS span"
            )
            .groupBy("rank", "tie", "span")
            .agg(F.expr("struct(min(start) AS start, max(stop) AS stop) AS bytes"))
            .groupBy("rank", "tie")
            .agg(F.sort_array(F.collect_list("bytes")).alias(name))
        )
        joined_df = join_to_documents(docs, spans_df, _document_sort_keys())
    return joined_df.withColumn(name, F.coalesce(name, F.array()))


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary to ``offset`` in the given ``direction``."""
    boundary = offset + 3 * direction
    for steps in (2, 1, 0):
        is_continuation = F.substr(
            data, offset + steps * direction + 1, F.lit(1)
        ).between(b"\x80", b"\xbf")
        boundary = F.when(is_continuation, boundary).otherwise(
            offset + steps * direction
        )
    return boundary


def remove_repeated_bytes(
    text_col: str, repeats_col: str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text_col`` with the spans in ``repeats_col`` removed, or null if the text is null.

    With ``whole_characters``, partially repeated characters are kept so that the result remains valid UTF-8.
    """

    def remove_spans(data: Column) -> Column:
        def shrink_span(span: Column) -> Column:
            bounds = (
                _align_to_char_boundary(data, span[name], direction).alias(name)
                for name, direction in (("start", 1), ("stop", -1))
            )
            return F.struct(*bounds)

        spans = F.col(repeats_col)
        if whole_characters:
            spans = F.filter(
                F.transform(spans, shrink_span),
                lambda span: span["start"] < span["stop"],
            )
        starts = F.array_prepend(spans["stop"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )
        return F.when(data.isNotNull(), F.array_join(gaps, "").cast("binary"))

    # Wrap the bytes in a single-element array so that the text is copied once instead of once per span.
    return F.transform(F.array(F.col(text_col).cast("binary")), remove_spans)[0]
