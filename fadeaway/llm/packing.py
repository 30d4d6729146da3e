"""Pack tokenized documents into training sequences with little padding and few splits.

A document longer than a sequence is split into chunks, and a chunk is split further only if its length packs poorly.
The packing plan is built from the histogram of chunk lengths, and each chunk is assigned a slot by its rank among
chunks of the same length.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    slice_by_size,
    to_binary_array,
    byte_lengths,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from fadeaway.llm.cutting_stock import MIN_FILL, PackingPlan, plan_with_cuts
from fadeaway.llm.frames import limit_arrow_batch_size, release_memory
from fadeaway.llm.tokenizing import TEXT_BATCH_BYTES, TOKEN_DTYPE, broadcast_tokenizer
from fadeaway.operators.ranking import add_row_number
from fadeaway.workspace import ScratchFolder

SEQUENCE_TOKENS = 2048
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the token ids every ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are chunked like any other.
    """
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                byte_lengths(batch["text"]), TEXT_BATCH_BYTES
            ):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                doc_tokens = np.diff(offsets) + 1
                chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
                doc_indices = offsets_to_parent_indices(chunk_offsets)
                start = (
                    np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
                ) * capacity
                length = np.minimum(doc_tokens[doc_indices] - start, capacity)
                chunk_tokens = to_binary_array(
                    np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
                )
                columns = [
                    batch["doc_id"][row_slice].take(doc_indices),
                    start,
                    length,
                    doc_tokens[doc_indices],
                    chunk_tokens,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
                )
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build one row per pattern and chunk length, with its range of chunk ranks and the first chunk's position."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + count * n_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * n_sequences
            offset += length * count
        sequence_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _split_chunks(chunks: DataFrame, splits: dict[int, list[int]]) -> DataFrame:
    """Split each chunk whose length is a key of ``splits`` into parts of the listed lengths.

    ``splits`` has at most one entry per chunk length, so it is small enough to broadcast.
    """
    parts = [
        (length, sum(sizes[:i]), part)
        for length, sizes in splits.items()
        for i, part in enumerate(sizes)
    ]
    split_lookup = F.broadcast(
        chunks.sparkSession.createDataFrame(
            parts, "length bigint, skipped bigint, part bigint"
        )
    )
    joined = chunks.select("length", F.struct("*").alias("piece")).join(
        split_lookup, "length", "left"
    )
    offset = F.expr("coalesce(skipped, 0)")
    length = F.coalesce("part", "length")
    token_bytes = TOKEN_DTYPE.itemsize
    subchunk = (
        F.col("piece")
        .withField("start", F.col("piece.start") + offset)
        .withField("length", length)
    )
    if "ids" in chunks.columns:
        subchunk = subchunk.withField(
            "ids",
            F.substr(
                "piece.ids",
                (offset * token_bytes + 1).cast("int"),
                (length * token_bytes).cast("int"),
            ),
        )
    return joined.select(subchunk.alias("piece")).select("piece.*")


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    min_fill: float = MIN_FILL,
    carry: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    If the fill ratio would be below ``min_fill``, the chunks are recomputed and those whose lengths pack poorly are
    split. ``carry`` runs after any splitting and selects the columns to store and shuffle, such as a checksum of
    ``ids``.

    Chunks of equal length are assigned in document order, and duplicates each get their own slot.
    Empty input returns no rows.
    """
    spark = chunks.sparkSession
    input_chunks = chunks.drop("sequence_id", "offset")
    scratch = ScratchFolder(spark, "pieces")
    chunks = scratch.hold(carry(input_chunks))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    splits, plan = plan_with_cuts(histogram, capacity, min_fill)
    if splits:
        scratch.discard()
        chunks = ScratchFolder(spark, "pieces").hold(
            carry(_split_chunks(input_chunks, splits))
        )
    # Safe to broadcast: the plan has a few patterns per possible length, regardless of the number of chunks.
    slots = F.broadcast(spark.createDataFrame(_build_slot_table(plan)))
    wrapped = chunks.select("length", "doc_id", "start", F.struct("*").alias("piece"))
    ranked = add_row_number(wrapped, ["length"], ["doc_id", "start"], "rank")
    return ranked.join(
        slots, F.expr("length = slot_length AND rank BETWEEN first_rank AND last_rank")
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence, with ``n_tokens``, the start ``offsets`` of its chunks, and its token ``ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two, which already batches well.
    """
    pad_hex = np.array(pad_id, TOKEN_DTYPE).tobytes().hex()
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    concat_sql = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    size_sql = f"int({TOKEN_DTYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"rpad({concat_sql}, {size_sql}, X'{pad_hex}') AS ids",
    )
