"""Score text likelihood under two corpus models: a byte-level context tree and a word unigram baseline.

Both models are fitted on all training text and stay distributed: no part of either is collected or broadcast.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.llm import context_trees
from fadeaway.llm.arrays import (
    get_binary_buffers,
    combine_hashes,
    list_sums,
    lengths_to_offsets,
    row_hashes,
)
from fadeaway.llm.blocks import (
    TextBlocks,
    BlockResponses,
    process_requests,
    process_lookup_requests,
    build_responses,
    unpack_records,
)
from fadeaway.llm.frames import Materializer, scratch_tables
from fadeaway.llm.words import Words, split_words
from fadeaway.workspace import materialize

# End-of-text marker, also used to pad the initial context. This byte never occurs in valid UTF-8.
END = 0xFF
DEFAULT_DEPTH = 4
# Larger blocks look up fewer distinct words and n-grams per byte.
_BLOCK_BYTES = 8 * 2**20
_BATCH_BYTES = 2**20
_VALIDATION_FOLDS = 8
_WORD_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_METRICS_SCHEMA = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, n_bytes long, bits double"


def _gram_count_dtype(depth: int) -> np.dtype:
    return np.dtype([("key", "u1", (depth + 1,)), ("count", "<u4")])


def _tokenize(rows: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(rows["text"]))


def _byte_grams(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct byte n-grams, the n-gram index of each byte, and the text offsets.

    Each text is encoded as its words joined by spaces, followed by the end marker.
    """
    word_lists = pa.LargeListArray.from_arrays(
        words.offsets, words.vocabulary.cast(pa.binary()).take(words.codes)
    )
    padded = pc.binary_join_element_wise(
        bytes([END]) * depth, pc.binary_join(word_lists, b" "), bytes([END]), b""
    )
    data, offsets = get_binary_buffers(padded)
    uint64_windows = np.ndarray(
        len(data) + depth,
        ">u8",
        np.append(data, np.zeros(depth + 8, np.uint8)),
        strides=(1,),
    )
    segments = [
        (uint64_windows[i : i + len(data)], 8 * max(i + 7 - depth, 0))
        for i in range(0, depth + 1, 8)
    ]
    is_valid = np.ones(len(data), bool)
    is_valid[(offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    hashes = np.empty(0, np.uint64)
    codes = []
    grams = []
    for start in range(0, len(data), _BATCH_BYTES):
        chunk, n_seen = slice(start, start + _BATCH_BYTES), len(hashes)
        chunk_hashes = combine_hashes(
            segment[chunk] >> shift for segment, shift in segments
        )[is_valid[chunk]]
        hash_indices, hashes = pd.factorize(
            np.append(hashes, chunk_hashes), size_hint=n_seen
        )
        codes.append(hash_indices[n_seen:].astype(np.int32))
        new_indices = np.flatnonzero(codes[-1] >= n_seen)
        positions = np.empty(len(hashes) - n_seen, np.intp)
        positions[codes[-1][new_indices] - n_seen] = (
            start + np.flatnonzero(is_valid[chunk])[new_indices]
        )
        grams.append(sliding_window_view(data, depth + 1)[positions, ::-1])
    return (
        np.concatenate(grams),
        np.concatenate(codes),
        lengths_to_offsets(np.diff(offsets) - depth),
    )


def _training_counts(
    rows: pa.RecordBatch, n_keys: int, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    counts = np.zeros(n_keys, np.uint32)
    np.add.at(
        counts,
        codes[
            np.repeat(rows["train"].to_numpy(zero_copy_only=False), np.diff(offsets))
        ],
        np.uint32(1),
    )
    return counts


def _count_words(rows: pa.RecordBatch) -> np.ndarray:
    words = _tokenize(rows)
    counts = _training_counts(rows, len(words.vocabulary), words.codes, words.offsets)
    return np.rec.fromarrays(
        [words.vocabulary_hashes(), counts], dtype=_WORD_COUNT_DTYPE
    )


def _count_grams(rows: pa.RecordBatch, depth: int) -> np.ndarray:
    grams, codes, offsets = _byte_grams(_tokenize(rows), depth)
    return np.rec.fromarrays(
        [grams, _training_counts(rows, len(grams), codes, offsets)],
        dtype=_gram_count_dtype(depth),
    )


def _aggregate_word_counts(questions: pa.Table) -> pa.Table:
    """Sum the counts per word. The bucket's first response also holds its training word total and vocabulary size."""
    records = unpack_records(questions, _WORD_COUNT_DTYPE)
    codes = pd.factorize(records["key"])[0]
    counts = np.bincount(codes, records["count"])
    is_first = np.arange(len(questions)) == 0
    responses = build_responses(
        questions, _WORD_COUNT_DTYPE, counts.astype(np.int64)[codes]
    )
    responses = responses.append_column("words", pa.array(is_first * int(counts.sum())))
    return responses.append_column(
        "vocabulary", pa.array(is_first * np.count_nonzero(counts))
    )


def _lookup_code_lengths(
    blocks: TextBlocks, depth: int, materializer: Materializer
) -> DataFrame:
    """Return responses containing the code length of each n-gram in each block."""
    dtype = _gram_count_dtype(depth)
    n_groups = 8 * blocks.buckets

    def aggregate_gram_counts(bucket_requests: pa.Table) -> pa.Table:
        records = unpack_records(bucket_requests, dtype)
        grams, codes = context_trees.distinct_grams(records["key"])
        return context_trees.pack_leaves(
            grams, np.bincount(codes, records["count"]), n_groups
        )

    def lookup_grams(bucket_requests: pa.Table, table: pa.Table) -> pa.Table:
        code_lengths = unpack_records(table, context_trees.CODE_LENGTH_DTYPE)
        indices = pd.Index(code_lengths["key"]).get_indexer(
            row_hashes(unpack_records(bucket_requests, dtype)["key"])
        )
        return build_responses(bucket_requests, dtype, code_lengths["bits"][indices])

    requests = materializer(
        blocks.ask(lambda rows: _count_grams(rows, depth)), {"compression": "zstd"}
    )
    leaves = requests.groupBy("bucket").applyInArrow(
        aggregate_gram_counts, context_trees.PACKED_SCHEMA
    )
    return process_lookup_requests(
        requests,
        context_trees.code_lengths(
            leaves, depth, n_groups, blocks.buckets, materializer
        ),
        lookup_grams,
    )


def _compute_document_metrics(
    rows: pa.RecordBatch,
    word_counts: BlockResponses,
    code_lengths: BlockResponses,
    depth: int,
) -> pa.Table:
    """Sum the word and byte metrics per document. The baseline's end token and denominator are applied later."""
    words = _tokenize(rows)
    counts = word_counts.to(words.vocabulary_hashes(), np.dtype(np.int64))
    grams, codes, offsets = _byte_grams(words, depth)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "train": rows["train"],
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": list_sums((counts > 0)[words.codes], words.offsets),
            "base_score": list_sums(np.log10(counts + 1.0)[words.codes], words.offsets),
            "n_bytes": np.diff(offsets),
            "bits": list_sums(
                code_lengths.to(grams, context_trees.CODE_LENGTH_DTYPE["bits"])[codes],
                offsets,
            ),
        }
    )


def score_documents(
    docs: DataFrame,
    train: str,
    depth: int = DEFAULT_DEPTH,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Score every row using models fitted on the rows where the boolean column ``train`` is true.

    Each text is ASCII-lowercased, split into words and terminated by an end token. Returns ``doc_id``, ``train`` and:

    - ``score``: the context tree's log10 probability of the space-joined words and end token, using up to
      ``depth`` bytes of context, and ``bits_per_byte``, the equivalent code length per byte;
    - ``base_score``: the unigram log10 probability with add-one smoothing, along with ``n_tokens``,
      ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens).

    A null or empty text consists of only the end token. Duplicate rows and rows with a null id are all counted and
    returned. A null in ``train`` is treated as false. With no training data, every byte costs eight bits.

    There is no maximum depth; see `choose_depth`. A deep tree has up to one n-gram per byte of text, so it needs a
    smaller ``block_bytes``. Like words, n-grams longer than eight bytes are identified by 64-bit hashes.
    """
    if depth < 0:
        raise ValueError("depth must not be negative.")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col(train).eqNullSafe(True).alias("train"),
        F.expr("make_valid_utf8(coalesce(text, '')) AS text"),
    )
    with scratch_tables("scoring") as materializer:
        blocks = TextBlocks(texts, materializer, block_bytes)
        counts = materializer(
            process_requests(
                blocks.ask(_count_words),
                _aggregate_word_counts,
                "words bigint, vocabulary bigint",
            )
        )
        n_train_words, vocab_size = counts.selectExpr(
            "coalesce(sum(words), 0)", "coalesce(sum(vocabulary), 0)"
        ).first()
        n_end_tokens = texts.filter("train").count()
        responses = [counts, _lookup_code_lengths(blocks, depth, materializer)]
        metrics = materialize(
            blocks.finish(
                responses,
                lambda *block: _compute_document_metrics(*block, depth),
                _METRICS_SCHEMA,
            )
        )
    log_total = math.log10(
        n_train_words + n_end_tokens + vocab_size + (n_end_tokens > 0) + 1
    )
    return metrics.select(
        "doc_id",
        "train",
        "n_tokens",
        (F.col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_train_words + n_end_tokens).cast("long").alias("train_tokens"),
        (
            F.col("base_score")
            + math.log10(n_end_tokens + 1)
            - F.col("n_tokens") * log_total
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def choose_depth(
    docs: DataFrame, train: str, least: int = 3, min_gain: float = 0.05
) -> int:
    """Increase the depth from ``least`` while the relative reduction in validation code length exceeds ``min_gain``.

    One eighth of the training texts is held out for validation, keeping duplicates in the same split. Non-training
    rows are ignored. Each candidate depth requires a full scoring pass. Returns ``least`` if the validation set is
    empty.
    """
    is_train = F.pmod(F.xxhash64("text"), F.lit(_VALIDATION_FOLDS)) != 0
    texts = docs.filter(F.col(train)).select("doc_id", "text", is_train.alias("learn"))

    def compute_validation_loss(depth: int) -> float:
        return (
            score_documents(texts, "learn", depth)
            .filter("NOT train")
            .agg(-F.sum("score"))
            .first()[0]
            or 0.0
        )

    depth, loss = least, compute_validation_loss(least)
    while (next_loss := compute_validation_loss(depth + 1)) < (1 - min_gain) * loss:
        depth, loss = depth + 1, next_loss
    return depth
