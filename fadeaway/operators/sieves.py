"""Bloom-style prefilters that prune rows before a join or duplicate key check, without shuffling them.

Each filter is a bounded-size broadcast bitmap of key hashes. It has no false negatives and few false positives, and
treats all rows of a key alike, so a subsequent exact operation gives the same result from far fewer rows.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.operators.columns import quoted, make_unique_column_name
from fadeaway.workspace import materialize

# Bitmap size in 64-bit words. One million keys give a false positive rate of 1.5%.
_WORDS = 2**20
# Approximate number of hashes that a task sorts at a time (16 MB).
_HASHES_PER_BATCH = 2_000_000
_MAX_BATCHES = 200
# Below this row count, shuffling is faster than prefiltering.
_MIN_ROWS = 100_000


def _mark_hash_matches(
    rows: DataFrame, columns: Sequence[str], hashes: DataFrame, name: str
) -> DataFrame:
    """Add boolean column ``name``: whether the hash of ``columns`` is in ``hashes``. False positives are possible."""

    def locate_bit(hash_expr):
        return F.expr(f"shiftright({hash_expr}, 6) & {_WORDS - 1}"), F.expr(
            f"shiftleft(1L, int({hash_expr} & 63))"
        )

    word_column = make_unique_column_name(rows, "word")
    bits_column = make_unique_column_name(rows, "bits")
    word_index, mask = locate_bit("hash")
    bitmap_df = materialize(
        hashes.groupBy(word_index.alias(word_column)).agg(
            F.bit_or(mask).alias(bits_column)
        )
    )
    word_index, mask = locate_bit(f"xxhash64({', '.join(map(quoted, columns))})")
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_index == F.col(word_column), "left"
    )
    return joined_df.withColumn(
        name, F.coalesce(bits_column, F.lit(0)).bitwiseAND(mask) != 0
    ).drop(word_column, bits_column)


def mark_possible_matches(
    rows: DataFrame, others: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Add boolean column ``name``, which is false only if no row of ``others`` matches on ``columns`` (null-safe)."""
    cast_columns = (
        F.col(quoted(column)).try_cast(rows.schema[column].dataType)
        for column in columns
    )
    return _mark_hash_matches(
        rows, columns, others.select(F.xxhash64(*cast_columns).alias("hash")), name
    )


def possible_matches(
    rows: DataFrame, others: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows flagged by `mark_possible_matches`."""
    flag_column = make_unique_column_name(rows, "passed")
    return (
        mark_possible_matches(rows, others, columns, flag_column)
        .filter(flag_column)
        .drop(flag_column)
    )


def split_by_key_uniqueness(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with guaranteed unique ``keys`` and possible duplicates.

    Shuffles only eight bytes per row. ``rows`` is scanned several times and must be deterministic.
    """
    if (row_count := rows.count()) < _MIN_ROWS:
        return rows.limit(0), rows
    num_buckets = max(
        math.ceil(row_count / _HASHES_PER_BATCH),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BATCHES):
            hashes = np.sort(
                np.concatenate([batch["hash"].to_numpy() for batch in chunk])
            )
            # Two copies are enough to detect a duplicate; drop the rest so hot keys do not skew a bucket.
            hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
            order = bucket_ids.argsort(kind="stable")
            unique_ids, offsets = np.unique(bucket_ids[order], return_index=True)
            hash_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(order)).astype(np.int32), hashes[order]
            )
            yield pa.record_batch(
                {"bucket": unique_ids.astype(np.int64), "hashes": hash_lists}
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        hashes = np.sort(bucket["hashes"].combine_chunks().flatten().to_numpy())
        return pa.table({"hash": np.unique(hashes[1:][hashes[1:] == hashes[:-1]])})

    hashes_df = rows.select(F.xxhash64(*map(quoted, keys)).alias("hash"))
    bucketed_df = hashes_df.mapInArrow(
        bucket_hashes, "bucket bigint, hashes array<bigint>"
    ).repartition(num_buckets, "bucket")
    flag_column = make_unique_column_name(rows, "passed")
    flagged_df = _mark_hash_matches(
        rows,
        keys,
        bucketed_df.groupBy("bucket").applyInArrow(find_duplicates, "hash bigint"),
        flag_column,
    )
    return flagged_df.filter(f"NOT {flag_column}").drop(flag_column), flagged_df.filter(
        flag_column
    ).drop(flag_column)
