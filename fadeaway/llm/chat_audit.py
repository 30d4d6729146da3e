"""Round-trip audit of formatted conversations, to verify that no turn was dropped, injected or incorrectly masked."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fadeaway.llm.chat import loss_texts, read_chatml

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "turns", "loss_sha256": "loss"}


def _digest_parts(parts: Iterator[dict]) -> dict:
    counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
    }
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, column in _DIGEST_SOURCE_COLUMNS.items():
            digests[name].update(part[column].encode())
    return counts | {name: digest.hexdigest() for name, digest in digests.items()}


def audit_transcripts(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums using only the ChatML output of `format_conversations`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    concatenated, unescaped text of the loss spans. Partial digests cannot be merged, so the parts of a split
    conversation are streamed through the hash in order, one at a time.
    """
    parsed_df = formatted_df.withColumns(
        {"turns": read_chatml("text"), "loss": loss_texts("text", "loss_spans")}
    ).selectExpr(
        "conv_id",
        "first_turn",
        "whole",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS turns",
        "aggregate(loss, 0L, (total, span) -> total + length(span)) AS loss_chars",
        "array_join(loss, '') AS loss",
        "bigint(length(text)) AS formatted_chars",
    )
    hashed_df = parsed_df.filter("whole").withColumns(
        {name: F.sha2(column, 256) for name, column in _DIGEST_SOURCE_COLUMNS.items()}
    )
    unsplit_df = hashed_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    schema = unsplit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _digest_parts(conv_parts)], arrow_schema
            )

    sorted_parts = (
        parsed_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return unsplit_df.union(sorted_parts.mapInArrow(digest_partition, schema))
