"""Distributed corpus-wide lookups, such as a word's frequency or the other occurrences of a string.

The lookup table grows with the corpus, so it cannot be broadcast, and one row per occurrence would be many times
larger than the text. Instead, documents are stored in bounded-size blocks, and each block sends one request per
distinct key. Requests are shuffled to buckets by key as packed arrays, and responses come back in the same order.
This limits skew: even a hot key reaches its bucket only once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    to_binary_array,
    byte_lengths,
    get_binary_buffers,
    mix64,
    lengths_to_offsets,
    row_hashes,
    run_offsets,
)
from fadeaway.llm.frames import (
    Materializer,
    limit_arrow_batch_size,
    rebatch,
    release_memory,
)

BLOCK_BYTES = 4 * 2**20
# Each row holds an entire block, so the Parquet writer must be able to close a row group after any row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_MESSAGE_SCHEMA = "block bigint, bucket bigint, payload binary"


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each key. A key is either a uint64 or a row of bytes."""
    return (mix64(keys if keys.ndim == 1 else row_hashes(keys)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def unpack_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return get_binary_buffers(messages["payload"].combine_chunks())[0].view(dtype)


def pack_records(
    records: np.ndarray, bucket_ids: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Pack records into ``bucket`` and ``payload`` columns, with one row per non-empty bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
        "payload": to_binary_array(records[order], offsets),
    }


def build_responses(
    requests: pa.Table, request_dtype: np.dtype, results: np.ndarray
) -> pa.Table:
    """Build response messages from ``results``, which holds one value per record in ``requests``."""
    offsets = lengths_to_offsets(
        byte_lengths(requests["payload"]) // request_dtype.itemsize
    )
    return requests.select(["block", "bucket"]).append_column(
        "payload", to_binary_array(results, offsets)
    )


@dataclass(frozen=True)
class BlockResponses:
    """The responses that one block received for one request type."""

    messages: pa.Table
    buckets: int

    def to(self, keys: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Return the response for each key. ``keys`` must be the keys the block requested, in request order."""
        results = np.empty(len(keys), dtype)
        send_order = np.argsort(assign_buckets(keys, self.buckets), kind="stable")
        results[send_order] = unpack_records(self.messages.sort_by("bucket"), dtype)
        return results


class TextBlocks:
    """Rows with non-null ``text``, stored in compressed blocks. The bucket count equals the block count."""

    def __init__(
        self, rows: DataFrame, hold: Materializer, block_bytes: int = BLOCK_BYTES
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in rebatch(batches, "text", block_bytes):
                yield pa.record_batch({"payload": [_serialize_batch(block)]})

        limit_arrow_batch_size(rows.sparkSession)
        blocks_df = rows.mapInArrow(serialize_blocks, "payload binary")
        self.stored = hold(
            blocks_df.select(F.monotonically_increasing_id().alias("block"), "payload"),
            _BLOCK_WRITE_OPTIONS,
        )
        self.buckets = max(self.stored.count(), 1)

    def ask(self, build_records: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
        """Build request messages for each block. ``build_records`` must return one record per distinct ``key``."""
        num_buckets = self.buckets

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    records = build_records(_deserialize_batch(payload))
                    messages = pack_records(
                        records, assign_buckets(records["key"], num_buckets)
                    )
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(block_id, len(messages["bucket"])),
                            **messages,
                        }
                    )
            release_memory()

        return self.stored.mapInArrow(emit_requests, _MESSAGE_SCHEMA)

    def finish(
        self,
        responses: Sequence[DataFrame],
        compute: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``compute`` with each block's rows, followed by one `BlockResponses` per DataFrame in ``responses``."""
        num_buckets = self.buckets
        topics = range(len(responses))

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            by_topic = (
                messages.filter(messages["topic"].to_numpy() == topic)
                for topic in topics
            )
            return compute(
                _deserialize_batch(block["payload"][0]),
                *(BlockResponses(table, num_buckets) for table in by_topic),
            )

        tagged_dfs = (
            responses[topic].selectExpr(
                "block", "bucket", "payload", f"{topic} AS topic"
            )
            for topic in topics
        )
        messages = reduce(DataFrame.union, tagged_dfs).groupBy("block")
        return (
            self.stored.groupBy("block")
            .cogroup(messages)
            .applyInArrow(process_block, schema)
        )


def process_requests(
    requests: DataFrame, handler: Callable[[pa.Table], pa.Table], extra_ddl: str = ""
) -> DataFrame:
    """Apply ``handler`` per bucket. It returns the `build_responses` columns, followed by any in ``extra_ddl``."""
    return requests.groupBy("bucket").applyInArrow(
        lambda group: handler(group),
        f"{_MESSAGE_SCHEMA}{extra_ddl and ', '}{extra_ddl}",
    )


def process_lookup_requests(
    requests: DataFrame,
    lookup_df: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Like `process_requests`, but ``handler`` also gets the bucket's rows of a table built with `pack_records`."""
    cogrouped = requests.groupBy("bucket").cogroup(lookup_df.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda group, lookup: handler(group, lookup), _MESSAGE_SCHEMA
    )
