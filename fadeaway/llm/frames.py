"""DataFrame utilities shared by the corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    slice_by_size,
    byte_lengths,
    lengths_to_offsets,
    run_start_mask,
)
from fadeaway.operators.columns import make_unique_column_name
from fadeaway.operators.joins import join_lookup, join_salted
from fadeaway.workspace import ScratchFolder, materialize

BATCH_BYTES = 2**20
# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20

Materializer = Callable[..., DataFrame]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few MB, unless the session already sets a limit.

    With Spark's 64 MB default, every task and its worker hold several copies of that size off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS after a task. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply an Arrow function to a text column in batches of about ``batch_bytes``.

    Nulls are passed to ``func`` as empty strings, and invalid UTF-8 bytes as the replacement character.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_by_size(
                byte_lengths(texts) + _ROW_OVERHEAD_BYTES, batch_bytes
            )
            yield pa.concat_arrays([func(texts[batch_slice]) for batch_slice in slices])
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def rebatch(
    batches: Iterator[pa.RecordBatch],
    column: str,
    batch_bytes: int,
    key: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``batch_bytes`` of ``column``, never splitting a run of equal ``key``."""
    pending, pending_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(
            byte_lengths(batch[column]) + _ROW_OVERHEAD_BYTES
        )
        splits = np.arange(len(batch))
        if key is not None:
            keys = batch[key].to_numpy()
            splits = np.flatnonzero(run_start_mask(keys))[int(keys[0] == last_key) :]
            last_key = keys[-1]
        start, split_offsets = 0, byte_offsets[splits]
        while (
            idx := np.searchsorted(
                split_offsets, byte_offsets[start] + batch_bytes - pending_bytes
            )
        ) < len(splits):
            yield pa.concat_batches([*pending, batch[start : splits[idx]]])
            pending, pending_bytes, start = [], 0, splits[idx]
        pending.append(batch[start:])
        pending_bytes += byte_offsets[-1] - byte_offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    rows: DataFrame,
    key: str,
    column: str,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group by the numeric ``key`` and apply ``func`` to whole groups, about ``batch_bytes`` of ``column`` per call.

    For many small groups this is much cheaper than one call per group. The caller must bound the group size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, column, batch_bytes, key):
            yield from func(batch)
        release_memory()

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_batches, schema)
    )


def digest(text: Column | str) -> Column:
    """Return the 128-bit MD5 hash of a text for use as a grouping or join key. Nulls hash as the empty string."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def join_to_documents(
    docs: DataFrame, lookup: DataFrame, keys: dict[str, Column], about_all: bool = False
) -> DataFrame:
    """Left join the non-key columns of ``lookup`` onto ``docs``. Unmatched documents get nulls.

    ``keys`` maps each join key in ``lookup`` to an expression over ``docs``. ``lookup`` must have one row per key and
    is evaluated eagerly. Set ``about_all`` when it covers all documents to force a salted shuffle join; otherwise it
    is broadcast if its measured size is small enough.
    """
    aliases = {name: make_unique_column_name(docs, name) for name in lookup.columns}
    keyed_docs = docs.withColumns({aliases[name]: key for name, key in keys.items()})
    join_func, lookup = (
        (join_salted, materialize(lookup)) if about_all else (join_lookup, lookup)
    )
    joined = join_func(
        keyed_docs,
        lookup.toDF(*aliases.values()),
        [aliases[name] for name in keys],
        ["doc_id"],
    )
    value_cols = {
        name: F.col(aliases[name]) for name in lookup.columns if name not in keys
    }
    return joined.withColumns(value_cols).drop(*aliases.values())


@contextmanager
def scratch_tables(label: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The tables are deleted on exit."""
    with ExitStack() as cleanup:

        def materialize_table(
            rows: DataFrame, options: dict[str, str] | None = None
        ) -> DataFrame:
            folder = ScratchFolder(rows.sparkSession, label)
            cleanup.callback(folder.discard)
            return folder.hold(rows, options)

        yield materialize_table


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles as the value itself.

    Broadcasts use standard pickle, which would serialise this package's classes only by reference.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size without requiring this package to be installed on the workers."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
