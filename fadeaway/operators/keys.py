"""Deduplication by key and duplicate key detection.

These use aggregations rather than window functions, so skewed keys are partially aggregated in each task
before the shuffle. They also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fadeaway.operators.columns import quoted, summarize
from fadeaway.operators.sieves import split_by_key_uniqueness


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Select one row per key. Columns are aggregated separately to allow pruning, so ``order_by`` must have no ties."""
    value_columns = (quoted(name) for name in rows.columns if name not in keys)
    return summarize(
        rows,
        keys,
        {
            name: f"{agg_func}({name}, ({', '.join(order_by)}))"
            for name in value_columns
        },
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` expressions."""
    return _pick_per_key(rows, keys, order_by, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` expressions."""
    return _pick_per_key(rows, keys, order_by, "max_by")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and distinct row count (``variants``)."""
    candidates_df = rows if rows.isStreaming else split_by_key_uniqueness(rows, keys)[1]
    variants_df = summarize(candidates_df, rows.columns, {"copies": "count(*)"})
    return summarize(
        variants_df, keys, {"copies": "sum(copies)", "variants": "count(*)"}
    ).filter("copies > 1")
