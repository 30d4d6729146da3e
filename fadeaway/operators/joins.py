"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.operators.columns import quoted, make_unique_column_name
from fadeaway.operators.sieves import mark_possible_matches, possible_matches
from fadeaway.workspace import materialize_and_measure

BROADCAST_BYTES_SETTING = "spark.fadeaway.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_SALT_BUCKETS = 4096


def _materialize_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``lookup`` and whether it is small enough to broadcast."""
    lookup, size_bytes = materialize_and_measure(
        lookup, "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    )
    return lookup, size_bytes <= int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` for reuse across joins, with a broadcast hint if it fits the `join_lookup` threshold."""
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    return F.broadcast(lookup) if can_broadcast else lookup


def matching(rows: DataFrame, others: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``rows`` that match ``others`` on ``columns``, using a null-safe left semi join.

    If the keys of ``others`` are too large to broadcast, ``rows`` is prefiltered so that few unmatched rows are shuffled.
    """
    distinct_keys, can_broadcast = _materialize_and_check_size(
        others.select(F.struct(*columns).alias("_wanted")).distinct()
    )
    rows = (
        rows
        if can_broadcast
        else possible_matches(rows, distinct_keys.select("_wanted.*"), columns)
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col("_wanted")[name]) for name in columns
    ]
    return rows.join(
        F.broadcast(distinct_keys) if can_broadcast else distinct_keys,
        join_conditions,
        "left_semi",
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` onto ``facts``, whose keys may be heavily skewed.

    If the lookup's size as JSON is within ``spark.fadeaway.broadcastBytes``, it is broadcast to avoid shuffling
    ``facts``. Larger lookups fall back to `join_salted`.
    """
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    if can_broadcast:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, spread_by, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join with a salt hashed from ``spread_by``, replicating each lookup row only for salts that occur with its key.

    Hot keys are spread across thousands of buckets without needlessly replicating rare keys.
    """
    salt_col = make_unique_column_name(facts, "salt")
    salted_facts = facts.withColumn(
        salt_col, F.pmod(F.xxhash64(*spread_by), F.lit(_SALT_BUCKETS))
    )
    salted_lookup = (
        salted_facts.select(*keys, salt_col).distinct().join(lookup, list(keys))
    )
    return salted_facts.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows for matching keys and adding new keys and columns."""
    common_fields = (
        field
        for field in target.schema
        if field.name.lower() in map(str.lower, updates.columns)
    )
    cast_updates = updates.withColumns(
        {
            field.name: F.col(quoted(field.name)).try_cast(field.dataType)
            for field in common_fields
        }
    )
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.select(*map(quoted, target.columns)).unionByName(
        cast_updates, allowMissingColumns=True
    )


def upsert_small_batch(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `upsert` on a ``target`` much larger than ``updates``, scanning it twice but shuffling only candidate matches."""
    candidate_col = make_unique_column_name(target, "passed")
    flagged = mark_possible_matches(target, updates, keys, candidate_col)
    upserted = upsert(flagged.filter(candidate_col).drop(candidate_col), updates, keys)
    return (
        flagged.filter(f"NOT {candidate_col}")
        .drop(candidate_col)
        .unionByName(upserted, allowMissingColumns=True)
    )
