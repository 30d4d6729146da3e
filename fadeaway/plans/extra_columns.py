"""Pass extra base rating columns through a build, regardless of their names.

They are packed into one struct to avoid collisions with columns used in expressions, then unpacked at the end.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.operators.columns import quoted
from fadeaway.sources.tables import TABLE_COLUMNS

PACKED_COLUMN = "_extra_columns"
_FORECAST_COLUMN_PATTERN = re.compile(r"(pred|ceiling)_[a-z]+_\d+y")


def resolve_name_collisions(
    names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map each name to a unique one, prefixing ``base_`` while it is taken or reserved for a forecast column.

    Names are compared case-insensitively, as in Spark.
    """
    names, taken, resolved = list(names), {name.lower() for name in taken}, {}
    for name in names:
        other_names, resolved[name] = {other.lower() for other in names} - {
            name.lower()
        }, name
        while resolved[
            name
        ].lower() in taken | other_names or _FORECAST_COLUMN_PATTERN.fullmatch(
            resolved[name].lower()
        ):
            resolved[name] = f"base_{resolved[name]}"
        taken.add(resolved[name].lower())
    return resolved


def pack_extras(base_ratings: DataFrame) -> DataFrame:
    """Pack any columns outside the declared schema into the `PACKED_COLUMN` struct."""
    declared_columns = [
        name
        for name in base_ratings.columns
        if name.lower() in TABLE_COLUMNS["base_ratings"]
    ]
    extra_columns = [
        F.col(quoted(name)).alias(name)
        for name in base_ratings.columns
        if name not in declared_columns
    ]
    return (
        base_ratings.select(
            *declared_columns, F.struct(*extra_columns).alias(PACKED_COLUMN)
        )
        if extra_columns
        else base_ratings
    )


def get_extra_column_names(df: DataFrame) -> list[str]:
    return (
        df.schema[PACKED_COLUMN].dataType.names if PACKED_COLUMN in df.columns else []
    )


def unpack_extras(df: DataFrame, taken: Iterable[str] = ()) -> DataFrame:
    """Flatten the packed struct, using `resolve_name_collisions` to avoid existing columns and names in ``taken``."""
    if PACKED_COLUMN not in df.columns:
        return df
    existing_columns = [name for name in df.columns if name != PACKED_COLUMN]
    resolved_names = resolve_name_collisions(
        get_extra_column_names(df), [*existing_columns, *taken]
    )
    return df.select(*existing_columns, f"{PACKED_COLUMN}.*").toDF(
        *existing_columns, *resolved_names.values()
    )
