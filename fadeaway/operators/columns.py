"""Row-wise transformations for deriving, renaming and unpivoting columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for Spark so that it can contain dots, spaces or backticks."""
    return f"`{name.replace('`', '``')}`"


def derive_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def add_flags(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Add a 0/1 indicator column for each condition. A condition that evaluates to null gives 0."""
    return derive_columns(
        rows, {name: f"if({condition}, 1, 0)" for name, condition in conditions.items()}
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, given as SQL expressions."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def conform_columns(
    rows: DataFrame, keep_cols: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` unchanged and the columns in ``renames`` under their new names."""
    return rows.selectExpr(
        *keep_cols, *(f"`{old}` AS {new}" for old, new in renames.items())
    )


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark sorts NaN above every number, so it would rank as a top rating."""
    return rows.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in rows.dtypes
        )
    )


def stack_values(
    rows: DataFrame,
    keep_cols: Sequence[str],
    projections: Iterable[Mapping[str, object]],
) -> DataFrame:
    """Unpivot each row into one row per projection. A projection maps output column names to SQL expressions."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in projection.items())
        for projection in projections
    )
    stacked = ", ".join(f"named_struct({fields})" for fields in structs)
    return rows.selectExpr(*keep_cols, f"inline(array({stacked}))")


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
