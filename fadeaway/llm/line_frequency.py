"""Remove boilerplate lines repeated across a host's documents, such as menus, notices, licences and signatures.

Detection shuffles only line hashes, and map-side aggregation limits skew from hot hosts or lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.frames import join_to_documents, digest, scratch_tables
from fadeaway.operators.columns import make_unique_column_name
from fadeaway.operators.joins import join_lookup

_NON_WHITESPACE_PATTERN = r"[^\s\p{Z}]"


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing frequent lines.

    A line is removed if it appears in more than ``max_documents`` and more than ``max_share`` of a host's documents.
    A document is flagged ``depleted`` if less than ``min_kept_share`` of the characters in its non-blank lines remain.
    """

    max_documents: int = 3
    max_share: float = 0.005
    min_kept_share: float = 0.5


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line, ignoring case, whitespace and the values of numbers."""
    lines = texts.select(
        "host", "digest", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower("line"), r"[\s\p{Z}]+", ""), "[0-9]+", "0"
    )
    return lines.filter(F.col("line").rlike(_NON_WHITESPACE_PATTERN)).select(
        "host",
        "digest",
        "line_no",
        F.xxhash64(normalized).alias("line_hash"),
        F.length("line").alias("chars"),
    )


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    line_counts = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("digest").alias("documents")
    )
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("digest").alias("host_documents")
    )
    repeated = join_lookup(
        line_counts.filter(F.col("documents") > limits.max_documents),
        host_counts.filter(F.col("host_documents") > limits.max_documents),
        ["host"],
        ["line_hash"],
    )
    frequent = repeated.filter(
        F.col("documents") > limits.max_share * F.col("host_documents")
    )
    return frequent.select("host", "line_hash", F.lit(True).alias("frequent"))


def _drop_lines(text_col: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a one-element array so the split is evaluated once rather than once per line.
    return F.transform(F.array(F.split(text_col, "\n")), join_remaining_lines)[0]


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add ``clean_text`` without the host's frequent lines, their indices as ``removed_lines``, and ``depleted``.

    Identical texts, including duplicate rows, count as one document so that a duplicated article is not treated as
    boilerplate. Rows with a null host are grouped as one host. Blank lines are never removed. Null or blank texts
    are left unchanged and flagged ``depleted``. All input rows are returned.
    """
    join_keys = {"host": F.xxhash64(host), "digest": digest("text")}
    with scratch_tables("lines") as materializer:
        lines = materializer(
            _hash_lines(
                docs.select(
                    "text", *(key.alias(name) for name, key in join_keys.items())
                )
            )
        )
        flagged_lines = join_lookup(
            lines,
            _find_frequent_lines(lines, limits),
            ["host", "line_hash"],
            ["digest"],
        )
        removals = flagged_lines.groupBy("host", "digest").agg(
            F.expr(
                "sort_array(collect_set(line_no) FILTER (WHERE frequent)) AS removed_lines"
            ),
            (
                F.expr("sum(if(frequent, 0, chars)) / sum(chars)")
                < limits.min_kept_share
            ).alias("depleted"),
        )
        # Flag blank texts before the join to avoid shuffling the text when only the removal metadata is selected.
        blank_col = make_unique_column_name(docs, "blank")
        flagged_docs = docs.withColumn(
            blank_col, ~F.col("text").rlike(_NON_WHITESPACE_PATTERN)
        )
        docs = join_to_documents(
            flagged_docs, removals.filter(F.size("removed_lines") > 0), join_keys
        )
    is_unchanged = F.col("removed_lines").isNull()
    return docs.withColumns(
        {
            "clean_text": F.when(is_unchanged, F.col("text")).otherwise(
                _drop_lines("text", "removed_lines")
            ),
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
            "depleted": F.coalesce("depleted", blank_col, F.lit(True)),
        }
    ).drop(blank_col)
