"""Read downloaded CSV files as a table of text lines with their ``file_path`` and position in the file.

Each file has its own header, so lines are parsed against their file's header, whichever partition they are in. No
file has to be collected into a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fadeaway.functions.csv_fields import parse_field, split_record, strip_line
from fadeaway.functions.text import file_name, file_number
from fadeaway.operators.columns import derive_columns, summarize
from fadeaway.operators.joins import join_lookup, materialize_lookup
from fadeaway.sources import tables
from fadeaway.workspace import Folder, materialize


@dataclass(frozen=True)
class FileKind:
    """A kind of download, defined by its file name LIKE pattern, schema and required columns."""

    name: str
    name_pattern: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    header_names: Mapping[str, str] = field(default_factory=dict)

    def header_name(self, column: str) -> str:
        return self.header_names.get(column, column)

    @property
    def accepted_schema(self) -> str:
        """The DDL schema of the rows that `parse_files` accepts."""
        extras_ddl = "extra_fields array<struct<name string, value string>>"
        return f"file_path string, line_id bigint, {tables.to_ddl(self.columns)}, {extras_ddl}"


GAME_LOG_FILES = FileKind(
    "logs",
    r"game\_logs.csv",
    tables.GAME_COLUMNS,
    required=("player_id", "season_year", "game_id"),
    header_names={column: column.upper() for column in tables.GAME_COLUMNS},
)
BASE_RATING_FILES = FileKind(
    "base", r"base\_ratings.csv", tables.BASE_RATING_COLUMNS, ("player_id", "season")
)
DRAFT_FILES = FileKind(
    "draft",
    r"draft\_history.csv",
    tables.DRAFT_COLUMNS,
    required=("player_id",),
    header_names={column: column.upper() for column in tables.DRAFT_COLUMNS}
    | {"player_id": "PERSON_ID", "draft_year": "SEASON"},
)
IMPACT_FILES = FileKind(
    "impact", "impact data%.csv", tables.IMPACT_COLUMNS, ("player_id", "season")
)
ACTUAL_FILES = FileKind(
    "actual", "season stats%.csv", tables.ACTUAL_COLUMNS, ("player_id", "season")
)
FILE_KINDS = (
    GAME_LOG_FILES,
    BASE_RATING_FILES,
    DRAFT_FILES,
    IMPACT_FILES,
    ACTUAL_FILES,
)
# Formats a parsed line's extra fields as name=value strings for display.
EXTRA_FIELDS_EXPR = "transform(extra_fields, field -> field.name || '=' || field.value)"


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    lines = reader.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    prefix_pattern = f"^[^:]*:(//[^/]*)?(/[^/]+){{{folder.depth()}}}/"
    return lines.selectExpr(
        "_metadata.file_block_start AS split_start",
        f"url_decode(replace(regexp_replace(_metadata.file_path, r'{prefix_pattern}', ''), '+', '%2B')) AS file_path",
        "value AS line",
    )


def add_line_ids(
    lines: DataFrame, selected_files: DataFrame | None = None
) -> DataFrame:
    """Add a ``line_id`` to lines read directly from text files, ordering them within each file.

    A split has fewer lines than bytes, so its offset plus the row index within the partition preserves line order.
    The IDs depend on how the files were split, which can change between jobs, so they are materialized.
    If ``selected_files`` is given, only lines with a matching ``file_path`` are kept.
    """
    needs_line_ids = "line_id" not in lines.columns
    if needs_line_ids:
        row_index_sql = f"monotonically_increasing_id() & {2**33 - 1}"
        lines = lines.selectExpr(
            f"split_start + ({row_index_sql}) AS line_id", "file_path", "line"
        )
    if selected_files is not None:
        lines = lines.join(
            materialize_lookup(selected_files.select("file_path")),
            "file_path",
            "left_semi",
        )
    return materialize(lines) if needs_line_ids else lines


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all files under ``folder``, with paths relative to it."""
    return _read_text_lines(spark.read, Folder(spark, folder))


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``downloads`` folder in ``data_dir``, falling back to the ``download_lines`` table."""
    folder = Folder(spark, f"{data_dir}/downloads")
    if folder.exists():
        return read_download_folder(spark, folder.path)
    return tables.read_table(spark, data_dir, "download_lines")


def stream_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of `read_downloads`. Files are filtered on the stream and parsed per micro-batch."""
    folder = Folder(spark, f"{data_dir}/downloads")
    if folder.exists():
        return _read_text_lines(spark.readStream, folder)
    return tables.stream_table(spark, data_dir, "download_lines")


def _classify_file(name_column: str) -> Column:
    cases = " ".join(
        f"WHEN {name_column} LIKE r'{kind.name_pattern}' THEN '{kind.name}'"
        for kind in FILE_KINDS
    )
    return F.expr(f"CASE {cases} ELSE 'other' END")


def _add_file_kind_and_number(rows: DataFrame) -> DataFrame:
    with_name = rows.withColumn("_name", file_name("file_path"))
    return with_name.withColumns(
        {"kind": _classify_file("_name"), "file_number": file_number("_name")}
    ).drop("_name")


def filter_files(
    lines: DataFrame, kind: FileKind, min_file_number: int = 0
) -> DataFrame:
    """Keep lines from files of the given kind whose copy number is at least ``min_file_number``."""
    filtered = _add_file_kind_and_number(lines).filter(
        f"kind = '{kind.name}' AND file_number >= {min_file_number}"
    )
    return filtered.drop("kind", "file_number")


def list_files(lines: DataFrame) -> DataFrame:
    """List each file's kind, number and a ``fingerprint`` that changes when a line is added, removed or modified."""
    fingerprint_agg = {
        "fingerprint": "xxhash64(count(*), sum(CAST(xxhash64(line) AS DECIMAL(20, 0))))"
    }
    return _add_file_kind_and_number(summarize(lines, ["file_path"], fingerprint_agg))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first non-empty line as ``header_id`` and the column names in ``header``."""
    stripped = lines.withColumn("line", strip_line("line"))
    first_lines = summarize(
        stripped,
        ["file_path"],
        {"top": "min(if(line = '', NULL, struct(line_id, line)))"},
    )
    headers = first_lines.select(
        "file_path",
        F.col("top.line_id").alias("header_id"),
        split_record("top.line").alias("header"),
    )
    return derive_columns(headers, {"header": "coalesce(header, array())"})


def _parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join data lines to their file's row in ``headers`` and split them into ``fields`` (null if unparseable)."""
    stripped = lines.withColumn("line", strip_line("line"))
    joined = join_lookup(stripped, headers, ["file_path"], ["line_id"], "inner")
    return joined.filter("line != '' AND line_id > header_id").withColumn(
        "fields", split_record("line")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's kind, number, column count, counts of data, malformed and short lines, and truncation flag."""
    lines = add_line_ids(lines)
    headers = _extract_headers(lines)
    counts = summarize(
        _parse_data_lines(lines, headers),
        ["file_path"],
        {
            "data_lines": "count(*)",
            "broken_lines": "count_if(fields IS NULL OR array_size(fields) > size(header))",
            "short_lines": "count_if(array_size(fields) < size(header))",
            "truncated": "max_by(fields IS NULL OR array_size(fields) < size(header), line_id)",
        },
    )
    return _add_file_kind_and_number(
        headers.join(counts, "file_path", "left")
    ).selectExpr(
        "file_path",
        "kind",
        "file_number",
        "size(header) AS column_count",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("data_lines", "broken_lines", "short_lines")
        ),
        "coalesce(truncated, false) AS truncated",
    )


def parse_files(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Parse each data line into the kind's typed columns, ``extra_fields`` and a rejection ``reason`` (null if valid).

    Columns are matched by header name. ``extra_fields`` lists the non-empty fields that are not in the schema.
    """
    lines = add_line_ids(lines)
    expected_names = ", ".join(
        f"'{kind.header_name(column)}'" for column in kind.columns
    )
    position_exprs = {
        "places": f"transform(array({expected_names}), name -> int(array_position(header, name)) - 1)",
        "extra_places": f"array_compact(transform(header, (name, at) -> if(name IN ({expected_names}), NULL, at)))",
    }
    parsed = _parse_data_lines(
        lines, derive_columns(_extract_headers(lines), position_exprs)
    )
    untyped = derive_columns(
        parsed,
        {
            column: f"get(fields, places[{index}])"
            for index, column in enumerate(kind.columns)
        },
    )
    typed = untyped.withColumns(
        {
            column: parse_field(column, data_type)
            for column, data_type in kind.columns.items()
        }
    )

    non_empty_extras = "filter(extra_places, at -> get(fields, at) != '')"
    missing_cases = " ".join(
        f"WHEN {column} IS NULL THEN 'no {column}'" for column in kind.required
    )
    malformed_cases = "WHEN fields IS NULL THEN 'invalid quoting' WHEN size(fields) > size(header) THEN 'too many fields'"
    return typed.selectExpr(
        "file_path",
        "line_id",
        "line",
        *kind.columns,
        f"transform({non_empty_extras}, at -> struct(header[at] AS name, fields[at] AS value)) AS extra_fields",
        f"CASE {malformed_cases} {missing_cases} END AS reason",
    )
