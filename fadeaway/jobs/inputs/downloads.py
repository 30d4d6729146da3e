"""Validate and load downloaded CSV files.

Downloads are read from files under ``<data_dir>/downloads`` or from the ``download_lines`` table. Loaders
quarantine rejected lines under ``<out_dir>/rejected``, along with the source file and rejection reason.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import KEYS, RULES, Rules
from fadeaway.plans import draft, ratings
from fadeaway.plans.downloads import Downloads
from fadeaway.sources import downloads, tables
from fadeaway.workspace import resolve_output_folder


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded file and detect truncated, malformed or empty files before a rebuild."""
    return downloads.audit_files(downloads.read_downloads(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line in the recognised downloads, with the rejection reason for troubleshooting."""
    lines = downloads.read_downloads(spark, data_dir)
    rejected_dfs = (
        downloads.parse_files(downloads.filter_files(lines, kind), kind)
        .filter("reason IS NOT NULL")
        .selectExpr("file_path", f"'{kind.name}' AS kind", "line_id", "reason", "line")
        for kind in downloads.FILE_KINDS
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def load_game_log_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load the downloaded game logs as typed rows. Set ``quoted_line_breaks`` to allow multiline quoted fields."""
    files = Downloads.in_folder(
        spark, data_dir, out_dir, Rules(quoted_line_breaks=quoted_line_breaks)
    )
    return files.load(downloads.GAME_LOG_FILES).select(
        "file_path", *tables.GAME_COLUMNS
    )


def load_base_rating_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load the downloaded base ratings as typed rows, preserving columns outside the schema in ``extras``.

    Set ``quoted_line_breaks`` to allow multiline quoted fields, such as notes.
    """
    files = Downloads.in_folder(
        spark, data_dir, out_dir, Rules(quoted_line_breaks=quoted_line_breaks)
    )
    ratings_df = files.load(downloads.BASE_RATING_FILES)
    return ratings_df.selectExpr(
        "file_path",
        *tables.BASE_RATING_COLUMNS,
        f"{downloads.EXTRA_FIELDS_EXPR} AS extras",
    )


def load_impact_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Load the latest downloaded impact rating per player-season. Fail if all impact files are stale."""
    files = Downloads.in_folder(spark, data_dir, out_dir, rules)
    files.require_impact()
    return files.impact().select(*tables.IMPACT_COLUMNS, "file_path")


def load_actual_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest downloaded regular-season actual rating per player-season. The files are optional."""
    latest_df = ratings.select_regular_season_actuals(
        Downloads.in_folder(spark, data_dir, out_dir).actual(), ["file_path"]
    )
    return latest_df.select(*KEYS, *ratings.ACTUAL_VALUES, "file_path")


def import_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Build a data directory at ``out_dir`` from CSV files alone and return row and player counts per input.

    Reimporting replaces all five tables atomically.
    """
    out_dir = resolve_output_folder(spark, out_dir, "inputs")
    files = Downloads.in_folder(spark, data_dir, out_dir, rules)
    files.require_impact()
    with tables.get_imports_folder(spark, out_dir).replace() as version:
        for table_name in tables.RAW_INPUT_TABLES:
            files.table_rows(table_name).write.parquet(
                f"{version.path}/{table_name}.parquet"
            )
    count_dfs = (
        tables.read_table(spark, version.path, table_name).selectExpr(
            f"'{table_name}' AS source",
            "count(*) AS row_count",
            "count(DISTINCT player_id) AS players",
        )
        for table_name in tables.RAW_INPUT_TABLES
    )
    return reduce(DataFrame.unionByName, count_dfs)


def draft_cache_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the draft cache from downloads and return its rows before (``cached``) and after (``refreshed``).

    A new cache is seeded from the ``draft_picks`` table.
    """
    out_dir = resolve_output_folder(spark, out_dir, "draft")
    cache_path = f"{out_dir}/draft_cache"
    files = Downloads.in_folder(spark, data_dir, out_dir)
    cached_df = draft.load_draft_history(
        spark, cache_path, lambda: tables.read_table(spark, data_dir, "draft_picks")
    )
    refreshed_df = draft.load_draft_history(
        spark, cache_path, lambda: files.load(downloads.DRAFT_FILES), refresh=True
    )
    return cached_df.selectExpr("'cached' AS mode", "*").unionByName(
        refreshed_df.selectExpr("'refreshed' AS mode", "*")
    )
