"""Draft position and league tenure features."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fadeaway.functions.dates import year_prefix
from fadeaway.operators.columns import derive_columns
from fadeaway.operators.joins import join_lookup
from fadeaway.operators.keys import first_per_key, last_per_key
from fadeaway.sources.csv_store import cached_csv, read_cache
from fadeaway.sources.tables import DRAFT_COLUMNS, to_ddl
from fadeaway.sources.versions import VersionedFolder

DRAFT_FEATURES = (
    "overall_pick",
    "round_number",
    "is_first_round",
    "draft_year",
    "years_in_league",
)

# Sentinel values for the draft position of an undrafted player.
_NO_PICK = 999
_NO_ROUND = 0
# The cache stores each pick's source file and line to break ties between a player's picks in the same year.
_CACHE_COLUMNS = DRAFT_COLUMNS | {"file_path": "string", "line_id": "bigint"}


def fill_draft_defaults(rows: DataFrame) -> DataFrame:
    """Fill null draft positions with sentinel values and add ``is_first_round``."""
    return derive_columns(
        rows,
        {
            "overall_pick": f"coalesce(overall_pick, {_NO_PICK})",
            "round_number": f"coalesce(round_number, {_NO_ROUND})",
            "is_first_round": "if(round_number = 1, 1, 0)",
        },
    )


def _add_source_columns(picks_df: DataFrame) -> DataFrame:
    """Select the cache columns. Table rows get a null ``file_path`` and use ``row_id`` as ``line_id``."""
    source_df = (
        derive_columns(picks_df, {"file_path": "string(NULL)", "line_id": "row_id"})
        if "row_id" in picks_df.columns
        else picks_df
    )
    return source_df.select(*_CACHE_COLUMNS)


def load_draft_history(
    spark: SparkSession,
    cache_path: str,
    fetch_picks: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Load picks from the CSV cache at ``cache_path``, fetching them only on a cache miss or on ``refresh``."""
    cached_df = cached_csv(
        spark,
        cache_path,
        to_ddl(_CACHE_COLUMNS),
        lambda: _add_source_columns(fetch_picks()),
        refresh,
    )
    return fill_draft_defaults(cached_df.select(*DRAFT_COLUMNS))


def get_latest_picks(picks_df: DataFrame) -> DataFrame:
    """Return each player's latest pick by draft year, breaking ties by newest download, then earliest line."""
    with_year_df = picks_df.withColumn("_year", year_prefix("draft_year"))
    return last_per_key(
        with_year_df, ["player_id"], ["_year", "file_path", "~line_id"]
    ).drop("_year")


def get_cached_picks(cache: VersionedFolder) -> DataFrame:
    """Return each player's latest cached pick in the ``draft_picks`` schema."""
    return get_latest_picks(read_cache(cache, to_ddl(_CACHE_COLUMNS))).selectExpr(
        "line_id AS row_id", *DRAFT_COLUMNS
    )


def _select_draft_positions(picks_df: DataFrame) -> DataFrame:
    positions_df = picks_df.selectExpr(
        "row_id AS pick_row_id",
        "player_id",
        "overall_pick",
        "round_number",
        "draft_year",
    )
    return positions_df.withColumn("draft_year", year_prefix("draft_year"))


def _add_tenure(rows: DataFrame) -> DataFrame:
    return derive_columns(
        fill_draft_defaults(rows), {"years_in_league": "season - draft_year"}
    )


def join_every_pick(base_ratings_df: DataFrame, picks_df: DataFrame) -> DataFrame:
    """Left join each raw rating to all of its player's picks, identified by ``pick_row_id``."""
    return _add_tenure(
        join_lookup(
            base_ratings_df,
            _select_draft_positions(picks_df),
            ["player_id"],
            ["row_id"],
        )
    )


def add_draft(panel_df: DataFrame, picks_df: DataFrame) -> DataFrame:
    """Add the draft features, using only each player's latest pick to avoid join fan-out."""
    latest_df = first_per_key(
        _select_draft_positions(picks_df),
        ["player_id"],
        ["draft_year IS NULL", "-draft_year", "pick_row_id"],
    )
    return _add_tenure(
        panel_df.join(latest_df.drop("pick_row_id"), "player_id", "left")
    )
