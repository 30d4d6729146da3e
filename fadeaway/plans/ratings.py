"""Clean and deduplicate the three rating inputs to one row per player and season."""

from pyspark.sql import DataFrame

from fadeaway.config import HORIZONS, KEYS, PLAYER_SEASONS, RULES, Rules
from fadeaway.functions.text import file_number
from fadeaway.operators.columns import conform_columns, nan_to_null
from fadeaway.operators.keys import first_per_key
from fadeaway.operators.labels import label_name, row_targets
from fadeaway.operators.panel import differences, forward_fill, add_lags, trend_slope
from fadeaway.sources.tables import IMPACT_METRICS

REGULAR_SEASON = "seasontype = 2"
_ACTUAL_NAMES = {"tot": "actual_now", "off": "o_actual", "def": "d_actual"}
ACTUAL_VALUES = tuple(_ACTUAL_NAMES.values())

BASE_VALUES = ("dpm", "o_dpm", "d_dpm")
_BASE_LAGS = tuple(f"{rating}_lag{lag}" for rating in BASE_VALUES for lag in (1, 2))
BASE_HISTORY = (*_BASE_LAGS, "dpm_delta1", "dpm_delta2", "dpm_slope3")
BASE_LABELS = tuple(label_name("dpm", horizon) for horizon in HORIZONS)


class MissingInputError(FileNotFoundError):
    """Raised when a required build input is missing."""


def require_impact_files(rows: DataFrame, rules: Rules) -> None:
    """Raise `MissingInputError` if ``rows``, the rows of the non-stale impact files, is empty."""
    if rows.isEmpty():
        raise MissingInputError(
            f"There is no impact file numbered {rules.min_file_number} or more."
        )


def _deduplicate_player_seasons(rows: DataFrame) -> DataFrame:
    """Keep the first row, in input order, for each player and season."""
    return first_per_key(
        nan_to_null(rows.filter("player_id IS NOT NULL")), KEYS, ["row_id"]
    ).drop("row_id")


def filter_fresh_impact_rows(exports: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add ``file_number`` and filter out rows from stale impact exports."""
    with_file_number = exports.withColumn("file_number", file_number("file_name"))
    return with_file_number.filter(f"file_number >= {rules.min_file_number}")


def clean_impact(exports: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one impact rating per player and season. Raise `MissingInputError` if every export is stale."""
    fresh_rows = filter_fresh_impact_rows(exports, rules)
    require_impact_files(fresh_rows, rules)
    return _deduplicate_player_seasons(
        fresh_rows.select("row_id", *KEYS, *IMPACT_METRICS, "file_number")
    )


def select_regular_season_actuals(
    rows: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Select the regular-season actual ratings and rename their columns to match the panel."""
    return conform_columns(
        rows.filter(REGULAR_SEASON), [*KEYS, *passthrough_columns], _ACTUAL_NAMES
    )


def clean_actual(exports: DataFrame) -> DataFrame:
    return _deduplicate_player_seasons(
        select_regular_season_actuals(exports, ["row_id"])
    )


def clean_base(base_ratings: DataFrame) -> DataFrame:
    """Return one base rating per player and season. Extra input columns pass through."""
    return _deduplicate_player_seasons(base_ratings)


def add_base_history(base_ratings: DataFrame) -> DataFrame:
    """Add the base ratings' lags, deltas, trend and labels, and forward-fill team names."""
    return (
        add_lags(
            base_ratings, PLAYER_SEASONS, {rating: rating for rating in BASE_VALUES}
        )
        .transform(forward_fill, PLAYER_SEASONS, "team_name")
        .transform(row_targets, PLAYER_SEASONS, {"dpm": "dpm"}, HORIZONS)
        .transform(differences, "dpm", "dpm")
        .transform(trend_slope, "dpm", "dpm")
    )
