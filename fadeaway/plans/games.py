"""Aggregate game logs into season statistics, teams and win rates. The roll-ups accept batch or streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from fadeaway.config import KEYS, RULES, Rules
from fadeaway.functions.dates import (
    id_digits,
    id_type_digit,
    parse_event_time,
    period_from_label,
)
from fadeaway.operators.columns import (
    conform_columns,
    derive_columns,
    summarize,
    nan_to_null,
)
from fadeaway.operators.events import (
    add_exposure_rates,
    filter_exposure,
    compute_group_success_rate,
    get_latest_event,
    compute_period_means,
    add_safe_ratios,
)
from fadeaway.sources.tables import empty_table
from fadeaway.sources.versions import MergeOnReadTable

GAME_KEYS = ["player_id", "game_id"]
REGULAR_SEASON = "game_type = '2'"
_RATE_MINUTES = 36
_RATES = {
    f"{stat}_36": stat
    for stat in (
        "pts",
        "ast",
        "oreb",
        "dreb",
        "stl",
        "blk",
        "tov",
        "fga",
        "fg3a",
        "fta",
    )
}
# True shooting counts a free throw as 0.44 of a shot.
_RATIOS = {
    "ft_pct": ("ftm", "fta"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ts_pct": ("pts", "2 * (fga + 0.44D * fta)"),
}

GAME_MEASURES = (*_RATES, *_RATIOS)
SEASON_MEANS = {"min_pg": "min"} | {
    measure: measure for measure in GAME_MEASURES if measure != "fga_36"
}


def parse_season(logs: DataFrame) -> DataFrame:
    """Parse the season label into ``season``, dropping rows where it cannot be parsed."""
    return logs.withColumn("season", period_from_label("season_year")).filter(
        "season IS NOT NULL"
    )


def add_measures(logs: DataFrame) -> DataFrame:
    """Add the `GAME_MEASURES` columns. ``logs`` must not contain NaN."""
    return add_safe_ratios(
        add_exposure_rates(logs, _RATES, "min", _RATE_MINUTES), _RATIOS
    )


def game_rates(logs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Filter games by the minutes threshold and add per-36-minute rates and shooting ratios."""
    return add_measures(nan_to_null(filter_exposure(logs, "min", rules.min_minutes)))


def build_game_calendar(logs: DataFrame) -> DataFrame:
    """Return each distinct game with its parsed season, type and time, and its log row count."""
    group_keys = ["season_year", "game_id", "game_date"]
    parsed = summarize(logs, group_keys, {"log_rows": "count(*)"}).withColumns(
        {
            "season": period_from_label("season_year"),
            "game_type": id_type_digit("game_id"),
            "game_time": parse_event_time("game_date"),
        }
    )
    is_regular = f"{REGULAR_SEASON} AS is_regular"
    return parsed.selectExpr(
        *group_keys, "season", "game_type", is_regular, "game_time", "log_rows"
    )


def season_box_stats(logs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Average minutes, rates and ratios over all game types per player-season, and count regular-season ``games``."""
    return _aggregate_box_stats(logs, rules, KEYS, {})


def _aggregate_box_stats(
    logs: DataFrame,
    rules: Rules,
    group_keys: Sequence[str],
    count_conditions: dict[str, str],
) -> DataFrame:
    games = parse_season(game_rates(logs, rules)).withColumn(
        "game_type", id_type_digit("game_id")
    )
    return compute_period_means(
        games, group_keys, SEASON_MEANS, {"games": REGULAR_SEASON, **count_conditions}
    )


def compute_partial_box_stats(
    logs: DataFrame, partition_column: str, rules: Rules = RULES
) -> DataFrame:
    """Compute `season_box_stats` per ``partition_column`` value, with the counts that `combine_box_stats` needs."""
    count_conditions = {
        f"{name}_count": f"{measure} IS NOT NULL"
        for name, measure in SEASON_MEANS.items()
    }
    return _aggregate_box_stats(
        logs, rules, [partition_column, *KEYS], count_conditions
    )


def combine_box_stats(partial_stats: DataFrame) -> DataFrame:
    weighted_means = {
        name: f"try_divide(sum({name} * {name}_count), sum({name}_count))"
        for name in SEASON_MEANS
    }
    return summarize(
        partial_stats, KEYS, {**weighted_means, "games": "int(sum(games))"}
    )


def latest_teams(logs: DataFrame) -> DataFrame:
    """Return the ``team`` and ``game_id`` of each player-season's last game, to resolve mid-season team changes."""
    with_game_time = parse_season(logs).withColumn(
        "game_time", parse_event_time("game_date")
    )
    latest_games = get_latest_event(
        with_game_time, KEYS, "game_time", ["game_id", "team_abbreviation"]
    )
    return latest_games.selectExpr(*KEYS, "team_abbreviation AS team", "game_id")


def select_game_results(logs: DataFrame) -> DataFrame:
    """Select the season, team, game and result from each log row with a non-null team."""
    results = parse_season(logs).selectExpr(
        "season", "team_abbreviation AS team", "game_id", "wl"
    )
    return results.filter("team IS NOT NULL")


def team_win_rates(logs: DataFrame) -> DataFrame:
    """Compute the result count, wins and win rate per season and team. A game without a result counts as a loss."""
    return compute_win_rates(select_game_results(logs))


def compute_win_rates(results: DataFrame) -> DataFrame:
    """Compute `team_win_rates` from the output of `select_game_results`, ignoring duplicate rows."""
    rates = compute_group_success_rate(
        results, ["season", "team"], ["game_id", "wl"], "wl = 'W'"
    )
    column_mapping = {
        "outcomes": "results",
        "successes": "wins",
        "success_rate": "team_winpct",
    }
    return conform_columns(rates, ["season", "team"], column_mapping)


def game_era() -> Column:
    """Extract the two season digits of ``game_id``. Unlike the season label, they are stable across corrections."""
    return id_digits("game_id", 4, 2)


def to_stored_log_schema(logs: DataFrame) -> DataFrame:
    """Convert raw log rows to the stored game log schema."""
    return derive_columns(nan_to_null(logs), {"first_pulled_at": "pulled_at"})


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """Deduplicate to the latest pull per player and game, keeping the earliest ``first_pulled_at``.

    Input order and duplicate rows do not affect the result.
    """
    value_columns = [
        name for name in pulls.columns if name not in (*GAME_KEYS, "first_pulled_at")
    ]
    deduplicated = summarize(
        pulls,
        GAME_KEYS,
        {
            "latest": f"max_by(struct({', '.join(value_columns)}), pulled_at)",
            "first_pulled_at": "min(first_pulled_at)",
        },
    )
    return deduplicated.selectExpr(
        *(f"latest.{name}" if name in value_columns else name for name in pulls.columns)
    )


def open_game_log(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the merge-on-read game log at ``path``. Reads return the latest pull per player and game.

    Append rows from `to_stored_log_schema`. They are evaluated several times, so they must be deterministic.
    """
    schema = to_stored_log_schema(empty_table(spark, "game_logs")).schema
    return MergeOnReadTable(
        spark, path, schema, game_era(), GAME_KEYS, latest_pulls, reread=True
    )
