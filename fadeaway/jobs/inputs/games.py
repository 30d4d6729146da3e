"""Per-game statistics and season aggregates from the game logs."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import RULES, Rules
from fadeaway.plans import games, log_totals
from fadeaway.sources.tables import read_table


def game_rates(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Compute per-36-minute rates and shooting ratios for each appearance of at least ten minutes."""
    rates = games.game_rates(read_table(spark, data_dir, "game_logs"), rules)
    return rates.select(
        "player_id", "game_id", "pulled_at", "min", *games.GAME_MEASURES
    )


def game_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each game's season, type and timestamp from the string columns of the game logs."""
    return games.build_game_calendar(read_table(spark, data_dir, "game_logs"))


def season_box_stats(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute mean minutes, rates and shooting ratios, and regular-season games played, per player-season."""
    return games.season_box_stats(read_table(spark, data_dir, "game_logs"), rules)


def latest_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest team in each season."""
    return log_totals.latest_teams(
        log_totals.group_log(read_table(spark, data_dir, "game_logs"))
    )


def team_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate per season, including playoffs."""
    return games.team_win_rates(read_table(spark, data_dir, "game_logs"))
