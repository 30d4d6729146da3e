"""Jobs that clean the rating inputs."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import KEYS, RULES, Rules
from fadeaway.plans import draft, ratings
from fadeaway.plans.inputs import Inputs


def impact_ratings(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the first impact rating per player-season, excluding stale exports."""
    return Inputs.in_folder(spark, data_dir, rules).impact


def actual_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first regular-season actual rating per player-season."""
    return Inputs.in_folder(spark, data_dir).actual


def ratings_with_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each base rating row to all of the player's draft picks and add the years since each draft."""
    inputs = Inputs.in_folder(spark, data_dir)
    joined_df = draft.join_every_pick(inputs.base_ratings, inputs.draft_picks)
    return joined_df.select("row_id", "pick_row_id", *KEYS, *draft.DRAFT_FEATURES)


def base_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base rating with its two lags, their trend and the player's last known team name."""
    history = ratings.add_base_history(Inputs.in_folder(spark, data_dir).base)
    return history.select(*KEYS, "team_name", "dpm", *ratings.BASE_HISTORY)


def base_rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player-season with the base ratings of the player's next five recorded seasons."""
    return ratings.add_base_history(Inputs.in_folder(spark, data_dir).base).select(
        *KEYS, *ratings.BASE_LABELS
    )
