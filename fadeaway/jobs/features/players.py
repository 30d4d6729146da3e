"""Descriptive player analytics computed from the panel without a model."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import KEYS, PLAYER_SEASONS, RULES, Rules
from fadeaway.operators.panel import current_rows
from fadeaway.operators.ranking import estimate_rank_descending, rank_descending
from fadeaway.plans import careers, examples, features, panels
from fadeaway.plans.inputs import Inputs
from fadeaway.workspace import materialize


def current_form_ranking(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Rank the current season's players by impact, including their scoring rate and impact trend."""
    inputs = Inputs.in_folder(spark, data_dir, rules)
    panel = features.add_impact_history(
        panels.season_panel(inputs, impact=True, team=True)
    )
    stats_df = materialize(
        panel.select(
            *KEYS,
            "player_name",
            "team",
            "games",
            "pts_36",
            "impact_now",
            "impact_slope3"
        )
    )
    return rank_descending(
        current_rows(stats_df, PLAYER_SEASONS),
        [],
        "impact_now",
        ["player_id"],
        "league_rank",
    )


def league_rank_approx(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Approximate each player's impact rank per season without sorting, to within 0.5% of the league size."""
    panel = panels.season_panel(Inputs.in_folder(spark, data_dir, rules), impact=True)
    ratings_df = materialize(panel.select(*KEYS, "impact_now"))
    ranked_df = estimate_rank_descending(
        ratings_df,
        ["season"],
        "impact_now",
        ["player_id"],
        "approx_rank",
        "rated_players",
    )
    return ranked_df.select(*KEYS, "impact_now", "rated_players", "approx_rank")


def career_spans(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return each player's first and last recorded season and whether they have left the league."""
    return careers.compute_career_spans(
        panels.season_panel(Inputs.in_folder(spark, data_dir, rules))
    )


def aging_curve(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Compute rating changes by age, both including and excluding players who left the league."""
    panel = panels.build_labelled_panel(Inputs.in_folder(spark, data_dir, rules))
    return careers.compute_aging_curve(
        examples.build_forecast_cases(panel, keep=["age"])
    )


def rating_precedents(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Measure historical precedent for each current rating at that age. Trees shrink outliers toward typical values."""
    panel = panels.season_panel(
        Inputs.in_folder(spark, data_dir, rules), impact=True, actual=True
    )
    return careers.rating_precedents(panel)
