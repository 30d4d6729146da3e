"""Jobs for each panel feature group. Every job returns one row per player-season unless noted otherwise."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import CURRENT_RATING, KEYS, MODELS, RULES, ModelConfig, Rules
from fadeaway.plans import draft, features, games, panels, ratings
from fadeaway.plans.feature_arrays import feature_array_sql
from fadeaway.plans.inputs import Inputs
from fadeaway.workspace import materialize


def season_panel(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Build the player-season panel for all downstream features: base ratings, draft position and box statistics."""
    inputs = Inputs.in_folder(spark, data_dir, rules)
    return draft.add_draft(panels.season_panel(inputs), inputs.draft_picks).select(
        *KEYS,
        *("player_name", "team_name", "age", *ratings.BASE_VALUES, "notes"),
        *draft.DRAFT_FEATURES,
        *games.SEASON_MEANS,
        "games",
        *ratings.BASE_HISTORY,
        *ratings.BASE_LABELS,
    )


def _with_teammates(inputs: Inputs, rating_names: list[str]) -> DataFrame:
    panel = panels.season_panel(inputs, impact="impact" in rating_names, team=True)
    ratings_df = panel.select(
        *KEYS, "team", *(CURRENT_RATING[rating] for rating in rating_names)
    )
    return features.add_teammates(materialize(ratings_df), rating_names, inputs.rules)


def team_context(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return each player's team, its win rate and the sum of teammates' base ratings."""
    inputs = Inputs.in_folder(spark, data_dir, rules).rolled_up()
    panel = features.add_win_rate(_with_teammates(inputs, ["dpm"]), inputs.win_rates)
    return panel.select(*KEYS, "team", "team_winpct", "teammate_dpm")


def teammate_impact(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Sum teammates' impact ratings, imputing the median sum where the team is unknown."""
    panel = _with_teammates(Inputs.in_folder(spark, data_dir, rules), ["impact"])
    return panel.select(*KEYS, "team", "impact_now", "teammate_impact")


def teammate_fill_approx(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute both teammate sums, imputing a single-pass approximate median for players without a team."""
    inputs = Inputs.in_folder(spark, data_dir, replace(rules, exact_quantiles=False))
    panel = _with_teammates(inputs, ["dpm", "impact"])
    return panel.selectExpr(
        *KEYS, "team", "team IS NULL AS estimated", "teammate_dpm", "teammate_impact"
    )


def signal_features(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each season's impact and actual ratings and the difference between them."""
    panel = panels.season_panel(
        Inputs.in_folder(spark, data_dir, rules), impact=True, actual=True
    )
    return features.add_impact_gap(panel).select(
        *KEYS, *features.IMPACT_NOW, *ratings.ACTUAL_VALUES, "impact_gap"
    )


def impact_history(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute two lags of the impact and actual ratings, plus the impact deltas and slope."""
    panel = panels.season_panel(
        Inputs.in_folder(spark, data_dir, rules), impact=True, actual=True
    )
    lag_cols = [
        f"{rating}_lag{lag}"
        for rating in ("impact", "o_impact", "d_impact", "actual")
        for lag in (1, 2)
    ]
    history = features.add_impact_history(features.add_actual_history(panel))
    return history.select(
        *KEYS, *lag_cols, "impact_delta1", "impact_delta2", "impact_slope3"
    )


def availability_features(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute player availability features, scaling shortened seasons to 82 games."""
    panel = features.add_availability(
        panels.season_panel(Inputs.in_folder(spark, data_dir, rules)), rules
    )
    return panel.select(
        *KEYS, "games_82", "games_played_pct", "total_minutes", "minutes_x_games"
    )


def impact_interactions(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Multiply each positive rating by games and by minutes to capture both performance and playing time."""
    panel = panels.season_panel(
        Inputs.in_folder(spark, data_dir, rules), impact=True, actual=True
    )
    interaction_cols = [
        f"{rating}_x_{stat}"
        for rating in ("impact", "dpm", "actual")
        for stat in ("games", "min_pg")
    ]
    return features.add_interactions(features.add_availability(panel, rules)).select(
        *KEYS, *interaction_cols
    )


def low_games_flags(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Flag seasons with few games, distinguishing absent starters and highly rated players from fringe players."""
    panel = features.add_availability(
        panels.season_panel(Inputs.in_folder(spark, data_dir, rules), impact=True),
        rules,
    )
    return features.add_low_games_flags(panel, rules).select(
        *KEYS, *features.LOW_GAMES_FLAGS
    )


def young_improvers(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Flag young, early-career players whose impact or base rating is rising quickly."""
    inputs = Inputs.in_folder(spark, data_dir, rules)
    panel = features.add_impact_history(
        draft.add_draft(panels.season_panel(inputs, impact=True), inputs.draft_picks)
    )
    change_cols = [
        f"{rating}_change_{lag}y" for rating in ("impact", "dpm") for lag in (1, 2)
    ]
    return features.add_young_improvers(panel).select(
        *KEYS, *change_cols, *features.YOUNG_IMPROVER_FLAGS
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    target: str = "impact",
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Assemble a target's features into an array in their configured order, and count the missing values."""
    feature_cols = config.features_of(target)
    training_df = panels.training_table(
        Inputs.in_folder(spark, data_dir, rules), feature_cols, labels=False
    )
    matrix = training_df.selectExpr(
        *KEYS, f"{feature_array_sql(feature_cols)} AS features"
    )
    return matrix.selectExpr(
        "*", "size(features) - size(array_compact(features)) AS missing_count"
    )
