"""Compose the feature stages, from the base panel to the full training table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fadeaway.config import CURRENT_RATING, HORIZONS, KEYS, PLAYER_SEASONS, Rules
from fadeaway.operators.columns import derive_columns, stack_values
from fadeaway.operators.labels import label_name, raw_label_name
from fadeaway.operators.panel import align
from fadeaway.plans import features
from fadeaway.plans.draft import DRAFT_FEATURES, add_draft
from fadeaway.plans.extra_columns import (
    PACKED_COLUMN,
    get_extra_column_names,
    unpack_extras,
)
from fadeaway.plans.inputs import Inputs
from fadeaway.plans.ratings import add_base_history
from fadeaway.workspace import materialize, materialize_to_parquet

IMPUTED_LABELS = tuple(
    label_name(rating, horizon) for rating in CURRENT_RATING for horizon in HORIZONS
)
RAW_LABELS = tuple(
    raw_label_name(rating, horizon) for rating in CURRENT_RATING for horizon in HORIZONS
)


def _align_inputs(
    inputs: Inputs, impact: bool = True, actual: bool = True, team: bool = True
) -> DataFrame:
    inputs = inputs.rolled_up() if team else inputs
    tables = [derive_columns(inputs.base, {"_rated": "true"}), inputs.box_stats]
    if impact:
        tables.append(features.rename_impact_columns(inputs.impact))
    if actual:
        tables.append(inputs.actual)
    if team:
        tables.append(inputs.latest_teams.drop("game_id"))
    return align(tables, PLAYER_SEASONS)


def _build_panel_from_seasons(
    seasons: DataFrame, rules: Rules, impact: bool = True, actual: bool = True
) -> DataFrame:
    if impact:
        seasons = features.add_impact_labels(seasons)
    if actual:
        seasons = features.add_actual_labels(seasons)
    rated = add_base_history(seasons.filter("_rated").drop("_rated"))
    return rated.filter(f"season >= {rules.first_season} AND pts_36 IS NOT NULL")


def season_panel(
    inputs: Inputs, *, impact: bool = False, actual: bool = False, team: bool = False
) -> DataFrame:
    """Return the player-seasons with a base rating and box statistics. This defines the rows of every later stage.

    Optionally includes the ``impact`` or ``actual`` ratings with their labels, and the ``team``. Labels and base
    rating history are computed before filtering, so they can draw on seasons that the panel excludes.
    """
    return _build_panel_from_seasons(
        _align_inputs(inputs, impact, actual, team), inputs.rules, impact, actual
    )


def materialize_seasons(inputs: Inputs) -> DataFrame:
    """Materialize the cleaned ratings, box statistics and team for every player and season.

    No row depends on another season, so training tables that end in different seasons can share the result.
    """

    def build_seasons():
        rolled_up = inputs.rolled_up()
        # The intermediate sums are three times as wide as the box statistics and need not be kept for the next shuffle.
        return _align_inputs(
            rolled_up.with_results(box_stats=materialize(rolled_up.box_stats))
        )

    return materialize_to_parquet(inputs.base.sparkSession, build_seasons)


def build_labelled_panel(inputs: Inputs) -> DataFrame:
    """Build a panel of only ages, ratings and labels, imputing the labels of players who left the league."""
    panel = season_panel(inputs, impact=True, actual=True)
    return features.fill_departures(
        panel.select(*KEYS, "age", *CURRENT_RATING.values(), *IMPUTED_LABELS),
        inputs.rules,
    )


def _add_derived_features(panel: DataFrame, inputs: Inputs) -> DataFrame:
    return (
        features.add_impact_history(panel)
        .transform(features.add_impact_gap)
        .transform(features.add_availability, inputs.rules)
        .transform(features.add_interactions)
        .transform(features.add_low_games_flags, inputs.rules)
    )


def training_table(
    inputs: Inputs,
    columns: Sequence[str] | None = None,
    labels: bool = True,
    seasons: DataFrame | None = None,
) -> DataFrame:
    """Build one row per player and season with all features, labels and extra base rating columns.

    If ``columns`` is given, only those columns, the keys, age, the ratings and their labels are guaranteed. Stages
    and inputs that they do not need are skipped. If ``labels`` is false, label computation is skipped too.

    The full table is several times as wide as ``seasons`` (by default `materialize_seasons` of the inputs), so only
    that is stored. League-wide aggregates read just a few of its columns, and the wide rows are computed lazily.
    """

    def any_requested(*names: str) -> bool:
        return columns is None or any(name in columns for name in names)

    needs_team = any_requested("team", "team_winpct", "teammate_dpm", "teammate_impact")
    is_full_table = columns is None
    if needs_team:
        inputs = inputs.with_win_rates() if is_full_table else inputs.rolled_up()
    if seasons is None:
        seasons = (
            materialize_seasons(inputs)
            if is_full_table
            else _align_inputs(inputs, team=needs_team)
        )
    panel = _add_derived_features(
        features.add_actual_history(_build_panel_from_seasons(seasons, inputs.rules)),
        inputs,
    )
    if any_requested(*DRAFT_FEATURES, *features.YOUNG_IMPROVER_FLAGS):
        panel = features.add_young_improvers(add_draft(panel, inputs.draft_picks))
    required_columns = {
        *KEYS,
        "age",
        "team",
        *CURRENT_RATING.values(),
        *(IMPUTED_LABELS if labels else ()),
    }
    if any_requested(
        *get_extra_column_names(panel),
        *(f"base_{name}" for name in get_extra_column_names(panel)),
    ):
        required_columns.add(PACKED_COLUMN)
    pruned_columns = [
        name
        for name in panel.columns
        if name not in required_columns and not any_requested(name)
    ]
    panel = panel.drop(*pruned_columns)

    teammate_ratings = [
        rating for rating in ("dpm", "impact") if any_requested(f"teammate_{rating}")
    ]
    if is_full_table:
        table = (
            features.fill_departures(panel, inputs.rules, reread=True)
            if labels
            else panel
        )
        return unpack_extras(
            features.add_team_context(
                table, teammate_ratings, inputs.win_rates, inputs.rules
            )
        )
    # The teammate sums scan the panel repeatedly. Label imputation already materializes it.
    if labels:
        table = features.fill_departures(panel, inputs.rules)
    else:
        table = materialize(panel) if teammate_ratings else panel
    if teammate_ratings:
        table = features.add_teammates(table, teammate_ratings, inputs.rules)
    if any_requested("team_winpct"):
        table = features.add_win_rate(table, inputs.win_rates)
    return unpack_extras(table, taken=pruned_columns)


def refresh_impact(table: DataFrame, inputs: Inputs) -> DataFrame:
    """Recompute the impact-dependent columns of an existing training table without reading the game logs."""
    without_impact = derive_columns(
        table.drop(*features.IMPACT_NOW), {"_in_panel": "true"}
    )
    return (
        features.add_impact_labels(
            without_impact.join(
                features.rename_impact_columns(inputs.impact), KEYS, "full"
            )
        )
        .filter("_in_panel")
        .drop("_in_panel")
        .transform(_add_derived_features, inputs)
        .transform(features.add_young_improvers)
        .transform(features.fill_departures, inputs.rules)
        .transform(features.add_teammates, ["impact"], inputs.rules)
    )


def diff_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the labels whose state (absent, unknown, observed or imputed) differs between two training tables."""
    labels = ", ".join([*IMPUTED_LABELS, *RAW_LABELS])
    joined = old.selectExpr(*KEYS, f"struct({labels}) AS old").join(
        new.selectExpr(*KEYS, f"struct({labels}) AS new"), KEYS, "full"
    )
    projections = (
        {"target": f"'{rating}'", "horizon": horizon}
        | {
            f"{side}_label": f"{side}.{label_name(rating, horizon)}"
            for side in ("old", "new")
        }
        | {
            f"{side}_raw": f"{side}.{raw_label_name(rating, horizon)}"
            for side in ("old", "new")
        }
        for rating in CURRENT_RATING
        for horizon in HORIZONS
    )
    state_exprs = {f"{side}_state": f"""
            CASE
                WHEN {side}_absent THEN 'absent'
                WHEN {side}_label IS NULL THEN 'unknown'
                WHEN {side}_raw IS NULL THEN 'imputed'
                ELSE 'observed'
            END""" for side in ("old", "new")}
    stacked = stack_values(
        joined,
        [*KEYS, "old IS NULL AS old_absent", "new IS NULL AS new_absent"],
        projections,
    )
    changed = derive_columns(stacked, state_exprs).filter("old_state != new_state")
    return changed.select(
        *KEYS, "target", "horizon", "old_state", "new_state", "old_label", "new_label"
    )
