"""Feature engineering stages for the player-season panel. Each stage overwrites its output columns if they exist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fadeaway.config import CURRENT_RATING, HORIZONS, KEYS, PLAYER_SEASONS, RULES, Rules
from fadeaway.operators.columns import (
    conform_columns,
    derive_columns,
    add_flags,
    quoted,
)
from fadeaway.operators.joins import join_lookup
from fadeaway.operators.labels import calendar_targets, impute_exit_labels
from fadeaway.operators.panel import (
    join_to_panel,
    changes,
    add_clipped_interactions,
    differences,
    add_lags,
    add_peer_sums,
    trend_slope,
)
from fadeaway.operators.quantiles import impute_median
from fadeaway.workspace import materialize

_IMPACT_SERIES = {
    "impact": "impact_now",
    "o_impact": "o_impact_now",
    "d_impact": "d_impact_now",
}
_IMPACT_NAMES = {**_IMPACT_SERIES, "p_usg": "usg_now"}
IMPACT_NOW = tuple(_IMPACT_NAMES.values())
_UNKNOWN_WIN_RATE = 0.5

# Flag conditions for seasons with few games. The epsilon absorbs floating-point error at exactly 24 or 15 minutes.
_LOW_GAMES_CASES = {
    "low_games_high_minutes": "min_pg >= 24 - 1e-9",
    "low_games_low_minutes": "min_pg < 15 - 1e-9",
    "low_games_good_impact": "impact_now > 0",
    "low_games_bad_impact": "impact_now < -1",
    "low_games_good_dpm": "dpm > 0",
    "low_games_bad_dpm": "dpm < -1",
}
LOW_GAMES_FLAGS = tuple(_LOW_GAMES_CASES)

# Predicate for a young player whose rating is rising fast.
_YOUNG_IMPROVER = "years_in_league <= 3 AND age <= 23 AND ({rating}_change_1y >= 1 OR {rating}_change_2y >= 2)"
YOUNG_IMPROVER_FLAGS = {"young_improver": "impact", "young_improver_dpm": "dpm"}


def rename_impact_columns(impact: DataFrame) -> DataFrame:
    """Rename the cleaned impact rating columns to match the panel schema."""
    return conform_columns(impact, KEYS, _IMPACT_NAMES)


def add_win_rate(panel: DataFrame, win_rates: DataFrame) -> DataFrame:
    rates = win_rates.select("season", "team", "team_winpct")
    joined = join_lookup(
        panel.drop("team_winpct"), rates, ["season", "team"], ["player_id"]
    )
    return derive_columns(
        joined, {"team_winpct": f"coalesce(team_winpct, {_UNKNOWN_WIN_RATE}D)"}
    )


def _teammate_sums(ratings: Sequence[str]) -> dict[str, str]:
    return {f"teammate_{rating}": CURRENT_RATING[rating] for rating in ratings}


def add_teammates(
    panel: DataFrame, ratings: Sequence[str], rules: Rules = RULES
) -> DataFrame:
    """Add ``teammate_<rating>``, the sum of teammates' ratings, imputed with the median sum if the team is unknown.

    The panel is scanned several times, so materialize it first.
    """
    sum_columns = _teammate_sums(ratings)
    return impute_median(
        add_peer_sums(panel, PLAYER_SEASONS, sum_columns),
        list(sum_columns),
        rules.exact_quantiles,
    )


def add_team_context(
    panel: DataFrame, ratings: Sequence[str], win_rates: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add the `add_teammates` and `add_win_rate` features to a wide panel whose teams and ratings are cheap to scan.

    With too many teams to broadcast, each lookup needs a shuffle, so the lookups run on only those columns.
    """
    sum_columns = _teammate_sums(ratings)
    team_keys = ["season", "team"]
    with_sums = materialize(
        add_peer_sums(
            panel.select(*KEYS, "team", *sum_columns.values()),
            PLAYER_SEASONS,
            sum_columns,
        )
    )
    team_context = add_win_rate(
        impute_median(with_sums, list(sum_columns), rules.exact_quantiles), win_rates
    )
    other_columns = panel.drop(*team_keys, *sum_columns, "team_winpct").columns
    return join_to_panel(
        panel.select(*team_keys, *map(quoted, other_columns)),
        team_context.select(*KEYS, *sum_columns, "team_winpct"),
        PLAYER_SEASONS,
    )


def add_impact_gap(panel: DataFrame) -> DataFrame:
    return derive_columns(panel, {"impact_gap": "impact_now - actual_now"})


def add_impact_history(panel: DataFrame) -> DataFrame:
    """Add impact lags, differences and trend slope. Unlike the base rating's history, these use only panel rows."""
    return (
        add_lags(panel, PLAYER_SEASONS, _IMPACT_SERIES)
        .transform(differences, "impact", "impact_now")
        .transform(trend_slope, "impact", "impact_now")
    )


def add_actual_history(panel: DataFrame) -> DataFrame:
    return add_lags(panel, PLAYER_SEASONS, {"actual": "actual_now"})


def add_impact_labels(player_seasons: DataFrame) -> DataFrame:
    return calendar_targets(player_seasons, PLAYER_SEASONS, _IMPACT_SERIES, HORIZONS)


def add_actual_labels(player_seasons: DataFrame) -> DataFrame:
    return calendar_targets(
        player_seasons, PLAYER_SEASONS, {"actual": "actual_now"}, HORIZONS
    )


def fill_departures(
    panel: DataFrame, rules: Rules = RULES, reread: bool = False
) -> DataFrame:
    """Impute missing labels for players who left the league by decaying their ratings toward replacement level."""
    decay_args = rules.decay, rules.replacement_quantile, rules.exact_quantiles
    return impute_exit_labels(
        panel, PLAYER_SEASONS, CURRENT_RATING, HORIZONS, *decay_args, reread
    )


def add_availability(panel: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add games-played and minutes features, scaling shortened seasons to full length."""
    season_length = rules.season_length
    shortened_sql = "".join(
        f"if(season = {season}, {games}, NULL), "
        for season, games in rules.shortened_seasons.items()
    )
    scaled = derive_columns(
        panel,
        {
            "games_82": f"games * ({season_length} / coalesce({shortened_sql}{season_length}))"
        },
    )
    return derive_columns(
        scaled,
        {
            "games_played_pct": f"games_82 / {season_length}",
            "total_minutes": "games_82 * min_pg",
            "minutes_x_games": f"min_pg * (games_82 / {season_length})",
        },
    )


def add_interactions(panel: DataFrame) -> DataFrame:
    """Add interactions between ratings and playing time, clipped so low-rated players are not penalized for minutes."""
    return add_clipped_interactions(
        panel, CURRENT_RATING, {"games": "games_played_pct", "min_pg": "min_pg"}
    )


def add_low_games_flags(panel: DataFrame, rules: Rules = RULES) -> DataFrame:
    return add_flags(
        panel,
        {
            name: f"games_82 < {rules.few_games} AND {condition}"
            for name, condition in _LOW_GAMES_CASES.items()
        },
    )


def add_young_improvers(panel: DataFrame) -> DataFrame:
    with_changes = changes(changes(panel, "impact", "impact_now"), "dpm", "dpm")
    return add_flags(
        with_changes,
        {
            name: _YOUNG_IMPROVER.format(rating=rating)
            for name, rating in YOUNG_IMPROVER_FLAGS.items()
        },
    )
