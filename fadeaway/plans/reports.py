"""User-facing reports on stored runs: ranks, player cards, trajectories, comparisons and leaderboards.

A view is a run paired with one of its available targets. Every report covers all views at once.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.config import CURRENT_RATING, HORIZONS, TARGETS, forecast_name
from fadeaway.functions.text import format_signed
from fadeaway.operators.columns import (
    derive_columns,
    stack_values,
    summarize,
    nan_to_null,
)
from fadeaway.operators.joins import join_lookup
from fadeaway.operators.ranking import add_row_number, rank_descending
from fadeaway.sources.tables import ERROR_REPORT_COLUMNS
from fadeaway.workspace import materialize_and_measure

VIEW_KEYS = ["run_id", "target"]
PLAYER_COLUMNS = ["row_id", "player_id", "player_name", "team", "age"]
FORECAST_COLUMNS = [f"pred_{horizon}y" for horizon in HORIZONS]
MAE_COLUMNS = [f"mae_{horizon}y" for horizon in HORIZONS]

# A player forecast below this is not expected to stay in the league, so a leaderboard shows no change for them.
_MIN_QUALIFYING_RATING = -2
_COMPARISON_SIZES = range(2, 5)
_CHART_MARGIN = 0.7


def _horizon_error_sql(report: str, horizon: object) -> str:
    """Return SQL for a report's out-of-time MAE at a horizon. If there are duplicate entries, the last is used."""
    return f"nanvl(try_element_at(filter({report}, entry -> entry.horizon = {horizon}), -1).cv_mae, NULL)"


def summarize_runs(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the availability status, current-season row count and MAE by horizon for each run and target."""
    season_counts = summarize(
        nan_to_null(forecasts),
        ["run_id", "season"],
        {"size": "count(*)", "with_actual": "count(pred_actual_1y)"},
    )
    run_counts = summarize(
        season_counts.join(runs.select("run_id", "current_season"), "run_id"),
        ["run_id"],
        {
            "current_rows": "sum(if(season = current_season, size, 0))",
            "with_actual": "sum(with_actual)",
        },
    )
    is_available = {
        "impact": "true",
        "actual": "cv_mae_actual IS NOT NULL AND with_actual > 0",
    }
    projections = (
        {
            "target": f"'{target}'",
            "status": f"if(current_rows IS NULL, 'no_forecasts', if({is_available[target]}, 'offered', 'not_offered'))",
            "current_season": "current_season",
            "current_rows": "coalesce(current_rows, 0)",
            **{
                name: _horizon_error_sql(ERROR_REPORT_COLUMNS[target], horizon)
                for name, horizon in zip(MAE_COLUMNS, HORIZONS)
            },
        }
        for target in TARGETS
    )
    return stack_values(
        runs.join(run_counts, "run_id", "left"), ["run_id"], projections
    )


def get_available_views(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    return (
        summarize_runs(runs, forecasts)
        .filter("status = 'offered'")
        .drop("status", "current_rows")
    )


def _unpivot_targets(forecasts: DataFrame) -> DataFrame:
    """Unpivot each stored row into one row per target, with that target's ``now_value`` and forecasts."""
    projections = (
        {"target": f"'{target}'", "now_value": CURRENT_RATING[target]}
        | {
            name: forecast_name(target, horizon)
            for name, horizon in zip(FORECAST_COLUMNS, HORIZONS)
        }
        for target in TARGETS
    )
    return stack_values(
        nan_to_null(forecasts), ["run_id", "season", *PLAYER_COLUMNS], projections
    )


def filter_current_season(
    forecasts: DataFrame, seasons: Mapping[int, int]
) -> DataFrame:
    """Filter forecasts to one season per run, using literals so the predicate is pushed down to the scan."""
    predicate = F.lit(False)
    for season in set(seasons.values()):
        run_ids = [run_id for run_id in seasons if seasons[run_id] == season]
        predicate |= (F.col("season") == season) & F.col("run_id").isin(run_ids)
    return forecasts.filter(predicate)


def current_rows(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each view's rows for its run's current season, with the view's MAEs. That season is scanned once.

    Other seasons are read only for runs that have an ``actual`` error report but no such current-season forecast.
    """
    run_metadata = runs.selectExpr(
        "run_id", "current_season", "cv_mae_actual IS NOT NULL AS backtested"
    ).collect()
    current, runs_with_actual_json = materialize_and_measure(
        nan_to_null(
            filter_current_season(
                forecasts, {run.run_id: run.current_season for run in run_metadata}
            )
        ),
        "to_json(collect_set(nvl2(pred_actual_1y, run_id, NULL)))",
    )
    unresolved_run_ids = {run.run_id for run in run_metadata if run.backtested} - set(
        json.loads(runs_with_actual_json)
    )
    historical = forecasts.filter(
        F.col("run_id").isin(unresolved_run_ids) & F.col("pred_actual_1y").isNotNull()
    )
    views = get_available_views(
        runs, current.unionByName(historical)
    ).withColumnRenamed("current_season", "season")
    return join_lookup(
        _unpivot_targets(current), views, [*VIEW_KEYS, "season"], ["row_id"], "inner"
    )


def add_league_ranks(current: DataFrame) -> DataFrame:
    """Add ``league_rank``, ranking each view's current-season rows by current rating."""
    rows = current.select(*VIEW_KEYS, *PLAYER_COLUMNS, "now_value", *FORECAST_COLUMNS)
    return rank_descending(rows, VIEW_KEYS, "now_value", ["row_id"], "league_rank")


def _get_listed_names(current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each view's currently rated player names, with their ``best_value`` and their first row's ``columns``."""
    first_row_agg = (
        {"first": f"min_by(struct({', '.join(columns)}), row_id)"} if columns else {}
    )
    named_rows = current.filter("player_name IS NOT NULL")
    names = summarize(
        named_rows,
        [*VIEW_KEYS, "player_name"],
        {"best_value": "max(now_value)", **first_row_agg},
    )
    return names.filter("best_value IS NOT NULL").selectExpr(
        *VIEW_KEYS, "player_name", "best_value", *(f"first.{name}" for name in columns)
    )


def player_list(current: DataFrame) -> DataFrame:
    """Return the selectable player names, numbered by descending rating."""
    return add_row_number(
        _get_listed_names(current, []),
        VIEW_KEYS,
        ["-best_value", "player_name"],
        "list_no",
    )


def player_cards(current: DataFrame) -> DataFrame:
    """Build cards with age, rating, rank, three forecasts and five-year change. Players sharing a name share a card."""
    columns = [
        "player_id",
        "age",
        "now_value",
        "pred_1y",
        "pred_3y",
        "pred_5y",
        "league_rank",
    ]
    cards = derive_columns(
        _get_listed_names(add_league_ranks(current), columns),
        {"change_5y": "pred_5y - now_value"},
    )
    return cards.drop("best_value").withColumn(
        "change_text", format_signed("change_5y", "n/a")
    )


def build_trajectories(current: DataFrame) -> DataFrame:
    """Build each row's trajectory from its current rating to the last horizon, with an error band of one MAE."""
    points = [{"horizon": 0, "path_value": "now_value", "band": "0D"}] + [
        {"horizon": horizon, "path_value": forecast, "band": f"coalesce({mae}, 0D)"}
        for horizon, forecast, mae in zip(HORIZONS, FORECAST_COLUMNS, MAE_COLUMNS)
    ]
    keys = [*VIEW_KEYS, "row_id", "player_id"]
    return stack_values(current, [*keys, "season"], points).selectExpr(
        *keys,
        "horizon",
        "season + horizon AS season",
        "path_value",
        "path_value - band AS band_low",
        "path_value + band AS band_high",
    )


def build_comparisons(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the first two to four distinct listed names of each request, in the order requested."""
    columns = ["player_id", "age", "now_value", *FORECAST_COLUMNS]
    picks = requests.selectExpr(
        "request_id",
        *VIEW_KEYS,
        "posexplode(array_distinct(player_names)) AS (asked, player_name)",
    )
    matched = join_lookup(
        picks,
        _get_listed_names(current, columns),
        [*VIEW_KEYS, "player_name"],
        ["request_id"],
        "inner",
    )
    numbered = derive_columns(
        matched,
        {
            "pick_no": "row_number() OVER (PARTITION BY request_id ORDER BY asked)",
            "picks": "count(*) OVER (PARTITION BY request_id)",
        },
    )
    valid_picks = numbered.filter(
        f"picks >= {min(_COMPARISON_SIZES)} AND pick_no <= {max(_COMPARISON_SIZES)}"
    )
    return valid_picks.select("request_id", "pick_no", "player_name", *columns)


def add_forecast_change(rows: DataFrame, rating_column: str) -> DataFrame:
    """Keep rows with a current rating and a ``forecast``, and add the ``change`` shown on leaderboards."""
    valid_rows = rows.filter(f"{rating_column} IS NOT NULL AND forecast IS NOT NULL")
    return derive_columns(
        valid_rows,
        {
            "change": f"if(forecast < {_MIN_QUALIFYING_RATING}, NULL, forecast - {rating_column})"
        },
    )


def _build_leaderboard_rows(current: DataFrame, horizons: Sequence[int]) -> DataFrame:
    projections = (
        {"horizon": horizon, "forecast": f"pred_{horizon}y"} for horizon in horizons
    )
    rows = add_forecast_change(
        stack_values(current, [*VIEW_KEYS, *PLAYER_COLUMNS, "now_value"], projections),
        "now_value",
    )
    return rows.select(
        *VIEW_KEYS, "horizon", *PLAYER_COLUMNS, "now_value", "forecast", "change"
    )


def _add_board_rank(rows: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    return add_row_number(
        rows, partition_keys, ["-forecast", "player_id", "row_id"], "board_rank"
    )


def build_leaderboards(
    current: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Rank the current-season rows by forecast within each view and horizon."""
    return _add_board_rank(
        _build_leaderboard_rows(current, horizons), [*VIEW_KEYS, "horizon"]
    )


def search(current: DataFrame, patterns: Sequence[str], horizon: int) -> DataFrame:
    """Build a leaderboard of case-insensitive player name matches for each view and pattern.

    Patterns are unanchored regular expressions. The empty pattern matches every row, including those with null names.
    """
    match_exprs = [
        F.when(
            F.col("player_name").rlike(f"(?iud){pattern}") if pattern else F.lit(True),
            pattern,
        )
        for pattern in dict.fromkeys(patterns)
    ]
    matches = _build_leaderboard_rows(current, [horizon]).withColumn(
        "pattern", F.explode(F.array_compact(F.array(*match_exprs)))
    )
    return _add_board_rank(
        matches.drop("horizon", "team", "age"), [*VIEW_KEYS, "pattern"]
    )


def compute_value_ranges(offered: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute an axis range per view that covers all the run's ratings and forecasts, so its charts can share it."""
    value_columns = ["now_value", *FORECAST_COLUMNS]
    ranges = summarize(
        _unpivot_targets(forecasts),
        VIEW_KEYS,
        {
            "value_count": " + ".join(f"count({name})" for name in value_columns),
            "range_low": f"min(least({', '.join(value_columns)})) - {_CHART_MARGIN}D",
            "range_high": f"max(greatest({', '.join(value_columns)})) + {_CHART_MARGIN}D",
        },
    )
    return ranges.join(offered, VIEW_KEYS, "left_semi")


def compute_forecast_errors(
    offered: DataFrame, current: DataFrame, impact: DataFrame, actual: DataFrame
) -> DataFrame:
    """Compute forecast error metrics against the observed ratings for each view and horizon."""
    outcomes = impact.selectExpr(
        "'impact' AS target", "player_id", "season", "impact AS outcome"
    ).unionByName(
        actual.selectExpr(
            "'actual' AS target", "player_id", "season", "actual_now AS outcome"
        )
    )
    bands = [
        {"horizon": horizon, "band": f"coalesce({mae}, 0D)"}
        for horizon, mae in zip(HORIZONS, MAE_COLUMNS)
    ]
    projections = (
        band | {"season": f"season + {band['horizon']}", "forecast": name}
        for band, name in zip(bands, FORECAST_COLUMNS)
    )
    predictions = stack_values(
        current, [*VIEW_KEYS, "row_id", "player_id"], projections
    )
    pairs = join_lookup(
        predictions, outcomes, ["target", "player_id", "season"], ["row_id"], "inner"
    )
    metrics = summarize(
        derive_columns(pairs, {"error": "forecast - outcome"}),
        [*VIEW_KEYS, "horizon"],
        {
            "pairs": "count(error)",
            "mae": "avg(abs(error))",
            "bias": "avg(error)",
            "inside_band": "count_if(abs(error) <= band)",
        },
    )
    all_horizons = stack_values(offered, VIEW_KEYS, bands).join(
        metrics, [*VIEW_KEYS, "horizon"], "left"
    )
    return all_horizons.fillna(0, ["pairs", "inside_band"]).select(
        *VIEW_KEYS, "horizon", "pairs", "mae", "bias", "band", "inside_band"
    )


def check_rebuilds(
    runs: DataFrame, forecasts: DataFrame, min_row_ratio: float, max_error_ratio: float
) -> DataFrame:
    """Compare each run's row count and MAEs with those of the previous non-empty run."""
    row_counts = summarize(forecasts, ["run_id"], {"row_count": "count(*)"})
    runs_with_counts = runs.join(row_counts, "run_id", "left").fillna(0, ["row_count"])
    reports = list(ERROR_REPORT_COLUMNS.values())
    # There is only one row per build, so an unpartitioned window is cheap.
    previous_run_sql = f"""
        last(if(row_count > 0, struct(run_id, row_count, {", ".join(reports)}), NULL), true)
        OVER (ORDER BY built_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    ratios = (
        f"array_max(transform({report}.horizon, "
        f"ahead -> try_divide({_horizon_error_sql(report, 'ahead')}, {_horizon_error_sql(f'previous.{report}', 'ahead')})))"
        for report in reports
    )
    compared = derive_columns(
        runs_with_counts, {"previous": previous_run_sql}
    ).selectExpr(
        "run_id",
        "previous.run_id AS previous_run_id",
        "row_count",
        "row_count / previous.row_count AS row_ratio",
        f"greatest({', '.join(ratios)}) AS mae_ratio",
    )
    return derive_columns(
        compared,
        {
            "rows_dropped": f"row_count = 0 OR coalesce(row_ratio < {min_row_ratio}D, false)",
            "error_jumped": f"coalesce(mae_ratio > {max_error_ratio}D, false)",
        },
    )


def revisions(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the ``revision`` from the previous view's ``forecast`` for each view, player and future season.

    Runs from different seasons reach the same future season at different horizons. Only a player's first row is used.
    """
    previous_run_sql = "lag(run_id) OVER (PARTITION BY target ORDER BY built_at, run_id) AS previous_run_id"
    views = (
        get_available_views(runs, forecasts)
        .join(runs.select("run_id", "built_at"), "run_id")
        .selectExpr(*VIEW_KEYS, previous_run_sql)
    )
    pair_keys = ["target", "later_run_id", "previous_run_id"]
    run_pairs = views.filter("previous_run_id IS NOT NULL").withColumnRenamed(
        "run_id", "later_run_id"
    )
    pair_lookup = stack_values(
        run_pairs,
        pair_keys,
        [{"run_id": "later_run_id"}, {"run_id": "previous_run_id"}],
    )

    forecast_struct = f"struct(row_id, season, player_name, array({', '.join(FORECAST_COLUMNS)}) AS path)"
    aggs = {
        side: f"min(if(run_id = {side}_run_id, {forecast_struct}, NULL))"
        for side in ("later", "previous")
    }
    joined = join_lookup(
        current_rows(runs, forecasts), pair_lookup, VIEW_KEYS, ["row_id"], "inner"
    )
    seasons = ", ".join(
        f"{side}.season + {horizon}" for side in aggs for horizon in HORIZONS
    )
    season_exprs = {"forecast_season": f"explode(array_distinct(array({seasons})))"}
    compared = derive_columns(
        summarize(joined, [*pair_keys, "player_id"], aggs), season_exprs
    ).selectExpr(
        "later_run_id AS run_id",
        "target",
        "player_id",
        "forecast_season",
        "previous_run_id",
        "coalesce(later, previous).player_name AS player_name",
        "get(previous.path, forecast_season - previous.season - 1) AS previous_forecast",
        "get(later.path, forecast_season - later.season - 1) AS forecast",
    )
    with_any_forecast = compared.filter(
        "forecast IS NOT NULL OR previous_forecast IS NOT NULL"
    )
    return derive_columns(
        with_any_forecast, {"revision": "forecast - previous_forecast"}
    )
