"""User-facing reports covering every stored run and its available targets.

``data_dir`` is either a directory containing the ``stored_runs`` and ``stored_forecasts`` tables, or one that a build
has published to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.config import HORIZONS, RULES, Rules
from fadeaway.plans import reports
from fadeaway.plans.exports import export_leaderboards
from fadeaway.plans.inputs import Inputs
from fadeaway.sources.runs import read_runs
from fadeaway.sources.tables import read_table
from fadeaway.workspace import resolve_output_folder

_EXAMPLE_PATTERNS = ("RA", "^[b-m].*(th|d)$", "É|Ö", "")


def _load_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_rows(*read_runs(spark, data_dir))


def open_stored_runs(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Summarize each run: whether it has forecasts, its available targets, and the typical error per horizon.

    If ``run_id`` is given, summarize only that run and raise `FileNotFoundError` if it has no forecasts.
    """
    runs, forecasts = read_runs(spark, data_dir)
    if run_id is not None:
        runs, forecasts = (df.filter(df.run_id == run_id) for df in (runs, forecasts))
        if forecasts.isEmpty():
            raise FileNotFoundError(
                f"Run {run_id} in {data_dir} has no forecasts. Run full_rebuild first."
            )
    return reports.summarize_runs(runs, forecasts)


def league_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the players in each run's current season by current rating."""
    return reports.add_league_ranks(_load_current_rows(spark, data_dir))


def player_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable player names, highest current rating first."""
    return reports.player_list(_load_current_rows(spark, data_dir))


def player_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a card for each listed player: age, current rating and rank, forecasts and five-year change."""
    return reports.player_cards(_load_current_rows(spark, data_dir))


def player_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current player's trajectory over the next five seasons, with a typical-error band."""
    return reports.build_trajectories(_load_current_rows(spark, data_dir))


def compare_players(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    target: str = "impact",
) -> DataFrame:
    """Compare two to four players for each row of the ``compare_requests`` table.

    If ``names`` is given, compare those players on ``target`` instead, with one request per run keyed by the run ID.
    """
    if names is None:
        requests = read_table(spark, data_dir, "compare_requests")
    else:
        request_cols = {
            "request_id": F.col("run_id"),
            "target": F.lit(target),
            "player_names": F.lit(list(names)),
        }
        requests = read_runs(spark, data_dir)[0].withColumns(request_cols)
    return reports.build_comparisons(_load_current_rows(spark, data_dir), requests)


def leaderboard(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Rank all current players by forecast for each run, target and horizon."""
    return reports.build_leaderboards(_load_current_rows(spark, data_dir), horizons)


def player_search(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = _EXAMPLE_PATTERNS,
    horizon: int = 3,
) -> DataFrame:
    """Search a horizon's leaderboards by player name with case-insensitive regexes and rank the matches."""
    matches = reports.search(_load_current_rows(spark, data_dir), patterns, horizon)
    output_cols = [
        "row_id",
        "player_id",
        "player_name",
        "now_value",
        "forecast",
        "change",
        "board_rank",
    ]
    return matches.select(*reports.VIEW_KEYS, "pattern", *output_cols)


def leaderboard_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Export every leaderboard as CSV, with signed changes and DNQ for players forecast below -2."""
    path = f"{resolve_output_folder(spark, out_dir, 'exports')}/leaderboards"
    return export_leaderboards(leaderboard(spark, data_dir, horizons), path, horizons)


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the axis range shared by all charts for each run and target."""
    runs, forecasts = read_runs(spark, data_dir)
    return reports.compute_value_ranges(
        reports.get_available_views(runs, forecasts), forecasts
    )


def stored_forecast_errors(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Evaluate published forecasts against actual ratings and count the outcomes within the error band."""
    runs, forecasts = read_runs(spark, run_dir or data_dir)
    views = reports.get_available_views(runs, forecasts)
    inputs = Inputs.in_folder(spark, data_dir, rules)
    return reports.compute_forecast_errors(
        views, reports.current_rows(runs, forecasts), inputs.impact, inputs.actual
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each player's forecast for the same future season between consecutive builds."""
    return reports.revisions(*read_runs(spark, data_dir, history=True))
