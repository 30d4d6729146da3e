"""Incremental jobs. Each processes the files that arrived since its last run with the same ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import MODELS, RULES, ModelConfig, Rules
from fadeaway.plans.inputs import Inputs
from fadeaway.plans.saved_models import SavedModels
from fadeaway.sources.downloads import stream_downloads
from fadeaway.sources.runs import read_saved_nodes
from fadeaway.sources.tables import stream_table
from fadeaway.streaming import downloads, forecasts, games
from fadeaway.workspace import resolve_output_folder

# Split a large backlog into micro-batches so that an interruption loses at most one batch of work.
_MAX_FILES_PER_TRIGGER = 10_000


def _stream_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, out_dir, 'stream')}/{name}"


def stream_season_box_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Incrementally update the season box statistics from new game log rows."""
    logs = stream_table(spark, data_dir, "game_logs", _MAX_FILES_PER_TRIGGER)
    return games.box_stats(
        logs, _stream_path(spark, out_dir, "live_box_stats"), rules
    ).caught_up()


def stream_latest_team(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each player's current team, handling games that arrive out of order."""
    logs = stream_table(spark, data_dir, "game_logs", _MAX_FILES_PER_TRIGGER)
    return games.latest_teams(
        logs, _stream_path(spark, out_dir, "live_teams")
    ).caught_up()


def stream_team_win_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update team win rates, deduplicating the per-player rows so that each game counts once."""
    logs = stream_table(spark, data_dir, "game_logs", _MAX_FILES_PER_TRIGGER)
    return games.win_rates(
        logs, _stream_path(spark, out_dir, "live_win_rates")
    ).caught_up()


def stream_corrected_box_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Incrementally update the season box statistics, applying later corrections to already processed games."""
    logs = stream_table(spark, data_dir, "game_logs", _MAX_FILES_PER_TRIGGER)
    return games.corrected_box_stats(
        logs, _stream_path(spark, out_dir, "live_corrected_box_stats"), rules
    ).caught_up()


def stream_impact_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Incrementally update the impact ratings from new downloads."""
    lines = stream_downloads(spark, data_dir)
    inputs = Inputs.in_folder(spark, data_dir, rules)
    return downloads.impact_ratings(
        lines, inputs, _stream_path(spark, out_dir, "live_impact")
    ).caught_up()


def stream_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dir: str | None = None,
    config: ModelConfig = MODELS,
    rules: Rules = RULES,
) -> DataFrame:
    """Incrementally update current players' forecasts from new games and corrections, without retraining.

    Uses the saved models, or those from the run published at ``run_dir`` if given.
    """
    logs = stream_table(spark, data_dir, "game_logs", _MAX_FILES_PER_TRIGGER)
    inputs = Inputs.in_folder(spark, data_dir, rules)
    models = SavedModels(read_saved_nodes(spark, data_dir, run_dir), config)
    return forecasts.live_forecasts(
        logs, inputs, models, _stream_path(spark, out_dir, "live_forecasts")
    ).caught_up()
