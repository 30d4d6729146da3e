"""Upsert new rows into stored tables. Each upsert is idempotent and safe to rerun after an interruption."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import KEYS, RULES, Rules
from fadeaway.plans import games
from fadeaway.plans.downloads import Downloads, ImpactStore, classify_merge_actions
from fadeaway.plans.inputs import Inputs
from fadeaway.sources.tables import IMPACT_COLUMNS, read_table
from fadeaway.workspace import resolve_output_folder


def impact_download_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Upsert the downloads into the stored impact ratings and return each row with its merge action."""
    out_dir = resolve_output_folder(spark, out_dir, "impact")
    store = ImpactStore(spark, f"{out_dir}/impact_ratings")
    store.start_with(Inputs.in_folder(spark, data_dir, rules))
    updates = Downloads.in_folder(spark, data_dir, out_dir, rules).impact()
    actions = classify_merge_actions(store.read(), updates)
    store.merge(updates)
    return store.read().join(actions, KEYS).select(*IMPACT_COLUMNS, "action")


def game_log_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: str = "2026-01-01",
) -> DataFrame:
    """Upsert the latest extract of each game into the stored log, as a backfill followed by an incremental load."""
    logs = games.to_stored_log_schema(read_table(spark, data_dir, "game_logs"))
    log_table = games.open_game_log(
        spark, f"{resolve_output_folder(spark, out_dir, 'log')}/game_log"
    )
    cutoff = f"TIMESTAMP_NTZ '{datetime.fromisoformat(second_load_from)}'"
    log_table.append(logs.filter(f"pulled_at < {cutoff}"))
    log_table.append(logs.filter(f"pulled_at >= {cutoff}"))
    return log_table.read()
