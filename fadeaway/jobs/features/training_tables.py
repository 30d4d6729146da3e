"""Build and refresh the full training table."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import HORIZONS, KEYS, PLAYER_SEASONS, RULES, Rules
from fadeaway.operators.columns import quoted
from fadeaway.operators.labels import label_name, raw_label_name
from fadeaway.operators.panel import get_latest_period
from fadeaway.plans import panels, ratings
from fadeaway.plans.downloads import Downloads
from fadeaway.plans.inputs import Inputs
from fadeaway.sources.downloads import read_download_folder
from fadeaway.sources.tables import empty_table
from fadeaway.sources.versions import SnapshotTable
from fadeaway.workspace import Folder, resolve_output_folder

_IMPACT_LABELS = [label_name("impact", horizon) for horizon in HORIZONS]


def training_table(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Build the model training table with all features and labels for every player-season."""
    training_df = panels.training_table(Inputs.in_folder(spark, data_dir, rules))
    return training_df.select(
        *KEYS, *(quoted(name) for name in training_df.columns if name not in KEYS)
    )


def training_table_without_actuals(
    spark: SparkSession,
    data_dir: str,
    actuals_dir: str | None = None,
    out_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Build the training table, allowing the optional actual ratings to be missing.

    Their season files are read from ``actuals_dir`` (default ``<data_dir>/actuals``); missing files are not an error.
    Without them, the columns remain so that the feature list is unchanged, but the actual target has no labels.
    """
    folder = Folder(spark, actuals_dir or f"{data_dir}/actuals")
    if folder.exists():
        files = Downloads(
            read_download_folder(spark, folder.path),
            resolve_output_folder(spark, out_dir, "actuals"),
            rules,
        )
        actuals = files.table_rows("actual_exports")
    else:
        actuals = empty_table(spark, "actual_exports")
    columns = [
        *("team", "dpm", "impact_now", "impact_lag1", "impact_x_games"),
        *ratings.ACTUAL_VALUES,
        *(
            "impact_gap",
            "actual_lag1",
            "actual_lag2",
            "actual_x_games",
            "actual_x_min_pg",
        ),
        *_IMPACT_LABELS,
        "young_improver",
    ]
    inputs = Inputs.in_folder(spark, data_dir, rules).replacing(actual_exports=actuals)
    return panels.training_table(inputs, columns).select(*KEYS, *columns)


def signal_stage_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Refresh a built training table's impact columns and labels from downloads, without reprocessing game logs."""
    inputs = Inputs.in_folder(spark, data_dir, rules)
    merged_df = Downloads.in_folder(spark, data_dir, out_dir, rules).merged(
        inputs, "impact_exports"
    )
    refreshed_df = panels.refresh_impact(
        panels.training_table(inputs), inputs.replacing(impact_exports=merged_df)
    )
    return refreshed_df.select(
        *KEYS,
        *("impact_now", "impact_lag1", "impact_lag2", "impact_slope3"),
        *("teammate_impact", "impact_gap", "impact_x_games", "young_improver"),
        *_IMPACT_LABELS,
        *(raw_label_name("impact", horizon) for horizon in HORIZONS),
    )


def new_season_rollover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Roll the stored training table forward to the latest season and return the labels whose state changed."""
    inputs = Inputs.in_folder(spark, data_dir, rules).with_win_rates()
    seasons = panels.materialize_seasons(inputs)
    training_df = panels.training_table(inputs, seasons=seasons)
    latest_season = get_latest_period(training_df, PLAYER_SEASONS) or rules.first_season
    snapshot_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, out_dir, 'rollover')}/training_table"
    )
    prior_seasons = seasons.filter(f"season < {latest_season}")
    previous_df = snapshot_table.write(
        panels.training_table(inputs.before(latest_season), seasons=prior_seasons)
    )
    return panels.diff_labels(previous_df, snapshot_table.write(training_df))
