"""Panel labels and label imputation for players who left the league."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import HORIZONS, KEYS, RULES, Rules
from fadeaway.operators.labels import label_name
from fadeaway.plans import careers, features, hindsight, panels
from fadeaway.plans.inputs import Inputs


def calendar_labels(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Label each player-season with the ratings exactly one to five seasons later, or null where missing."""
    ratings = ("impact", "o_impact", "d_impact", "actual")
    label_cols = [
        label_name(rating, horizon) for rating in ratings for horizon in HORIZONS
    ]
    panel = panels.season_panel(
        Inputs.in_folder(spark, data_dir, rules), impact=True, actual=True
    )
    return panel.select(*KEYS, *label_cols)


def replacement_levels(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute each rating's replacement level: the exact 5th percentile that departed players' labels decay toward."""
    panel = panels.season_panel(
        Inputs.in_folder(spark, data_dir, rules), impact=True, actual=True
    )
    return careers.compute_replacement_levels(panel, rules)


def replacement_levels_approx(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Approximate each rating's replacement level in a single pass, with a rank error of at most 0.01%."""
    return replacement_levels(
        spark, data_dir, replace(rules, exact_quantiles=False)
    ).drop("current_season")


def survivorship_labels(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return observed and imputed labels. Imputed labels decay toward replacement level for departed players."""
    panel = panels.build_labelled_panel(Inputs.in_folder(spark, data_dir, rules))
    return panel.select(*KEYS, *panels.IMPUTED_LABELS, *panels.RAW_LABELS)


def survivorship_reapply(
    spark: SparkSession, data_dir: str, decay: float = 0.7, rules: Rules = RULES
) -> DataFrame:
    """Rerun label imputation with a different decay rate, fully overwriting the previously imputed values."""
    imputed_df = panels.build_labelled_panel(Inputs.in_folder(spark, data_dir, rules))
    reimputed_df = features.fill_departures(imputed_df, replace(rules, decay=decay))
    return reimputed_df.select(*KEYS, *panels.IMPUTED_LABELS, *panels.RAW_LABELS)


def point_in_time_labels(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return labels as of the end of each season, using the replacement levels and departures known at the time.

    Ratings after the as-of season are never used as labels, and players who only returned later count as departed.
    """
    return hindsight.labels_as_known(Inputs.in_folder(spark, data_dir, rules))
