"""Data quality checks for input completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import RULES, Rules
from fadeaway.plans import audits
from fadeaway.plans.inputs import Inputs
from fadeaway.sources.tables import read_table


def season_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report input coverage and the number of players dropped by joins for each season."""
    return audits.compute_season_coverage(Inputs.in_folder(spark, data_dir, rules))


def season_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player, game and team counts per season in one scan of the raw log to detect truncated extracts."""
    return audits.estimate_log_coverage(read_table(spark, data_dir, "game_logs"))


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report duplicate keys in the five inputs and whether their rows have conflicting values."""
    return audits.audit_duplicate_keys(Inputs.in_folder(spark, data_dir, rules))
