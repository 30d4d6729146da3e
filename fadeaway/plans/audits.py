"""Data quality checks to run on the inputs before a build."""

from functools import reduce

from pyspark.sql import DataFrame

from fadeaway.config import KEYS
from fadeaway.operators.columns import derive_columns, summarize, nan_to_null
from fadeaway.operators.keys import find_duplicate_keys
from fadeaway.plans import ratings
from fadeaway.plans.inputs import Inputs

_INPUT_COUNTS = ("box_players", "base_players", "impact_players", "actual_players")
# 2^14 hashes give a standard error of 0.8%. Counts are exact below that cardinality.
_SKETCH_BITS = 14
_MERGE_GROUPS = 1024


def compute_season_coverage(inputs: Inputs) -> DataFrame:
    """Count players per season in each input and the panel, and those dropped or left unrated by the joins."""
    first_season = inputs.rules.first_season
    presence_dfs = [
        inputs.box_stats.selectExpr(
            *KEYS,
            "true AS box",
            f"pts_36 IS NOT NULL AND season >= {first_season} AS in_scope",
        ),
        inputs.base_ratings.filter("player_id IS NOT NULL").selectExpr(
            *KEYS, "true AS base"
        ),
        inputs.impact.selectExpr(
            *KEYS, "true AS impact", "impact IS NOT NULL AS rated"
        ),
        inputs.actual.selectExpr(*KEYS, "true AS actual"),
    ]
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        presence_dfs,
    )
    flags_df = summarize(
        unioned_df,
        KEYS,
        {
            name: f"count_if({name}) > 0"
            for name in unioned_df.columns
            if name not in KEYS
        },
    )
    conditions = dict(zip(_INPUT_COUNTS, ("box", "base", "impact", "actual"))) | {
        "panel_rows": "base AND in_scope",
        "lost_players": "box AND NOT base",
        "unrated_players": "base AND in_scope AND NOT rated",
    }
    counts_df = summarize(
        flags_df,
        ["season"],
        {name: f"count_if({condition})" for name, condition in conditions.items()},
    )

    # Generate every season up to each one with panel rows, so that seasons missing from all inputs still get a row.
    expanded_df = derive_columns(
        counts_df,
        {
            "listed": f"explode(sequence(if(panel_rows > 0, {first_season}, season), season))"
        },
    )
    filled_df = summarize(
        expanded_df,
        ["listed"],
        {name: f"sum(if(listed = season, {name}, 0))" for name in conditions},
    )
    return filled_df.selectExpr(
        "listed AS season",
        *conditions,
        f"least({', '.join(_INPUT_COUNTS)}) > 0 AS complete",
    )


def estimate_log_coverage(logs: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct player, game and team counts per season label, in a single scan.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect the estimates. Per-task
    sketches are merged in two stages, so the scan scales to any number of tasks.
    """
    id_columns = {
        "players": "player_id",
        "games": "game_id",
        "teams": "team_abbreviation",
    }
    sketch_exprs = {
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        name: f"theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        for name, column in id_columns.items()
    }
    projected_df = logs.select("season_year", *id_columns.values())
    salted_df = derive_columns(
        projected_df, {"merge_group": f"spark_partition_id() % {_MERGE_GROUPS}"}
    )
    partial_df = summarize(
        salted_df,
        ["season_year", "merge_group"],
        {"log_rows": "count(*)", **sketch_exprs},
    )
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in id_columns
    }
    return summarize(
        partial_df, ["season_year"], {"log_rows": "sum(log_rows)", **estimate_exprs}
    )


def audit_duplicate_keys(inputs: Inputs) -> DataFrame:
    """Report each input's duplicate keys among the rows a build would use, and whether the duplicates conflict."""
    checks = {
        "game_logs": (inputs.game_logs, "game_id"),
        "base_ratings": (inputs.base_ratings, "string(season)"),
        "draft_picks": (inputs.draft_picks, "''"),
        "impact_exports": (
            ratings.filter_fresh_impact_rows(
                inputs.read("impact_exports"), inputs.rules
            ),
            "string(season)",
        ),
        "actual_exports": (
            inputs.read("actual_exports").filter(ratings.REGULAR_SEASON),
            "string(season)",
        ),
    }

    def audit_source(source, df, sub_key):
        content_df = df.filter("player_id IS NOT NULL").drop(
            "row_id", "file_name", "file_number", "pulled_at"
        )
        duplicates_df = find_duplicate_keys(
            derive_columns(nan_to_null(content_df), {"sub_key": sub_key}),
            ["player_id", "sub_key"],
        )
        return duplicates_df.selectExpr(f"'{source}' AS source", "*")

    return reduce(
        DataFrame.unionByName,
        (audit_source(source, *args) for source, args in checks.items()),
    )
