"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from dataclasses import replace

import pytest

from fadeaway.jobs.catalog import discover_jobs
from fadeaway.plans import games, inputs, panels, reports
from fadeaway.plans.features import add_impact_history
from fadeaway.plans.inputs import Inputs
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\), ", plan)
    ]


def test_box_stats_push_down_filter_and_shuffle_only_partial_sums(
    spark, league, plan_of
):
    plan = plan_of(discover_jobs()["season_box_stats"](spark, league))
    assert "GreaterThanOrEqual(min,10.0)" in plan
    assert "game_date" not in plan
    assert "partial_sum" in plan
    assert get_shuffle_keys(plan) == [["player_id", "season"]]


def test_availability_features_prune_unused_columns(spark, league, plan_of):
    schemas = " ".join(
        re.findall(
            r"ReadSchema: .*",
            plan_of(discover_jobs()["availability_features"](spark, league)),
        )
    )
    assert set(re.findall(r"[<,](\w+):", schemas)) == {
        "player_id",
        "season",
        "season_year",
        "game_id",
        "min",
        "pts",
    }


def test_panel_is_shuffled_once_without_joins_or_python_udfs(spark, league, plan_of):
    panel_df = panels.season_panel(
        Inputs.in_folder(spark, league), impact=True, actual=True, team=True
    )
    plan = plan_of(add_impact_history(panel_df))
    assert get_shuffle_keys(plan) == [["player_id", "season"]] * 5 + [["player_id"]]
    assert not re.search("Join|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["leaderboard", "league_rank", "rating_precedents", "team_context"]
)
def test_reports_avoid_cross_joins_and_low_cardinality_shuffle_keys(
    spark, league, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, league))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
    assert not [
        keys
        for keys in get_shuffle_keys(plan)
        if set(keys) <= {"run_id", "target", "horizon", "season", "team"}
    ]


@pytest.mark.parametrize(
    "name",
    ["leaderboard", "league_rank", "player_cards", "player_list", "player_search"],
)
def test_ranked_report_scans_current_season_once(
    spark, league, plan_of, monkeypatch, name
):
    captured = []
    original = reports.materialize_and_measure
    monkeypatch.setattr(
        reports,
        "materialize_and_measure",
        lambda df, sql: captured.append(df) or original(df, sql),
    )
    final_plan = plan_of(discover_jobs()[name](spark, league))
    (pushed_filters,) = (
        match
        for df in captured
        for match in re.findall("PushedFilters: .*", plan_of(df))
    )
    assert "EqualTo(season," in pushed_filters and "run_id" in pushed_filters
    assert not re.search("ReadSchema: .*player_id", final_plan)


def test_feature_matrix_scans_game_logs_once_without_sorting_them_or_computing_labels(
    spark, league, plan_of, monkeypatch
):
    captured = []
    original = inputs.materialize
    reads = []
    monkeypatch.setattr(
        inputs, "materialize", lambda df: captured.append(df) or original(df)
    )
    monkeypatch.setattr(
        Inputs,
        "game_logs",
        property(lambda self: reads.append(1) or self.read("game_logs")),
    )
    final_plan = plan_of(discover_jobs()["feature_matrix"](spark, league))
    assert (
        "base_ratings" in final_plan
        and "game_logs" not in final_plan
        and "target_" not in final_plan
    )
    (rollup_plan,) = map(plan_of, captured)
    assert len(reads) == rollup_plan.count("ReadSchema") == 1
    assert not re.search("Sort|ObjectHash|Window|Python", rollup_plan)


def test_shared_scan_matches_separate_scans(spark, league):
    aggregated = Inputs.in_folder(spark, league).rolled_up()
    assert_same_rows(
        aggregated.box_stats, games.season_box_stats(aggregated.game_logs), tolerance=0
    )
    assert_same_rows(aggregated.latest_teams, games.latest_teams(aggregated.game_logs))
    assert_same_rows(
        aggregated.win_rates, games.team_win_rates(aggregated.game_logs), tolerance=0
    )


def test_approx_coverage_preserves_scan_parallelism(spark, league, plan_of):
    plan = plan_of(discover_jobs()["season_coverage_approx"](spark, league))
    assert "Coalesce" not in plan
    assert get_shuffle_keys(plan) == [["season_year", "merge_group"], ["season_year"]]


def test_rollover_aligns_inputs_once_and_computes_only_player_aggregates(
    spark, league, monkeypatch
):
    align_calls = []
    original_align = panels.align
    aggregate_dfs = []
    original_materialize = inputs.materialize
    monkeypatch.setattr(
        panels, "align", lambda *args: align_calls.append(args) or original_align(*args)
    )
    monkeypatch.setattr(
        inputs,
        "materialize",
        lambda df: aggregate_dfs.append(df) or original_materialize(df),
    )
    assert discover_jobs()["new_season_rollover"](spark, league).count()
    assert len(align_calls) == len(aggregate_dfs) == 1
    assert aggregate_dfs[0].filter("NOT by_player").isEmpty()


def test_computing_win_rates_separately_does_not_change_aggregates(spark, league):
    aggregated = Inputs.in_folder(spark, league).with_win_rates().rolled_up()
    assert_same_rows(
        aggregated.box_stats, games.season_box_stats(aggregated.game_logs), tolerance=0
    )
    assert_same_rows(aggregated.latest_teams, games.latest_teams(aggregated.game_logs))
    assert_same_rows(
        aggregated.win_rates, games.team_win_rates(aggregated.game_logs), tolerance=0
    )
