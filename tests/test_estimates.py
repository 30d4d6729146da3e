"""Approximate jobs match the exact results within their documented error bounds."""

import math

import numpy as np
import pytest

from fadeaway.jobs.features.labels import replacement_levels_approx
from fadeaway.jobs.features.panel import teammate_fill_approx
from fadeaway.jobs.features.players import league_rank_approx
from fadeaway.jobs.inputs.audits import season_coverage_approx
from fadeaway.plans.audits import estimate_log_coverage
from tests.comparing import assert_same_rows, run_reference_sql_as_pandas

KEYS = ["player_id", "season"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def assert_near_quantile(estimate, values, quantile):
    ordered = sorted(values)
    low = math.floor((quantile - 0.001) * len(ordered)) - 1
    high = math.ceil((quantile + 0.001) * len(ordered))
    assert ordered[low] - 1e-9 <= estimate <= ordered[high] + 1e-9


def test_approx_league_ranks_are_within_tolerance(spark, data_dir):
    ranks_pdf = league_rank_approx(spark, data_dir).toPandas()
    impact_by_season = ranks_pdf.groupby("season").impact_now
    assert len(ranks_pdf) == len(run_reference_sql_as_pandas("season_panel", data_dir))
    np.testing.assert_array_equal(
        ranks_pdf.rated_players, impact_by_season.transform("count")
    )
    np.testing.assert_allclose(
        ranks_pdf.approx_rank,
        impact_by_season.rank(method="min", ascending=False),
        atol=1,
    )


def test_approx_coverage_is_exact_for_small_league(spark, league):
    grouped = run_reference_sql_as_pandas("decoded_logs", league).groupby("season_year")
    exact = grouped.agg(
        {"season_year": "size"}
        | dict.fromkeys(["player_id", "game_id", "team_abbreviation"], "nunique")
    )
    assert_same_rows(season_coverage_approx(spark, league), exact.itertuples(name=None))


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    logs_df = spark.range(200_000, numPartitions=1).selectExpr(
        "'2024-25' AS season_year",
        "id AS player_id",
        "string(id DIV 4) AS game_id",
        "string(NULL) AS team_abbreviation",
    )
    estimates = estimate_log_coverage(logs_df).first()[2:]
    assert estimates == pytest.approx((200_000, 50_000, 0), rel=0.03)
    assert (
        estimate_log_coverage(logs_df.union(logs_df).repartition(9)).first()[2:]
        == estimates
    )
