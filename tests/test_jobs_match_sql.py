"""Compare jobs with their reference SQL on a league dataset full of edge cases."""

from functools import partial

import pytest

from fadeaway.jobs.catalog import discover_jobs
from fadeaway.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def comparisons(spark, league, side_by_side, selected_names):
    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, league), name, league)

    return side_by_side(
        {name: partial(assert_job_matches_sql, name) for name in selected_names}
    )


@pytest.mark.parametrize(
    "name", ["team_context", "download_audit", "compare_players", "ratings_with_draft"]
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, league, setting, name
):
    with setting(BROADCAST_BYTES_SETTING, "-1"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        assert_matches_sql(JOBS[name](spark, league), name, league)
