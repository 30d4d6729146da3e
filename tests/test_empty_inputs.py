"""Empty inputs produce empty results instead of raising errors."""

from functools import partial

import pytest

from fadeaway.jobs.catalog import discover_jobs
from tests.dirty_league import write_empty_league


@pytest.fixture(scope="module")
def empty_league(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_league(
        data_root / "sf0.001",
        data_dir,
        keep=("impact_exports", "stored_runs", "stored_trees"),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, empty_league, side_by_side, selected_names):
    return side_by_side(
        {
            name: partial(discover_jobs()[name], spark, empty_league)
            for name in selected_names
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "boosted_stump_fit",
        "forecast_contributions",
    ],
)
def test_empty_input_produces_no_forecasts(results, name):
    assert results[name].result().isEmpty()
