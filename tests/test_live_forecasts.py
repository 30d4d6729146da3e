"""Tests for live forecasts on a small synthetic league: retractions and rescoring after corrections, and restarts."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fadeaway.config import MODELS
from fadeaway.jobs.inputs.streams import stream_live_forecasts
from tests.dirty_league import make_game, write_league
from tests.test_streaming import write_stream_input

LATER_PULL = {"pulled_at": datetime(2026, 1, 1)}


def make_static_tables(bonus: float) -> dict[str, list[dict]]:
    """Build ratings and a model that predicts 1 for a player on a winning team, plus ``bonus`` for a prior season."""
    keys = [
        {"player_id": player_id, "season": season}
        for player_id in range(1, 6)
        for season in (2024, 2025, 2026)
    ]
    trees = [("team_winpct", 0.6, 1.0), ("impact_lag1", -9.0, bonus)]
    return {
        "base_ratings": keys,
        "impact_exports": [
            row | {"file_name": "impact data (2).csv", "impact": 1.0} for row in keys
        ],
        "draft_picks": [],
        "actual_exports": [],
        "stored_trees": [
            {
                "node_id": 4 * tree_no + node_no,
                "target": "impact",
                "horizon": 1,
                "tree_no": tree_no,
                "node_no": node_no,
            }
            | {
                "feature": feature if node_no == 1 else None,
                "node_value": value,
                "missing_left": True,
            }
            for tree_no, (feature, threshold, leaf_value) in enumerate(trees)
            for node_no, value in enumerate([threshold, 0.0, leaf_value], 1)
        ],
    }


@pytest.fixture
def deliver(spark, data_root, tmp_path):
    """Return a function that writes game rows to the stream source, runs the job and returns its result."""
    write_league(data_root / "sf0.001", tmp_path, make_static_tables(bonus=10.0))
    schema = pq.read_schema(data_root / "sf0.001" / "game_logs.parquet")

    def run_stream(*rows, **options):
        if rows:
            write_stream_input(
                pa.Table.from_pylist(list(rows), schema), tmp_path, "game_logs"
            )
        return stream_live_forecasts(spark, tmp_path, tmp_path / "out", **options)

    return run_stream


def test_rejects_models_with_league_wide_features(deliver):
    with pytest.raises(ValueError, match="teammate_dpm"):
        deliver(
            make_game(1, "22400001"),
            config=replace(MODELS, features={"impact": ("teammate_dpm",)}),
        )
