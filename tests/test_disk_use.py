"""Intermediate results are deleted from disk as soon as they are no longer needed."""

import re
from dataclasses import replace

from fadeaway.config import KEYS
from fadeaway.operators.joins import BROADCAST_BYTES_SETTING
from fadeaway.plans import forecasting, inputs, panels
from fadeaway.workspace import (
    Folder,
    briefly,
    materialize,
    materialize_to_parquet,
    get_checkpoint_root,
)
from tests.comparing import assert_same_rows
from tests.measuring import measure_remaining_shuffle_files, measure_shuffle_bytes


def test_materialize_removes_shuffle_files_and_source_can_be_recomputed(spark):
    counts_df = (
        spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    materialized = []
    assert not measure_remaining_shuffle_files(
        spark, lambda: materialized.append(materialize(counts_df))
    )
    assert (
        sorted(materialized[0].collect())
        == sorted(counts_df.collect())
        == [(digit, 100) for digit in range(10)]
    )


def list_materialized_results(spark) -> set[str]:
    """Return the names of all scratch directories and checkpoints."""
    root = get_checkpoint_root(spark)
    return {
        *Folder(spark, root).names(),
        *Folder(spark, spark.sparkContext.getCheckpointDir()).names(),
    }


def test_scope_cleans_up_only_its_own_materialized_results(spark):
    unscoped_df = materialize(spark.range(3))
    initial_results = list_materialized_results(spark)
    with briefly():
        outer_df = materialize_to_parquet(spark, lambda: materialize(unscoped_df))
        with briefly():
            inner_df = materialize(outer_df)
            assert (
                inner_df.count() == 3
                and len(list_materialized_results(spark) - initial_results) == 2
            )
        assert outer_df.count() == 3
    assert not list_materialized_results(spark) - initial_results
    assert unscoped_df.count() == 3


def test_out_of_fold_forecasts_are_added_without_shuffle(spark, league, quick_models):
    config = replace(
        quick_models,
        horizons=(1, 5),
        features={"impact": ("impact_now", "age"), "actual": ("dpm",)},
    )
    config = replace(config, survivors_only=True).overriding(n_estimators=2)
    model_df = materialize(
        forecasting.build_model_table(inputs.Inputs.in_folder(spark, league), [config])
    )
    fits = forecasting.fit(model_df, config, forecasting.FitScope.ALL)
    scored_df = forecasting.add_forecasts(model_df, fits)
    assert measure_shuffle_bytes(spark, scored_df.collect) == 0
    actual_df = scored_df.unpivot(
        KEYS, scored_df.drop(*model_df.columns).columns, "name", "forecast"
    )
    expected_df = fits.out_of_fold().selectExpr(
        *KEYS, "printf('pred_%s_%dy', target, horizon) AS name", "forecast"
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_full_table_is_not_shuffled_when_team_lookup_is_too_large_to_broadcast(
    spark, league, setting, capsys
):
    raw_inputs = inputs.Inputs.in_folder(spark, league)
    with setting(BROADCAST_BYTES_SETTING, "0"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        training_df = panels.training_table(raw_inputs)
        training_df.explain("formatted")
        training_df = materialize(training_df)
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert "salt" in str(exchanges) and not re.search("target_|_lag", str(exchanges))
    expected_df = panels.training_table(raw_inputs, training_df.columns)
    assert training_df.columns == expected_df.columns
    assert sorted(map(repr, training_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
