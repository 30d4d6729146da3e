"""Accuracy tests for the default model settings, using a league dataset large enough for training."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fadeaway.boosting.fits import SHARD_ROWS_SETTING
from fadeaway.config import MODELS
from fadeaway.plans import forecasting
from fadeaway.plans.forecasting import FitScope
from fadeaway.plans.inputs import Inputs

SERIES_KEYS = ["target", "horizon"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return forecasting.build_model_table(Inputs.in_folder(spark, data_dir), [MODELS])


@pytest.fixture(scope="module")
def fits(table):
    return forecasting.fit(table, MODELS, FitScope.ALL)


@pytest.fixture(scope="module")
def report(fits) -> pd.DataFrame:
    return fits.backtest().toPandas().set_index(SERIES_KEYS).sort_index()


def test_default_models_have_800_trees_of_depth_4(fits, report):
    assert len(fits.models) == report.folds.sum() + 10
    assert {model.feature.shape for model in fits.models.values()} == {(801, 32)}
    assert {
        MODELS.spec("impact", horizon).settings.learning_rate
        for horizon in MODELS.horizons
    } == {0.01}


def test_default_model_is_identical_when_fitted_alone_on_multiple_shards(
    fits, table, setting
):
    with setting(SHARD_ROWS_SETTING, "800"):
        standalone_fit = forecasting.fit(
            table, replace(MODELS.only("impact"), horizons=(3,)), FitScope.FINAL
        )
    ((key, model),) = standalone_fit.models.items()
    np.testing.assert_equal(tuple(model), tuple(fits.models[key]))


def test_backtest_mae_matches_out_of_fold_forecasts(fits, report):
    errors_df = (
        fits.out_of_fold()
        .filter("source = 'fold'")
        .selectExpr(*SERIES_KEYS, "fold", "abs(label - forecast) AS error")
    )
    mae_by_fold = errors_df.toPandas().groupby([*SERIES_KEYS, "fold"]).error.mean()
    np.testing.assert_allclose(
        mae_by_fold.groupby(SERIES_KEYS).mean(), report.cv_mae, atol=1e-12
    )


def test_training_error_decreases_with_more_trees(fits):
    for _, curve in (
        fits.learning_curve(400)
        .toPandas()
        .sort_values("trees")
        .groupby([*SERIES_KEYS, "fold"])
    ):
        assert (np.diff(curve.weighted_mse) < 0).all()
        assert curve.test_mae.iloc[-1] < curve.test_mae.iloc[0]


def test_quantile_forecasts_cover_most_labels_and_beat_constant_baseline(table):
    def pinball_loss(errors):
        return np.maximum(0.9 * errors, -0.1 * errors).mean()

    forecasts_df = forecasting.fit(
        table, MODELS.overriding(quantile=0.9), FitScope.FOLDS
    ).out_of_fold()
    by_series = (
        forecasts_df.filter("source = 'fold'")
        .select(*SERIES_KEYS, "label", "forecast")
        .toPandas()
        .groupby(SERIES_KEYS)
    )
    assert len(by_series) == 10
    for _, rows in by_series:
        assert 0.78 <= (rows.label <= rows.forecast).mean() <= 0.96
        assert pinball_loss(rows.label - rows.forecast) < pinball_loss(
            rows.label - rows.label.quantile(0.9)
        )
