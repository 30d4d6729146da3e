"""Test panel operators against hand-computed results on a generic shop sales dataset."""

from math import nan

import pytest

from fadeaway.operators import folds, labels, panel
from fadeaway.operators.columns import add_flags, nan_to_null
from fadeaway.operators.keys import first_per_key, last_per_key, find_duplicate_keys
from fadeaway.operators.quantiles import impute_median
from tests.comparing import assert_same_rows, collect_rows

SHOP_PANEL_SPEC = panel.PanelSpec(entity="shop", period="year", group="region")
SALES = {"sales": "sales"}


@pytest.fixture
def shops(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "shop string, year int, sales double"
    )


def test_lags_are_row_based_and_slope_requires_all_points(shops):
    df = shops(
        ("a", 2020, 1.0),
        ("a", 2021, 5.0),
        ("a", 2023, 4.0),
        ("b", 1, 1.0),
        ("b", 2, None),
        ("b", 2023, 4.0),
    )
    history_df = panel.add_lags(df, SHOP_PANEL_SPEC, SALES)
    for transform in (panel.differences, panel.changes, panel.trend_slope):
        history_df = transform(history_df, "sales", "sales")
    assert_same_rows(
        history_df.filter("year = 2023").drop("year", "sales"),
        [
            ("a", 5.0, 1.0, -1.0, 4.0, -1.0, 3.0, 1.5),
            ("b", None, 1.0, None, None, None, 3.0, None),
        ],
    )


def test_forward_fill_stays_within_an_entity(shops):
    df = shops(("a", 1, None), ("a", 2, 7.0), ("a", 5, None), ("b", 6, None))
    assert_same_rows(
        panel.forward_fill(df, SHOP_PANEL_SPEC, "sales"),
        [("a", 1, None), ("a", 2, 7.0), ("a", 5, 7.0), ("b", 6, None)],
    )


def test_row_labels_skip_gaps_and_calendar_labels_do_not(shops):
    df = shops(("a", 2020, 1.0), ("a", 2021, 5.0), ("a", 2023, 4.0))
    for add_labels, expected in [
        (labels.row_targets, (4.0, None)),
        (labels.calendar_targets, (None, 4.0)),
    ]:
        assert (
            add_labels(df, SHOP_PANEL_SPEC, SALES, (1, 2))
            .filter("year = 2021")
            .first()[3:]
            == expected
        )


def test_align_matches_full_outer_join(spark, shops):
    regions_df = spark.createDataFrame(
        [("a", 1, "north"), ("c", 1, "south")], "shop string, year int, region string"
    )
    df = shops(("a", 1, 2.0), ("b", 1, None))
    assert_same_rows(
        panel.align([df, regions_df], SHOP_PANEL_SPEC),
        df.join(regions_df, SHOP_PANEL_SPEC.keys, "full"),
    )
    with pytest.raises(ValueError, match="sales"):
        panel.align([df, df], SHOP_PANEL_SPEC)


def test_peer_sums_exclude_current_row_and_null_groups_are_median_imputed(spark):
    members = [
        ("a", "A", 2.0),
        ("b", "A", -1.0),
        ("c", "A", None),
        ("d", "B", 0.1),
        ("e", None, 5.0),
        ("f", None, 1.0),
    ]
    df = spark.createDataFrame(
        members, "shop string, region string, sales double"
    ).selectExpr("*", "1 AS year")
    sums_df = impute_median(
        panel.add_peer_sums(df, SHOP_PANEL_SPEC, {"others": "sales"}), ["others"]
    )
    assert dict(collect_rows(sums_df.select("shop", "others"))) == {
        "a": -1,
        "b": 2,
        "c": 1,
        "d": 0,
        "e": 0.5,
        "f": 0.5,
    }


def test_interactions_clip_negatives_but_keep_nulls(shops):
    df = shops(("a", 3, 2.0), ("b", 3, -2.0), ("c", 0, None))
    interactions_df = panel.add_clipped_interactions(df, SALES, {"year": "year"})
    assert dict(collect_rows(interactions_df.select("shop", "sales_x_year"))) == {
        "a": 6,
        "b": 0,
        "c": None,
    }


def test_missing_values_are_not_flagged(shops):
    flagged_df = add_flags(
        nan_to_null(shops(("a", 1, 1.0), ("b", 1, nan), ("c", 1, None))),
        {"good": "sales > 0"},
    )
    assert dict(collect_rows(flagged_df.select("shop", "good"))) == {
        "a": 1,
        "b": 0,
        "c": 0,
    }


class TestExits:
    HORIZONS = (1, 2, 3)
    FILLED = ["shop", "year", "target_sales_1y", "target_sales_2y", "target_sales_3y"]

    @pytest.fixture
    def labelled(self, shops):
        df = shops(
            *(("left", 2020, 2.0), ("unrated", 2020, None), ("recent", 2024, 2.0)),
            *(("returned", 2020, 1.0), ("returned", 2022, 4.0), ("floor", 2026, -3.0)),
        )
        return labels.calendar_targets(df, SHOP_PANEL_SPEC, SALES, self.HORIZONS)

    def fill(self, rows, decay):
        return labels.impute_exit_labels(
            rows, SHOP_PANEL_SPEC, SALES, self.HORIZONS, decay, floor_quantile=0
        )

    def test_imputes_decayed_labels_only_after_final_exit_through_latest_period(
        self, labelled
    ):
        assert_same_rows(
            self.fill(labelled, 0.85).select(*self.FILLED),
            [
                ("left", 2020, 1.25, 0.6125, 0.070625),
                ("unrated", 2020, -3.0, -3.0, -3.0),
                ("recent", 2024, 1.25, 0.6125, None),
                ("returned", 2020, None, 4.0, -0.5435),
                ("returned", 2022, 2.95, 2.0575, 1.298875),
                ("floor", 2026, None, None, None),
            ],
        )

    def test_repeated_imputation_does_not_compound_decay(self, labelled):
        assert_same_rows(
            self.fill(self.fill(labelled, 0.5), 0.85),
            self.fill(labelled, 0.85),
            tolerance=0,
        )

    def test_recomputing_labels_discards_stale_raw_labels(self, labelled):
        doubled_df = self.fill(labelled, 0.85).withColumn("sales", labelled.sales * 2)
        reimputed_df = self.fill(
            labels.calendar_targets(doubled_df, SHOP_PANEL_SPEC, SALES, self.HORIZONS),
            0.85,
        )
        row = reimputed_df.filter("shop = 'returned' AND year = 2020").first()
        assert row.target_sales_2y == row.raw_target_sales_2y == 8


def test_first_and_last_per_key_return_entire_row_including_nulls(shops):
    df = shops(("a", 2, 5.0), ("a", 1, None), ("a", 3, None), ("b", 9, 1.0))
    assert_same_rows(
        first_per_key(df, ["shop"], ["year"]), [("a", 1, None), ("b", 9, 1.0)]
    )
    assert_same_rows(
        last_per_key(df, ["shop"], ["year"]), [("a", 3, None), ("b", 9, 1.0)]
    )


def test_find_duplicate_keys_counts_total_and_distinct_rows(shops):
    df = shops(("a", 1, None), ("a", 1, None), ("a", 1, 2.0), ("b", 1, 1.0))
    assert collect_rows(find_duplicate_keys(df, ["shop"])) == [("a", 3, 2)]


@pytest.mark.parametrize(
    ("years", "tested"),
    [
        (range(2001, 2006), []),
        (range(2001, 2007), [[2006]]),
        ([1, 2, 3, 4, 5, 10, 20, 30], [[10, 20], [30]]),
        (
            range(2001, 2026),
            [[year, year + 1] for year in range(2009, 2025, 2)] + [[2025]],
        ),
    ],
)
def test_expanding_window_folds_train_only_on_earlier_periods(shops, years, tested):
    roles_df = folds.assign_fold_roles(
        shops(*(("a", year, None) for year in years)), ["shop"], "year", 2, 5
    )
    expected = [
        (fold, year, "test" if year in test_years else "train", test_years[0])
        for fold, test_years in enumerate(tested)
        for year in years
        if year <= test_years[-1]
    ]
    assert_same_rows(roles_df.select("fold", "year", "role", "test_from"), expected)


def test_fold_errors_are_averaged_over_folds_not_rows(spark):
    errors = [
        (0, "test", 1.0),
        (1, "test", 3.0),
        (1, "test", -3.0),
        (1, "test", 3.0),
        (0, "train", 0.5),
    ]
    scored_df = spark.createDataFrame(
        errors, "fold int, role string, label double"
    ).selectExpr("*", "0D AS forecast")
    assert collect_rows(folds.compute_fold_errors(scored_df, [])) == [(0.5, 2.0, 1.5)]
