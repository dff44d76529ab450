"""Test the panel's rolling demand features and promotion slots."""

from __future__ import annotations

import logging
from datetime import date
from math import inf

import numpy as np
import pytest
from pytest import approx
from shelfcast.operators.lags import add_lagged_sales
from shelfcast.operators.promotions import widen_promotions
from shelfcast.plans.preparation import create_pipeline, prepare_promotions
from shelfcast.sources.schemas import PROMOTIONS
from shelfcast.sources.workspace import Workspace
from tests.building import day, frame, values, write_tables


def series(spark, quantities):
    rows = [(1, 1, 1, day(i), float(quantity)) for i, quantity in enumerate(quantities)]
    return frame(
        spark,
        "store_id long, sku_id long, channel int, date date, quantity double",
        rows,
    )


def make_promotion(promotion_id, threshold=None):
    return (1, 1, day(1), promotion_id, 1, 7, 2, threshold, 0.25, 1)


def test_rolling_features_require_full_window(spark):
    lagged_df = add_lagged_sales(
        series(spark, [0, 0, 0, 4, 2, 6, 1, 1]), windows=[2], lag=2
    )
    assert values(lagged_df, "sales_2_pw_mean") == [0, 0, 0, 0, 0, 2, 3, 4]
    assert values(lagged_df, "sales_2_pw_std") == approx(
        [0, 0, 0, 0, 0, 8**0.5, 2**0.5, 8**0.5]
    )
    assert values(lagged_df, "sales_2_pw_mean_change") == approx(
        [0, 0, 0, 0, 0, inf, 0.5, 1 / 3]
    )


@pytest.mark.parametrize("windows", [(1, 3, 30, 90), (8,), (20,), (48, 97), (2, 120)])
def test_rolling_features_match_numpy_across_window_sizes(spark, windows):
    quantities = np.random.default_rng(1).gamma(0.5, 3, 160)
    quantities[5] = 1e12
    lagged_pdf = (
        add_lagged_sales(series(spark, quantities), windows, lag=3)
        .orderBy("date")
        .toPandas()
    )
    for n in windows:
        window_values = np.lib.stride_tricks.sliding_window_view(quantities[:-3], n)
        np.testing.assert_allclose(
            lagged_pdf[f"sales_{n}_pw_mean"][n + 2 :], window_values.mean(1), 1e-12
        )
        expected_std = window_values.std(1, ddof=min(n - 1, 1))
        np.testing.assert_allclose(
            lagged_pdf[f"sales_{n}_pw_std"][n + 2 :], expected_std, 1e-10
        )


def test_constant_series_has_exactly_zero_std_and_change(spark):
    last_row = (
        add_lagged_sales(series(spark, [0.1] * 120)).orderBy("date").tail(1)[0].asDict()
    )
    assert {
        value for name, value in last_row.items() if name.endswith(("std", "change"))
    } == {0}


def test_promotions_fill_slots_in_order_and_preserve_nulls(spark):
    wide_row = widen_promotions(
        frame(spark, PROMOTIONS, [make_promotion(8), make_promotion(7, 2.0)])
    ).first()
    assert (
        wide_row.promotion_id_0,
        wide_row.promotion_id_1,
        wide_row.promotion_id_2,
    ) == (7, 8, 0)
    assert (wide_row.threshold_0, wide_row.threshold_1, wide_row.threshold_2) == (
        2.0,
        None,
        0,
    )
    assert wide_row.overflow_rows == 0


def test_reports_overflow_promotions(spark, tmp_path, work_dir, caplog):
    rows = [make_promotion(promotion_id) for promotion_id in (9, 3, 3, 3, 1)]
    with caplog.at_level(logging.WARNING):
        wide_df = prepare_promotions(
            spark, write_tables(tmp_path, sku_prom=rows), work_dir=work_dir
        )
    report_df = Workspace.open(spark, work_dir).table("unslotted_promotions").read()
    assert wide_df.first().overflow_rows == 2
    assert values(report_df, "promotion_id", "copies", by=["promotion_id"]) == [
        (3, 1),
        (9, 1),
    ]
    assert "2 promotion rows found no slot" in caplog.text
