"""Tests for each report against hand-computed values for a small retail chain."""

from __future__ import annotations

from datetime import date, datetime
from math import sqrt

import pytest
from pytest import approx

from shelfcast.domain import ENSEMBLE_MEMBERS
from shelfcast.plans import evaluation, insights
from tests.building import write_tables


def august(day: int) -> date:
    return date(2023, 8, day)


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    """Write one store-SKU pair, priced 1-5 August, with in-store sales of 4, 2, 1, 0 and 8 units.

    The SKU is out of stock with a null price on the 3rd and 4th, and on promotion on the 5th.
    """
    prices = [(1, 1, 2.0), (3, 0, None), (5, 1, 3.0)]
    sales = [(1, 4.0), (2, 3.0), (2, -1.0), (3, 1.0), (5, 4.0), (5, 4.0)]
    forecasts = {(4, 1): [1, 2, 3, 6], (5, 1): [4, 4, 4, 4], (5, 2): [1, 1, 1, 1]}
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        sku_info=[(1, 10, 20, 30, 40)],
        sku_price_and_status=[
            (1, 1, august(day), 1, in_stock, price) for day, in_stock, price in prices
        ],
        sku_sales=[
            (day, 1, 1, datetime(2023, 8, day, 12), units, 1) for day, units in sales
        ],
        sku_prom=[
            (1, 1, august(5), campaign, 1, 1, 2, None, 0.1, 1) for campaign in (7, 8)
        ],
        store_weather=[(1, august(day), 1, 20.0, 28.0) for day in (1, 5)],
        forecast_archive=[
            (1, 1, august(day), channel, member, float(units))
            for (day, channel), predictions in forecasts.items()
            for member, units in zip(ENSEMBLE_MEMBERS, predictions, strict=True)
        ],
    )


CASES = [
    (
        insights.stockout_spells,
        "true",
        [(1, 1, august(3), august(4), 2, False, 1, (4 + 2) / 2)],
    ),
    (insights.promotion_lift, "true", [(2, 1, 1, 8, 7 / 4, approx(32 / 7))]),
    (
        insights.weather_demand_profile,
        "channel = 1",
        [(10, 1, 0, "unknown", 3, 3, 9, approx(1 / 3)), (10, 1, 1, "hot", 2, 12, 6, 2)],
    ),
    (
        insights.category_revenue_totals,
        "depth IN (0, 2)",
        [
            (august(1), 0, -1, -1, -1, 6, 1, 15, 36),
            (august(1), 2, 10, 20, -1, 6, 1, 15, 12 + 24),
        ],
    ),
    (
        evaluation.accuracy_by_lead_day,
        "model = 'ensemble' AND channel = 1",
        [("ensemble", 1, 1, 1, 3, 3, 3), ("ensemble", 1, 2, 1, 4, 4, -4)],
    ),
    (
        evaluation.accuracy_by_volume,
        "model = 'all'",
        [("all", "slow", 2, 3, approx(sqrt((36 + 16 + 1) / 3)), (6 + 4 + 1) / 8)],
    ),
    (
        evaluation.accuracy_by_hierarchy,
        "level_name IN ('chain', 'series')",
        [
            ("chain", 2, 3, (3 + 3) / 8),
            ("series", 3, approx(sqrt((9 + 16 + 1) / 3)), 1),
        ],
    ),
]


@pytest.mark.parametrize(
    "job, chosen, expected", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_report_matches_expected_values(spark, chain, job, chosen, expected):
    assert sorted(map(tuple, job(spark, chain).filter(chosen).collect())) == expected
