"""Tests for gap filling, price statistics, ratios and encodings against hand-computed values."""

from __future__ import annotations

from datetime import date
from math import inf

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pytest import approx

from shelfcast.domain import STORE_SKU_DATE_KEY, Period
from shelfcast.functions.calendar import build_calendar_features
from shelfcast.operators import prices, timeline
from shelfcast.operators.encodings import price_encodings
from shelfcast.plans.preparation import prepare_prices
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import PRICES, PRODUCTS
from tests.building import day, frame, values, write_tables
from tests.comparing import assert_same_rows


def shelf(spark, *series: dict):
    """Build a price DataFrame from one ``{day number: price}`` mapping per SKU."""
    rows = [
        (1, sku_id, day(day_num), 1, 1, price if price is None else float(price))
        for sku_id, price_by_day in enumerate(series)
        for day_num, price in price_by_day.items()
    ]
    return frame(spark, PRICES, rows)


def index_by_day(*daily_prices) -> dict:
    return dict(enumerate(daily_prices, 1))


def test_forward_fill_copies_entire_rows_including_nulls(spark):
    filled_df = timeline.forward_fill_daily(shelf(spark, {1: 10, 3: None, 5: 12}))
    assert values(filled_df, "original_price") == [10, 10, None, None, 12]
    assert values(filled_df, "is_filled") == [False, True, False, True, False]


@pytest.mark.parametrize("first_day", [1, -19_400])
def test_forward_fill_handles_random_gaps_and_pre_epoch_dates(spark, first_day):
    rng = np.random.default_rng(3)
    days = [
        first_day + offset
        for offset in range(400)
        if 100 < offset < 300 or rng.random() < 0.6
    ]
    price_by_day = {day_num: 5 + (rng.random() < 0.01) for day_num in days}
    all_days = range(days[0], days[-1] + 1)
    expected = [
        (
            day(day_num),
            price_by_day[max(n for n in days if n <= day_num)],
            day_num not in price_by_day,
        )
        for day_num in all_days
    ]
    filled_df = timeline.forward_fill_daily(shelf(spark, price_by_day))
    assert values(filled_df, "date", "original_price", "is_filled") == expected


def test_forward_fill_shelf_uses_last_non_null_price(spark):
    filled_df = prices.forward_fill_shelf(shelf(spark, {0: None, 1: 10, 3: None, 5: 0}))
    assert values(filled_df, "original_price") == [None, 10, 10, 10, 10, 0]
    assert values(filled_df, "price_age_days") == [None, 0, 1, 2, 3, 0]


def test_forward_fill_is_idempotent(spark, awkward_tables):
    filled_df = timeline.forward_fill_daily(
        Inputs(spark, awkward_tables).prices()
    ).drop("is_filled")
    assert_same_rows(
        timeline.forward_fill_daily(filled_df).drop("is_filled"), filled_df
    )


@pytest.mark.parametrize(
    "start", [date(2022, 7, 25), date(2023, 8, 4), date(2023, 9, 20)]
)
def test_forward_fill_period_matches_filtered_full_fill(spark, awkward_tables, start):
    prices_df = Inputs(spark, awkward_tables).prices()
    period = Period.starting(start)
    expected_df = (
        timeline.forward_fill_daily(prices_df)
        .filter(period.holds())
        .select(*STORE_SKU_DATE_KEY, "original_price")
    )
    assert_same_rows(
        timeline.forward_fill_period(prices_df, "original_price", period), expected_df
    )


@pytest.mark.parametrize("other", [(1, 1, 6.0), (0, 1, 5.0), (1, 1, None)])
def test_prepare_prices_rejects_conflicting_rows_for_same_day(spark, tmp_path, other):
    rows = [
        (1, 1, day(1), 1, 1, 5.0),
        (1, 1, day(2), 1, 1, 5.0),
        (1, 1, day(2), *other),
    ]
    with pytest.raises(PySparkException, match="share series and day 1/1/2023-01-02"):
        prepare_prices(spark, write_tables(tmp_path, sku_price_and_status=rows))


def test_moments_and_quantiles(spark):
    series = [
        index_by_day(1, 2, 2, 9),
        index_by_day(0.1, 0.1, 0.1),
        index_by_day(1, 3),
        index_by_day(4),
        index_by_day(None),
    ]
    stats = prices.price_stats(shelf(spark, *series)).orderBy("sku_id").collect()
    moments = [
        (s.price_mean, s.price_std, s.price_skew, s.price_nunique) for s in stats
    ]
    assert moments == [
        (3.5, approx(3.696846), approx(1.900104), 3),
        (0.1, 0, 0, 1),
        (2, approx(1.414214), None, 2),
        (4, None, None, 1),
        (None, None, None, 0),
    ]
    quantiles = [stats[0][f"price_quantile_{pct}"] for pct in sorted(prices.QUANTILES)]
    assert quantiles == approx([1.15, 1.3, 1.75, 2, 3.75, 6.9, 7.95])


def test_momentum_is_infinite_after_missing_or_zero_price(spark):
    prices_df = shelf(spark, index_by_day(1, 2, 2, 9), index_by_day(0, 0, 3, None, -1))
    ratios_df = prices.compute_daily_price_ratios(prices.price_runs(prices_df))
    actual = values(ratios_df, "price_momentum", by=STORE_SKU_DATE_KEY)
    assert actual == [inf, 2, 1, 4.5, None, None, inf, None, -inf]


def test_monthly_mean_aggregates_across_years(spark):
    prices_df = shelf(spark, {31: 10, 32: None, 366: 30})
    ratios_df = prices.compute_daily_price_ratios(prices.price_runs(prices_df)).dropna(
        subset="original_price"
    )
    assert values(ratios_df, "price_momentum_m", "price_momentum_y") == [
        (0.5, 1),
        (1.5, 1),
    ]


def test_running_stats_do_not_leak_future_prices(spark):
    past_prices = {1: 4, 3: 6, 6: 4}
    full_stats_df = prices.compute_running_price_stats(
        shelf(spark, past_prices | {9: 100})
    )
    past_stats_df = full_stats_df.filter(Period.before(day(7)).holds())
    assert_same_rows(
        past_stats_df, prices.compute_running_price_stats(shelf(spark, past_prices))
    )


def test_encodings_count_each_price_once_per_channel(spark):
    runs_df = prices.price_runs(shelf(spark, index_by_day(1, 2, 2, 9), index_by_day(4)))
    encoded_df = price_encodings(runs_df, frame(spark, PRODUCTS, []))
    columns = ("enc_store_id_sku_id_std", "enc_store_id_sku_id_channel_std")
    assert values(encoded_df, *columns, by=["sku_id"]) == [
        approx((3.422614, 3.696846)),
        (0, None),
    ]


def test_encodings_are_numerically_stable_for_nearly_equal_prices(spark):
    price_series = [[1e6] * 5, [1e6 + 0.01] * 3, [1e6, 1e6 + 0.02]]
    runs_df = prices.price_runs(
        shelf(spark, *[index_by_day(*series) for series in price_series])
    )
    encoded_df = price_encodings(
        runs_df, frame(spark, PRODUCTS, []), [["store_id", "channel"]]
    )
    expected = np.concatenate(price_series).std(ddof=1)
    assert encoded_df.first().enc_store_id_channel_std == approx(expected, rel=1e-6)


def test_calendar_features_for_leap_day_and_year_boundaries(spark):
    dates_df = frame(spark, "date date", [(day(1),), (day(365),), (date(2024, 2, 29),)])
    rows = dates_df.withColumns(build_calendar_features()).orderBy("date").collect()
    assert [(r.dayofweek, r.dayofyear, r.days_in_month) for r in rows] == [
        (6, 1, 31),
        (6, 365, 31),
        (3, 60, 29),
    ]
    assert [
        [name for name, value in row.asDict().items() if value is True] for row in rows
    ] == [
        ["is_month_start", "is_quarter_start", "is_year_start"],
        ["is_month_end", "is_quarter_end", "is_year_end"],
        ["is_month_end", "is_leap_year"],
    ]
