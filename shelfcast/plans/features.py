"""Jobs that build each of the panel's feature groups independently from the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import SERIES_KEY
from shelfcast.functions.calendar import build_calendar_features
from shelfcast.operators import demand, encodings, lags, prices, timeline
from shelfcast.session import checkpoint
from shelfcast.sources.inputs import Inputs

__all__ = [
    "price_fill_daily",
    "price_fill_missing_values",
    "price_series_stats",
    "skus_per_price_point",
    "price_ratios",
    "price_stats_to_date",
    "price_encodings",
    "demand_grid",
    "lagged_sales_features",
    "calendar_features",
]


def _load_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.select_list_prices(Inputs(spark, data_dir).prices())


def price_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing dates in each store-SKU pair's price and status history."""
    return timeline.forward_fill_daily(Inputs(spark, data_dir).prices())


def price_fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null price and statuses, plus the price age, per store, SKU and day."""
    return prices.forward_fill_shelf(Inputs(spark, data_dir).prices())


def price_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price moments and exact quantiles per store-SKU pair, weighted by days in effect."""
    return prices.price_stats(Inputs(spark, data_dir).prices())


def skus_per_price_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct SKUs per store and price point over the full history."""
    price_durations = timeline.with_days_in_force(_load_list_prices(spark, data_dir))
    return prices.count_skus_per_price(prices.aggregate_price_points(price_durations))


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide daily prices by the store-SKU maximum, previous price, and monthly and yearly means."""
    return prices.compute_daily_price_ratios(
        prices.price_runs(_load_list_prices(spark, data_dir))
    )


def price_stats_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time price statistics so that future prices do not leak into backtests."""
    return prices.compute_running_price_stats(Inputs(spark, data_dir).prices())


def price_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each series with the price mean and standard deviation at twelve grouping levels."""
    price_runs = checkpoint(prices.price_runs(_load_list_prices(spark, data_dir)))
    pair_encodings = encodings.price_encodings(
        price_runs, Inputs(spark, data_dir).products()
    )
    return demand.explode_channels(pair_encodings).select(
        *SERIES_KEY, *encodings.get_encoding_columns()
    )


def demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense daily demand series for model training, zero-filling days without sales."""
    inputs = Inputs(spark, data_dir)
    spans = timeline.compute_date_spans(inputs.prices())
    return demand.build_dense_demand(spans, demand.daily_sales(inputs.sales()))


def lagged_sales_features(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = lags.WINDOWS
) -> DataFrame:
    """Compute rolling demand features, lagged 14 days so one pass can score the whole horizon."""
    inputs = Inputs(spark, data_dir)
    return lags.build_lagged_sales(inputs.prices(), inputs.sales(), windows=windows)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar features for every date in the panel."""
    dates = timeline.get_covered_dates(
        timeline.compute_date_spans(Inputs(spark, data_dir).prices())
    )
    return dates.withColumns(build_calendar_features())
