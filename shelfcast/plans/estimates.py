"""Approximate chain-wide statistics with known error, for when exact ones are too expensive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import CUTOFF, STORE_SKU_DATE_KEY, Period
from shelfcast.operators import lags, sketches
from shelfcast.operators.demand import filter_order_lines, explode_channels
from shelfcast.operators.timeline import forward_fill_daily
from shelfcast.sources.inputs import Inputs

__all__ = [
    "approx_price_quantiles",
    "approx_distinct_orders",
    "approx_best_sellers",
    "approx_feature_bins",
]


def _load_daily_prices(inputs: Inputs) -> DataFrame:
    return forward_fill_daily(
        inputs.prices().select(*STORE_SKU_DATE_KEY, "original_price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price quantiles over all stores and days."""
    return sketches.estimate_price_quantiles(
        _load_daily_prices(Inputs(spark, data_dir))
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count per category, channel and month."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_distinct_orders(
        filter_order_lines(inputs.sales()), inputs.products()
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the SKUs that make up at least a given share of each store's order lines."""
    return sketches.find_best_sellers(Inputs(spark, data_dir).sales(), share)


def approx_feature_bins(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, bins: int = 100
) -> DataFrame:
    """Estimate equal-frequency bins for price and rolling mean demand over the training history.

    Each feature is binned independently, which avoids joining prices to demand.
    """
    inputs = Inputs(spark, data_dir)
    history = Period.before(cutoff)
    demand = lags.build_lagged_sales(inputs.prices(), inputs.sales(), history)
    prices = explode_channels(
        _load_daily_prices(inputs).filter(history.holds())
    ).fillna(0)
    demand_edges = sketches.estimate_bin_edges(
        demand, [lags.get_mean_column_name(n) for n in lags.WINDOWS], bins
    )
    return demand_edges.unionByName(
        sketches.estimate_bin_edges(prices, ["original_price"], bins)
    )
