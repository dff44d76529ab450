"""Aggregate order lines into daily demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, to_date

from shelfcast.domain import CHANNELS, PANEL_KEY, SERIES_KEY, Period
from shelfcast.functions.formulas import (
    columns,
    to_aliased_columns,
    over,
    order_sort_keys,
)
from shelfcast.operators.timeline import explode_date_spans
from shelfcast.session import repartition_by_keys

NON_NULL_KEY_FILTER = (
    "sku_id IS NOT NULL AND order_time IS NOT NULL AND channel IS NOT NULL"
)


def filter_order_lines(sales: DataFrame, period: Period = Period()) -> DataFrame:
    """Keep order lines in ``period`` with a non-null SKU, time and channel, and add ``date``."""
    valid_lines = sales.filter(NON_NULL_KEY_FILTER).filter(period.holds("order_time"))
    return valid_lines.withColumn("date", to_date("order_time"))


def daily_sales(sales: DataFrame, period: Period = Period()) -> DataFrame:
    """Sum ``quantity`` per store, SKU, day and channel, including duplicate lines and returns."""
    aggregations = to_aliased_columns(quantity="coalesce(sum(quantity), 0)")
    return filter_order_lines(sales, period).groupBy(*PANEL_KEY).agg(*aggregations)


def explode_channels(df: DataFrame) -> DataFrame:
    """Repeat each row for the in-store and the online ``channel``."""
    return df.withColumn("channel", explode(lit(list(CHANNELS))))


def join_sales_to_spans(spans: DataFrame, daily: DataFrame) -> DataFrame:
    """Left-join each series' date span to the daily sales that fall within it.

    A series with no matching sales gets one row with a null ``date`` and ``quantity``. The result
    is as sparse as the sales and is partitioned by series.
    """
    series = repartition_by_keys(explode_channels(spans), SERIES_KEY).alias("series")
    keys_match = " AND ".join(
        f"series.{key} = sold.{key}" for key in order_sort_keys(SERIES_KEY)
    )
    join_condition = expr(
        f"{keys_match} AND sold.date BETWEEN first_date AND last_date"
    )
    value_cols = [f"sold.{name}" for name in daily.columns if name not in SERIES_KEY]
    return series.join(daily.alias("sold"), join_condition, "left").select(
        "series.*", *value_cols
    )


def fill_zero_sales_days(span_sales: DataFrame) -> DataFrame:
    """Expand the output of ``join_sales_to_spans`` to one row per day, filling gaps with 0.

    Each sales row generates the missing days up to the next one, and the first also generates the
    days before it. The zero rows are created after the last shuffle and never cross the network.
    """
    date_window = over(SERIES_KEY, "date")
    fill_bounds = columns(
        first_date=f"if(lag(date) {date_window} IS NULL, first_date, date)",
        last_date=f"coalesce(date_sub(lead(date) {date_window}, 1), last_date)",
    )
    days = explode_date_spans(
        span_sales.withColumns(fill_bounds).withColumnRenamed("date", "sold_on")
    )
    return days.withColumn("quantity", expr("if(date = sold_on, quantity, 0)")).drop(
        "sold_on"
    )


def build_dense_demand(spans: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each series' ``quantity`` for every day of its store-SKU span, 0 if nothing sold."""
    return fill_zero_sales_days(join_sales_to_spans(spans, daily)).select(
        *PANEL_KEY, "quantity"
    )
