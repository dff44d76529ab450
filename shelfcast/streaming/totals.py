"""Mergeable order line aggregates whose results do not depend on batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, explode, lit

from shelfcast.domain import CHANNELS, PANEL_KEY, SERIES_KEY
from shelfcast.functions.formulas import to_aliased_columns
from shelfcast.operators.demand import filter_order_lines
from shelfcast.session import repartition_by_keys


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate quantity, line count and latest order time per store, SKU, day and channel."""
    lines_df = filter_order_lines(sales).selectExpr(
        "*", "1L AS line_count", "order_time AS last_order_time"
    )
    return merge_daily_totals(lines_df)


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Reduce partial daily totals to one row per key."""
    return totals.groupBy(*PANEL_KEY).agg(
        *to_aliased_columns(
            quantity="coalesce(sum(quantity), 0)",
            line_count="sum(line_count)",
            last_order_time="max(last_order_time)",
        )
    )


def compute_trailing_totals(sales: DataFrame, window_days: int) -> DataFrame:
    """Sum quantity and line count per series for each non-empty window of ``window_days`` days.

    Lines are pre-aggregated by day, so only daily totals are exploded into their windows. The
    totals are first repartitioned by series, so the exploded rows are summed without a shuffle.
    """
    return merge_trailing_totals(
        repartition_by_keys(
            daily_totals(sales.filter(f"channel IN {CHANNELS}")), SERIES_KEY
        )
        .withColumn("ahead", explode(lit(list(range(window_days)))))
        .withColumn("window_end", date_add("date", "ahead"))
    )


def merge_trailing_totals(totals: DataFrame) -> DataFrame:
    """Reduce partial window totals to one row per series and window."""
    agg_exprs = to_aliased_columns(
        quantity="sum(quantity)", line_count="sum(line_count)"
    )
    return totals.groupBy(*SERIES_KEY, "window_end").agg(*agg_exprs)


def merge_actuals(rows: DataFrame) -> DataFrame:
    """Sum ``actual`` sales per key, keeping the forecast ``quantity``."""
    return rows.groupBy(*PANEL_KEY).agg(
        *to_aliased_columns(quantity="max(quantity)", actual="sum(actual)")
    )
