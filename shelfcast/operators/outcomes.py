"""Evaluate a stock plan against actual orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from shelfcast.domain import CHANNELS, STORE_SKU_DATE_KEY, STORE_DATE_KEY
from shelfcast.functions.formulas import to_aliased_columns, over, cumulative_window_sql
from shelfcast.functions.stock_rules import ProfitRule, list_price_profit
from shelfcast.operators.baskets import ONLINE_PURCHASE_FILTER
from shelfcast.operators.skew import salted_join

# Use exact decimals so that sell-out detection does not depend on summation order.
_DECIMAL_TYPE = "decimal(38, 12)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_WITHDRAWAL_AGGREGATES = {"units": "sum(units)", "line_count": "sum(line_count)"}
# Keep this low: salting replicates the plan, which has almost as many rows as the order lines.
_NUM_SALTS = 8


def evaluate_plan(
    plan: DataFrame,
    order_lines: DataFrame,
    prices: DataFrame,
    profit_rule: ProfitRule = list_price_profit,
) -> DataFrame:
    """Compute stocked, demanded, sold, lost and leftover units and profit per store and day.

    Both channels share a SKU's total stock, and nothing carries over to the next day. SKUs missing
    from the plan have no stock, and store-days missing from the plan are excluded.
    """
    net_demand = (
        order_lines.filter(f"channel IN {CHANNELS}")
        .groupBy(*STORE_SKU_DATE_KEY)
        .agg(*to_aliased_columns(net="sum(quantity)"))
    )
    return (
        plan.join(net_demand, STORE_SKU_DATE_KEY, "full")
        .join(prices, STORE_SKU_DATE_KEY, "left")
        .select(
            *STORE_DATE_KEY,
            *to_aliased_columns(
                planned="x_k IS NOT NULL",
                stock="coalesce(x_k + x_m, 0)",
                demand="greatest(net, 0)",
                price="coalesce(original_price, 0)",
            ),
        )
        .withColumn("sold", least("stock", "demand"))
        .withColumn("earned", profit_rule(col("price"), col("sold"), col("stock")))
        .groupBy(*STORE_DATE_KEY)
        .agg(
            *to_aliased_columns(
                stock_units="sum(stock)",
                demand_units="sum(demand)",
                sold_units="sum(sold)",
                lost_units="sum(demand - sold)",
                left_units="sum(stock - sold)",
                profit="sum(earned)",
                fill_rate="try_divide(sum(sold), sum(demand))",
                planned="bool_or(planned)",
            )
        )
        .filter("planned")
        .drop("planned")
    )


def count_orders_by_picking_area(plan: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Count online orders with all, none or some of their SKUs in back stock, per store and day."""
    back_stock = plan.filter("x_m > 0").selectExpr(
        *STORE_SKU_DATE_KEY, "true AS at_back"
    )
    order_items = (
        order_lines.filter(ONLINE_PURCHASE_FILTER)
        .select(*STORE_SKU_DATE_KEY, "order_id")
        .distinct()
    )
    return (
        salted_join(order_items, back_stock, STORE_SKU_DATE_KEY, "left", _NUM_SALTS)
        .groupBy(*STORE_DATE_KEY, "order_id")
        .agg(*to_aliased_columns(items="count(*)", found="count(at_back)"))
        .groupBy(*STORE_DATE_KEY)
        .agg(
            *to_aliased_columns(
                order_count="count(*)",
                all_back="count_if(found = items)",
                none_back="count_if(found = 0)",
                mixed="count_if(found > 0 AND found < items)",
            )
        )
    )


def aggregate_stock_withdrawals(plan: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Sum purchases of stocked SKUs per timestamp and join the day's planned ``stock``."""
    planned_stock = plan.selectExpr(*STORE_SKU_DATE_KEY, "x_k + x_m AS stock").filter(
        "stock > 0"
    )
    purchases = order_lines.filter(
        f"channel IN {CHANNELS} AND quantity > 0"
    ).selectExpr(
        *STORE_SKU_DATE_KEY,
        "order_time",
        f"CAST(quantity AS {_DECIMAL_TYPE}) AS units",
        "1L AS line_count",
    )
    withdrawals = purchases.groupBy(*STORE_SKU_DATE_KEY, "order_time").agg(
        *to_aliased_columns(**_WITHDRAWAL_AGGREGATES)
    )
    # Force a sort-merge join: Spark would otherwise estimate the plan's size from its small files
    # and broadcast all of its salted copies.
    return salted_join(
        withdrawals, planned_stock.hint("merge"), STORE_SKU_DATE_KEY, salts=_NUM_SALTS
    )


def sum_draws(draws: DataFrame) -> DataFrame:
    """Merge rows from ``aggregate_stock_withdrawals`` that share a key and timestamp."""
    return draws.groupBy(*STORE_SKU_DATE_KEY, "order_time").agg(
        *to_aliased_columns(**_WITHDRAWAL_AGGREGATES, stock="max(stock)")
    )


def sellouts(draws: DataFrame) -> DataFrame:
    """Return the SKU-days that sell out, with the sell-out time and count of later order lines.

    The sell-out minute is found first from per-minute totals, then only that minute's withdrawals
    are sorted. This avoids one task sorting a whole day of a best seller's orders.
    """
    draws = draws.withColumn(
        "minute", expr("60 * hour(order_time) + minute(order_time)")
    )
    cumulative_window = cumulative_window_sql(STORE_SKU_DATE_KEY, "minute")
    day_window = over(STORE_SKU_DATE_KEY)
    sellout_minutes = (
        draws.groupBy(*STORE_SKU_DATE_KEY, "stock", "minute")
        .agg(*to_aliased_columns(**_WITHDRAWAL_AGGREGATES))
        .select(
            *STORE_SKU_DATE_KEY,
            "minute",
            *to_aliased_columns(
                reached=f"sum(units) {cumulative_window} >= stock",
                earlier=f"coalesce(sum(units) {over(STORE_SKU_DATE_KEY, 'minute', _PRECEDING_ROWS_FRAME)}, 0)",
                day_stock="stock",
                day_units=f"sum(units) {day_window}",
                lines_left=f"sum(line_count) {day_window} - sum(line_count) {cumulative_window} + line_count",
            ),
        )
        .filter("reached AND earlier < day_stock")
    )
    within_minute_window = cumulative_window_sql(
        [*STORE_SKU_DATE_KEY, "minute"], "order_time"
    )
    return (
        draws.join(sellout_minutes.hint("merge"), [*STORE_SKU_DATE_KEY, "minute"])
        .select(
            "*",
            *to_aliased_columns(
                used_up=f"earlier + sum(units) {within_minute_window} >= stock",
                later_lines=f"lines_left - sum(line_count) {within_minute_window}",
            ),
        )
        .filter("used_up")
        .groupBy(*STORE_SKU_DATE_KEY, "minute", "stock")
        .agg(
            *to_aliased_columns(
                quantity="max(double(day_units))",
                sold_out_at="min(order_time)",
                lines_after="max(later_lines)",
            )
        )
        .drop("minute")
    )
