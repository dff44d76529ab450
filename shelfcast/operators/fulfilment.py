"""Replay actual orders chronologically against a plan's front and back stock.

In-store orders are picked from the front first and online orders from the back. A channel falls
back to the other area only when its own is empty, so the stock available to an order depends only
on each channel's cumulative demand. The replay therefore uses two running sums instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.domain import (
    CHANNELS,
    IN_STORE,
    ONLINE,
    STORE_SKU_DATE_KEY,
    STORE_DATE_KEY,
)
from shelfcast.functions.formulas import columns, to_aliased_columns, over

ORDER = [*STORE_DATE_KEY, "order_id", "channel"]

_ZERO_TOLERANCE = 1e-9
_TIME_BUCKET_KEY = [*STORE_SKU_DATE_KEY, "quarter_hour"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _clamp_to_zero_sql(expr: str) -> str:
    return f"if({expr} < {_ZERO_TOLERANCE}D, 0, {expr})"


def _aggregate_order_items(order_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order and SKU, using the order's earliest timestamp."""
    return (
        order_lines.filter(f"channel IN {CHANNELS} AND quantity > 0")
        .groupBy(*ORDER, "sku_id")
        .agg(*to_aliased_columns(wanted="sum(quantity)", order_time="min(order_time)"))
        .withColumns(columns(order_time=f"min(order_time) {over(ORDER)}"))
        .withColumns(
            columns(
                quarter_hour="4 * hour(order_time) + minute(order_time) DIV 15",
                in_store=f"if(channel = {IN_STORE}, wanted, 0)",
                online=f"if(channel = {ONLINE}, wanted, 0)",
            )
        )
    )


def _add_prior_demand(order_items: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the day's stock and set ``in_store`` and ``online`` to the cumulative prior demand.

    Demand is pre-aggregated into 15-minute buckets, so no task sorts a best seller's whole day.
    """

    def preceding_sum_sql(partition_by: list[str], order_by: str, name: str) -> str:
        return f"coalesce(sum({name}) {over(partition_by, order_by, _PRECEDING_ROWS_FRAME)}, 0)"

    demand_cols = ("in_store", "online")
    offset_exprs = {
        f"opening_{name}": preceding_sum_sql(STORE_SKU_DATE_KEY, "quarter_hour", name)
        for name in demand_cols
    }
    bucket_offsets = (
        order_items.groupBy(*_TIME_BUCKET_KEY)
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in demand_cols}))
        .join(plan, STORE_SKU_DATE_KEY, "left")
        .select(
            *_TIME_BUCKET_KEY,
            *to_aliased_columns(x_k="coalesce(x_k, 0)", x_m="coalesce(x_m, 0)"),
            *to_aliased_columns(**offset_exprs),
        )
    )
    sort_order = "order_time, order_id, channel"
    prior_demand = {
        name: f"opening_{name} + {preceding_sum_sql(_TIME_BUCKET_KEY, sort_order, name)}"
        for name in demand_cols
    }
    return order_items.join(bucket_offsets, _TIME_BUCKET_KEY).withColumns(
        columns(**prior_demand)
    )


def replay_orders(plan: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each order's demand, units picked from each area, lost units and picking area.

    An order is identified by store, date, order id and channel. Each day starts with the planned
    stock, or 0 for keys not in the plan. Orders can be partially fulfilled; unmet demand is lost.
    """
    remaining_stock = columns(
        front="greatest(x_k - in_store - greatest(online - x_m, 0), 0)",
        back="greatest(x_m - online - greatest(in_store - x_k, 0), 0)",
    )
    allocation = columns(
        front=f"least(front, if(channel = {IN_STORE}, wanted, wanted - back))",
        back=f"least(back, if(channel = {ONLINE}, wanted, wanted - front))",
        lost="wanted - front - back",
    )
    picking_area = (
        "CASE WHEN front_units > 0 AND back_units > 0 THEN 'both' WHEN front_units > 0 THEN 'front'"
        " WHEN back_units > 0 THEN 'back' ELSE 'none' END"
    )
    totals = {
        f"{name}_units": f"sum({_clamp_to_zero_sql(name)})" for name in allocation
    }
    return (
        _add_prior_demand(_aggregate_order_items(order_lines), plan)
        .withColumns(remaining_stock)
        .withColumns(allocation)
        .groupBy(*ORDER)
        .agg(
            *to_aliased_columns(
                order_time="min(order_time)", demand_units="sum(wanted)", **totals
            )
        )
        .withColumns(columns(picked_from=picking_area))
    )
