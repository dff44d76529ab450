"""Compute order-line revenue at list price and roll it up the category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.domain import CATEGORY_LEVELS, STORE_SKU_KEY
from shelfcast.functions.formulas import to_aliased_columns
from shelfcast.operators.timeline import join_shelf_as_of


def compute_revenue_by_category(
    sales: DataFrame, shelf: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up lines, quantity and revenue by month and category; ``depth`` 0 is the monthly total.

    Each line uses the price in effect on its order date. Lines with no price count as unpriced and
    add no revenue. Missing category codes are 0, and levels below a node's depth are -1.
    """
    order_lines = sales.dropna(subset=["sku_id", "order_time", "quantity"]).selectExpr(
        *STORE_SKU_KEY, "to_date(order_time) AS date", "1L AS lines", "quantity"
    )
    aggs = {
        "line_count": "sum(lines)",
        "unpriced_lines": "sum(if(original_price IS NULL, lines, 0))",
        "quantity": "sum(quantity)",
        "revenue": "coalesce(sum(quantity * original_price), 0)",
    }
    per_sku = (
        join_shelf_as_of(shelf, "original_price", order_lines, ["lines", "quantity"])
        .filter("lines > 0")
        .groupBy("sku_id", *to_aliased_columns(month_start="trunc(date, 'month')"))
        .agg(*to_aliased_columns(**aggs))
    )
    rollup_cols = ["month_start", *CATEGORY_LEVELS]
    return (
        per_sku.join(products, "sku_id", "left")
        .fillna(0, CATEGORY_LEVELS)
        .groupingSets(
            [rollup_cols[: depth + 1] for depth in range(len(rollup_cols))],
            *rollup_cols,
        )
        .agg(
            *to_aliased_columns(
                depth=f"{len(CATEGORY_LEVELS)} - bit_count(grouping_id())",
                **{name: f"sum({name})" for name in aggs},
            )
        )
        .fillna(-1, CATEGORY_LEVELS)
        .select("month_start", "depth", *CATEGORY_LEVELS, *aggs)
    )
