"""Approximate aggregates using mergeable sketches, for groups too large to sort or count exactly.

Each task sketches its own rows, and only the sketches are shuffled. Sketch size is fixed by the
requested accuracy, so the largest group costs no more to merge than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import to_aliased_columns
from shelfcast.operators.prices import QUANTILES
from shelfcast.operators.skew import salted_join

# The catalogue is tiny compared with the order lines, so replicating it per salt is cheap.
_NUM_SALTS = 256


def estimate_price_quantiles(
    daily_prices: DataFrame,
    percentiles: Sequence[int] = QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate each SKU's daily price quantiles across all stores, to within ``rank_error``."""
    quantiles_sql = _approx_quantiles_sql(
        "original_price", [pct / 100 for pct in percentiles], rank_error
    )
    percentile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), prices)"
    )
    return (
        daily_prices.filter("original_price IS NOT NULL")
        .groupBy("sku_id")
        .agg(*to_aliased_columns(price_days="count(*)", prices=quantiles_sql))
        .selectExpr("*", f"explode({percentile_map_sql}) AS (pct, price)")
        .select("sku_id", "pct", "price_days", "price")
    )


def estimate_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int = 100, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the inner edges of ``bins`` equal-frequency bins for each feature in one pass."""
    probabilities = [edge / bins for edge in range(1, bins)]
    map_entries_sql = ", ".join(
        f"'{name}', {_approx_quantiles_sql(name, probabilities, rank_error)}"
        for name in features
    )
    return (
        df.agg(
            *to_aliased_columns(
                row_count="count(*)", by_feature=f"map({map_entries_sql})"
            )
        )
        .selectExpr("row_count", "explode(by_feature) AS (feature, edges)")
        .selectExpr("feature", "row_count", "posexplode(edges) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS edge_no", "row_count", "edge")
    )


def estimate_distinct_orders(
    order_lines: DataFrame, products: DataFrame, lg_nom_entries: int = 13
) -> DataFrame:
    """Count lines and estimate distinct orders per first-level category, channel and month.

    A theta sketch keeps the ``2 ** lg_nom_entries`` smallest order ID hashes. It is exact for
    smaller groups, off by about 1% for larger ones, and unaffected by duplicates or input order.
    """
    category_col = "item_first_cate_cd"
    estimate_sql = (
        f"theta_sketch_estimate(theta_sketch_agg(order_id, {lg_nom_entries}))"
    )
    order_lines = order_lines.select("sku_id", "order_id", "channel", "date")
    return (
        salted_join(
            order_lines,
            products.select("sku_id", category_col),
            ["sku_id"],
            "left",
            _NUM_SALTS,
        )
        .fillna(0, [category_col])
        .groupBy(
            category_col,
            "channel",
            *to_aliased_columns(month_start="trunc(date, 'month')"),
        )
        .agg(*to_aliased_columns(line_count="count(*)", order_estimate=estimate_sql))
    )


def find_best_sellers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Find every SKU with at least ``share`` of its store's lines, and none below half of that.

    The per-store frequent-items sketch overestimates a SKU's share by at most ``0.25 * share``.
    The reporting threshold is ``0.75 * share``, which leaves that margin on both sides.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    top_k_sql = f"approx_top_k(sku_id, {k}, {max_items_tracked})"
    return (
        sales.filter("sku_id IS NOT NULL")
        .groupBy("store_id")
        .agg(*to_aliased_columns(store_lines="count(*)", leaders=top_k_sql))
        .selectExpr(
            "store_id", "store_lines", "inline(leaders) AS (sku_id, line_estimate)"
        )
        .filter(f"line_estimate >= {0.75 * share} * store_lines")
        .select("store_id", "sku_id", "store_lines", "line_estimate")
    )


def _approx_quantiles_sql(
    column_name: str, probabilities: Iterable[float], rank_error: float
) -> str:
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return f"percentile_approx(`{column_name}`, array({probabilities_sql}), {math.ceil(1 / rank_error)})"
