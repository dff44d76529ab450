"""Market basket analysis of online orders and basket-aware back-area allocation."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.domain import ONLINE, STORE_SKU_KEY, STORE_DATE_KEY, Period
from shelfcast.functions.formulas import to_aliased_columns, over
from shelfcast.operators.allocation import (
    PLAN_COLUMNS,
    STATED_LIMITS,
    CapacityLimits,
    allocate,
)
from shelfcast.operators.skew import salted_join
from shelfcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

ONLINE_PURCHASE_FILTER = f"channel = {ONLINE} AND sku_id IS NOT NULL AND quantity > 0"

_ORDER_KEY = ["store_id", "order_id"]
# Floor on the probability that a SKU is in the back area, even if never allocated there by volume.
_MIN_PROBABILITY = 0.02
# Smoothing prior: the store average dominates the rate of SKUs that sold fewer units than this.
_PRIOR_UNITS = 10


def count_sku_cooccurrences(
    sales: DataFrame, lines_per_task: int = 200_000, skus_per_task: int = 2_000
) -> DataFrame:
    """Return order counts and lift for SKU pairs that co-occur in online orders, per store.

    The counts are the product of the order-by-SKU matrix with its transpose. Each store's matrix
    is partitioned into blocks by order and by the first SKU of a pair, with the number of blocks
    scaled to the store's size. Each block emits one row per distinct pair, so order-pair rows are
    never materialized and orders of any size are counted in full.
    """
    items = sales.where(ONLINE_PURCHASE_FILTER).select(*_ORDER_KEY, "sku_id").distinct()
    sku_counts = items.groupBy(*STORE_SKU_KEY).agg(
        *to_aliased_columns(orders="count(*)")
    )
    partition_counts = sku_counts.groupBy("store_id").agg(
        *to_aliased_columns(
            shards=f"ceil(sum(orders) / {lines_per_task})",
            slices=f"ceil(count(*) / {skus_per_task})",
        )
    )
    pair_counts = (
        salted_join(items, partition_counts, ["store_id"], salts=64)
        .selectExpr(
            *_ORDER_KEY,
            "sku_id",
            "pmod(xxhash64(order_id), shards) AS shard",
            "slices",
            "explode(sequence(0, slices - 1)) AS slice",
        )
        .groupBy("store_id", "shard", "slice", "slices")
        .applyInPandas(
            _count_block_cooccurrences,
            "store_id long, sku_a long, sku_b long, pair_orders long",
        )
        .groupBy("store_id", "sku_a", "sku_b")
        .agg(*to_aliased_columns(pair_orders="sum(pair_orders)"))
    )
    store_counts = items.groupBy("store_id").agg(
        *to_aliased_columns(store_orders="count(DISTINCT order_id)")
    )
    sku_a_counts = sku_counts.toDF("store_id", "sku_a", "orders_a").join(
        store_counts, "store_id"
    )
    sku_b_counts = sku_counts.toDF("store_id", "sku_b", "orders_b")
    return (
        pair_counts.join(sku_a_counts, ["store_id", "sku_a"])
        .join(sku_b_counts, ["store_id", "sku_b"])
        .selectExpr(
            *pair_counts.columns,
            "orders_a",
            "orders_b",
            "double(pair_orders) * store_orders / (double(orders_a) * orders_b) AS lift",
        )
    )


def _count_block_cooccurrences(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
    """Count co-occurrences of each SKU in a slice with higher SKU ids in the shard's orders."""
    store_id, _, slice_index, stride = key
    items = items.sort_values(["order_id", "sku_id"])
    order_ids = items["order_id"].to_numpy()
    skus, codes = np.unique(items["sku_id"].to_numpy(), return_inverse=True)
    order_ends = np.searchsorted(order_ids, order_ids, side="right")
    rows_by_sku = np.split(np.argsort(codes), np.cumsum(np.bincount(codes)))

    results = [np.empty((0, 3), np.int64)]
    for code in range(slice_index, len(skus), stride):
        rows = rows_by_sku[code]
        lengths = order_ends[rows] - rows - 1
        row_offsets = np.repeat(order_ends[rows] - lengths.cumsum(), lengths)
        counts = np.bincount(codes[row_offsets + np.arange(len(row_offsets))])
        codes_b = counts.nonzero()[0]
        results.append(
            np.c_[np.full(len(codes_b), skus[code]), skus[codes_b], counts[codes_b]]
        )
    pairs = pd.DataFrame(
        np.concatenate(results), columns=["sku_a", "sku_b", "pair_orders"]
    )
    return pairs.assign(store_id=store_id)


def estimate_completed_orders(
    sales: DataFrame, plan: DataFrame, as_of: date, half_life_days: float
) -> DataFrame:
    """Return online ``units`` sold and expected ``completed`` orders for each store-SKU pair.

    A SKU completes an order with the probability that ``plan`` puts all the order's other SKUs in
    the back area. All orders before ``as_of`` count, with weights halving every ``half_life_days``.
    """
    back_area_rates = (
        plan.groupBy(*STORE_SKU_KEY)
        .agg(*to_aliased_columns(at_back="avg(int(x_m > 0))"))
        .where("at_back > 0")
    )
    age = f"min(datediff(DATE '{as_of}', order_time))"
    items = (
        sales.where(ONLINE_PURCHASE_FILTER)
        .where(Period.before(as_of).holds("order_time"))
        .groupBy(*_ORDER_KEY, "sku_id")
        .agg(
            *to_aliased_columns(
                weight=f"pow(0.5, {age} / {half_life_days}D)", quantity="sum(quantity)"
            )
        )
    )
    return (
        salted_join(items, back_area_rates, STORE_SKU_KEY, "left")
        .withColumn("log_chance", expr(f"ln(greatest(at_back, {_MIN_PROBABILITY}D))"))
        .withColumn(
            "others_at_back",
            expr(f"exp(sum(log_chance) {over(_ORDER_KEY)} - log_chance)"),
        )
        .groupBy(*STORE_SKU_KEY)
        .agg(
            *to_aliased_columns(
                completed="sum(weight * others_at_back)", units="sum(weight * quantity)"
            )
        )
    )


def allocate_by_baskets(
    stock: DataFrame,
    sales: DataFrame,
    as_of: date,
    limits: CapacityLimits = STATED_LIMITS,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Allocate the back area to the SKUs expected to complete the most online orders.

    An order is picked in one place only if all of its SKUs are in the back area. A SKU bought
    alone, or with SKUs that the volume-based allocation puts there, is therefore worth more than
    one bought with rare SKUs. Each SKU's online forecast in ``stock`` is multiplied by its
    historical rate of completed orders per unit.
    """
    history = estimate_completed_orders(
        sales, allocate(stock, limits), as_of, half_life_days
    )
    store_rate = f"try_divide(sum(completed) {over(STORE_DATE_KEY)}, sum(units) {over(STORE_DATE_KEY)})"
    smoothed_rate = f"(completed + {_PRIOR_UNITS} * coalesce({store_rate}, 1)) / (units + {_PRIOR_UNITS})"
    scored_stock = (
        stock.join(history, STORE_SKU_KEY, "left")
        .fillna(0, ["completed", "units"])
        .withColumn(
            "expected_orders",
            expr(f"if(x_m > 0, forecast_{ONLINE} * {smoothed_rate}, 0)"),
        )
    )
    return allocate(scored_stock, limits, "x_m > 0 DESC, expected_orders DESC").select(
        *PLAN_COLUMNS
    )
