"""Encode stores, SKUs, channels, categories and brands by price mean and standard deviation.

The statistics match those of the panel's rows, but are computed without grouping the panel. Price
runs are aggregated to moments per store-SKU pair, and coarser groups are merged from those moments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from shelfcast.domain import (
    CATEGORY_LEVELS,
    CHANNELS,
    STORE_SKU_KEY,
    PRODUCT_CODES,
    SERIES_KEY,
)
from shelfcast.functions.formulas import to_aliased_columns, over

# Grouping keys for the price features, in output column order.
KEY_SETS = (
    ["store_id"],
    ["sku_id"],
    ["channel"],
    STORE_SKU_KEY,
    ["store_id", "channel"],
    ["sku_id", "channel"],
    SERIES_KEY,
    CATEGORY_LEVELS[:1],
    CATEGORY_LEVELS[:2],
    CATEGORY_LEVELS,
    ["brand_code"],
    PRODUCT_CODES,
)

_UNMERGED_STATS = {name: name for name in ("days", "mean", "squares")}


def get_encoding_columns(key_sets: Sequence[Sequence[str]] = KEY_SETS) -> list[str]:
    """Return the mean and standard deviation column names for each key set."""
    return [
        f"enc_{'_'.join(keys)}_{stat}" for keys in key_sets for stat in ("mean", "std")
    ]


def price_encodings(
    runs: DataFrame, products: DataFrame, key_sets: Sequence[Sequence[str]] = KEY_SETS
) -> DataFrame:
    """Return one row per store-SKU pair with its groups' price mean and sample standard deviation.

    As in the panel, missing prices and product codes default to 0. Both channels have the same
    prices, so the channel only determines whether a group counts each price once or twice. A
    single-row group has a null standard deviation.

    Cross-store groups are computed from per-SKU moments, so no window partition has more than one
    row per SKU, regardless of the size of a store, category or brand.
    """
    moments = to_aliased_columns(
        days="days_in_force", mean="coalesce(original_price, 0)", squares="0D"
    )
    runs = runs.select(*STORE_SKU_KEY, *moments)
    store_key_sets = [keys for keys in key_sets if "store_id" in keys]
    global_key_sets = [keys for keys in key_sets if list(keys) == ["channel"]]
    product_key_sets = [
        keys for keys in key_sets if keys not in store_key_sets + global_key_sets
    ]

    def encode(grain: list[str], grouping_sets: Sequence[Sequence[str]]) -> DataFrame:
        moments_df = runs.groupBy(*grain).agg(*to_aliased_columns(**_merged()))
        if any(key in PRODUCT_CODES for keys in grouping_sets for key in keys):
            moments_df = moments_df.join(products, "sku_id", "left").fillna(
                0, PRODUCT_CODES
            )
        encoding_exprs = {}
        for keys in grouping_sets:
            group_keys = [key for key in keys if key != "channel"]
            group_moments = (
                _UNMERGED_STATS
                if set(grain) <= set(group_keys)
                else _merged(over(group_keys))
            )
            encoding_exprs |= _build_encoding_exprs(keys, **group_moments)
        return moments_df.select(*grain, *to_aliased_columns(**encoding_exprs))

    encoded = encode(STORE_SKU_KEY, store_key_sets).join(
        encode(["sku_id"], product_key_sets), "sku_id", "left"
    )
    for keys in global_key_sets:
        global_stats = runs.agg(
            struct(*to_aliased_columns(**_build_encoding_exprs(keys, **_merged())))
        ).scalar()
        encoded = encoded.withColumn("chain", global_stats).select("*", "chain.*")
    return encoded.select(*STORE_SKU_KEY, *get_encoding_columns(key_sets))


def _merged(window: str = "") -> dict[str, str]:
    """Build SQL expressions that merge partial ``days``, ``mean`` and sums of squared deviations.

    The between-group sum of squares, sum(days * (mean - merged mean)^2), is expressed with
    covariances so that it takes one pass and stays numerically stable for nearly equal means.
    """
    mean = f"sum(days * mean) {window} / sum(days) {window}"
    ss_between = f"covar_pop(days * mean, mean) {window} - {mean} * covar_pop(days, mean) {window}"
    return {
        "days": f"sum(days) {window}",
        "mean": f"least(greatest({mean}, min(mean) {window}), max(mean) {window})",
        "squares": f"(sum(squares) {window} + greatest(0, count(*) {window} * ({ss_between})))",
    }


def _build_encoding_exprs(
    keys: Sequence[str], days: str, mean: str, squares: str
) -> dict[str, str]:
    num_channels = 1 if "channel" in keys else len(CHANNELS)
    stddev = (
        f"sqrt(try_divide({num_channels} * {squares}, {num_channels} * {days} - 1))"
    )
    return dict(zip(get_encoding_columns([keys]), (mean, stddev)))
