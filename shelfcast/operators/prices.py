"""Price features from the shelf history, with each price weighted by the days it was in effect.

Prices change rarely, so the history is first run-length encoded. Statistics are weighted by run
length, and runs are exploded to daily rows only at the very end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from shelfcast.domain import STORE_SKU_KEY, STORE_SKU_DATE_KEY, SHELF_VALUE_COLUMNS
from shelfcast.functions.formulas import (
    columns,
    to_aliased_columns,
    over,
    safe_divide_sql,
    cumulative_window_sql,
    whole,
)
from shelfcast.operators.timeline import (
    explode_runs,
    split_runs_by_month,
    run_length_encode,
    with_days_in_force,
)
from shelfcast.session import repartition_by_keys

# Store-SKU price quantiles used as features, in percent and in column order.
QUANTILES = (25, 75, 50, 5, 95, 10, 90)

PRICE_SUMMARY_COLUMNS = [
    *[f"price_{name}" for name in ("max", "min", "mean", "std", "median", "skew")],
    *[f"price_quantile_{pct}" for pct in QUANTILES],
]
PRICE_FEATURES = [
    "original_price",
    *PRICE_SUMMARY_COLUMNS,
    "price_norm",
    "price_nunique",
    "sku_nunique",
    "price_momentum",
    "year",
    "month",
    "price_momentum_m",
    "price_momentum_y",
]


def forward_fill_shelf(shelf: DataFrame) -> DataFrame:
    """Return daily store-SKU rows with each column forward-filled, plus the price age in days."""
    cumulative_window = cumulative_window_sql(STORE_SKU_KEY, "date")
    last_recorded = "date_add(date, days_recorded - 1)"
    filled = with_days_in_force(shelf).withColumns(
        columns(
            **{
                name: f"last({name}, true) {cumulative_window}"
                for name in SHELF_VALUE_COLUMNS
            },
            priced_until=f"max(if(original_price IS NULL, NULL, {last_recorded})) {cumulative_window}",
        )
    )
    age_cols = to_aliased_columns(
        price_age_days="if(date < priced_until, 0, datediff(date, priced_until))"
    )
    return explode_runs(filled).select(
        *STORE_SKU_DATE_KEY, *SHELF_VALUE_COLUMNS, *age_cols
    )


def select_list_prices(shelf: DataFrame) -> DataFrame:
    """Select the key and list price, dropping status columns whose changes would fragment runs."""
    return shelf.select(*STORE_SKU_DATE_KEY, "original_price")


def price_runs(shelf: DataFrame) -> DataFrame:
    """Run-length encode the forward-filled daily prices of each store-SKU pair."""
    return run_length_encode(shelf, "original_price")


def aggregate_price_points(runs: DataFrame) -> DataFrame:
    """Sum the ``days`` in effect per store-SKU pair and price, including null prices."""
    return runs.groupBy(*STORE_SKU_KEY, "original_price").agg(
        F.sum("days_in_force").alias("days")
    )


def summarise_prices(price_points: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute moments, exact quantiles and the distinct price count per store-SKU pair.

    Uses the sample standard deviation and bias-corrected skewness; both are exactly 0 for a
    constant price. ``extra_aggs`` maps output columns to additional SQL aggregates per pair.
    """
    weighted_mean_sql = f"try_divide(sum(weight * original_price) {over(STORE_SKU_KEY)}, sum(weight) {over(STORE_SKU_KEY)})"
    probabilities_sql = ", ".join(f"{pct / 100}D" for pct in QUANTILES)
    moments = (
        price_points.withColumn("weight", expr("if(original_price IS NULL, 0, days)"))
        .withColumn("centre", expr(weighted_mean_sql))
        .groupBy(*STORE_SKU_KEY)
        .agg(
            *to_aliased_columns(
                day_count="sum(days)",
                n="double(sum(weight))",
                price_max="max(original_price)",
                price_min="min(original_price)",
                price_nunique="count(original_price)",
                mean="max(centre)",
                squares="sum(weight * pow(original_price - centre, 2))",
                cubes="sum(weight * pow(original_price - centre, 3))",
                quantiles=f"percentile(original_price, array({probabilities_sql}), days)",
                **extra_aggs,
            )
        )
    )
    skewness_sql = (
        "n / ((n - 1) * (n - 2)) * try_divide(cubes, pow(squares / (n - 1), 1.5))"
    )
    summary_cols = columns(
        price_mean="if(price_nunique = 1, price_max, mean)",
        price_std="if(n < 2, NULL, if(price_nunique = 1, 0, sqrt(squares / (n - 1))))",
        price_median=f"quantiles[{QUANTILES.index(50)}]",
        price_skew=f"if(n < 3, NULL, if(price_nunique = 1, 0, {skewness_sql}))",
        **{
            f"price_quantile_{pct}": f"quantiles[{i}]"
            for i, pct in enumerate(QUANTILES)
        },
    )
    return moments.withColumns(summary_cols).select(
        *STORE_SKU_KEY,
        "day_count",
        *PRICE_SUMMARY_COLUMNS,
        "price_nunique",
        *extra_aggs,
    )


def price_stats(shelf: DataFrame) -> DataFrame:
    """Compute summary statistics over each store-SKU pair's price history."""
    return summarise_prices(
        aggregate_price_points(with_days_in_force(select_list_prices(shelf)))
    )


def count_skus_per_price(price_points: DataFrame) -> DataFrame:
    """Count distinct SKUs and total SKU-days per store and price."""
    return (
        price_points.filter("original_price IS NOT NULL")
        .groupBy("store_id", "original_price")
        .agg(*to_aliased_columns(sku_nunique="count(*)", sku_days="sum(days)"))
    )


def compute_daily_price_ratios(runs: DataFrame) -> DataFrame:
    """Explode runs to daily rows and divide the price by four store-SKU baselines.

    The baselines are the maximum price, the previous day's price, the month-of-year mean across
    all years, and the calendar-year mean. A missing previous price is treated as 0, so a pair's
    first positive price has infinite momentum.
    """

    def weighted_mean_sql(date_part: str) -> str:
        window = over([*STORE_SKU_KEY, f"{date_part}(date)"])
        priced_days_sql = (
            f"sum(if(original_price IS NULL, NULL, days_in_force)) {window}"
        )
        return f"sum(days_in_force * original_price) {window} / {priced_days_sql}"

    baselines = {
        "price_norm": f"max(original_price) {whole(STORE_SKU_KEY, 'date')}",
        "price_momentum": f"coalesce(lag(original_price) {over(STORE_SKU_KEY, 'date')}, 0)",
        "price_momentum_m": weighted_mean_sql("month"),
        "price_momentum_y": weighted_mean_sql("year"),
    }
    return (
        explode_runs(split_runs_by_month(runs).withColumns(columns(**baselines)))
        .withColumn(
            "price_momentum", expr("if(days_on > 0, original_price, price_momentum)")
        )
        .withColumns(
            columns(
                **{name: safe_divide_sql("original_price", name) for name in baselines}
            )
        )
        .drop("days_on")
    )


def build_price_features(runs: DataFrame) -> DataFrame:
    """Build ``PRICE_FEATURES`` for each store-SKU pair and forward-filled day."""
    sku_count = expr(f"count(*) {over(['store_id', 'original_price'])}")
    pair_stats = summarise_prices(
        aggregate_price_points(runs).withColumn("skus", sku_count),
        skus_by_price="map_from_entries(collect_list(struct(original_price, skus))"
        " FILTER (WHERE original_price IS NOT NULL))",
    )
    enriched_runs = (
        repartition_by_keys(runs, STORE_SKU_KEY)
        .join(pair_stats, STORE_SKU_KEY, "left")
        .withColumn("sku_nunique", expr("skus_by_price[original_price]"))
        .drop("skus_by_price")
    )
    calendar_cols = columns(year="year(date)", month="month(date)")
    return (
        compute_daily_price_ratios(enriched_runs)
        .withColumns(calendar_cols)
        .select(*STORE_SKU_DATE_KEY, *PRICE_FEATURES)
    )


def compute_running_price_stats(shelf: DataFrame) -> DataFrame:
    """Compute point-in-time price statistics per forward-filled day, with no future leakage."""
    first_seen = expr(f"min(date) {over([*STORE_SKU_KEY, 'original_price'])}")
    runs = with_days_in_force(select_list_prices(shelf))
    daily = explode_runs(runs.withColumn("first_seen", first_seen))
    cumulative_window = cumulative_window_sql(STORE_SKU_KEY, "date")
    return daily.select(
        *STORE_SKU_DATE_KEY,
        "original_price",
        *to_aliased_columns(
            price_max=f"max(original_price) {cumulative_window}",
            price_min=f"min(original_price) {cumulative_window}",
            price_mean=f"avg(original_price) {cumulative_window}",
            price_std=f"stddev_samp(original_price) {cumulative_window}",
            price_nunique=f"count(if(date = first_seen, original_price, NULL)) {cumulative_window}",
        ),
    ).withColumn("price_norm", try_divide("original_price", "price_max"))
