"""Profile demand series by age, size, intermittency, stockouts, promotions and weather.

A series has a row for every day of its store-SKU span, and most quantities are 0. These operators
work on the days with sales and derive the number of zero-sales days from the span lengths.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.domain import (
    CHANNELS,
    STORE_SKU_KEY,
    PANEL_KEY,
    SERIES_KEY,
    STORE_DATE_KEY,
    Period,
)
from shelfcast.functions.formulas import (
    columns,
    to_aliased_columns,
    over,
    cumulative_window_sql,
    whole,
)
from shelfcast.operators.demand import fill_zero_sales_days, join_sales_to_spans
from shelfcast.operators.timeline import (
    join_shelf_as_of,
    clip_span_bounds,
    count_overlap_days,
    explode_runs,
)

# Thresholds on the daily maximum temperature, in degrees Celsius.
COLD_TEMPERATURE_THRESHOLD = 10
HOT_TEMPERATURE_THRESHOLD = 28

_LIFT_EXPR = "if(baseline_quantity > 0, quantity / baseline_quantity, NULL)"


def compute_launch_age_histogram(
    spans: DataFrame, cutoff: date, bin_days: int = 30
) -> DataFrame:
    """Compute a histogram of days from each store-SKU pair's first shelf record to ``cutoff``.

    Only the aggregated bins are moved to a single partition to compute the shares.
    """
    age_from = (
        f"int(floor(datediff(DATE '{cutoff}', first_date) / {bin_days}) * {bin_days})"
    )
    return (
        spans.groupBy(*to_aliased_columns(age_from=age_from))
        .agg(
            *to_aliased_columns(
                pair_count="count(*)", sku_count="count(DISTINCT sku_id)"
            )
        )
        .selectExpr("*", "pair_count / sum(pair_count) OVER () AS share")
    )


def describe_periods(
    spans: DataFrame, daily: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Return the panel's row, series, zero and negative counts, quantity and dates per period.

    Every period gets a row, with zeros and null dates if it is empty.
    """
    span_aggs, sales_aggs = [], []
    for name, period in periods.items():
        label, days = lit(name).alias("span"), count_overlap_days(period)
        start, end = (when(days > 0, bound) for bound in clip_span_bounds(period))
        span_aggs.append(
            struct(label, F.sum(days), count(start), F.min(start), F.max(end))
        )
        qty = when(period.holds(), col("quantity"))
        sales_aggs.append(
            struct(label, count_if(qty != 0), count_if(qty < 0), F.sum(qty))
        )

    def aggregate_by_period(df: DataFrame, aggs: list, *names: str) -> DataFrame:
        return (
            df.agg(array(*aggs).alias("all")).select(inline("all")).toDF("span", *names)
        )

    return (
        aggregate_by_period(
            spans, span_aggs, "days", "pairs", "first_date", "last_date"
        )
        .join(
            aggregate_by_period(
                join_sales_to_spans(spans, daily),
                sales_aggs,
                "active",
                "negative",
                "sold",
            ),
            "span",
        )
        .select(
            "span",
            *to_aliased_columns(
                row_count=f"{len(CHANNELS)} * coalesce(days, 0)",
                series_count=f"{len(CHANNELS)} * pairs",
                zero_rows=f"{len(CHANNELS)} * coalesce(days, 0) - active",
                negative_rows="negative",
                quantity="coalesce(sold, 0)",
            ),
            "first_date",
            "last_date",
        )
    )


def compute_intermittency(spans: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each series' sales frequency, longest run without sales and sale size statistics."""
    previous_sale = (
        f"coalesce(lag(date) {over(SERIES_KEY, 'date')}, date_sub(first_date, 1))"
    )
    return (
        join_sales_to_spans(spans, daily.filter("quantity > 0"))
        .withColumn("idle_before", expr(f"datediff(date, {previous_sale}) - 1"))
        .groupBy(*SERIES_KEY, "day_count")
        .agg(
            *to_aliased_columns(
                sale_days="count(date)",
                idle_share="(day_count - count(date)) / day_count",
                longest_idle_run="coalesce("
                "greatest(max(idle_before), min(datediff(last_date, date))), day_count)",
                mean_sale="avg(quantity)",
                std_sale="stddev_samp(quantity)",
                last_sale_date="max(date)",
            )
        )
    )


def find_stockout_periods(
    shelf: DataFrame, order_lines: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Return each run of consecutive out-of-stock days with its sales and prior mean daily sales.

    The mean covers only the in-stock days within the ``lookback_days`` days before the stockout.
    """
    date_window = over(STORE_SKU_KEY, "date")
    sales = order_lines.filter(f"channel IN {CHANNELS}")
    observed_days = (
        join_shelf_as_of(shelf, "stock_status", sales, ["quantity"])
        .filter("on_shelf")
        .withColumn("gap", expr(f"datediff(lead(date) {date_window}, date)"))
        .withColumns(columns(days_in_force="coalesce(gap, 1)", is_last="gap IS NULL"))
    )
    lookback_window = over(
        STORE_SKU_KEY, "date", f"ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    )
    return (
        explode_runs(observed_days)
        .withColumn("quantity", expr("if(days_on > 0, 0, coalesce(quantity, 0))"))
        .withColumns(
            columns(
                spell=f"count_if(NOT stock_status <=> 0) {cumulative_window_sql(STORE_SKU_KEY, 'date')}",
                prior=f"avg(if(stock_status = 1, quantity, NULL)) {lookback_window}",
            )
        )
        .filter("stock_status = 0")
        .groupBy(*STORE_SKU_KEY, "spell")
        .agg(
            *to_aliased_columns(
                start_date="min(date)",
                end_date="max(date)",
                day_count="count(*)",
                ongoing="max(is_last)",
                quantity="sum(quantity)",
                prior_daily_mean="min_by(prior, date)",
            )
        )
        .drop("spell")
    )


def compute_promotion_lift(
    spans: DataFrame, daily: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute promoted demand relative to each series' unpromoted mean, by type and channel.

    A day counts once for each active promotion type. Series that were always promoted have no
    baseline and are excluded.
    """
    promotion_days = promotions.groupBy(*PANEL_KEY).agg(
        *to_aliased_columns(types="collect_set(coalesce(promotion_type, 0))")
    )
    daily_with_promotions = daily.join(promotion_days, PANEL_KEY, "full").fillna(
        0, ["quantity"]
    )
    baseline = (
        f"try_divide(sum(if(types IS NULL, quantity, 0)) {over(SERIES_KEY)}, "
        f"day_count - count(types) {over(SERIES_KEY)})"
    )
    return (
        join_sales_to_spans(spans, daily_with_promotions)
        .withColumn("baseline", expr(baseline))
        .filter("baseline IS NOT NULL")
        .withColumn("promotion_type", explode("types"))
        .groupBy("promotion_type", "channel")
        .agg(
            *to_aliased_columns(
                promoted_days="count(*)",
                quantity="sum(quantity)",
                baseline_quantity="sum(baseline)",
            )
        )
        .withColumn("lift", expr(_LIFT_EXPR))
    )


def compute_weather_lift(
    spans: DataFrame, daily: DataFrame, products: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute demand relative to series means by category, channel, weather and temperature."""
    category_col = "item_first_cate_cd"
    spans = spans.join(
        products.select("sku_id", category_col), "sku_id", "left"
    ).fillna(0, [category_col])
    baseline = expr(
        f"coalesce(sum(quantity) {whole(SERIES_KEY, 'date')}, 0) / day_count"
    )
    store_day_totals = (
        fill_zero_sales_days(
            join_sales_to_spans(spans, daily).withColumn("baseline", baseline)
        )
        .groupBy(*STORE_DATE_KEY, category_col, "channel")
        .agg(
            *to_aliased_columns(
                series="count(*)", sold="sum(quantity)", usual="sum(baseline)"
            )
        )
    )
    band_expr = (
        f"CASE WHEN max_temperature < {COLD_TEMPERATURE_THRESHOLD} THEN 'cold' "
        f"WHEN max_temperature < {HOT_TEMPERATURE_THRESHOLD} THEN 'mild' "
        "WHEN max_temperature IS NOT NULL THEN 'hot' ELSE 'unknown' END"
    )
    weather_cols = to_aliased_columns(
        weather_type="coalesce(weather_type, 0)", temperature_band=band_expr
    )
    return (
        store_day_totals.join(weather.distinct(), STORE_DATE_KEY, "left")
        .groupBy(category_col, "channel", *weather_cols)
        .agg(
            *to_aliased_columns(
                series_days="sum(series)",
                quantity="sum(sold)",
                baseline_quantity="sum(usual)",
            )
        )
        .withColumn("demand_index", expr(_LIFT_EXPR))
    )
