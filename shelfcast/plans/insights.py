"""Exploratory reports on the input data to inform demand modelling and stocking decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import CUTOFF, Period, get_training_periods, get_validation_period
from shelfcast.operators import demand_patterns
from shelfcast.operators.baskets import count_sku_cooccurrences
from shelfcast.operators.demand import daily_sales, filter_order_lines
from shelfcast.operators.promotions import compute_overlap_histogram
from shelfcast.operators.quality import reconcile_sales
from shelfcast.operators.revenue import compute_revenue_by_category
from shelfcast.operators.timeline import compute_date_spans
from shelfcast.sources.inputs import Inputs

__all__ = [
    "promotion_overlap",
    "launch_age_profile",
    "training_span_split",
    "sales_panel_reconciliation",
    "stockout_spells",
    "promotion_lift",
    "weather_demand_profile",
    "demand_intermittency",
    "category_revenue_totals",
    "basket_pair_counts",
]


def _load_spans_and_sales(
    inputs: Inputs, period: Period
) -> tuple[DataFrame, DataFrame]:
    return compute_date_spans(inputs.prices(), within=period), daily_sales(
        inputs.sales(), period
    )


def promotion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of concurrent promotions per series and day, to size promotion slots."""
    return compute_overlap_histogram(Inputs(spark, data_dir).promotions())


def launch_age_profile(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, bin_days: int = 30
) -> DataFrame:
    """Bin store-SKU pairs by days since launch at the cutoff, to help choose training periods."""
    spans = compute_date_spans(Inputs(spark, data_dir).prices())
    return demand_patterns.compute_launch_age_histogram(spans, cutoff, bin_days)


def training_span_split(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Summarise the four training periods, the validation period and the horizon before fitting."""
    periods = get_training_periods(cutoff)
    periods |= {"validation": get_validation_period(cutoff), "horizon": Period(cutoff)}
    spans, sales = _load_spans_and_sales(Inputs(spark, data_dir), Period())
    return demand_patterns.describe_periods(spans, sales, periods)


def sales_panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order lines with the panel, counting included lines and exclusions by reason."""
    inputs = Inputs(spark, data_dir)
    return reconcile_sales(inputs.sales(), compute_date_spans(inputs.prices()))


def stockout_spells(
    spark: SparkSession, data_dir: str, *, prior_days: int = 28
) -> DataFrame:
    """Find stockout periods, when sales understate demand, and the mean daily sales before each."""
    inputs = Inputs(spark, data_dir)
    order_lines = filter_order_lines(inputs.sales())
    return demand_patterns.find_stockout_periods(
        inputs.prices(), order_lines, prior_days
    )


def promotion_lift(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute lift over each series' non-promoted baseline, by promotion type and channel."""
    inputs = Inputs(spark, data_dir)
    spans, sales = _load_spans_and_sales(inputs, Period.before(cutoff))
    return demand_patterns.compute_promotion_lift(spans, sales, inputs.promotions())


def weather_demand_profile(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute a demand index by category, channel, weather type and temperature band."""
    inputs = Inputs(spark, data_dir)
    spans, sales = _load_spans_and_sales(inputs, Period.before(cutoff))
    return demand_patterns.compute_weather_lift(
        spans, sales, inputs.products(), inputs.weather()
    )


def demand_intermittency(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Profile demand intermittency and variability to find series that need more safety stock."""
    spans, sales = _load_spans_and_sales(Inputs(spark, data_dir), Period.before(cutoff))
    return demand_patterns.compute_intermittency(spans, sales)


def category_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue over the category hierarchy, at each order date's list price."""
    inputs = Inputs(spark, data_dir)
    return compute_revenue_by_category(
        inputs.sales(), inputs.prices(), inputs.products()
    )


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two SKUs are ordered together online in each store."""
    return count_sku_cooccurrences(Inputs(spark, data_dir).sales())
