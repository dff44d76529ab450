"""Jobs that convert forecasts to stock levels and allocate stock to the front and back areas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import (
    ARCHIVE_PERIOD,
    CUTOFF,
    ENSEMBLE,
    STORE_SKU_DATE_KEY,
    SERIES_KEY,
    Period,
)
from shelfcast.functions.stock_rules import ExponentialPolicy, LinearPolicy, StockPolicy
from shelfcast.operators import allocation, baskets, ensemble, lags, profit_allocation
from shelfcast.operators.allocation import STATED_LIMITS, CapacityLimits
from shelfcast.operators.demand import filter_order_lines
from shelfcast.operators.grid import PlanGrid
from shelfcast.operators.profit_allocation import HandlingCosts
from shelfcast.operators.timeline import forward_fill_period
from shelfcast.session import checkpoint
from shelfcast.sources import exports
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.workspace import Workspace

__all__ = [
    "ensemble_mean",
    "stock_exponential",
    "stock_linear",
    "stock_grid",
    "back_stock_ranking",
    "plan_from_forecasts",
    "plan_with_sku_share_limit",
    "plan_audit",
    "capacity_limit_sweep",
    "moving_average_plan",
    "allocate_by_cooccurrence",
    "allocate_for_max_profit",
]


def compute_archived_stock(inputs: Inputs, policy: StockPolicy) -> DataFrame:
    """Compute the mean ``forecast`` and resulting ``stock`` for each key in the forecast archive."""
    return ensemble.average_member_forecasts(inputs.forecasts()).withColumn(
        "stock", policy.stock("forecast")
    )


def build_archived_stock_grid(
    inputs: Inputs, period: Period, policy: StockPolicy, carry: Sequence[str] = ()
) -> tuple[PlanGrid, DataFrame]:
    """Return the plan grid for the stores in the forecast archive, and its unallocated stock."""
    grid = PlanGrid(inputs.forecasts(), inputs.products(), period)
    return grid, grid.cells(compute_archived_stock(inputs, policy), carry)


def _export_and_reload(plan: DataFrame, name: str, work_dir: str | None) -> DataFrame:
    """Export a plan as CSV and read it back."""
    workspace = Workspace.open(plan.sparkSession, work_dir)
    export = workspace.publish(name, partial(exports.write_plan, plan))
    return exports.read_plan(plan.sparkSession, export.location)


def ensemble_mean(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the four archived member forecasts with their mean, and read the mean back."""
    forecast_set = ensemble.add_ensemble_mean(
        ensemble.pivot_member_forecasts(Inputs(spark, data_dir).forecasts())
    )
    write_fn = partial(
        exports.write_forecasts, ensemble.unpivot_forecasts(forecast_set)
    )
    export = Workspace.open(spark, work_dir).publish("archived_forecast_set", write_fn)
    return exports.read_forecasts(spark, export.location, ENSEMBLE)


def stock_exponential(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ExponentialPolicy = ExponentialPolicy(),
) -> DataFrame:
    """Convert forecasts to whole units per channel, with a larger buffer for slow-moving SKUs."""
    return compute_archived_stock(Inputs(spark, data_dir), policy)


def stock_linear(
    spark: SparkSession, data_dir: str, *, policy: LinearPolicy = LinearPolicy()
) -> DataFrame:
    """Convert forecasts to whole units per channel, using a fixed multiplier and safety stock."""
    return compute_archived_stock(Inputs(spark, data_dir), policy)


def stock_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
) -> DataFrame:
    """Return the stock of both channels for every combination of store, SKU and day."""
    grid, stock = build_archived_stock_grid(Inputs(spark, data_dir), period, policy)
    return grid.complete(stock)


def back_stock_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = CapacityLimits(),
) -> DataFrame:
    """Explain the allocation with each SKU's back-area rank and the capacity limits it satisfies."""
    grid, stock = build_archived_stock_grid(Inputs(spark, data_dir), period, policy)
    return allocation.rank_back_stock(grid.complete(stock), limits)


def plan_from_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = CapacityLimits(),
) -> DataFrame:
    """Allocate front and back stock from archived member forecasts, and export the plan as CSV."""
    grid, stock = build_archived_stock_grid(Inputs(spark, data_dir), period, policy)
    plan = grid.complete(allocation.allocate(stock, limits))
    return _export_and_reload(plan, "archived_plan_csv", work_dir)


def plan_with_sku_share_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = STATED_LIMITS,
) -> DataFrame:
    """Allocate stock so that at most 20% of a store's stocked SKUs are in the back area."""
    grid, stock = build_archived_stock_grid(Inputs(spark, data_dir), period, policy)
    return grid.complete(allocation.allocate(stock, limits))


def plan_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
) -> DataFrame:
    """Check the five allocation constraints per store and day, before and after both allocations."""
    _, cells = build_archived_stock_grid(Inputs(spark, data_dir), period, policy)
    stock = cells.selectExpr("*", "x_k + x_m AS due_units")
    plans = {
        "unallocated": stock,
        "allocated": allocation.allocate(stock),
        "share_limited": allocation.allocate(stock, STATED_LIMITS),
    }
    audits = [
        allocation.audit_plan(plan).selectExpr(f"'{name}' AS plan_name", "*")
        for name, plan in plans.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def capacity_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    sku_limits: Sequence[int] = (25, 50, 100, 200, 400),
    unit_pcts: Sequence[int] = (20, 30, 40, 50),
) -> DataFrame:
    """Compute each store's back stock for every combination of SKU and unit limits."""
    _, stock = build_archived_stock_grid(Inputs(spark, data_dir), period, policy)
    return allocation.sweep_limits(stock, sku_limits, unit_pcts)


def moving_average_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    cutoff: date = CUTOFF,
    window: int = 7,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = CapacityLimits(),
) -> DataFrame:
    """Build a 14-day baseline plan from a moving average of sales, without a trained model."""
    inputs = Inputs(spark, data_dir)
    horizon = Period.starting(cutoff)
    moving_averages = lags.build_lagged_sales(
        inputs.prices(), inputs.sales(), horizon, [window]
    )
    stock = moving_averages.withColumn(
        "stock", policy.stock(lags.get_mean_column_name(window))
    )
    grid = PlanGrid(inputs.prices(), inputs.products(), horizon)
    plan = grid.complete(allocation.allocate(grid.cells(stock), limits))
    return _export_and_reload(plan, "moving_average_plan_csv", work_dir)


def allocate_by_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = STATED_LIMITS,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Allocate SKUs that are ordered together to the back area, so more orders are picked there.

    Only orders placed before the plan's start date are used.
    """
    inputs = Inputs(spark, data_dir)
    grid, cells = build_archived_stock_grid(inputs, period, policy, carry=["forecast"])
    stock, sales = checkpoint(cells), inputs.sales()
    plan = baskets.allocate_by_baskets(
        stock, sales, period.start, limits, half_life_days
    )
    return grid.complete(plan)


def allocate_for_max_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = STATED_LIMITS,
    costs: HandlingCosts = HandlingCosts(),
) -> DataFrame:
    """Allocate stock per store and day to maximize expected profit under all five constraints.

    Demand dispersion around the forecast is estimated from orders before the plan's start date.
    """
    inputs = Inputs(spark, data_dir)
    prices = forward_fill_period(inputs.prices(), "original_price", period)
    historical_sales = filter_order_lines(inputs.sales(), Period.before(period.start))
    stock = (
        compute_archived_stock(inputs, policy)
        .filter(period.holds())
        .join(
            prices.withColumnRenamed("original_price", "price"),
            STORE_SKU_DATE_KEY,
            "left",
        )
        .join(
            profit_allocation.compute_demand_dispersion(historical_sales),
            SERIES_KEY,
            "left",
        )
    )
    grid = PlanGrid(inputs.forecasts(), inputs.products(), period)
    cells = grid.cells(stock, carry=["forecast", "dispersion", "price"])
    plan = profit_allocation.optimize_allocation(cells, limits, costs)
    return grid.complete(plan).fillna(0, ["expected_gain"])
