"""Jobs that evaluate the archived forecasts and their stock plan against actual sales."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import ARCHIVE_PERIOD, ENSEMBLE_MEMBERS, Period
from shelfcast.functions.stock_rules import (
    ExponentialPolicy,
    LinearPolicy,
    ProfitRule,
    StockPolicy,
    list_price_profit,
)
from shelfcast.operators import accuracy, ensemble, fulfilment, outcomes, policy_search
from shelfcast.operators.allocation import CapacityLimits, allocate
from shelfcast.operators.demand import daily_sales, filter_order_lines
from shelfcast.operators.timeline import forward_fill_period, get_date_range
from shelfcast.plans.stocking import build_archived_stock_grid
from shelfcast.session import checkpoint, create_summary_df
from shelfcast.sources.inputs import Inputs

__all__ = [
    "forecast_coverage_check",
    "accuracy_by_lead_day",
    "accuracy_by_volume",
    "accuracy_by_hierarchy",
    "fit_ensemble_weights",
    "tune_linear_policy",
    "tune_exponential_policy",
    "refine_exponential_policy",
    "plan_backtest",
    "online_orders_from_back",
    "replay_order_fulfilment",
]

# Default parameter grids for the two stock policies, in hundredths.
LINEAR_ALPHAS = tuple(range(100, 200, 3))
LINEAR_BETAS = (0, 50, 100, 200)
EXPONENTIAL_ALPHAS = (2, 5, 10, 20, 50, 100)
EXPONENTIAL_BETAS = tuple(range(83, 184, 10))


def _load_forecasts_with_actuals(inputs: Inputs) -> DataFrame:
    """Join member forecasts and their mean to actual sales, reading only the required dates."""
    forecasts = inputs.forecasts()
    actuals = daily_sales(inputs.sales(), get_date_range(forecasts, ARCHIVE_PERIOD))
    return accuracy.with_actuals(
        ensemble.add_ensemble_mean(ensemble.pivot_member_forecasts(forecasts)), actuals
    )


def _load_policy_cases(inputs: Inputs) -> DataFrame:
    period = get_date_range(inputs.forecasts(), ARCHIVE_PERIOD)
    return policy_search.build_policy_cases(
        ensemble.average_member_forecasts(inputs.forecasts()),
        daily_sales(inputs.sales(), period),
        forward_fill_period(inputs.prices(), "original_price", period),
    )


def forecast_coverage_check(
    spark: SparkSession, data_dir: str, *, period: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Check that each ensemble member covers exactly the expected keys, with valid values."""
    inputs = Inputs(spark, data_dir)
    return ensemble.build_coverage_report(inputs.forecasts(), inputs.prices(), period)


def accuracy_by_lead_day(
    spark: SparkSession, data_dir: str, *, period: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Compute error metrics for each member and the ensemble mean, by lead day and channel."""
    return accuracy.errors_by_lead_day(
        _load_forecasts_with_actuals(Inputs(spark, data_dir)), period.start
    )


def accuracy_by_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    slow_below: float = 14.0,
    fast_from: float = 70.0,
) -> DataFrame:
    """Compute error metrics by volume band, based on each series' total sales in ``period``."""
    inputs = Inputs(spark, data_dir)
    actuals = daily_sales(inputs.sales(), period)
    return accuracy.errors_by_volume(
        _load_forecasts_with_actuals(inputs), actuals, slow_below, fast_from
    )


def accuracy_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ensemble error after aggregating to SKU, category, store and chain level."""
    inputs = Inputs(spark, data_dir)
    return accuracy.errors_by_level(
        _load_forecasts_with_actuals(inputs), inputs.products()
    )


def fit_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ensemble weights that minimise RMSE and compare them with equal weights."""
    error_products = ensemble.compute_error_products(
        _load_forecasts_with_actuals(Inputs(spark, data_dir))
    )
    rows = []
    if error_products is not None:
        identity = np.eye(len(ENSEMBLE_MEMBERS))
        weights = ensemble.optimise_blend_weights(error_products)
        equal_rmse, blended_rmse = (
            ensemble.compute_blend_rmse(error_products, w)
            for w in (identity.mean(0), weights)
        )
        rows = [
            (
                member,
                ensemble.compute_blend_rmse(error_products, one_hot),
                equal_rmse,
                float(weight),
                blended_rmse,
            )
            for member, one_hot, weight in zip(ENSEMBLE_MEMBERS, identity, weights)
        ]
    return create_summary_df(
        spark,
        rows,
        "model string, member_rmse double, equal_rmse double, weight double, blended_rmse double",
    )


def tune_linear_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha_pcts: Sequence[int] = LINEAR_ALPHAS,
    beta_pcts: Sequence[int] = LINEAR_BETAS,
    profit_rule: ProfitRule = list_price_profit,
) -> DataFrame:
    """Grid-search the linear policy's multiplier and safety stock, ranking by backtest profit."""
    cases = _load_policy_cases(Inputs(spark, data_dir))
    param_grid = product(alpha_pcts, beta_pcts)
    return policy_search.rank_candidates(cases, LinearPolicy, param_grid, profit_rule)


def tune_exponential_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha_pcts: Sequence[int] = EXPONENTIAL_ALPHAS,
    beta_pcts: Sequence[int] = EXPONENTIAL_BETAS,
    profit_rule: ProfitRule = list_price_profit,
) -> DataFrame:
    """Grid-search the exponential policy's parameters, ranking by backtest profit."""
    cases = _load_policy_cases(Inputs(spark, data_dir))
    param_grid = product(alpha_pcts, beta_pcts)
    return policy_search.rank_candidates(
        cases, ExponentialPolicy, param_grid, profit_rule
    )


def refine_exponential_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha_pcts: Sequence[int] = EXPONENTIAL_ALPHAS,
    beta_pcts: Sequence[int] = EXPONENTIAL_BETAS,
    profit_rule: ProfitRule = list_price_profit,
) -> DataFrame:
    """Refine the exponential policy's parameters by local search from the best grid point."""
    cases = checkpoint(_load_policy_cases(Inputs(spark, data_dir)))
    param_grid = sorted(product(alpha_pcts, beta_pcts))
    default_params = (
        round(100 * ExponentialPolicy.alpha),
        round(100 * ExponentialPolicy.beta),
    )
    profits = policy_search.evaluate_exponential_candidates(
        cases, [default_params, *param_grid], profit_rule
    )
    best_grid_params = max(param_grid, key=profits.get)
    result = policy_search.refine_exponential(cases, best_grid_params, profit_rule)
    result_values = (
        result.policy.alpha,
        result.policy.beta,
        result.profit,
        result.rounds,
    )
    return create_summary_df(
        spark,
        [
            (
                "exponential",
                profits[default_params],
                profits[best_grid_params],
                *result_values,
            )
        ],
        "policy string, default_profit double, grid_profit double, "
        "alpha double, beta double, profit double, rounds int",
    )


def plan_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    profit_rule: ProfitRule = list_price_profit,
) -> DataFrame:
    """Backtest the stock plan against actual demand: units sold, lost and left over, and profit.

    Allocation is skipped because it preserves each SKU's total stock, which is all that is needed.
    """
    inputs = Inputs(spark, data_dir)
    grid, stock = build_archived_stock_grid(inputs, period, policy)
    return outcomes.evaluate_plan(
        stock,
        grid.covered(filter_order_lines(inputs.sales(), period)),
        forward_fill_period(inputs.prices(), "original_price", period),
        profit_rule,
    )


def online_orders_from_back(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = CapacityLimits(),
) -> DataFrame:
    """Count online orders with all, none or some of their SKUs stocked in the back area."""
    inputs = Inputs(spark, data_dir)
    _, stock = build_archived_stock_grid(inputs, period, policy)
    plan = allocate(stock, limits)
    return outcomes.count_orders_by_picking_area(
        plan, filter_order_lines(inputs.sales(), period)
    )


def replay_order_fulfilment(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
    limits: CapacityLimits = CapacityLimits(),
) -> DataFrame:
    """Replay actual orders chronologically against the plan and report where each was picked."""
    inputs = Inputs(spark, data_dir)
    _, stock = build_archived_stock_grid(inputs, period, policy)
    return fulfilment.replay_orders(
        allocate(stock, limits), filter_order_lines(inputs.sales(), period)
    )
