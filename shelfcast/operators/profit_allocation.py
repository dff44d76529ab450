"""Allocate each store-day's stock between front and back to maximise expected profit.

A SKU's total stock is fixed, so the allocation affects only handling costs. A unit at the back
saves picking cost if it fulfils an online order, and incurs a refill cost if it is needed for
in-store demand after the front runs out. Each store-day is solved exactly, in a task that
receives one row per stocked SKU.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfcast.domain import (
    IN_STORE,
    ONLINE,
    STORE_SKU_DATE_KEY,
    SERIES_KEY,
    STORE_DATE_KEY,
)
from shelfcast.functions.formulas import to_aliased_columns, over
from shelfcast.operators.allocation import STATED_LIMITS, CapacityLimits
from shelfcast.operators.back_stock_search import ProfitCurves, optimise_back_stock
from shelfcast.session import register_pickle_by_value, repartition_by_keys

register_pickle_by_value(__name__)

_ALLOCATION_SCHEMA = (
    "store_id long, sku_id long, date date, x_k long, x_m long, expected_gain double"
)


@dataclass(frozen=True)
class HandlingCosts:
    """Per-unit back-stock picking saving and refill cost, as fractions of the unit price."""

    pick_saving: float = 0.05
    refill_cost: float = 0.10

    def __post_init__(self) -> None:
        if not (self.pick_saving >= 0 and self.refill_cost >= 0):
            raise ValueError("handling costs cannot be negative")


def compute_demand_dispersion(order_lines: DataFrame) -> DataFrame:
    """Compute the variance-to-mean ratio of daily demand for each series.

    Assuming purchases arrive independently, the ratio depends only on the purchase quantities.
    """
    aggs = to_aliased_columns(dispersion="sum(quantity * quantity) / sum(quantity)")
    return order_lines.where("quantity > 0").groupBy(*SERIES_KEY).agg(*aggs)


def optimize_allocation(
    stock: DataFrame,
    limits: CapacityLimits = STATED_LIMITS,
    costs: HandlingCosts = HandlingCosts(),
) -> DataFrame:
    """Find the allocation that maximises each store-day's expected profit within ``limits``.

    ``stock`` must have ``forecast``, ``dispersion`` and ``price`` for each channel. Channel demand
    is modelled as logistic, with the forecast as its mean. ``expected_gain`` is a row's profit
    relative to keeping all of its stock at the front, where at least one unit always stays.
    """
    price = f"greatest(price_{IN_STORE}, price_{ONLINE}, 0)"
    curve_params = {"total": "x_k + x_m"}
    area_config = {
        "back": (ONLINE, costs.pick_saving),
        "front": (IN_STORE, costs.refill_cost),
    }
    for area, (channel, price_fraction) in area_config.items():
        mean = f"greatest(forecast_{channel}, 0)"
        variance = f"{mean} * coalesce(dispersion_{channel}, 1)"
        curve_params[f"{area}_rate"] = f"if({mean} > 0, {price_fraction}D * {price}, 0)"
        curve_params[f"{area}_mean"] = mean
        curve_params[f"{area}_scale"] = f"greatest(sqrt(3 * {variance}) / pi(), 1e-9D)"
    store_day_window = over(STORE_DATE_KEY)
    solver_input = repartition_by_keys(
        stock.select(*STORE_SKU_DATE_KEY, *to_aliased_columns(**curve_params)),
        STORE_DATE_KEY,
    ).select(
        "*",
        *to_aliased_columns(
            slots=limits.back_skus(f"count_if(total > 0) {store_day_window}"),
            units=limits.back_units(f"sum(total) {store_day_window}"),
        ),
    )
    return solver_input.groupBy(*STORE_DATE_KEY).applyInPandas(
        _solve_store_day, _ALLOCATION_SCHEMA
    )


def _build_profit_curves(rows: pd.DataFrame) -> ProfitCurves:
    params = {
        name: column.to_numpy()
        for name, column in rows.drop(columns=STORE_SKU_DATE_KEY).items()
    }

    def compute_area_profit(area: str, units: np.ndarray) -> np.ndarray:
        """Return the expected demand met by ``units``, times the per-unit value in ``area``."""
        rate, mean, scale = (
            params[f"{area}_{name}"] for name in ("rate", "mean", "scale")
        )
        shortfall = scale * np.log1p(np.exp(-np.abs(units - mean) / scale))
        return rate * (np.minimum(units, mean) - shortfall)

    def compute_profit(back_units: np.ndarray) -> np.ndarray:
        return compute_area_profit("back", back_units) + compute_area_profit(
            "front", params["total"] - back_units
        )

    baseline_profit = compute_profit(np.zeros(len(rows)))
    curve_ids = np.unique(
        np.column_stack(list(params.values())), axis=0, return_inverse=True
    )[1]
    return ProfitCurves(
        lambda back_units: compute_profit(back_units) - baseline_profit,
        np.maximum(params["total"] - 1, 0),
        curve_ids,
    )


def _solve_store_day(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("sku_id")
    curves = _build_profit_curves(rows)
    back_units = optimise_back_stock(curves, rows["slots"].iat[0], rows["units"].iat[0])
    return rows[STORE_SKU_DATE_KEY].assign(
        x_k=rows["total"] - back_units,
        x_m=back_units,
        expected_gain=curves.worth(back_units),
    )
