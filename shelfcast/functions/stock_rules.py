"""Policies that convert demand forecasts to integer stock levels, and the resulting profit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, exp, expr, lit

# Daily holding cost per unit, as a fraction of its price.
STOCKING_COST = 0.15

# Profit as a function of price, units sold and units stocked.
ProfitRule = Callable[[Column, Column, Column], Column]


def list_price_profit(price: Column, sold: Column, stock: Column) -> Column:
    return price * (sold - STOCKING_COST * stock)


def _clip_forecast(forecast_col: str) -> Column:
    """Treat null, NaN and negative forecasts as zero demand."""
    return expr(f"greatest(nanvl(`{forecast_col}`, 0D), 0D)")


@dataclass(frozen=True)
class ExponentialPolicy:
    """Stock ``ceil(y * (exp(-alpha * y) + beta))`` units for a demand forecast ``y``.

    Slow-moving SKUs get a larger relative buffer because their forecasts are less reliable, while
    excess stock of fast-moving SKUs would mostly spoil.
    """

    alpha: float = 0.1
    beta: float = 1.23

    def __post_init__(self) -> None:
        if not (self.alpha >= 0 and self.beta >= 0):
            raise ValueError(
                "alpha and beta of the exponential rule cannot be negative"
            )

    @staticmethod
    def rule(forecast_col: str, alpha: Column, beta: Column) -> Column:
        demand = _clip_forecast(forecast_col)
        return ceil(demand * (exp(-alpha * demand) + beta))

    def stock(self, forecast_col: str) -> Column:
        return self.rule(forecast_col, lit(float(self.alpha)), lit(float(self.beta)))


@dataclass(frozen=True)
class LinearPolicy:
    """Stock ``ceil(alpha * y + beta)`` units. All SKUs share one multiplier and safety stock."""

    alpha: float = 1.51
    beta: float = 0.0

    def __post_init__(self) -> None:
        if not (self.alpha >= 1 and self.beta >= 0):
            raise ValueError(
                "the linear rule needs alpha of at least 1 and beta of at least 0"
            )

    @staticmethod
    def rule(forecast_col: str, alpha: Column, beta: Column) -> Column:
        return ceil(alpha * _clip_forecast(forecast_col) + beta)

    def stock(self, forecast_col: str) -> Column:
        return self.rule(forecast_col, lit(float(self.alpha)), lit(float(self.beta)))


StockPolicy = ExponentialPolicy | LinearPolicy
