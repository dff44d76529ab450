"""Search for the stock policy parameters that maximise profit on historical forecasts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from shelfcast.domain import STORE_SKU_DATE_KEY, PANEL_KEY
from shelfcast.functions.formulas import explode_settings
from shelfcast.functions.stock_rules import (
    ExponentialPolicy,
    ProfitRule,
    StockPolicy,
    list_price_profit,
)
from shelfcast.operators.accuracy import with_actuals
from shelfcast.session import repartition_by_keys

# Alpha and beta, in hundredths.
Candidate = tuple[int, int]

# Local search steps, in hundredths. Rounding stock up makes profit piecewise constant, so the
# larger steps let the search escape small plateaus.
_SEARCH_STEPS = [
    (alpha_direction * step_size, beta_direction * step_size)
    for step_size in (1, 2, 4, 8, 16, 32)
    for alpha_direction, beta_direction in product((-1, 0, 1), repeat=2)
]
# Minimum relative profit gain for a step; less may be floating-point noise from summation order.
_MIN_IMPROVEMENT = 1e-9


@dataclass(frozen=True)
class SearchResult:
    policy: ExponentialPolicy
    profit: float
    rounds: int


def build_policy_cases(
    forecasts: DataFrame, daily_sales: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join each non-null ``forecast`` to its day's ``demand`` and ``price``, defaulting to 0."""
    cases = (
        with_actuals(forecasts.filter("forecast IS NOT NULL"), daily_sales)
        .join(prices, STORE_SKU_DATE_KEY, "left")
        .selectExpr(
            *PANEL_KEY,
            "forecast",
            "greatest(actual, 0) AS demand",
            "coalesce(original_price, 0) AS price",
        )
    )
    return repartition_by_keys(cases, PANEL_KEY).drop(*PANEL_KEY)


def rank_candidates(
    cases: DataFrame,
    policy_cls: type[StockPolicy],
    candidates: Iterable[Candidate],
    profit_rule: ProfitRule = list_price_profit,
) -> DataFrame:
    """Compute units stocked and sold, profit and ``profit_rank`` for every candidate in one pass.

    Each task partially aggregates its own cases, so it shuffles only one row per candidate.
    """
    candidates = list(candidates)
    for alpha_pct, beta_pct in candidates:
        policy_cls(alpha_pct / 100, beta_pct / 100)
    stock = policy_cls.rule(
        "forecast", expr("alpha_pct / 100D"), expr("beta_pct / 100D")
    )
    profit = profit_rule(col("price"), col("sold"), col("stock"))
    return (
        cases.select("*", explode_settings(["alpha_pct", "beta_pct"], candidates))
        .withColumn("stock", stock)
        .withColumn("sold", least("stock", "demand"))
        .groupBy("alpha_pct", "beta_pct")
        .agg(
            F.sum("stock").alias("stock_units"),
            F.sum("sold").alias("sold_units"),
            F.sum(profit).alias("profit"),
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY profit DESC, alpha_pct, beta_pct) AS profit_rank",
        )
    )


def evaluate_exponential_candidates(
    cases: DataFrame,
    candidates: Iterable[Candidate],
    profit_rule: ProfitRule = list_price_profit,
) -> dict[Candidate, float]:
    """Return the total profit of each exponential policy candidate, sorted by (alpha, beta)."""
    candidates = sorted(set(candidates))
    ranked_df = rank_candidates(cases, ExponentialPolicy, candidates, profit_rule)
    rows = ranked_df.select("alpha_pct", "beta_pct", "profit").collect()
    return dict.fromkeys(candidates, 0.0) | {
        (alpha, beta): profit for alpha, beta, profit in rows
    }


def refine_exponential(
    cases: DataFrame, start: Candidate, profit_rule: ProfitRule = list_price_profit
) -> SearchResult:
    """Hill-climb from ``start`` until profit stops improving. Each round scans ``cases`` once."""
    best, rounds = start, 0
    while True:
        rounds += 1
        neighbours = [
            (max(best[0] + alpha_step, 0), max(best[1] + beta_step, 0))
            for alpha_step, beta_step in _SEARCH_STEPS
        ]
        profits = evaluate_exponential_candidates(cases, neighbours, profit_rule)
        best_neighbour = max(profits, key=profits.get)
        if not profits[best_neighbour] - profits[best] > _MIN_IMPROVEMENT * abs(
            profits[best]
        ):
            policy = ExponentialPolicy(best[0] / 100, best[1] / 100)
            return SearchResult(policy, profits[best], rounds)
        best = best_neighbour
