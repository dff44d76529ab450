"""Maximise back-stock profit for one store-day, subject to SKU and unit capacity limits.

Units are never enumerated. Each SKU is represented by a profit curve, and its unit count at a given
shadow price is found by bisection, so memory scales with the number of SKUs, not the stock size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BISECTION_STEPS = 50
_ROUNDING_TOLERANCE = 1e-11


class ProfitCurves(NamedTuple):
    """Per-SKU profit curves. ``worth`` maps unit counts to profits, with 0 for zero units.

    Marginal profit is non-increasing. ``most`` holds the maximum units available per SKU, and SKUs
    with the same value in ``kinds`` have identical curves.
    """

    worth: Callable[[np.ndarray], np.ndarray]
    most: np.ndarray
    kinds: np.ndarray


def optimise_back_stock(
    curves: ProfitCurves, max_skus: int, max_units: int
) -> np.ndarray:
    """Return the optimal units per SKU, using at most ``max_skus`` SKUs and ``max_units`` units.

    Uses branch and bound with a Lagrangian relaxation. Given a shadow price per unit, the best
    choice is the SKUs with the highest surplus. The lowest price that satisfies the unit limit
    gives a feasible plan and an upper bound. These can differ only if the SKU selection changes at
    exactly that price. The search then branches on including or excluding one of those SKUs.
    """
    all_skus = np.ones(len(curves.most), bool)
    best_plan = np.zeros_like(curves.most)
    best_profit = 0.0
    stack = [(all_skus, ~all_skus)]
    while stack:
        allowed, forced = stack.pop()
        plan, bound, candidates = _solve_lagrangian_relaxation(
            curves, allowed, forced, max_skus, max_units
        )
        if (profit := curves.worth(plan).sum()) > best_profit:
            best_plan, best_profit = plan, profit
        if candidates.any() and bound > best_profit * (1 + _ROUNDING_TOLERANCE):
            branch_sku = candidates.argmax()
            equivalent_skus = (curves.kinds == curves.kinds[branch_sku]) & ~forced
            stack.append((allowed & ~equivalent_skus, forced))
            stack.append((allowed, forced | (np.arange(len(forced)) == branch_sku)))
    return best_plan


def _count_units_above_shadow_price(
    curves: ProfitCurves, shadow_price: float, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count each SKU's units with marginal profit above ``shadow_price``, within [low, high]."""
    while (low < high).any():
        mid = (low + high + 1) // 2
        below_mid = np.maximum(mid - 1, low)
        is_profitable = curves.worth(mid) - curves.worth(below_mid) > shadow_price
        low = np.where(is_profitable, mid, low)
        high = np.where(is_profitable, high, below_mid)
    return low


def _solve_lagrangian_relaxation(
    curves: ProfitCurves,
    allowed: np.ndarray,
    forced: np.ndarray,
    max_skus: int,
    max_units: int,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return a feasible plan, a profit upper bound, and the SKUs a lower shadow price would add."""

    def select_skus(
        shadow_price: float, counts: np.ndarray
    ) -> tuple[np.ndarray, float]:
        surplus = curves.worth(counts) - shadow_price * counts
        selected = allowed.copy()
        selected[np.lexsort((-surplus, ~forced, ~allowed))[max_skus:]] = False
        return selected, shadow_price * max_units + surplus[selected].sum()

    min_counts = np.zeros_like(curves.most)
    max_counts = _count_units_above_shadow_price(curves, 0.0, min_counts, curves.most)
    low_price = 0.0
    high_price = curves.worth(np.minimum(max_counts, 1)).max(initial=0)
    (low_price_skus, bound), (high_price_skus, _) = select_skus(
        low_price, max_counts
    ), select_skus(high_price, min_counts)
    if max_counts[low_price_skus].sum() <= max_units:
        return max_counts * low_price_skus, bound, np.zeros_like(low_price_skus)
    for _ in range(_BISECTION_STEPS):
        shadow_price = (low_price + high_price) / 2
        counts = _count_units_above_shadow_price(
            curves, shadow_price, min_counts, max_counts
        )
        selected, dual_bound = select_skus(shadow_price, counts)
        bound = min(bound, dual_bound)
        if counts[selected].sum() > max_units:
            low_price = shadow_price
            max_counts = counts
            low_price_skus = selected
        else:
            high_price = shadow_price
            min_counts = counts
            high_price_skus = selected
    # Units between min_counts and max_counts all earn the shadow price, so any can fill capacity.
    selected = (
        low_price_skus
        if min_counts[low_price_skus].sum() <= max_units
        else high_price_skus
    )
    cumulative_fill = np.minimum(
        ((max_counts - min_counts) * selected).cumsum(),
        max_units - min_counts[selected].sum(),
    )
    return (
        min_counts * selected + np.diff(cumulative_fill, prepend=0),
        bound,
        low_price_skus & ~high_price_skus,
    )
