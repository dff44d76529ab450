"""Combine ensemble member forecasts, validate their coverage and fit blend weights."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from shelfcast.domain import (
    CHANNELS,
    ENSEMBLE,
    ENSEMBLE_MEMBERS,
    STORE_SKU_KEY,
    PANEL_KEY,
    Period,
)
from shelfcast.functions.formulas import columns, to_aliased_columns
from shelfcast.operators.timeline import compute_date_spans, count_overlap_days

# Maps each ensemble member to its forecast column in the pivoted (wide) format.
MEMBER_COLUMNS = {
    member: f"forecast_{member.removeprefix('partial_')}" for member in ENSEMBLE_MEMBERS
}


def pivot_member_forecasts(forecasts: DataFrame) -> DataFrame:
    """Pivot to one row per key and one column per member, dropping duplicates and other models."""
    pivot_exprs = {
        column: f"max(if(model = '{member}', quantity, NULL))"
        for member, column in MEMBER_COLUMNS.items()
    }
    return forecasts.groupBy(*PANEL_KEY).agg(*to_aliased_columns(**pivot_exprs))


def require_all_members(member_forecasts: DataFrame) -> DataFrame:
    """Select the key and member columns, failing the job if any forecast is null or NaN."""
    member_cols = MEMBER_COLUMNS.values()
    all_present = " AND ".join(
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in member_cols
    )
    key_sql = ", ".join(f"string({name})" for name in PANEL_KEY)
    error_message = f"concat('not all members cover ', concat_ws('/', {key_sql}))"
    validated_exprs = [
        f"if({all_present}, {name}, raise_error({error_message})) AS {name}"
        for name in member_cols
    ]
    return member_forecasts.selectExpr(*PANEL_KEY, *validated_exprs)


def add_ensemble_mean(member_forecasts: DataFrame) -> DataFrame:
    """Add the count of non-null member forecasts as ``members`` and their mean as ``quantity``.

    The mean is null if any member is missing: members differ by design, so skipping one would
    silently change the meaning of the forecast.
    """
    member_cols = MEMBER_COLUMNS.values()
    return member_forecasts.withColumns(
        columns(
            members=" + ".join(f"int({name} IS NOT NULL)" for name in member_cols),
            quantity=f"({' + '.join(member_cols)}) / {len(member_cols)}",
        )
    )


def average_member_forecasts(forecasts: DataFrame) -> DataFrame:
    """Average the member forecasts into one ensemble ``forecast`` per key."""
    return add_ensemble_mean(pivot_member_forecasts(forecasts)).selectExpr(
        *PANEL_KEY, "quantity AS forecast"
    )


def unpivot_forecasts(wide_df: DataFrame) -> DataFrame:
    """Unpivot ``add_ensemble_mean`` output to one row per key and ``model``, ensemble included.

    Null member forecasts are dropped; the ensemble row is always kept.
    """
    model_cols = {**MEMBER_COLUMNS, ENSEMBLE: "quantity"}
    stack_args = ", ".join(
        f"'{model}', {column}" for model, column in model_cols.items()
    )
    id_cols = [name for name in wide_df.columns if name not in model_cols.values()]
    stack_expr = f"stack({len(model_cols)}, {stack_args}) AS (model, quantity)"
    return wide_df.selectExpr(*id_cols, stack_expr).filter(
        f"quantity IS NOT NULL OR model = '{ENSEMBLE}'"
    )


def build_coverage_report(
    forecasts: DataFrame, shelf: DataFrame, period: Period
) -> DataFrame:
    """Count expected, missing and extra keys, invalid values and duplicates per store and member.

    A key is expected if its date is within both ``period`` and its store-SKU's date span in
    ``shelf``. Expected keys are counted from the span lengths and never materialised.
    """
    spans = compute_date_spans(shelf)
    is_expected = period.holds() & expr(
        f"channel IN {CHANNELS} AND date BETWEEN first_date AND last_date"
    )
    actual_counts = (
        forecasts.groupBy(*PANEL_KEY, "model")
        .agg(*to_aliased_columns(copies="count(*)", quantity="max(quantity)"))
        .join(spans, STORE_SKU_KEY, "left")
        .select(
            "store_id", "model", "copies", "quantity", is_expected.alias("is_expected")
        )
        .groupBy("store_id", col("model").alias("delivered_by"))
        .agg(
            *to_aliased_columns(
                covered="count_if(is_expected)",
                extra_keys="count_if(is_expected IS NOT TRUE)",
                null_keys="count_if(quantity IS NULL)",
                negative_keys="count_if(quantity < 0)",
                repeated_rows="sum(copies - 1)",
            )
        )
    )
    expected_counts = spans.groupBy("store_id").agg(
        F.sum(count_overlap_days(period)).alias("priced_days")
    )
    expected_keys = f"{len(CHANNELS)} * coalesce(sum(priced_days), 0)"
    member_aggs = {
        name: f"sum(if(delivered_by = model, {name}, 0))"
        for name in actual_counts.columns[2:]
    }
    missing_keys = f"{expected_keys} - {member_aggs.pop('covered')}"
    return (
        actual_counts.unionByName(expected_counts, allowMissingColumns=True)
        .withColumn("model", explode(lit(list(ENSEMBLE_MEMBERS))))
        .groupBy("store_id", "model")
        .agg(
            *to_aliased_columns(
                expected_keys=expected_keys, missing_keys=missing_keys, **member_aggs
            )
        )
    )


def compute_error_products(scored_df: DataFrame) -> np.ndarray | None:
    """Return the mean pairwise products of member errors, or None if no key has all members.

    For weights ``w`` that sum to 1, the blend's mean squared error is ``w @ error_products @ w``,
    so this small matrix is sufficient to fit the weights.
    """
    error_exprs = [f"({column} - actual)" for column in MEMBER_COLUMNS.values()]
    mean_exprs = [
        f"avg({left} * {right})" for left in error_exprs for right in error_exprs
    ]
    row = scored_df.filter("quantity IS NOT NULL").selectExpr(*mean_exprs).first()
    return (
        None
        if row[0] is None
        else np.array(row).reshape(len(error_exprs), len(error_exprs))
    )


def compute_blend_rmse(error_products: np.ndarray, weights: np.ndarray) -> float:
    """Return the RMSE of a weighted blend, given the matrix from ``compute_error_products``."""
    return float(np.sqrt(max(weights @ error_products @ weights, 0)))


def optimise_blend_weights(error_products: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimise the squared error.

    Restricted to its active members, the optimum equals the solution without the non-negativity
    constraint. There are few members, so that simpler problem is solved for every subset.
    """
    num_members = len(error_products)
    scaled = error_products / (error_products.diagonal().max() or 1)
    feasible_weights = []
    for size in range(1, num_members + 1):
        for subset in combinations(range(num_members), size):
            kkt_matrix = np.pad(
                scaled[np.ix_(subset, subset)], (0, 1), constant_values=1
            )
            kkt_matrix[size, size] = 0
            weights = np.zeros(num_members)
            weights[list(subset)] = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[size])[
                0
            ][:size]
            if weights.min() >= 0:
                feasible_weights.append(weights / weights.sum())
    return min(
        feasible_weights,
        key=lambda weights: compute_blend_rmse(error_products, weights),
    )
