"""Tests for ensemble weight fitting and stocking policy tuning against brute-force search."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pytest import approx

from shelfcast.domain import ENSEMBLE_MEMBERS, PANEL_KEY
from shelfcast.operators import ensemble
from shelfcast.plans import evaluation
from shelfcast.plans.evaluation_sql import POLICY_CASES, SCORED_FORECASTS
from shelfcast.sources.schemas import FORECASTS
from tests.building import day, frame
from tests.comparing import run_sql

SIMPLEX = np.array([w for w in product(range(21), repeat=4) if sum(w) == 20]) / 20


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_fitted_weights_minimise_rmse_over_simplex(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored_pdf = run_sql(SCORED_FORECASTS, data_dir).to_pandas()
    errors_pdf = scored_pdf.pivot(index=PANEL_KEY, columns="model", values="error")[
        list(ENSEMBLE_MEMBERS)
    ].dropna()
    fitted_pdf = evaluation.fit_ensemble_weights(spark, data_dir).toPandas()

    def compute_rmse(weights):
        return np.sqrt(((errors_pdf.to_numpy() @ np.transpose(weights)) ** 2).mean(0))

    assert tuple(fitted_pdf.model) == ENSEMBLE_MEMBERS
    assert fitted_pdf.weight.min() >= 0 and fitted_pdf.weight.sum() == approx(1)
    assert list(fitted_pdf.member_rmse) == approx(compute_rmse(np.eye(4)))
    assert list(fitted_pdf.equal_rmse) == approx([compute_rmse([0.25] * 4)] * 4)
    assert list(fitted_pdf.blended_rmse) == approx(
        [compute_rmse(fitted_pdf.weight)] * 4
    )
    assert fitted_pdf.blended_rmse[0] <= compute_rmse(SIMPLEX).min() + 1e-12


@pytest.mark.parametrize(
    "errors", [[1, 1, 1, 1], [0, 0, 0, 0], [1, -1, 2, 2], [0, 5, 5, 1e6]]
)
def test_blending_handles_identical_or_zero_error_members(errors):
    error_products = np.outer(errors, errors).astype(float)
    weights = ensemble.optimise_blend_weights(error_products)
    assert weights.min() >= 0 and weights.sum() == approx(1)
    assert (
        ensemble.compute_blend_rmse(error_products, weights)
        <= np.abs(SIMPLEX @ errors).min() + 1e-7
    )


def test_missing_member_forecast_fails_validation(spark):
    forecasts_df = frame(
        spark,
        FORECASTS,
        [(1, 2, day(3), 1, member, 1.0) for member in ENSEMBLE_MEMBERS[1:]],
    )
    with pytest.raises(
        PySparkException, match="not all members cover 1/2/2023-01-03/1"
    ):
        ensemble.require_all_members(
            ensemble.pivot_member_forecasts(forecasts_df)
        ).collect()


@pytest.mark.parametrize("data", ["tables", "awkward_tables", "empty_tables"])
def test_refined_policy_is_local_optimum_and_no_worse_than_grid_search(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    cases_pdf = run_sql(POLICY_CASES, data_dir).to_pandas()

    def compute_profit(alpha, beta):
        stock = np.ceil(cases_pdf.y * (np.exp(-alpha * cases_pdf.y) + beta))
        return (
            cases_pdf.price * (np.minimum(stock, cases_pdf.demand) - 0.15 * stock)
        ).sum()

    (refined,) = evaluation.refine_exponential_policy(spark, data_dir).collect()
    grid = product(evaluation.EXPONENTIAL_ALPHAS, evaluation.EXPONENTIAL_BETAS)
    assert refined.default_profit == approx(compute_profit(0.1, 1.23))
    assert refined.grid_profit == approx(
        max(compute_profit(a / 100, b / 100) for a, b in grid)
    )
    assert refined.profit == approx(compute_profit(refined.alpha, refined.beta))
    assert refined.profit >= refined.grid_profit
    for alpha_step, beta_step in [(0.01, 0), (-0.01, 0), (0, 0.01), (0, -0.01)]:
        perturbed_profit = compute_profit(
            max(refined.alpha + alpha_step, 0), max(refined.beta + beta_step, 0)
        )
        assert perturbed_profit - refined.profit <= 1e-4 * abs(refined.profit)


def test_tuning_uses_custom_grid_and_profit_rule(spark, tiny_tables):
    ranked_df = evaluation.tune_linear_policy(
        spark,
        tiny_tables,
        alpha_pcts=[100, 300, 300],
        beta_pcts=[0],
        profit_rule=lambda price, sold, stock: price * sold,
    )
    assert [(row.profit_rank, row.alpha_pct) for row in ranked_df.collect()] == [
        (1, 300),
        (2, 100),
    ]


def test_ensemble_weights_are_empty_without_forecasts(spark, empty_tables):
    assert evaluation.fit_ensemble_weights(spark, empty_tables).isEmpty()
