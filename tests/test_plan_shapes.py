"""Tests for the scalability of physical plans with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest

from shelfcast.cli import discover_jobs
from shelfcast.domain import CUTOFF, Period
from shelfcast.operators.panel import PANEL_SPARK_CONF
from shelfcast.operators.promotions import widen_promotions
from shelfcast.plans import evaluation, features, insights, stocking
from shelfcast.plans.preparation import merge_panel, create_pipeline
from shelfcast.sources.inputs import Inputs

READ_ONLY_JOBS = [
    job
    for job in discover_jobs().values()
    if "work_dir" not in (job.__kwdefaults__ or {})
]
PYTHON_UDF_JOBS = (insights.basket_pair_counts, stocking.allocate_for_max_profit)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def shared_work(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("work"))


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_job_avoids_broadcast_and_nested_loop_joins(spark, tiny_tables, plan_of, job):
    plan = plan_of(job(spark, tiny_tables))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)
    assert ("InPandas" in plan) == (job in PYTHON_UDF_JOBS)


def test_panel_joins_do_not_shuffle_wide_rows(spark, tiny_tables, shared_work, plan_of):
    pipeline = create_pipeline(spark, tiny_tables, shared_work)
    original_conf = {key: spark.conf.get(key) for key in PANEL_SPARK_CONF}
    plan = plan_of(pipeline.build_panel())
    assert not [keys for keys in extract_shuffle_keys(plan) if "channel" in keys]
    assert extract_shuffle_keys(plan).count("store_id, sku_id") == 4
    assert {key: spark.conf.get(key) for key in PANEL_SPARK_CONF} == original_conf


def test_channels_are_exploded_after_last_shuffle(
    spark, tiny_tables, shared_work, plan_of
):
    plan = plan_of(merge_panel(spark, tiny_tables, work_dir=shared_work))
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def test_horizon_read_prunes_panel_partitions(spark, tiny_tables, shared_work):
    files = (
        create_pipeline(spark, tiny_tables, shared_work)
        .panel(Period(CUTOFF))
        .inputFiles()
    )
    assert files and all("/part=2023-09-01/" in file for file in files)


def test_rolling_features_do_not_shuffle_after_gap_filling(spark, tiny_tables, plan_of):
    plan = plan_of(features.lagged_sales_features(spark, tiny_tables))
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def test_allocation_uses_single_partitioning(spark, tiny_tables, plan_of):
    plan = plan_of(stocking.plan_with_sku_share_limit(spark, tiny_tables))
    assert extract_shuffle_keys(plan[: plan.index("Union")]) == ["store_id, date"]
    assert plan.count("Window ") == 1
    assert plan.index("array_except") < plan.index(
        "Exchange"
    ), "empty cells must be made last"


def test_promotion_group_limit_is_applied_before_shuffle(spark, tiny_tables, plan_of):
    plan = plan_of(widen_promotions(Inputs(spark, tiny_tables).promotions()))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_scoring_pushes_down_date_filter_and_prunes_columns(
    spark, tiny_tables, plan_of
):
    plan = plan_of(evaluation.accuracy_by_lead_day(spark, tiny_tables))
    (scan,) = [line for line in plan.splitlines() if "sku_sales" in line]
    assert "GreaterThanOrEqual(order_time,2023-08-04" in scan and "order_id" not in scan
