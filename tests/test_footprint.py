"""Test that stages avoid unnecessary storage, data movement and work. All rows are synthetic."""

from __future__ import annotations

import re
import threading
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from shelfcast.domain import PANEL_KEY, Period
from shelfcast.operators import outcomes
from shelfcast.plans import preparation
from shelfcast.sources.tables import MONTHLY, VersionedTable
from shelfcast.sources.workspace import Workspace
from shelfcast.streaming import totals
from shelfcast.streaming.sinks import MergeSink
from tests.building import day, frame, values, write_tables
from tests.llm.corpus import get_physical_plan


def test_sellouts_do_not_broadcast_stock_plan_or_withdrawals(spark):
    key_schema = "store_id long, sku_id long, date date"
    noon = datetime(2023, 1, 1, 12)
    stock_plan_df = frame(
        spark, f"{key_schema}, x_k long, x_m long", [(1, 1, day(1), 1, 1)]
    )
    schema = f"{key_schema}, order_time timestamp_ntz, quantity double, channel int"
    order_lines_df = frame(spark, schema, [(1, 1, day(1), noon, 3.0, 1)])
    alerts_df = outcomes.sellouts(
        outcomes.aggregate_stock_withdrawals(stock_plan_df, order_lines_df)
    )
    assert values(alerts_df, "stock", "quantity", "sold_out_at") == [(2, 3.0, noon)]
    assert "Broadcast" not in get_physical_plan(alerts_df)


def test_trailing_totals_explode_days_after_last_shuffle(spark):
    order_lines = [(n, 1, 1, datetime(2023, 1, n, 9), 2.0, 1) for n in (1, 2)]
    totals_df = totals.compute_trailing_totals(
        frame(spark, "sku_sales", order_lines), 2
    )
    plan = get_physical_plan(totals_df)
    assert "Exchange" not in plan[: plan.index("Generate explode")]
    assert values(totals_df, "quantity", by=["window_end"]) == [2.0, 4.0, 2.0]


def test_panel_partition_count_scales_with_input_size(
    spark, awkward_tables, work_dir, monkeypatch
):
    pipeline = preparation.create_pipeline(spark, awkward_tables, work_dir)
    monkeypatch.setattr(preparation, "PRICED_DAYS_PER_TASK", 1)
    expected_partitions = pipeline.prices().read().count()
    assert f", {expected_partitions}), REPARTITION_BY_NUM" in get_physical_plan(
        pipeline.build_panel()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_merge_panel_hash_partitions_only_by_store_and_sku(spark, awkward_tables):
    plan = re.sub(
        r"#\d+L?", "", get_physical_plan(preparation.merge_panel(spark, awkward_tables))
    )
    assert set(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)) == {
        "store_id, sku_id"
    }


def test_sink_merges_batch_into_affected_partitions_with_one_shuffle(spark, work_dir):
    def spy_merge(df):
        plans.append(get_physical_plan(totals.merge_daily_totals(df)))
        return totals.merge_daily_totals(df)

    plans = []
    table = Workspace.open(spark, work_dir).table("totals", MONTHLY)
    sink = MergeSink(table, PANEL_KEY, totals.daily_totals, spy_merge)
    for batch_id, sku_months in enumerate([[(1, 1), (2, 1), (1, 2)], [(1, 1)]]):
        order_lines = [
            (1, 1, sku, datetime(2023, month, 1, 9), 2.0, 1)
            for sku, month in sku_months
        ]
        sink(frame(spark, "sku_sales", order_lines), batch_id)
    assert values(table.read(), "quantity", by=["date", "sku_id"]) == [4.0, 2.0, 2.0]
    assert table.last_written_parts() == ["2023-01-01"]
    assert plans[-1].count("Exchange") == 1 and "Join" not in plans[-1]


def test_writing_panel_cleans_up_shuffle_files(spark, awkward_tables, work_dir):
    def get_shuffle_ids() -> set[str]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        files = (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        )
        return {file.name.split("_")[1] for file in files}

    panel_df = preparation.create_pipeline(
        spark, awkward_tables, work_dir
    ).build_panel()
    existing_ids = get_shuffle_ids()
    Workspace.open(spark, work_dir).table("panel", MONTHLY, gather=False).write(
        panel_df
    )
    deadline = time.monotonic() + 10
    while get_shuffle_ids() - existing_ids and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_shuffle_ids() - existing_ids


def test_promotions_scan_excludes_lookback_days(spark, tmp_path):
    prices = [(1, 1, day(n), 1, 1, 2.0) for n in (1, 20)]
    promotions = [(1, 1, day(n), n, 1, 7, 2, 1.0, 0.25, 1) for n in (6, 20)]
    sales = [(1, 1, 1, datetime(2023, 1, 6, 9), 3.0, 1)]
    input_dir = write_tables(
        tmp_path, sku_price_and_status=prices, sku_prom=promotions, sku_sales=sales
    )
    panel_df = preparation.create_pipeline(spark, input_dir, None).build_panel(
        Period(day(20))
    )
    panel_df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan_lines = get_physical_plan(panel_df).splitlines()
    (scan,) = [
        line for line in plan_lines if "FileScan" in line and "promotion_id_0" in line
    ]
    assert f">= {day(20)}" in scan
    assert values(
        panel_df.filter("channel = 1"), "promotion_id_0", "sales_1_pw_mean"
    ) == [(20, 3.0)]


@pytest.mark.parametrize("stage", ["prices", "promotions", "daily_sales"])
def test_writing_stage_cleans_up_shuffle_files(
    spark, awkward_tables, monkeypatch, stage
):
    def get_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_write(table, df, **kwargs):
        existing_files = get_shuffle_files()
        original_write(table, df, **kwargs)
        if table.root.location.endswith(f"/{stage}"):
            deadline = time.monotonic() + 5
            while get_shuffle_files() - existing_files and time.monotonic() < deadline:
                time.sleep(0.1)
            leaked_files.append(get_shuffle_files() - existing_files)

    leaked_files = []
    original_write = VersionedTable.write
    monkeypatch.setattr(VersionedTable, "write", spy_write)
    getattr(preparation.create_pipeline(spark, awkward_tables, None), stage)()
    assert leaked_files == [set()]
