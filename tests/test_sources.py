"""Tests for reading inputs, storing tables and exporting results."""

from __future__ import annotations

import csv
import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfcast.domain import Period
from shelfcast.operators.narrowing import profile_numeric_ranges
from shelfcast.plans import preparation
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import FEEDS, SCHEMAS
from shelfcast.sources.tables import MONTHLY, PartitionLayout
from shelfcast.sources.workspace import Workspace
from tests.building import day, make_delivery_lines, frame, values
from tests.comparing import assert_same_rows, connect_duckdb

AMOUNT_SCHEMA = "date date, amount long"


def summed(rows):
    return rows.groupBy("date").sum("amount").toDF("date", "amount")


def test_csv_inputs_match_parquet_inputs(spark, tiny_tables, tmp_path):
    with connect_duckdb(tiny_tables) as connection:
        for name in FEEDS:
            connection.execute(f"COPY {name} TO '{tmp_path}/{name}.csv' (HEADER)")
    csv_inputs = Inputs(spark, tmp_path)
    parquet_inputs = Inputs(spark, tiny_tables)
    for name in FEEDS:
        assert_same_rows(csv_inputs.table(name), parquet_inputs.table(name))


def test_csv_header_mismatch_and_missing_input_raise(spark, tmp_path):
    (tmp_path / "sku_info.csv").write_text("brand_code,a,b,c,sku_id\n1,2,3,4,5\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        Inputs(spark, tmp_path).products().collect()
    with pytest.raises(FileNotFoundError, match="sku_sales"):
        Inputs(spark, tmp_path).sales()


def test_delivery_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    raw_lines = [f"{sku_id},1,2,3,4\r" if sku_id % 7 else "" for sku_id in range(2000)]
    file_names = ["store 1+/sku_info.csv", "sku_info.csv"]
    for mtime_offset, name in enumerate(file_names):
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(["header", *raw_lines]).encode())
        os.utime(path, (1e9, 1e9 + mtime_offset))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        actual = Inputs(spark, tmp_path).delivery().orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        line
        for name in file_names
        for line in make_delivery_lines("sku_info", raw_lines, name=name)
    ]
    assert [line[1:] for line in actual] == [line[1:] for line in expected]


def test_merge_rewrites_only_affected_partitions(spark, work_dir):
    table = Workspace.open(spark, work_dir).table("amounts", MONTHLY)
    table.write(frame(spark, AMOUNT_SCHEMA, [(day(1), 1), (day(40), 2)]))
    initial_partitions = table.parts()
    table.merge(
        frame(spark, AMOUNT_SCHEMA, [(day(40), 5), (day(70), 3)]), ["date"], summed
    )
    assert values(table.read(), "amount") == [1, 7, 3]
    assert table.parts()["2023-01-01"] == initial_partitions["2023-01-01"]
    assert sorted(table.last_written_parts()) == ["2023-02-01", "2023-03-01"]


def test_merge_rewrites_one_bucket_and_expires_only_own_versions(spark, work_dir):
    def make_df(*store_ids):
        return frame(
            spark,
            f"store_id long, {AMOUNT_SCHEMA}",
            [(store_id, day(1), 1) for store_id in store_ids],
        )

    Workspace.open(spark, work_dir).table("amounts", PartitionLayout()).write(
        make_df(-1, 0, 1, 2)
    )
    table = Workspace.open(spark, work_dir).table(
        "amounts", PartitionLayout(), keep_versions=1
    )
    for store_ids in [(0, 1), (1,), (1,)]:
        table.merge(make_df(*store_ids), ["store_id", "date"])
    assert table.last_written_parts() == ["2023-01-01_1"] and table.read().count() == 4
    retained_versions = sorted(
        path.parts[-3] for path in Path(work_dir).glob("amounts/*/*/part=*")
    )
    assert retained_versions == ["v000001"] * 4 + ["v000002", "v000004"]


@pytest.mark.parametrize("unit", ["day", "week", "month", "quarter", "year"])
def test_period_read_returns_all_matching_rows_for_any_partition_layout(
    spark, work_dir, unit
):
    table = Workspace.open(spark, work_dir).table("amounts", PartitionLayout(unit, 1))
    table.write(
        frame(spark, AMOUNT_SCHEMA, [(day(n), n) for n in (-9, 52, 53, 54, 55, 400)])
    )
    period_df = table.during(Period(day(53), day(55)))
    assert values(period_df, "amount") == [53, 54] and len(period_df.inputFiles()) <= 2


def test_detects_input_change_with_same_file_size(spark, tmp_path, work_dir):
    csv_path = tmp_path / "sku_sales.csv" / "a.csv"
    csv_path.parent.mkdir()
    for quantity in (3, 9):
        csv_path.write_text(
            f"{','.join(SCHEMAS['sku_sales'].names)}\n1,1,1,{day(1)} 09:00:00,{quantity},1"
        )
        sales_df = preparation.prepare_daily_sales(spark, tmp_path, work_dir=work_dir)
        assert values(sales_df, "quantity") == [quantity]


def test_merge_rejects_mismatched_partition_layout(spark, work_dir):
    workspace = Workspace.open(spark, work_dir)
    df = frame(spark, AMOUNT_SCHEMA, [(day(2), 1)])
    workspace.table("amounts", MONTHLY).write(df)
    with pytest.raises(ValueError, match="is split by"):
        workspace.table("amounts", PartitionLayout("day", 1)).merge(
            df, ["date"], summed
        )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, work_dir):
    table = Workspace.open(spark, work_dir).table("amounts", PartitionLayout("day", 1))
    table.write(frame(spark, AMOUNT_SCHEMA, [(day(1), 1), (day(2), 2)]), step=1)
    updates_df = frame(spark, AMOUNT_SCHEMA, [(day(1), 10), (day(2), 10)])

    def sum_then_fail(rows):
        return summed(rows).filter("if(amount = 12, raise_error('stopped'), true)")

    with pytest.raises(PySparkException, match="stopped"):
        table.merge(updates_df, ["date"], sum_then_fail, step=2)
    assert values(table.read(), "amount") == [1, 2] and table.notes() == {"step": 1}
    table.merge(updates_df, ["date"], summed, step=2)
    assert values(table.read(), "amount") == [11, 12]


def test_stage_is_reused_only_if_complete_and_up_to_date(spark, work_dir):
    def run_stage(dependency, amount):
        workspace = Workspace.open(spark, work_dir).given(dependency)
        return workspace.stage(
            "amounts", lambda: frame(spark, AMOUNT_SCHEMA, [(day(1), amount)])
        )

    frame(spark, AMOUNT_SCHEMA, [(day(1), -1)]).write.parquet(
        f"{work_dir}/amounts/v000001/rows"
    )
    assert run_stage("old input", 1).first().amount == 1
    assert run_stage("old input", 2).first().amount == 1
    assert run_stage("new input", 3).first().amount == 3


def test_workspace_defaults_to_checkpoint_dir(spark):
    assert Workspace.open(spark).root.location.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_integer_downcast_requires_values_strictly_within_type_bounds(spark):
    rows = [(126, 127, -128, 32767, 2**31 - 1, None)]
    ranges_df = profile_numeric_ranges(
        frame(spark, "a int, b int, c int, d int, e int, f int", rows)
    )
    actual = values(ranges_df, "narrow_type", by=["column_name"])
    assert actual == ["tinyint", "smallint", "smallint", "int", "bigint", "bigint"]


def test_doubles_are_downcast_only_when_enabled_and_within_float_range(spark):
    df = frame(spark, "a double, b double", [(99.9, -1e39)])
    for allow_float, expected_types in [
        (False, ["double", "double"]),
        (True, ["float", "double"]),
    ]:
        assert (
            values(
                profile_numeric_ranges(df, allow_float),
                "narrow_type",
                by=["column_name"],
            )
            == expected_types
        )
