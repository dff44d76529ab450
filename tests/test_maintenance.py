"""Table maintenance jobs apply each change once, regardless of run order or run count."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import maintenance
from shelfcast.plans.features_sql import LAGGED_SALES_FEATURES
from shelfcast.sources.schemas import DELIVERY, SCHEMAS
from shelfcast.sources.tables import VersionedTable
from shelfcast.sources.workspace import Workspace
from tests.building import (
    make_arrow_table,
    day,
    make_delivery_lines,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql

SALE = (1, 1, 1, datetime(2023, 1, 1, 9), 2.0, 1)
REVISION = (1, 1, 1, day(2), 1, 1, 7.0, False, datetime(2023, 2, 1))
LATE_LINE = "7,1,1,2023-01-01 10:00:00,3,1"


@pytest.mark.parametrize("name", maintenance.__all__)
def test_job_is_idempotent(spark, awkward_tables, work_dir, name):
    job = getattr(maintenance, name)
    first_result = job(spark, awkward_tables, work_dir=work_dir).toArrow()
    assert_same_rows(job(spark, awkward_tables, work_dir=work_dir), first_result)


def test_upsert_ignores_stale_out_of_order_revisions(spark, tmp_path, work_dir):
    def upsert(delivery, *revisions):
        base_prices = [(1, 1, day(day_number), 1, 1, 5.0) for day_number in (1, 2, 3)]
        rows = [
            (
                10 * hour + day_number,
                1,
                1,
                day(day_number),
                1,
                1,
                price,
                deleted,
                datetime(2023, 2, 1, hour),
            )
            for day_number, price, deleted, hour in revisions
        ]
        data = write_tables(
            tmp_path / delivery, sku_price_and_status=base_prices, price_revisions=rows
        )
        result_df = maintenance.upsert_price_revisions(spark, data, work_dir=work_dir)
        return values(result_df, "date", "original_price")

    assert upsert("newer", (1, None, True, 9), (2, 7.0, False, 9)) == [
        (day(2), 7),
        (day(3), 5),
    ]
    older_revisions = [(day_number, 6.0, False, 8) for day_number in (1, 2, 3)]
    assert upsert("older", *older_revisions) == [(day(2), 7), (day(3), 6)]


def test_upsert_inserts_new_base_rows_and_preserves_revisions(
    spark, tmp_path, work_dir
):
    def upsert(days, revisions):
        base_prices = [(1, 1, day(day_number), 1, 1, 5.0) for day_number in days]
        data = write_tables(
            tmp_path / "data",
            sku_price_and_status=base_prices,
            price_revisions=revisions,
        )
        result_df = maintenance.upsert_price_revisions(spark, data, work_dir=work_dir)
        return values(result_df, "original_price")

    assert upsert([1, 2], [REVISION]) == [5, 7]
    assert upsert([1, 2, 3, 4], []) == [5, 7, 5, 5]


def test_merge_updates_redelivered_lines_and_inserts_new_lines(
    spark, tmp_path, work_dir
):
    def merge(*lines, base=(SALE,), **options):
        data = write_tables(
            tmp_path / "data",
            sku_sales=base,
            csv_lines=make_delivery_lines("sku_sales", lines),
        )
        result_df = maintenance.merge_late_sales(
            spark, data, work_dir=work_dir, **options
        )
        return values(result_df, "quantity", "late_lines")

    format_other_line = "8,1,1,2023-01-01 11:00:00,{},1".format
    assert merge(LATE_LINE, LATE_LINE, format_other_line("ten")) == [(8, 2)]
    assert merge(
        f"{LATE_LINE}\r", LATE_LINE.replace(",3,", ',"3.0",'), format_other_line(10)
    ) == [(18, 3)]
    assert merge(format_other_line(20)) == [(28, 3)]
    assert merge(LATE_LINE, delivery_id="next week") == [(31, 4)]
    assert merge(base=[SALE, SALE]) == [(33, 4)]


def test_interruption_after_file_load_does_not_lose_data(
    spark, tmp_path, work_dir, monkeypatch
):
    data = write_tables(
        tmp_path,
        sku_sales=[SALE],
        csv_lines=make_delivery_lines("sku_sales", [LATE_LINE]),
    )
    original_merge = VersionedTable.merge

    def merge_then_interrupt(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", merge_then_interrupt)
        maintenance.merge_late_sales(spark, data, work_dir=work_dir)
    assert values(
        maintenance.merge_late_sales(spark, data, work_dir=work_dir), "quantity"
    ) == [5]
    corrected_lines = make_delivery_lines(
        "sku_sales", [LATE_LINE.replace(",3,", ",1,")]
    )
    pq.write_table(
        make_arrow_table(SCHEMAS[DELIVERY], corrected_lines),
        tmp_path / f"{DELIVERY}.parquet",
    )
    assert values(
        maintenance.merge_late_sales(spark, data, work_dir=work_dir), "quantity"
    ) == [3]


def test_incremental_feature_appends_match_full_recompute(spark, tiny_tables, work_dir):
    table = Workspace.open(spark, work_dir).table("lag_features")
    maintenance.append_lag_features(
        spark, tiny_tables, work_dir=work_dir, cutoff=date(2023, 8, 10)
    )
    initial_parts = table.parts()
    maintenance.append_lag_features(spark, tiny_tables, work_dir=work_dir)
    assert initial_parts.items() < table.parts().items()
    assert_same_rows(table.read(), run_sql(LAGGED_SALES_FEATURES, tiny_tables))
