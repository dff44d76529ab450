"""Streaming jobs produce exactly-once results despite late files and pre-checkpoint failures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import live, live_sql
from shelfcast.sources.schemas import REVISIONS, SALES, SCHEMAS
from shelfcast.sources.tables import VersionedTable
from shelfcast.streaming.sources import StreamOptions
from tests.comparing import assert_same_rows, run_sql


def create_landing_folder(source_dir: str, stream_table: str, data_dir: Path) -> Path:
    """Create an empty landing directory for ``stream_table`` and symlink the other input tables."""
    landing_dir = data_dir / f"{stream_table}.parquet"
    landing_dir.mkdir(parents=True)
    for name in SCHEMAS.keys() - {stream_table}:
        (data_dir / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    return landing_dir


@pytest.mark.parametrize("name", live.__all__)
def test_stream_resumes_after_failure(
    spark, awkward_tables, tmp_path, work_dir, monkeypatch, name
):
    job = getattr(live, name)
    data_dir = tmp_path / "data"
    stream_table = REVISIONS if "revisions" in name else SALES
    landing_dir = create_landing_folder(awkward_tables, stream_table, data_dir)
    rows = pq.read_table(Path(awkward_tables, f"{stream_table}.parquet"))
    chunk_size = rows.num_rows // 3
    pq.write_table(rows[2 * chunk_size :], landing_dir / "a.parquet")
    pq.write_table(rows[:chunk_size], landing_dir / "b.parquet")

    original_merge = VersionedTable.merge

    def merge_then_fail(table, *args, batch_id):
        original_merge(table, *args, batch_id=batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the checkpoint")

    monkeypatch.setattr(VersionedTable, "merge", merge_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        job(spark, str(data_dir), work_dir=work_dir)

    pq.write_table(rows[chunk_size : 2 * chunk_size], landing_dir / "c.parquet")
    expected = run_sql(getattr(live_sql, name.upper()), awkward_tables)
    assert_same_rows(job(spark, str(data_dir), work_dir=work_dir), expected)
    assert_same_rows(job(spark, str(data_dir), work_dir=work_dir), expected)


def test_forecast_errors_are_reported_before_any_sales_arrive(
    spark, awkward_tables, tmp_path
):
    create_landing_folder(awkward_tables, SALES, tmp_path)
    errors_pdf = live.stream_forecast_error(spark, str(tmp_path)).toPandas()
    assert len(errors_pdf) and not errors_pdf.actual_total.any()


def test_single_file_is_replayed_in_multiple_micro_batches(
    spark, tiny_tables, tables, work_dir
):
    live.stream_price_revisions(spark, tiny_tables, work_dir=work_dir)
    assert (
        len(list(Path(work_dir).glob("*/checkpoint/commits/[0-9]*")))
        == StreamOptions().batches
    )
    with pytest.raises(ValueError, match="changed under a running stream"):
        live.stream_price_revisions(spark, tables, work_dir=work_dir)


def test_micro_batches_respect_max_bytes_and_old_versions_expire(
    spark, tiny_tables, tmp_path, work_dir
):
    landing_dir = create_landing_folder(tiny_tables, REVISIONS, tmp_path / "data")
    rows = pq.read_table(Path(tiny_tables, f"{REVISIONS}.parquet"))[:1]
    for file_index in range(4):
        pq.write_table(rows, landing_dir / f"{file_index}.parquet")
    options = StreamOptions(
        batches=1, max_bytes=(landing_dir / "0.parquet").stat().st_size, keep_versions=2
    )
    latest_df = live.stream_price_revisions(
        spark, str(landing_dir.parent), work_dir=work_dir, pace=options
    )
    assert latest_df.count() == 1
    assert sorted(path.name for path in Path(work_dir).glob("*/winners/*")) == [
        "v000003",
        "v000004",
    ]
