"""Test that each job with a reference SQL query matches it on typical and edge-case datasets."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.cli import discover_jobs
from shelfcast.session import run_concurrently
from tests.comparing import assert_same_rows, run_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_reference_sql(job)
}


@pytest.fixture(scope="module")
def shared_work(tmp_path_factory):
    """Create the work directory root. Jobs on one dataset share a directory, as they may in production."""
    return tmp_path_factory.mktemp("work")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, all_tables, shared_work, name):
    job = JOBS_WITH_SQL[name]
    accepts_work_dir = "work_dir" in (job.__kwdefaults__ or {})

    def assert_matches_sql(dataset: str) -> None:
        options = {"work_dir": str(shared_work / dataset)} if accepts_work_dir else {}
        expected = run_sql(_get_reference_sql(job), all_tables[dataset])
        assert expected.num_rows or dataset == "empty"
        try:
            assert_same_rows(job(spark, all_tables[dataset], **options), expected)
        except AssertionError as exc:
            raise AssertionError(f"{name} differs on the {dataset} tables") from exc

    run_concurrently(
        spark, {dataset: partial(assert_matches_sql, dataset) for dataset in all_tables}
    )
