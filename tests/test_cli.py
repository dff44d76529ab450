"""Test the command-line interface."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shelfcast.cli import build_parser, main
from shelfcast.plans.insights import launch_age_profile
from shelfcast.session import RECOMMENDED_SETTINGS
from tests.comparing import assert_same_rows


def parse_cli_args(command_line: str):
    return build_parser().parse_args(command_line.split())


@pytest.mark.parametrize("policy", ["alpha=-1", "gamma=1", "cubic"])
def test_rejects_invalid_option_before_spark_starts(policy, capsys):
    with pytest.raises(SystemExit):
        parse_cli_args(f"stock_grid data --policy {policy}")
    assert policy in capsys.readouterr().err


def test_job_writes_result_to_output_path(spark, tiny_tables, tmp_path):
    modifiable_keys = [
        key for key in RECOMMENDED_SETTINGS if spark.conf.isModifiable(key)
    ]
    original_conf = {key: spark.conf.get(key) for key in modifiable_keys}
    try:
        main(
            [
                "launch_age_profile",
                tiny_tables,
                "--bin-days",
                "7",
                "--output",
                f"{tmp_path}/out",
            ]
        )
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    expected_df = launch_age_profile(spark, tiny_tables, bin_days=7)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)
