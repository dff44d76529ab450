"""A salted join matches a regular join while spreading a hot key across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators.skew import salted_join
from tests.comparing import assert_same_rows


@pytest.fixture
def shuffling(spark):
    """Return a session without broadcast joins or partition coalescing to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(shuffling, how):
    key_expr = "if(id < 5000, 7, nullif(id DIV 10, 600)) AS sku_id"
    skewed_df = shuffling.range(10_000).selectExpr(key_expr, "id AS order_id")
    lookup_df = shuffling.range(900).selectExpr("id AS sku_id", "2 * id AS stock")
    joined_df = salted_join(skewed_df, lookup_df, ["sku_id"], how, salts=64)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "sku_id", how))
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2500
