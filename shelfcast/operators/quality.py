"""Quality checks for input and panel data that a run would drop, zero-fill or double-count."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.domain import CHANNELS, STORE_SKU_KEY, PRODUCT_CODES
from shelfcast.functions.formulas import to_aliased_columns
from shelfcast.operators.demand import NON_NULL_KEY_FILTER
from shelfcast.packed import PackedRows
from shelfcast.sources.schemas import (
    PRICES,
    PRODUCTS,
    PROMOTIONS,
    SALES,
    SCHEMAS,
    WEATHER,
)


def _any_null_sql(column_names: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in column_names)


_PROFILE_SCHEMA = (
    "is_history boolean, position int, row_count long, null_rows long, infinite_rows long, "
    "finite_min double, finite_max double"
)

# Tables whose SKUs should exist in the product catalogue.
_TABLES_WITH_SKU = (PRICES, PROMOTIONS, SALES)

# Row-level failure predicates by table. A row passes if the predicate evaluates to null.
ROW_CHECKS = {
    PRODUCTS: {"missing_code": _any_null_sql(PRODUCT_CODES)},
    PRICES: {"bad_price": "original_price IS NULL OR original_price <= 0"},
    PROMOTIONS: {"overrun": "curr_day > total_days"},
    SALES: {
        "missing_key": f"NOT ({NON_NULL_KEY_FILTER})",
        "bad_channel": f"channel NOT IN {CHANNELS}",
        "bad_quantity": "quantity IS NULL OR quantity <= 0",
    },
    WEATHER: {
        "missing_value": _any_null_sql(SCHEMAS[WEATHER].names),
        "inverted": "min_temperature > max_temperature",
    },
}


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked and failed rows per input table and check, in one pass over each table."""
    catalogue = tables[PRODUCTS].selectExpr("sku_id", "true AS listed")
    reports = [_check_table(name, tables[name], catalogue) for name in ROW_CHECKS]
    return reduce(DataFrame.unionByName, reports)


def _check_table(table_name: str, df: DataFrame, catalogue: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.columns).agg(*to_aliased_columns(copies="count(*)"))
    failure_exprs = {
        check: f"if({predicate}, copies, 0)"
        for check, predicate in ROW_CHECKS[table_name].items()
    }
    if table_name != PRODUCTS:
        failure_exprs["repeated"] = "copies - 1"
    if table_name in _TABLES_WITH_SKU:
        # Pre-aggregate per SKU so that best sellers do not skew the join.
        failure_aggs = {check: f"sum({expr})" for check, expr in failure_exprs.items()}
        per_sku = row_counts.groupBy("sku_id").agg(
            *to_aliased_columns(**failure_aggs, copies="sum(copies)")
        )
        row_counts = per_sku.join(catalogue, "sku_id", "left")
        unknown_sku_sql = "if(sku_id IS NOT NULL AND listed IS NULL, copies, 0)"
        failure_exprs = {"unknown_sku": unknown_sku_sql} | {
            check: check for check in failure_aggs
        }
    map_entries_sql = ", ".join(
        f"'{check}', coalesce(sum({expr}), 0)" for check, expr in failure_exprs.items()
    )
    totals = row_counts.agg(
        *to_aliased_columns(
            rows_checked="coalesce(sum(copies), 0)", failed=f"map({map_entries_sql})"
        )
    )
    return totals.selectExpr(
        "*", "explode(failed) AS (check_name, rows_failed)"
    ).selectExpr(
        f"'{table_name}' AS table_name", "check_name", "rows_checked", "rows_failed"
    )


def reconcile_sales(sales: DataFrame, spans: DataFrame) -> DataFrame:
    """Total order lines and quantity per store and ``outcome`` (``in_panel`` or a drop reason).

    Lines are pre-aggregated per store, SKU and day so that best sellers do not skew
    the join.
    """
    invalid_reason_sql = (
        f"CASE WHEN NOT ({NON_NULL_KEY_FILTER}) THEN 'missing_key' "
        f"WHEN channel NOT IN {CHANNELS} THEN 'other_channel' END"
    )
    coverage_sql = (
        "CASE WHEN first_date IS NULL THEN 'never_priced' "
        "WHEN date < first_date THEN 'before_first_price' "
        "WHEN date > last_date THEN 'after_last_price' ELSE 'in_panel' END"
    )
    return (
        sales.groupBy(
            *STORE_SKU_KEY,
            *to_aliased_columns(date="to_date(order_time)", defect=invalid_reason_sql),
        )
        .agg(*to_aliased_columns(line_count="count(*)", quantity="sum(quantity)"))
        .join(spans, STORE_SKU_KEY, "left")
        .groupBy(
            "store_id", *to_aliased_columns(outcome=f"coalesce(defect, {coverage_sql})")
        )
        .agg(
            *to_aliased_columns(
                line_count="sum(line_count)", quantity="coalesce(sum(quantity), 0)"
            )
        )
    )


def profile_features(
    panel: DataFrame | PackedRows, features: Sequence[str], cutoff: date
) -> DataFrame:
    """Profile each feature's nulls, infinities and finite range, before and from ``cutoff``."""
    profile_fn = _profile_batches if isinstance(panel, PackedRows) else _profile_rows
    profile = profile_fn(panel, features, cutoff)
    return profile.select(
        lit(list(features))[col("position")].alias("feature"),
        *to_aliased_columns(period="if(is_history, 'history', 'horizon')"),
        *profile.columns[2:],
    )


def _profile_rows(panel: DataFrame, features: Sequence[str], cutoff: date) -> DataFrame:
    values_sql = ", ".join(f"double(`{name}`)" for name in features)
    finite_value_sql = "if(abs(value) < double('Infinity'), value, NULL)"
    return (
        panel.selectExpr(
            f"date < DATE '{cutoff}' AS is_history", f"array({values_sql}) AS row"
        )
        .selectExpr("is_history", "posexplode_outer(row) AS (position, value)")
        .groupBy("is_history", "position")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                null_rows="count(*) - count(value)",
                infinite_rows="count_if(abs(value) = double('Infinity'))",
                finite_min=f"min({finite_value_sql})",
                finite_max=f"max({finite_value_sql})",
            )
        )
    )


def _profile_batches(
    panel: PackedRows, features: Sequence[str], cutoff: date
) -> DataFrame:
    """Profile in Arrow so Spark aggregates one row per batch and feature, not one per value."""
    unpack = panel.unpack
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_column_stats(column: pa.ChunkedArray) -> tuple:
        values = column.cast(pa.float64(), safe=False).to_numpy()
        is_finite, infinite_count = np.isfinite(values), 0
        if not is_finite.all():
            infinite_count = np.isinf(values).sum()
            values = values[is_finite]
        bounds = (values.min(), values.max()) if len(values) else (None, None)
        return len(column), column.null_count, infinite_count, *bounds

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in (table for batch in batches for table in unpack(batch)):
            history_mask = pc.less(table["date"], cutoff).fill_null(False)
            distinct_flags = history_mask.unique().to_pylist()
            for is_history in distinct_flags:
                rows = (
                    table.filter(pc.equal(history_mask, is_history))
                    if len(distinct_flags) > 1
                    else table
                )
                stats = [
                    (is_history, i, *compute_column_stats(rows[name]))
                    for i, name in enumerate(features)
                ]
                yield pa.record_batch(list(zip(*stats)), schema=arrow_schema)

    count_aggs = {
        name: f"sum({name})" for name in ("row_count", "null_rows", "infinite_rows")
    }
    aggs = to_aliased_columns(
        **count_aggs, finite_min="min(finite_min)", finite_max="max(finite_max)"
    )
    return (
        panel.packs.mapInArrow(profile_partition, schema)
        .groupBy("is_history", "position")
        .agg(*aggs)
    )
