"""Join the staging tables into the daily panel of every store, SKU and channel.

Each table is aggregated to one row per store-SKU, with an array per daily column, before joining.
The expanded panel has far more and far wider rows, so it is never shuffled, sorted or joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.domain import (
    CHANNELS,
    STORE_SKU_KEY,
    STORE_SKU_DATE_KEY,
    PANEL_KEY,
    PRODUCT_CODES,
    STORE_DATE_KEY,
    Period,
)
from shelfcast.functions.calendar import build_calendar_features
from shelfcast.operators.demand import explode_channels
from shelfcast.operators.lags import add_lagged_sales, extend_period_for_lookback
from shelfcast.operators.prices import PRICE_FEATURES, PRICE_SUMMARY_COLUMNS
from shelfcast.packed import PackedRows, dictionary_array
from shelfcast.session import register_pickle_by_value, repartition_by_keys

register_pickle_by_value(__name__)

WEATHER_FEATURES = ["weather_type", "min_temperature", "max_temperature"]

PANEL_SPARK_CONF = {
    # AQE coalesces by input size, but these tasks expand a small input into many output rows.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Staging tables take only a few bytes per row on disk; small splits avoid aggregation spills.
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
    # Limit how many series a task expands at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    # Skip whole-stage codegen for wider operators: the fused method would be too large to JIT.
    "spark.sql.codegen.maxFields": "30",
    # The panel is by far the largest stored table.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Static features, which are constant across all dates of a store-SKU.
_STORE_SKU_FEATURES = {*PRICE_SUMMARY_COLUMNS, "price_nunique", *PRODUCT_CODES}


@dataclass(frozen=True)
class StageTables:
    """The five staging tables, each with one row per key."""

    products: DataFrame
    prices: DataFrame
    promotions: DataFrame
    daily_sales: DataFrame
    weather: DataFrame

    def during(self, period: Period) -> StageTables:
        daily_tables = (self.prices, self.promotions, self.daily_sales, self.weather)
        return StageTables(
            self.products, *[df.filter(period.holds()) for df in daily_tables]
        )


def merge_stages(
    stages: StageTables, static_features: DataFrame | None = None
) -> PackedRows:
    """Join the staging tables into two rows, one per channel, for each priced store-SKU-day.

    The price table is the spine: sales and promotions outside a store-SKU's priced days are
    dropped, and out-of-stock days are kept with zero demand. Nulls are filled with 0, whether they
    come from the data or from an unmatched join. The columns of ``static_features`` are appended
    with their nulls preserved.

    Each packed row holds one series and unpacks in date order.
    """
    # Join products and weather to the keys only, since these joins shuffle if the tables are large.
    context = stages.prices.select(*STORE_SKU_DATE_KEY).join(
        stages.weather, STORE_DATE_KEY, "left"
    )
    tables = {
        "prices": stages.prices.select(*STORE_SKU_DATE_KEY, *PRICE_FEATURES),
        "setting": context.join(stages.products, "sku_id", "left").select(
            *STORE_SKU_DATE_KEY, *PRODUCT_CODES, *WEATHER_FEATURES
        ),
        "sales": stages.daily_sales,
        "promotions": stages.promotions.drop("overflow_rows"),
    }
    prices, context, *channel_tables = (
        _prepare_source_columns(name, df) for name, df in tables.items()
    )
    store_skus = _gather(prices.unionByName(context, allowMissingColumns=True))
    for df in channel_tables:
        store_skus = store_skus.join(_gather(df), STORE_SKU_KEY, "left")
    fields = explode_channels(stages.prices).select(*PANEL_KEY).schema.fields
    fields += [
        field
        for df in tables.values()
        for field in df.schema
        if field.name not in PANEL_KEY
    ]
    if static_features is not None:
        store_skus = store_skus.join(
            repartition_by_keys(static_features, STORE_SKU_KEY), STORE_SKU_KEY, "left"
        )
        fields += static_features.drop(*STORE_SKU_KEY).schema.fields
    sources = list(tables)
    schema = StructType(fields).toNullable()
    return PackedRows(
        explode_channels(store_skus),
        lambda batch: [_expand_daily_rows(batch, sources)],
        schema,
    )


def feature_panel(
    stages: StageTables, encodings: DataFrame, period: Period = Period()
) -> PackedRows:
    """Build the model input: the panel with rolling demand, price encodings and calendar features.

    ``period`` filters rows and skips the work for other dates without changing any values. The
    calendar has one row per date and is sent to executors in the task closure.
    """
    # The lookback before the period only needs prices and daily sales.
    history = stages.during(extend_period_for_lookback(period))
    current = stages.during(period)
    required_stages = replace(
        current, prices=history.prices, daily_sales=history.daily_sales
    )
    lagged_panel = add_lagged_sales(merge_stages(required_stages, encodings))
    calendar_df = (
        current.prices.select("date").distinct().withColumns(build_calendar_features())
    )
    calendar = calendar_df.toArrow().combine_chunks()
    calendar_schema = calendar_df.drop(*lagged_panel.schema.names).schema
    calendar_cols = calendar_schema.names

    def join_calendar(table: pa.Table) -> pa.Table:
        indices = pc.index_in(table["date"], calendar["date"])
        if indices.null_count:
            table = table.filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        for name in calendar_cols:
            table = table.append_column(
                name, dictionary_array(calendar[name].combine_chunks(), indices)
            )
        return table

    encoding_cols = encodings.drop(*STORE_SKU_KEY).columns
    fields = sorted(lagged_panel.schema, key=lambda field: field.name in encoding_cols)
    return lagged_panel.then(join_calendar, [*fields, *calendar_schema])


def _prepare_source_columns(source: str, df: DataFrame) -> DataFrame:
    """Rename daily columns to ``<source>__<name>`` and pack static features into a struct."""
    if "channel" in df.columns:
        df = df.filter(f"channel IN {CHANNELS}")
    fill_exprs = {
        name: f"coalesce({name}, 0)"
        for name in df.columns
        if name not in STORE_SKU_DATE_KEY
    }
    static_exprs = [
        f"{fill_exprs.pop(name)} AS {name}"
        for name in df.columns
        if name in _STORE_SKU_FEATURES
    ]
    select_exprs = [
        f"{expr} AS {source}__{name}"
        for name, expr in {"date": "date", **fill_exprs}.items()
    ]
    if static_exprs:
        select_exprs.append(f"struct({', '.join(static_exprs)}) AS {source}")
    return df.filter("date IS NOT NULL").selectExpr(*STORE_SKU_KEY, *select_exprs)


def _gather(df: DataFrame) -> DataFrame:
    """Aggregate to one row per store-SKU, collecting daily columns into arrays.

    Each row contributes to all of a source's arrays or none, so the arrays stay aligned.
    """
    agg_exprs = [
        F.expr(
            f"collect_list({name})" if "__" in name else f"first({name}, true)"
        ).alias(name)
        for name in df.columns
        if name not in STORE_SKU_KEY
    ]
    return df.groupBy(*STORE_SKU_KEY).agg(*agg_exprs)


def _expand_daily_rows(batch: pa.RecordBatch, sources: Sequence[str]) -> pa.Table:
    """Expand each series to one row per date, using the first of ``sources`` as the spine."""

    def build_join_keys(source: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each date's series index and a composite key that sorts by series, then date."""
        dates = batch[f"{source}__date"]
        series_indices = pc.list_parent_indices(dates).to_numpy()
        return (
            series_indices,
            (series_indices << 32) + dates.flatten().cast(pa.int32()).to_numpy(),
        )

    series_indices, spine_keys = build_join_keys(sources[0])
    sort_order = spine_keys.argsort(kind="stable")
    series_indices, spine_keys = series_indices.astype(np.int32), spine_keys[sort_order]

    def find_value_indices(source: str) -> np.ndarray:
        """Return each row's index in the flattened source arrays, or their length if unmatched."""
        source_series_indices, source_keys = build_join_keys(source)
        row_indices = spine_keys.searchsorted(source_keys)
        matches = spine_keys.take(row_indices, mode="clip") == source_keys
        if f"{source}__channel" in batch.schema.names:
            channels = batch[f"{source}__channel"].flatten().to_numpy()
            matches &= channels == batch["channel"].to_numpy()[source_series_indices]
        indices = np.full(len(spine_keys), len(source_keys), np.int32)
        indices[row_indices[matches]] = np.flatnonzero(matches)
        return indices

    value_indices = {source: find_value_indices(source) for source in sources}
    output_cols = {"date": batch[f"{sources[0]}__date"].flatten().take(sort_order)}
    for column_name, column in zip(batch.schema.names, batch.columns):
        source, _, name = column_name.partition("__")
        if source not in value_indices:
            output_cols[column_name] = dictionary_array(column, series_indices)
        elif not name:
            static_fields = zip(column.type, column.flatten())
            output_cols |= {
                field.name: dictionary_array(values, series_indices)
                for field, values in static_fields
            }
        elif name not in PANEL_KEY:
            zero = pa.array([0], column.type.value_type)
            output_cols[name] = dictionary_array(
                pa.concat_arrays([column.flatten(), zero]), value_indices[source]
            )
    return pa.table(output_cols)
