"""Streaming jobs that incrementally update a table from order lines and price revisions.

Each job processes the available input in micro-batches and returns the table. A rerun with the
same ``work_dir`` resumes from the checkpoint. Late rows are never dropped, and the result is
independent of arrival order, batch boundaries and restarts. ``layout`` defines the partitions
that a batch rewrites, and ``pace`` limits the batch size and the number of retained versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import (
    ARCHIVE_PERIOD,
    STORE_SKU_DATE_KEY,
    PANEL_KEY,
    SERIES_KEY,
    Period,
)
from shelfcast.functions.stock_rules import ExponentialPolicy, StockPolicy
from shelfcast.operators import outcomes
from shelfcast.operators.accuracy import errors_by_store_day
from shelfcast.operators.demand import daily_sales, filter_order_lines
from shelfcast.operators.ensemble import average_member_forecasts
from shelfcast.operators.revisions import winning_revisions
from shelfcast.operators.timeline import get_date_range
from shelfcast.plans.stocking import build_archived_stock_grid
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import REVISIONS, SALES
from shelfcast.sources.tables import PartitionLayout
from shelfcast.sources.workspace import Workspace
from shelfcast.streaming import totals
from shelfcast.streaming.sinks import MergeSink, ViewSink, run_available_now
from shelfcast.streaming.sources import StreamOptions, stream_table

__all__ = [
    "stream_daily_sales",
    "stream_trailing_demand",
    "stream_price_revisions",
    "stream_sellout_alerts",
    "stream_forecast_error",
]


def _run_stream(
    inputs: Inputs,
    name: str,
    sink: MergeSink | ViewSink,
    workspace: Workspace,
    pace: StreamOptions,
) -> DataFrame:
    stream = stream_table(inputs, name, workspace, pace)
    return run_available_now(stream, sink, workspace.location("checkpoint"))


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Incrementally aggregate daily sales per store, SKU and channel."""
    workspace = Workspace.open(spark, work_dir).inside("live_daily_sales")
    table = workspace.table("totals", layout, keep_versions=pace.keep_versions)
    sink = MergeSink(table, PANEL_KEY, totals.daily_totals, totals.merge_daily_totals)
    return _run_stream(Inputs(spark, data_dir), SALES, sink, workspace, pace)


def stream_trailing_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    layout: PartitionLayout = PartitionLayout(),
    days: int = 7,
) -> DataFrame:
    """Incrementally aggregate demand per series over a ``days``-day window that slides daily."""
    workspace = Workspace.open(spark, work_dir).inside(f"live_trailing_{days}_days")
    sink = MergeSink(
        workspace.table(
            "windows", layout, dated_by="window_end", keep_versions=pace.keep_versions
        ),
        [*SERIES_KEY, "window_end"],
        lambda batch_df: totals.compute_trailing_totals(batch_df, days),
        totals.merge_trailing_totals,
    )
    return _run_stream(
        Inputs(spark, data_dir), SALES, sink, workspace, pace
    ).selectExpr(
        *SERIES_KEY,
        "window_end",
        "quantity",
        f"quantity / {days} AS daily_mean",
        "line_count",
    )


def stream_price_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Upsert the latest revision per store, SKU and day, handling out-of-order arrivals."""
    workspace = Workspace.open(spark, work_dir).inside("live_price_revisions")
    table = workspace.table("winners", layout, keep_versions=pace.keep_versions)
    sink = MergeSink(table, STORE_SKU_DATE_KEY, winning_revisions, winning_revisions)
    return _run_stream(Inputs(spark, data_dir), REVISIONS, sink, workspace, pace)


def stream_sellout_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    layout: PartitionLayout = PartitionLayout(),
    period: Period = ARCHIVE_PERIOD,
    policy: StockPolicy = ExponentialPolicy(),
) -> DataFrame:
    """Maintain one alert for each store, SKU and day whose planned stock has sold out.

    The plan is snapshotted on the first run. A late order line can move the sellout time earlier.
    """
    inputs = Inputs(spark, data_dir)
    table_options = {"layout": layout, "keep_versions": pace.keep_versions}
    workspace = Workspace.open(spark, work_dir).inside(
        f"live_sellouts_{period.start}_{period.end}"
    )
    _, stock = build_archived_stock_grid(inputs, period, policy)
    plan = workspace.stage("plan", lambda: stock.filter("x_k + x_m > 0"))
    withdrawals_sink = MergeSink(
        workspace.table("draws", **table_options),
        [*STORE_SKU_DATE_KEY, "order_time"],
        lambda batch_df: outcomes.aggregate_stock_withdrawals(
            plan, filter_order_lines(batch_df, period)
        ),
        outcomes.sum_draws,
    )
    alerts_sink = ViewSink(
        workspace.table("alerts", **table_options), withdrawals_sink, outcomes.sellouts
    )
    return _run_stream(inputs, SALES, alerts_sink, workspace, pace)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Track the ensemble's forecast error per store, day and channel as orders arrive.

    Forecasts are snapshotted on the first run, with actual sales initialized to zero.
    """
    inputs = Inputs(spark, data_dir)
    table_options = {"layout": layout, "keep_versions": pace.keep_versions}
    period = get_date_range(inputs.forecasts(), ARCHIVE_PERIOD)
    workspace = Workspace.open(spark, work_dir).inside(
        f"live_errors_{period.start}_{period.end}"
    )

    def build_initial_forecasts() -> DataFrame:
        forecasts = average_member_forecasts(inputs.forecasts()).filter(
            "forecast IS NOT NULL"
        )
        return forecasts.selectExpr(*PANEL_KEY, "forecast AS quantity", "0D AS actual")

    def aggregate_actuals(batch_df: DataFrame) -> DataFrame:
        sales = daily_sales(batch_df, period)
        return sales.selectExpr(
            *PANEL_KEY, "double(NULL) AS quantity", "quantity AS actual"
        )

    scored_table = workspace.ensure_table(
        "scored", build_initial_forecasts, **table_options
    )
    actuals_sink = MergeSink(
        scored_table, PANEL_KEY, aggregate_actuals, totals.merge_actuals
    )
    errors_sink = ViewSink(
        workspace.table("errors", **table_options), actuals_sink, errors_by_store_day
    )
    return _run_stream(inputs, SALES, errors_sink, workspace, pace)
