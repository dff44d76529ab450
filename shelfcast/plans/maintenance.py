"""Jobs that update tables incrementally instead of rebuilding them.

Each job writes its base table on the first run in a work directory, and later runs apply only the
changes. Jobs are idempotent, and an interrupted run leaves either the old table or the new one.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.domain import CUTOFF, HORIZON_DAYS, PANEL_KEY, Period
from shelfcast.functions.formulas import to_aliased_columns
from shelfcast.operators import delivery, revisions
from shelfcast.operators.demand import daily_sales, filter_order_lines
from shelfcast.operators.lags import build_lagged_sales
from shelfcast.operators.prices import price_stats
from shelfcast.sources.deliveries import load_feed, revised_shelf
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import PRICES, SALES
from shelfcast.sources.tables import PartitionLayout, VersionedTable
from shelfcast.sources.workspace import Workspace

__all__ = [
    "upsert_price_revisions",
    "refresh_price_stats",
    "merge_late_sales",
    "append_lag_features",
]


def upsert_price_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Merge revisions into the price and status table as updates, inserts and deletes.

    The table tracks which revision wrote or deleted each row, so revisions may arrive in several
    deliveries and in any order. Only affected partitions are rewritten. If the base table has
    changed, it is reloaded, with existing revisions taking precedence.
    """
    price_table = revised_shelf(
        Inputs(spark, data_dir), Workspace.open(spark, work_dir), layout
    )
    return revisions.current_rows(price_table.read())


def refresh_price_stats(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Refresh the price statistics, recomputing only the store-SKU pairs that have a revision.

    The input must include every revision not yet reflected in the price and status table.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, work_dir).given(inputs.signature(PRICES))
    stats_table = workspace.ensure_table(
        "price_stats",
        lambda: price_stats(inputs.prices()).withColumn("refreshed", lit(False)),
    )
    updated_stats = revisions.refreshed_stats(
        stats_table.read(), inputs.prices(), inputs.revisions()
    )
    stats_table.write(updated_stats, **stats_table.notes())
    return stats_table.read()


def merge_late_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    delivery_id: str = "",
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Merge a delivery of late order lines into daily sales, counting each line exactly once.

    Lines are loaded as in ``csv_delivery_load``, so a resent or corrected file replaces its
    earlier rows. Late totals are stored separately from base totals and are overwritten, never
    incremented, so every step is idempotent. If the base sales change, they are re-aggregated.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    parsed_lines = delivery.parse_lines(inputs.delivery(), [SALES])
    feed_table = load_feed(inputs, workspace, SALES, delivery_id, parsed_lines)
    totals_table = workspace.table("settled_sales", layout)
    base_signature = inputs.signature(SALES)
    if totals_table.notes().get("base") != base_signature:
        late_defaults = to_aliased_columns(
            late_quantity="0D", late_lines="0L", load="0"
        )
        totals_table.write(
            daily_sales(inputs.sales()).select("*", *late_defaults),
            base=base_signature,
            merged={},
        )
    if changed_partitions := dict(
        feed_table.parts().items() - totals_table.notes()["merged"].items()
    ):
        late_totals = _aggregate_late_sales(
            feed_table.read(changed_partitions), feed_table.notes()["load"]
        )
        totals_table.merge(
            late_totals, PANEL_KEY, _merge_latest_late_totals, merged=feed_table.parts()
        )
    quantity_expr = "coalesce(quantity, 0) + late_quantity AS quantity"
    return totals_table.read().selectExpr(*PANEL_KEY, quantity_expr, "late_lines")


def _aggregate_late_sales(lines: DataFrame, load: int) -> DataFrame:
    agg_exprs = to_aliased_columns(
        late_quantity="coalesce(sum(quantity), 0)",
        late_lines="count(*)",
        load=str(load),
    )
    late_totals = filter_order_lines(lines).groupBy(*PANEL_KEY).agg(*agg_exprs)
    return late_totals.withColumn("quantity", lit(None).cast("double"))


def _merge_latest_late_totals(rows: DataFrame) -> DataFrame:
    latest_exprs = {
        name: f"max_by({name}, load)"
        for name in ("late_quantity", "late_lines", "load")
    }
    return rows.groupBy(*PANEL_KEY).agg(
        *to_aliased_columns(quantity="max(quantity)", **latest_exprs)
    )


def append_lag_features(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Append lag features for the forecast horizon that starts at ``cutoff``.

    If the table does not exist, it is first backfilled through the previous horizon. Returns
    the rows of the new horizon.
    """
    inputs = Inputs(spark, data_dir)
    feature_table = Workspace.open(spark, work_dir).table("lag_features")
    if not feature_table.exists():
        extend_lag_features(feature_table, inputs, cutoff - timedelta(HORIZON_DAYS))
    extend_lag_features(feature_table, inputs, cutoff)
    partitions_after_cutoff = [
        name for name in feature_table.parts() if date.fromisoformat(name) > cutoff
    ]
    return feature_table.read(partitions_after_cutoff).filter(
        Period.starting(cutoff).holds()
    )


def extend_lag_features(
    feature_table: VersionedTable, inputs: Inputs, cutoff: date
) -> None:
    """Append lag features for new dates that can be fully computed from sales before ``cutoff``.

    Each partition is named after its exclusive end date.
    """
    stored_end = max(map(date.fromisoformat, feature_table.parts()), default=None)
    horizon_end = Period.starting(cutoff).end
    if stored_end is None or stored_end < horizon_end:
        historical_sales = inputs.sales().filter(
            Period.before(cutoff).holds("order_time")
        )
        new_features = build_lagged_sales(
            inputs.prices(), historical_sales, Period(stored_end, horizon_end)
        )
        feature_table.append(new_features, horizon_end.isoformat())
