"""Preprocessing jobs that materialize the staging tables and build the feature panel from them."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import PANEL_KEY, Period
from shelfcast.operators.demand import daily_sales
from shelfcast.operators.encodings import price_encodings
from shelfcast.operators.lags import extend_period_for_lookback
from shelfcast.operators.panel import (
    PANEL_SPARK_CONF,
    StageTables,
    feature_panel,
    merge_stages,
)
from shelfcast.operators.prices import build_price_features, price_runs
from shelfcast.operators.promotions import SLOTS, unslotted_promotions, widen_promotions
from shelfcast.packed import PackedRows
from shelfcast.plans.ingest import load_delivery
from shelfcast.session import (
    SHUFFLE_CLEANUP_KEY,
    with_shuffle_cleanup,
    get_partition_count,
    run_concurrently,
    clone_session,
)
from shelfcast.sources import schemas
from shelfcast.sources.deliveries import CurrentInputs, revised_shelf
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import MONTHLY, PartitionLayout, VersionedTable
from shelfcast.sources.workspace import Workspace

__all__ = [
    "prepare_prices",
    "prepare_promotions",
    "prepare_daily_sales",
    "merge_panel",
    "build_feature_panel",
    "refresh_feature_panel",
]

log = logging.getLogger(__name__)

# A task needs about 100 bytes per daily price row, and 100 more for its two compressed panel rows.
PRICED_DAYS_PER_TASK = 1_000_000


class PreparationPipeline:
    """Materializes the staging tables for one data directory, reusing those that are up to date.

    ``known`` filters input rows to a period, for point-in-time replay. ``slots`` is the number of
    concurrent promotions pivoted into columns. The large staging tables and the panel are
    partitioned by month, so a job that needs a few weeks reads only the matching partitions.
    """

    def __init__(
        self,
        inputs: Inputs,
        workspace: Workspace,
        known: Period = Period(),
        slots: int = SLOTS,
    ) -> None:
        self.inputs = inputs
        self.workspace = workspace.given(known)
        self.known = known
        self.slots = slots
        self._storing_runs = Lock()

    def based_on(self, *source_tables: str) -> Workspace:
        """Return a workspace whose results are invalidated by any change to ``source_tables``."""
        slots = self.slots if schemas.PROMOTIONS in source_tables else None
        return self.workspace.given(self.inputs.signature(*source_tables), slots)

    def products(self) -> VersionedTable:
        return self.based_on(schemas.PRODUCTS).ensure_table(
            "products", self.inputs.products
        )

    def price_runs(self) -> DataFrame:
        """Return the price history reduced to price changes, shared by two staging tables."""
        with self._storing_runs:
            workspace = self.based_on(schemas.PRICES)
            return workspace.stage(
                "price_runs",
                lambda: with_shuffle_cleanup(price_runs(self._dated(schemas.PRICES))),
            )

    def prices(self) -> VersionedTable:
        return self._stage(
            "prices", [schemas.PRICES], lambda: build_price_features(self.price_runs())
        )

    def encodings(self) -> VersionedTable:
        return self.based_on(schemas.PRICES, schemas.PRODUCTS).ensure_table(
            "encodings",
            lambda: price_encodings(self.price_runs(), self.inputs.products()),
        )

    def promotions(self) -> VersionedTable:
        """Pivot promotions, saving overflow rows to ``unslotted_promotions`` and logging a count."""
        promotions = self._dated(schemas.PROMOTIONS)
        pivot_promotions = partial(widen_promotions, promotions, self.slots)
        table = self._stage("promotions", [schemas.PROMOTIONS], pivot_promotions)
        overflow_rows = self.based_on(schemas.PROMOTIONS).stage(
            "unslotted_promotions",
            lambda: unslotted_promotions(promotions, table.read(), self.slots),
        )
        if overflow_count := overflow_rows.selectExpr("sum(copies)").first()[0]:
            path = self.workspace.location("unslotted_promotions")
            log.warning(
                "%d promotion rows found no slot; they are listed in %s",
                overflow_count,
                path,
            )
        return table

    def daily_sales(self) -> VersionedTable:
        aggregate_sales = partial(daily_sales, self.inputs.sales(), self.known)
        return self._stage("daily_sales", [schemas.SALES], aggregate_sales)

    def weather(self) -> VersionedTable:
        weather = self._dated(schemas.WEATHER)
        return self.based_on(schemas.WEATHER).ensure_table("weather", weather.distinct)

    def stored(
        self, spark: SparkSession, period: Period, *more: str
    ) -> dict[str, DataFrame]:
        """Read the five staging tables, plus any named in ``more``, for ``period`` via ``spark``."""

        def read_table(name: str) -> DataFrame:
            table = getattr(self, name)().through(spark)
            return (
                table.read()
                if name in ("products", "encodings")
                else table.during(period)
            )

        table_names = [*(field.name for field in fields(StageTables)), *more]
        return run_concurrently(
            self.inputs.spark, {name: partial(read_table, name) for name in table_names}
        )

    def for_panel(self, period: Period, *more: str) -> dict[str, DataFrame]:
        """Read the staging tables in a session tuned for the panel joins.

        The panel is far larger than its inputs, so shuffle partitions are sized by its row count.
        """
        panel_session = clone_session(self.inputs.spark, PANEL_SPARK_CONF)
        tables = self.stored(panel_session, period, *more)
        num_partitions = math.ceil(tables["prices"].count() / PRICED_DAYS_PER_TASK)
        panel_session.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_partitions, get_partition_count(panel_session)),
        )
        return tables

    def panel(self, period: Period = Period()) -> DataFrame:
        """Return the materialized feature panel, filtered to ``period``."""
        return self._by_month("panel", schemas.FEEDS, self.packed_panel).during(period)

    def panel_extract(
        self, period: Period = Period(), features: Sequence[str] = ()
    ) -> VersionedTable:
        """Materialize a subset of the panel, limited to ``period`` and optionally ``features``."""

        def build_extract() -> PackedRows:
            panel = self.packed_panel(period)
            return (
                panel.select(*PANEL_KEY, "quantity", *features) if features else panel
            )

        name = f"panel_extract_{self.workspace.given(period, features).basis[:12]}"
        return self._by_month(name, schemas.FEEDS, build_extract)

    def build_panel(self, period: Period = Period()) -> DataFrame:
        """Return ``packed_panel`` as a DataFrame that any Spark writer can write."""
        return self.packed_panel(period).frame()

    def packed_panel(self, period: Period = Period()) -> PackedRows:
        """Build the panel's query plan in a dedicated, tuned session.

        The result is meant to be written out, so shuffle files are removed right after execution.
        """
        tables = self.for_panel(extend_period_for_lookback(period), "encodings")
        encodings = tables.pop("encodings")
        encodings.sparkSession.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        return feature_panel(StageTables(**tables), encodings, period)

    def _stage(
        self, name: str, source_tables: Sequence[str], build_fn: Callable[[], DataFrame]
    ) -> VersionedTable:
        """Write a large staging table, then delete its shuffle files to free disk for the panel."""
        return self._by_month(
            name, source_tables, lambda: with_shuffle_cleanup(build_fn())
        )

    def _by_month(
        self,
        name: str,
        source_tables: Sequence[str],
        build_fn: Callable[[], DataFrame | PackedRows],
    ) -> VersionedTable:
        return self.based_on(*source_tables).ensure_table(
            name, build_fn, MONTHLY, gather=False
        )

    def _dated(self, table_name: str) -> DataFrame:
        return self.inputs.table(table_name).filter(self.known.holds())


def create_pipeline(
    spark: SparkSession, data_dir: str, work_dir: str | None, slots: int = SLOTS
) -> PreparationPipeline:
    return PreparationPipeline(
        Inputs(spark, data_dir), Workspace.open(spark, work_dir), slots=slots
    )


def apply_deliveries(
    base_pipeline: PreparationPipeline, delivery_id: str, layout: PartitionLayout
) -> PreparationPipeline:
    """Load the delivery and revisions, and return a pipeline over all data loaded so far.

    Its staging tables are written to ``current/``, leaving those of the initial run unchanged.
    """
    inputs = base_pipeline.inputs
    workspace = Workspace(base_pipeline.workspace.root)
    load_tasks = {
        "lines": partial(load_delivery, inputs, workspace, delivery_id),
        "shelf": partial(revised_shelf, inputs, workspace, layout),
    }
    current_inputs = CurrentInputs(
        inputs, workspace, run_concurrently(inputs.spark, load_tasks)["shelf"]
    )
    return PreparationPipeline(
        current_inputs, workspace.inside("current"), slots=base_pipeline.slots
    )


def prepare_prices(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Materialize daily price features from the sparse price history."""
    return create_pipeline(spark, data_dir, work_dir).prices().read()


def prepare_promotions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """Pivot concurrent promotions into a table with one row per store, SKU, day and channel.

    Rows beyond the ``slots`` limit are saved to ``unslotted_promotions``, and their count is logged.
    """
    return create_pipeline(spark, data_dir, work_dir, slots).promotions().read()


def prepare_daily_sales(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Aggregate order lines into a table of daily demand per store, SKU and channel."""
    return create_pipeline(spark, data_dir, work_dir).daily_sales().read()


def merge_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """Write the five staging tables and join them into a daily panel per store, SKU and channel.

    Rows of a store-SKU pair are shuffled together, since they are nearly identical and compress
    well. This requires the panel's Spark config, so the result is bound to the tuned session.
    """
    pipeline = create_pipeline(spark, data_dir, work_dir, slots)
    return merge_stages(StageTables(**pipeline.for_panel(Period()))).frame()


def build_feature_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """Materialize the training panel: date, quantity and 113 features."""
    return create_pipeline(spark, data_dir, work_dir, slots).panel()


def refresh_feature_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    slots: int = SLOTS,
    delivery_id: str = "",
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Materialize the panel with all deliveries and price revisions so far applied.

    Delivered order lines and promotions are appended to the base tables. Products, prices and
    weather are upserted by key, and revisions take precedence over all other prices. A single new
    price affects the chain-wide encodings, so the panel is fully rebuilt.
    """
    base_pipeline = create_pipeline(spark, data_dir, work_dir, slots)
    return apply_deliveries(base_pipeline, delivery_id, layout).panel()
