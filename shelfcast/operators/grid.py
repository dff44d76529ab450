"""The store-SKU-date grid that a plan covers. Most of its cells have no stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, struct

from shelfcast.domain import (
    CHANNELS,
    IN_STORE,
    ONLINE,
    STORE_SKU_DATE_KEY,
    PANEL_KEY,
    STORE_DATE_KEY,
    Period,
)
from shelfcast.functions.formulas import to_aliased_columns
from shelfcast.session import create_summary_df

# Catalogues with up to this many SKUs are inlined in the query as literals; larger ones are joined.
MAX_BROADCAST_SKUS = 100_000


def _ids(df: DataFrame, column: str, extra_ids: Sequence[int]) -> DataFrame:
    ids = df.select(column)
    if extra_ids:
        ids = ids.union(
            create_summary_df(df.sparkSession, list(zip(extra_ids)), f"{column} long")
        )
    return ids.distinct()


class PlanGrid:
    """The Cartesian product of stores, SKUs and the dates in ``period``.

    IDs come from ``stores`` and ``products``, plus any extra IDs passed in. Planning runs on the
    sparse output of ``cells``, and ``complete`` fills in the empty cells afterwards.
    """

    def __init__(
        self,
        stores: DataFrame,
        products: DataFrame,
        period: Period,
        extra_store_ids: Sequence[int] = (),
        extra_sku_ids: Sequence[int] = (),
    ) -> None:
        self._period = period
        last_day = f"date_sub(DATE '{period.end}', 1)"
        dates_expr = f"explode(sequence(DATE '{period.start}', {last_day})) AS date"
        self._store_days = _ids(stores, "store_id", extra_store_ids).selectExpr(
            "*", dates_expr
        )
        self._skus = _ids(products, "sku_id", extra_sku_ids)
        first_sku_ids = (
            self._skus.orderBy("sku_id")
            .limit(MAX_BROADCAST_SKUS + 1)
            .toArrow()[0]
            .to_pylist()
        )
        self._first_sku = first_sku_ids[0] if first_sku_ids else None
        self._catalogue = (
            first_sku_ids if len(first_sku_ids) <= MAX_BROADCAST_SKUS else None
        )

    def covered(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose date and SKU are in the grid."""
        df = df.filter(self._period.holds())
        if self._catalogue is None:
            return df.join(self._skus, "sku_id", "left_semi")
        return df.filter(
            f"sku_id IN ({', '.join(map(str, self._catalogue)) or 'NULL'})"
        )

    def of_its_stores(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose store and date are in the grid."""
        return df.join(self._store_days, STORE_DATE_KEY, "left_semi")

    def cells(self, stock: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Pivot ``stock`` by channel into sparse grid cells with front and back stock columns.

        ``stock`` must contain only the grid's stores; dates and SKUs outside the grid are dropped.
        Each column in ``carry`` is pivoted to ``<name>_1`` and ``<name>_2``, one per channel. The
        first SKU's cell is always included, so that no store-day is missing. The result is
        partitioned by store and date.
        """

        def channel_value_sql(name: str, channel: int) -> str:
            return f"max(if(channel = {channel}, {name}, NULL))"

        pivot_exprs = {
            f"{name}_{c}": channel_value_sql(name, c)
            for name in carry
            for c in CHANNELS
        }
        pivot_exprs["x_k"] = f"coalesce({channel_value_sql('stock', IN_STORE)}, 0)"
        pivot_exprs["x_m"] = f"coalesce({channel_value_sql('stock', ONLINE)}, 0)"
        return (
            self._store_days.withColumn("sku_id", lit(self._first_sku).cast("long"))
            .filter("sku_id IS NOT NULL")
            .unionByName(self.covered(stock).select(*PANEL_KEY, "stock", *carry), True)
            .repartition(*STORE_DATE_KEY)
            .groupBy(*STORE_SKU_DATE_KEY)
            .agg(*to_aliased_columns(**pivot_exprs))
        )

    def complete(self, cells: DataFrame) -> DataFrame:
        """Densify the grid by adding missing cells with zero stock and nulls in all other columns.

        Missing cells are generated per store-day from the catalogue to avoid shuffling them.
        """
        if self._catalogue is None:
            dense_df = self._store_days.crossJoin(self._skus).join(
                cells, STORE_SKU_DATE_KEY, "left"
            )
            return dense_df.select(*cells.columns).fillna(0, ["x_k", "x_m"])
        cell_cols = [name for name in cells.columns if name not in STORE_DATE_KEY]
        defaults = dict.fromkeys(cell_cols, "NULL") | {
            "sku_id": "sku",
            "x_k": "0",
            "x_m": "0",
        }
        empty_cell = f"struct({', '.join(f'{value} AS {name}' for name, value in defaults.items())})"
        missing_skus = f"array_except(from_json('{self._catalogue}', 'array<bigint>'), cells.sku_id)"
        all_cells = (
            f"inline(concat(cells, transform({missing_skus}, sku -> {empty_cell})))"
        )
        store_days = cells.groupBy(*STORE_DATE_KEY).agg(
            collect_list(struct(*cell_cols)).alias("cells")
        )
        return store_days.selectExpr(*STORE_DATE_KEY, all_cells).select(*cells.columns)
