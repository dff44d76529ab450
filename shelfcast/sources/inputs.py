"""Read Parquet or CSV input tables from a data directory, using explicit schemas."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfcast.sources import schemas
from shelfcast.sources.delivered_files import read_delivered_lines
from shelfcast.sources.files import SharedPath

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

_DELIVERY_DIR = "delivery"
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd[ HH:mm:ss]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def configure_reader(reader: Reader, name: str, path: str) -> Reader:
    """Configure a reader for the input ``name``: CSV if ``path`` ends in ``.csv``, else Parquet.

    CSV reads fail fast on a mismatched header or malformed field. Deliveries that may contain bad
    records go through ``shelfcast.operators.delivery``, which quarantines them.
    """
    reader = reader.schema(schemas.SCHEMAS[name])
    if path.endswith(".csv"):
        return reader.format("csv").options(**_CSV_OPTIONS)
    return reader.format("parquet")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the input table ``name`` from a file or directory."""
    return configure_reader(spark.read, name, path).load(path)


class Inputs:
    """A directory containing each input table as ``<name>.parquet`` or ``<name>.csv``.

    Delivered lines may be supplied as raw files in ``delivery/`` instead of as a table.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def locate(self, name: str) -> SharedPath:
        candidates = [f"{name}.parquet", f"{name}.csv"]
        if name == schemas.DELIVERY:
            candidates.append(_DELIVERY_DIR)
        for candidate in candidates:
            path = SharedPath(self.spark, f"{self.data_dir}/{candidate}")
            if path.exists():
                return path
        raise FileNotFoundError(
            f"{self.data_dir} holds neither {name}.parquet nor {name}.csv"
        )

    def signature(self, *names: str) -> list[str]:
        """Return fingerprints of the named tables, used to detect stale results."""
        return [self.locate(name).signature() for name in names]

    def table(self, name: str) -> DataFrame:
        path = self.locate(name)
        if path.location.endswith(f"/{_DELIVERY_DIR}"):
            return read_delivered_lines(path)
        return read_table(self.spark, name, path.location)

    def products(self) -> DataFrame:
        return self.table(schemas.PRODUCTS)

    def prices(self) -> DataFrame:
        return self.table(schemas.PRICES)

    def promotions(self) -> DataFrame:
        return self.table(schemas.PROMOTIONS)

    def sales(self) -> DataFrame:
        return self.table(schemas.SALES)

    def weather(self) -> DataFrame:
        return self.table(schemas.WEATHER)

    def forecasts(self) -> DataFrame:
        return self.table(schemas.FORECASTS)

    def revisions(self) -> DataFrame:
        return self.table(schemas.REVISIONS)

    def delivery(self) -> DataFrame:
        return self.table(schemas.DELIVERY)
