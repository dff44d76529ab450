"""Test data builders. All rows, including the malformed CSV lines, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.domain import ENSEMBLE_MEMBERS
from shelfcast.sources.schemas import SCHEMAS


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day number, where day 1 is 2023-01-01."""
    return date(2023, 1, 1) + timedelta(day_of_year - 1)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, where ``schema`` is an input table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def values(df: DataFrame, *columns: str, by: Sequence[str] = ("date",)) -> list:
    """Collect ``columns`` sorted on ``by``, as scalars for one column or tuples for several."""
    rows = df.orderBy(*by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_delivery_lines(
    feed: str, texts: Iterable[str | None], first_id: int = 1, name: str = ""
) -> list:
    """Build the ``csv_lines`` rows for one delivered file: a header followed by ``texts``."""
    lines = enumerate(["header", *texts])
    return [
        (first_id + i, feed, name or f"{feed}.csv", i + 1, text) for i, text in lines
    ]


def make_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate a small retail dataset covering input edge cases, duplicates and key skew."""
    rng = random.Random(seed)
    stores, skus = [-1, 2, 2**40], [0, 1, 2, 3, 2**35]
    store_skus = [(store, sku) for store in stores for sku in [*skus, 99]]

    def random_date(start_date: date = date(2023, 7, 20), num_days: int = 65) -> date:
        return start_date + timedelta(rng.randrange(num_days))

    def random_timestamp(dt: date) -> datetime:
        return datetime.combine(
            dt, rng.choice([time(0), time(2, 30), time(2, 30, 1), time.max])
        )

    def random_status_and_price() -> tuple:
        price = rng.choice([None, 0.0, -2.0, 2.0, 9.9, 9.9, 9.9, 12.5, 990.0])
        return rng.choice([None, 0, 1]), rng.choice([None, 0, 0, 1, 1, 1, 2]), price

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    price_status = [
        (7, 1, date(2023, 8, 10), 1, 0, 4.0),
        (7, 2, date(2023, 9, 20), 1, 1, None),
    ]
    price_status += [
        (7, 3, dt, 1, 1, 0.1) for dt in (date(2022, 8, 1), date(2024, 3, 1))
    ]
    for store_sku in store_skus[1:]:
        start_date = rng.choice(
            [date(2022, 8, 20), date(2023, 3, 1), date(2023, 7, 25)]
        )
        num_days = (
            rng.choice([date(2023, 8, 3), date(2023, 8, 12), date(2023, 9, 25)])
            - start_date
        ).days
        dates = sorted(
            {
                random_date(start_date, num_days)
                for _ in range(rng.choice([2, 3, 40, 40]))
            }
        )
        price_status += [(*store_sku, dt, *random_status_and_price()) for dt in dates]

    sales = [
        (1, 2, 1, datetime(2023, 8, 5, 12), 1.0, 2),
        (2, 8, None, None, None, None),
    ]
    sales += [(3, 7, 3, datetime(2023, 3, 12, 2, 30), 1.0, 1)]
    for _ in range(4000):
        dt = rng.choice(
            [random_date(), random_date(), random_date(date(2022, 8, 1), 420)]
        )
        sales.append(
            (
                rng.randrange(300),
                rng.choice([*stores, 7]),
                rng.choice([*skus, 99, None]),
                rng.choice([None, *[random_timestamp(dt)] * 20]),
                rng.choice([None, 0.0, -1.0, -3.0, 0.375, 1.0, 1.0, 2.0, 5.0, 64.0]),
                rng.choice([None, 0, 3, 1, 1, 1, 2, 2, 2]),
            )
        )

    promotions = []
    for _ in range(400):
        key = (*rng.choice(store_skus), random_date())
        channel = rng.choice([1, 1, 2, 2, 3])
        for _ in range(rng.choice([1, 1, 2, 3, 6])):
            counts = [rng.choice([None, 0, 1, 5]) for _ in range(3)]
            amounts = [rng.choice([None, -1.0, 0.25]) for _ in range(2)]
            promotions.append(
                (*key, rng.choice([-5, 0, 3 * 10**9]), *counts, *amounts, channel)
            )

    weather = [
        (
            store,
            dt,
            rng.choice([None, 1, 4]),
            *rng.choices([None, -3.0, 10.0, 28.0], k=2),
        )
        for store in stores[:2]
        for dt in sorted({random_date() for _ in range(60)})
    ]

    forecasts = [(9, 1, date(2023, 8, 5), 1, "All", 3.0)]
    for key in sorted(
        {
            (*rng.choice(store_skus), random_date(date(2023, 8, 2), 18))
            for _ in range(500)
        }
    ):
        for channel in rng.choice([[1], [2], [1, 2], [1, 2], [1, 2], [1, 2, 3]]):
            base_quantity = rng.choice([-1, 0, 0.01, 1, 1, 3, 40])
            for model in (*ENSEMBLE_MEMBERS, "all ", "ensemble"):
                if rng.random() < 0.97:
                    quantity = (
                        None
                        if rng.random() < 0.02
                        else base_quantity * rng.uniform(0.5, 1.5)
                    )
                    forecasts.append((*key, channel, model, quantity))

    revisions = [
        (0, 7, 1, date(2023, 8, 10), None, None, None, True, datetime(2023, 9, 1))
    ]
    target_keys = [row[:3] for row in rng.sample(price_status[4:60], 20)]
    target_keys += [
        (*rng.choice([*store_skus[:6], (11, 1)]), random_date()) for _ in range(25)
    ]
    for revision_id in rng.sample(range(1, 1000), 150):
        revised_at = random_timestamp(random_date(num_days=2))
        revisions.append(
            (
                revision_id,
                *rng.choice(target_keys),
                *random_status_and_price(),
                rng.random() < 0.3,
                revised_at,
            )
        )

    literals_by_type = {
        "bigint": (["1", "2", "+2", "007"], ["9223372036854775808", "1.0", "٣", "1 2"]),
        "int": (["1", "-2"], ["2147483648", "one", '"1', "1e1"]),
        "double": (
            ["1", "-2.5", ".5", "3.", "1e2"],
            ["NaN", "Infinity", "1e999", "1d", '"1,5"'],
        ),
        "date": (
            ["2023-09-15", "2024-02-29"],
            ["2023-02-29", "2023-9-15", "2023-09-15 00:00:00"],
        ),
        "timestamp_ntz": (
            ["2023-08-05 12:00:00", "2023-03-12 02:30:00", "2021-01-01 23:59:59"],
            [
                "2023-08-05",
                "2023-08-05T12:00:00",
                "2023-08-05 24:00:00",
                "2023-04-31 12:00:00",
            ],
        ),
    }
    lines = make_delivery_lines("SKU_INFO", ["1,1,1,1,1", None])
    for feed in list(SCHEMAS)[:5]:
        texts = [None, "", " \t\r", ",".join(SCHEMAS[feed].names), "1;" * 20_000]
        for _ in range(150):
            cells = []
            for field in SCHEMAS[feed]:
                valid, invalid = literals_by_type[field.dataType.simpleString()]
                value = rng.choice(rng.choices([valid, invalid, [""]], [18, 1, 1])[0])
                cells.append(
                    rng.choice(["{}", "{}", '"{}"', "  {} ", ' "{}"\r']).format(value)
                )
            texts.append(
                ",".join(rng.choices([cells, cells[1:], [*cells, ""]], [18, 1, 1])[0])
            )
        lines += make_delivery_lines(feed, add_duplicates(texts[::-1]), len(lines) + 1)

    return {
        "sku_info": [
            (sku, *rng.choices([None, 0, 5, 127], k=4)) for sku in [*skus, 50]
        ],
        "sku_price_and_status": add_duplicates(price_status),
        "sku_prom": add_duplicates(promotions),
        "sku_sales": add_duplicates(sales),
        "store_weather": add_duplicates(weather),
        "forecast_archive": add_duplicates(forecasts[::-1]),
        "price_revisions": add_duplicates(revisions),
        "csv_lines": lines,
    }
