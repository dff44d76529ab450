"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRODUCTS = "sku_info"
PRICES = "sku_price_and_status"
PROMOTIONS = "sku_prom"
SALES = "sku_sales"
WEATHER = "store_weather"
FORECASTS = "forecast_archive"
REVISIONS = "price_revisions"
DELIVERY = "csv_lines"

# The five tables that stores deliver, used as forecast inputs.
FEEDS = (PRODUCTS, PRICES, PROMOTIONS, SALES, WEATHER)

SCHEMAS = {
    PRODUCTS: _build_schema(
        sku_id=LongType(),
        item_first_cate_cd=IntegerType(),
        item_second_cate_cd=IntegerType(),
        item_third_cate_cd=IntegerType(),
        brand_code=IntegerType(),
    ),
    PRICES: _build_schema(
        store_id=LongType(),
        sku_id=LongType(),
        date=DateType(),
        salable_status=IntegerType(),
        stock_status=IntegerType(),
        original_price=DoubleType(),
    ),
    PROMOTIONS: _build_schema(
        store_id=LongType(),
        sku_id=LongType(),
        date=DateType(),
        promotion_id=LongType(),
        curr_day=IntegerType(),
        total_days=IntegerType(),
        promotion_type=IntegerType(),
        threshold=DoubleType(),
        discount_off=DoubleType(),
        channel=IntegerType(),
    ),
    SALES: _build_schema(
        order_id=LongType(),
        store_id=LongType(),
        sku_id=LongType(),
        order_time=TimestampNTZType(),
        quantity=DoubleType(),
        channel=IntegerType(),
    ),
    WEATHER: _build_schema(
        store_id=LongType(),
        date=DateType(),
        weather_type=IntegerType(),
        min_temperature=DoubleType(),
        max_temperature=DoubleType(),
    ),
    FORECASTS: _build_schema(
        store_id=LongType(),
        sku_id=LongType(),
        date=DateType(),
        channel=IntegerType(),
        model=StringType(),
        quantity=DoubleType(),
    ),
    REVISIONS: _build_schema(
        revision_id=LongType(),
        store_id=LongType(),
        sku_id=LongType(),
        date=DateType(),
        salable_status=IntegerType(),
        stock_status=IntegerType(),
        original_price=DoubleType(),
        is_deleted=BooleanType(),
        revised_at=TimestampNTZType(),
    ),
    DELIVERY: _build_schema(
        line_id=LongType(),
        feed=StringType(),
        file_name=StringType(),
        line_no=IntegerType(),
        raw_line=StringType(),
    ),
}
