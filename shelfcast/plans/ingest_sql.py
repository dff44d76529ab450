"""DuckDB SQL equivalents of the CSV ingestion jobs and input data quality checks."""

from shelfcast.sources.schemas import FEEDS, SCHEMAS

_KEYS = (
    "store_id",
    "sku_id",
    "order_id",
    "promotion_id",
    "date",
    "order_time",
    "channel",
)
_TYPES = {
    "int": ("INT", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"),
}


def _get_field_specs(feed: str) -> list[tuple[str, str, str, str]]:
    """Return the name, raw cell expression, SQL type and validation regex of each field."""
    return [
        (field.name, f"cells[{position}]", *_TYPES[field.dataType.simpleString()])
        for position, field in enumerate(SCHEMAS[feed], 1)
    ]


def _outcome_case_sql(feed: str) -> str:
    matches_schema = " AND ".join(
        f"({cell} = '' OR regexp_full_match({cell}, '{pattern}')"
        f" AND isfinite(TRY_CAST({cell} AS {sql_type})))"
        for _, cell, sql_type, pattern in _get_field_specs(feed)
    )
    has_missing_key = " OR ".join(
        f"{cell} = ''" for name, cell, _, _ in _get_field_specs(feed) if name in _KEYS
    )
    return (
        f"WHEN feed = '{feed}' AND len(cells) = {len(SCHEMAS[feed])} AND {matches_schema} "
        f"THEN if({has_missing_key}, 'missing_key', 'accepted')"
    )


# Splitting on every comma is safe: no valid value contains one, so a quoted comma is malformed.
_VALIDATED_LINES = rf"""
SELECT *, CASE WHEN line_no = 1 OR raw_line IS NULL OR regexp_full_match(raw_line, '[\s\pZ]*')
               THEN 'skipped' {" ".join(map(_outcome_case_sql, FEEDS))} ELSE 'malformed' END AS outcome
FROM (
  SELECT *, [trim(regexp_replace(trim(cell, ' ' || chr(13)), '^"(.*)"$', '\1'), ' ' || chr(13))
             FOR cell IN string_split(raw_line, ',')] AS cells
  FROM csv_lines
)
"""


def accepted_lines_sql(feed: str) -> str:
    select_list = ", ".join(
        f"TRY_CAST({cell} AS {sql_type}) AS {name}"
        for name, cell, sql_type, _ in _get_field_specs(feed)
    )
    return f"""
    SELECT line_id, {select_list} FROM ({_VALIDATED_LINES}) WHERE feed = '{feed}' AND outcome = 'accepted'
    """


CSV_DELIVERY_LOAD = f"""
SELECT feed, file_name, count(*) AS line_count,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM ({_VALIDATED_LINES}) GROUP BY ALL
"""

CSV_QUARANTINE = f"""
SELECT line_id, feed, file_name, line_no, raw_line, outcome AS reason
FROM ({_VALIDATED_LINES}) WHERE outcome IN ('malformed', 'missing_key')
"""

CSV_SALES_READ = accepted_lines_sql("sku_sales")

CSV_PRICES_READ = f"""
SELECT store_id, sku_id, date,
       last(salable_status ORDER BY line_id) AS salable_status,
       last(stock_status ORDER BY line_id) AS stock_status,
       last(original_price ORDER BY line_id) AS original_price,
       count(*) AS copies,
       count(DISTINCT [salable_status, stock_status, original_price]) > 1 AS conflicting
FROM ({accepted_lines_sql("sku_price_and_status")}) GROUP BY store_id, sku_id, date
"""

_UNKNOWN_SKU = "sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_info)"
_ROW_CHECKS = (
    (
        "sku_info",
        "missing_code",
        "item_first_cate_cd IS NULL OR item_second_cate_cd IS NULL"
        " OR item_third_cate_cd IS NULL OR brand_code IS NULL",
    ),
    ("sku_price_and_status", "unknown_sku", _UNKNOWN_SKU),
    ("sku_price_and_status", "bad_price", "coalesce(original_price, 0) <= 0"),
    ("sku_prom", "unknown_sku", _UNKNOWN_SKU),
    ("sku_prom", "overrun", "curr_day > total_days"),
    ("sku_sales", "unknown_sku", _UNKNOWN_SKU),
    (
        "sku_sales",
        "missing_key",
        "sku_id IS NULL OR order_time IS NULL OR channel IS NULL",
    ),
    ("sku_sales", "bad_channel", "channel != 1 AND channel != 2"),
    ("sku_sales", "bad_quantity", "coalesce(quantity, 0) <= 0"),
    (
        "store_weather",
        "missing_value",
        "weather_type + min_temperature + max_temperature IS NULL",
    ),
    ("store_weather", "inverted", "min_temperature > max_temperature"),
)
_FAILING_ROWS = [
    *[
        (table, check, f"FROM {table} WHERE {predicate}")
        for table, check, predicate in _ROW_CHECKS
    ],
    *[
        (table, "repeated", f"FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table}")
        for table in FEEDS[1:]
    ],
]

INPUT_QUALITY_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name,
    (SELECT count(*) FROM {table}) AS rows_checked, count(*) AS rows_failed FROM ({failing_rows_sql})"""
    for table, check, failing_rows_sql in _FAILING_ROWS
)

_NARROWEST_TYPE = """
CASE WHEN min(v) > -128 AND max(v) < 127 THEN 'tinyint'
     WHEN min(v) > -32768 AND max(v) < 32767 THEN 'smallint'
     WHEN min(v) > -2147483648 AND max(v) < 2147483647 THEN 'int' ELSE 'bigint' END
"""

NARROW_NUMERIC_TYPES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
    min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value,
    {"'double'" if sql_type == "DOUBLE" else _NARROWEST_TYPE} AS narrow_type
    FROM (SELECT {name} AS v FROM {table})"""
    for table in FEEDS
    for name, _, sql_type, _ in _get_field_specs(table)
    if sql_type in ("INT", "BIGINT", "DOUBLE")
)
