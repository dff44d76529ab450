"""DuckDB reference queries for the staging tables and the feature panel."""

from shelfcast.plans.features_sql import (
    CALENDAR_FEATURES,
    DAILY_SALES,
    LAGGED_SALES_FEATURES,
    PRICE_ENCODINGS,
    PRICE_RATIOS,
    PRICE_SERIES_STATS,
    SKUS_PER_PRICE_POINT,
)
from shelfcast.plans.ingest_sql import accepted_lines_sql
from shelfcast.plans.maintenance_sql import UPSERT_PRICE_REVISIONS

PREPARE_DAILY_SALES = DAILY_SALES

PREPARE_PRICES = f"""
SELECT store_id, sku_id, date, original_price,
       stats.* EXCLUDE (store_id, sku_id, day_count, price_nunique),
       price_norm, price_nunique, sku_nunique, price_momentum,
       year(date)::INT AS year, month(date)::INT AS month, price_momentum_m, price_momentum_y
FROM ({PRICE_RATIOS})
JOIN ({PRICE_SERIES_STATS}) stats USING (store_id, sku_id)
LEFT JOIN ({SKUS_PER_PRICE_POINT}) USING (store_id, original_price)
"""

_FIELDS = (
    "promotion_id",
    "curr_day",
    "total_days",
    "promotion_type",
    "threshold",
    "discount_off",
)
_SLOTS = ",\n".join(
    f"if(len(ordered) > {slot}, ordered[{slot + 1}].{field}, 0) AS {field}_{slot}"
    for field in _FIELDS
    for slot in range(3)
)

PREPARE_PROMOTIONS = f"""
SELECT store_id, sku_id, date, channel, {_SLOTS}, greatest(len(ordered) - 3, 0) AS overflow_rows
FROM (
  SELECT store_id, sku_id, date, channel,
         list(p ORDER BY {", ".join(f"{field} NULLS LAST" for field in _FIELDS)}) AS ordered
  FROM sku_prom p GROUP BY ALL
)
"""

MERGE_PANEL = f"""
SELECT store_id, sku_id, date, channel,
       coalesce(COLUMNS(* EXCLUDE (store_id, sku_id, date, channel)), 0)
FROM (
  SELECT * EXCLUDE (overflow_rows)
  FROM (SELECT *, unnest([1, 2]) AS channel FROM ({PREPARE_PRICES}))
  LEFT JOIN sku_info USING (sku_id)
  LEFT JOIN (SELECT DISTINCT * FROM store_weather) USING (store_id, date)
  LEFT JOIN ({DAILY_SALES}) USING (store_id, sku_id, date, channel)
  LEFT JOIN ({PREPARE_PROMOTIONS}) USING (store_id, sku_id, date, channel)
)
"""

BUILD_FEATURE_PANEL = f"""
SELECT *
FROM ({MERGE_PANEL})
JOIN ({LAGGED_SALES_FEATURES}) USING (store_id, sku_id, date, channel)
JOIN ({PRICE_ENCODINGS}) USING (store_id, sku_id, channel)
JOIN (SELECT * EXCLUDE (year, month) FROM ({CALENDAR_FEATURES})) USING (date)
"""


def _upsert_delivery_sql(feed: str, merge_key: str = "") -> str:
    delivered_sql = f"SELECT * EXCLUDE (line_id) FROM ({accepted_lines_sql(feed)})"
    if not merge_key:
        return f"FROM main.{feed} UNION ALL {delivered_sql}"
    latest_sql = f"{delivered_sql} QUALIFY line_id = max(line_id) OVER (PARTITION BY {merge_key})"
    return f"FROM main.{feed} ANTI JOIN ({delivered_sql}) USING ({merge_key}) UNION ALL ({latest_sql})"


REFRESH_FEATURE_PANEL = f"""
WITH shelf AS ({_upsert_delivery_sql("sku_price_and_status", "store_id, sku_id, date")}),
sku_price_and_status AS (
  SELECT * EXCLUDE (revision_id)
  FROM ({UPSERT_PRICE_REVISIONS.replace("sku_price_and_status", "shelf")})
),
sku_info AS ({_upsert_delivery_sql("sku_info", "sku_id")}),
store_weather AS ({_upsert_delivery_sql("store_weather", "store_id, date")}),
sku_prom AS ({_upsert_delivery_sql("sku_prom")}),
sku_sales AS ({_upsert_delivery_sql("sku_sales")})
{BUILD_FEATURE_PANEL}
"""
