"""DuckDB reference queries that fully recompute the incrementally maintained tables."""

from shelfcast.plans.features_sql import (
    DAILY_SALES,
    LAGGED_SALES_FEATURES,
    PRICE_SERIES_STATS,
)
from shelfcast.plans.ingest_sql import CSV_SALES_READ

WINNING_REVISIONS = """
SELECT store_id, sku_id, date, revision_id, revised_at, is_deleted,
       salable_status, stock_status, original_price
FROM price_revisions
QUALIFY row_number() OVER (
  PARTITION BY store_id, sku_id, date ORDER BY revised_at DESC, revision_id DESC) = 1
"""

UPSERT_PRICE_REVISIONS = f"""
SELECT DISTINCT *, NULL::BIGINT AS revision_id
FROM sku_price_and_status ANTI JOIN price_revisions USING (store_id, sku_id, date)
UNION ALL
SELECT store_id, sku_id, date, salable_status, stock_status, original_price, revision_id
FROM ({WINNING_REVISIONS}) WHERE NOT is_deleted
"""

REFRESH_PRICE_STATS = f"""
WITH revised AS ({UPSERT_PRICE_REVISIONS})
SELECT *, EXISTS (FROM price_revisions r WHERE r.store_id = s.store_id AND r.sku_id = s.sku_id)
          AS refreshed
FROM ({PRICE_SERIES_STATS.replace("sku_price_and_status", "revised")}) s
"""

MERGE_LATE_SALES = f"""
SELECT store_id, sku_id, date, channel,
       coalesce(sum(quantity), 0) AS quantity, count(line_id) AS late_lines
FROM (({DAILY_SALES}) UNION ALL BY NAME SELECT *, order_time::DATE AS date FROM ({CSV_SALES_READ}))
GROUP BY ALL
"""

APPEND_LAG_FEATURES = f"""
SELECT * FROM ({LAGGED_SALES_FEATURES}) WHERE date BETWEEN DATE '2023-09-01' AND DATE '2023-09-14'
"""
