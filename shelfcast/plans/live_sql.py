"""Batch DuckDB reference queries for the expected final state of the streaming tables."""

from shelfcast.plans.evaluation_sql import SCORED_FORECASTS
from shelfcast.plans.maintenance_sql import WINNING_REVISIONS
from shelfcast.plans.stocking_sql import PLAN_FROM_FORECASTS

STREAM_DAILY_SALES = """
SELECT store_id, sku_id, order_time::DATE AS date, channel, coalesce(sum(quantity), 0) AS quantity,
       count(*) AS line_count, max(order_time) AS last_order_time
FROM sku_sales
WHERE sku_id IS NOT NULL AND order_time IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
"""

STREAM_TRAILING_DEMAND = """
SELECT store_id, sku_id, channel, window_end, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(quantity), 0) / 7 AS daily_mean, count(*) AS line_count
FROM (SELECT *, order_time::DATE + unnest(range(7))::INT AS window_end FROM sku_sales
      WHERE sku_id IS NOT NULL AND order_time IS NOT NULL AND channel IN (1, 2))
GROUP BY ALL
"""

STREAM_PRICE_REVISIONS = WINNING_REVISIONS

STREAM_SELLOUT_ALERTS = f"""
SELECT store_id, sku_id, date, stock, sum(quantity) AS quantity, sold_out_at,
       count(*) FILTER (order_time > sold_out_at) AS lines_after
FROM (
  SELECT *, min(order_time) FILTER (so_far >= stock) OVER (PARTITION BY store_id, sku_id, date)
            AS sold_out_at
  FROM (
    SELECT *, x_k + x_m AS stock,
           sum(quantity) OVER (PARTITION BY store_id, sku_id, date ORDER BY order_time) AS so_far
    FROM (SELECT *, order_time::DATE AS date FROM sku_sales)
    JOIN ({PLAN_FROM_FORECASTS}) USING (store_id, sku_id, date)
    WHERE channel IN (1, 2) AND quantity > 0 AND x_k + x_m > 0
  )
)
WHERE sold_out_at IS NOT NULL
GROUP BY ALL
"""

STREAM_FORECAST_ERROR = f"""
SELECT store_id, date, channel, count(*) AS forecasts, sum(quantity) AS forecast_total,
       sum(actual) AS actual_total, sqrt(avg(error * error)) AS rmse
FROM ({SCORED_FORECASTS}) WHERE model = 'ensemble' GROUP BY ALL
"""
