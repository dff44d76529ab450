"""DuckDB SQL equivalents of the exploratory reports, computed over dense daily series."""

from shelfcast.plans.features_sql import DEMAND_GRID, PAIR_SPANS, PRICE_FILL_DAILY

_HISTORY = f"SELECT * FROM ({DEMAND_GRID}) WHERE date < DATE '2023-09-01'"

PROMOTION_OVERLAP = """
SELECT slots_needed, distinct_promotions, count(*) AS key_count,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT count(*) AS slots_needed, count(DISTINCT promotion_id) AS distinct_promotions
      FROM sku_prom GROUP BY store_id, sku_id, date, channel)
GROUP BY slots_needed, distinct_promotions
"""

LAUNCH_AGE_PROFILE = f"""
SELECT (30 * floor((DATE '2023-09-01' - first_date) / 30))::INT AS age_from,
       count(*) AS pair_count, count(DISTINCT sku_id) AS sku_count,
       count(*) / sum(count(*)) OVER () AS share
FROM ({PAIR_SPANS}) GROUP BY age_from
"""

_SPANS = "\nUNION ALL\n".join(
    f"""SELECT '{span}' AS span, count(*) AS row_count,
    count(DISTINCT (store_id, sku_id, channel)) AS series_count,
    count(*) FILTER (quantity = 0) AS zero_rows, count(*) FILTER (quantity < 0) AS negative_rows,
    coalesce(sum(quantity), 0) AS quantity, min(date) AS first_date, max(date) AS last_date
    FROM grid WHERE date {date_filter}"""
    for span, date_filter in (
        ("partial_30", "BETWEEN '2023-08-01' AND '2023-08-31'"),
        ("partial_90", "BETWEEN '2023-06-01' AND '2023-08-31'"),
        ("partial_365", "BETWEEN '2022-09-01' AND '2023-08-31'"),
        ("all", "< '2023-09-01'"),
        ("validation", "< '2022-09-01'"),
        ("horizon", ">= '2023-09-01'"),
    )
)

TRAINING_SPAN_SPLIT = f"WITH grid AS ({DEMAND_GRID}) {_SPANS}"

SALES_PANEL_RECONCILIATION = f"""
SELECT store_id,
       CASE WHEN sku_id IS NULL OR order_time IS NULL OR channel IS NULL THEN 'missing_key'
            WHEN channel NOT IN (1, 2) THEN 'other_channel'
            WHEN first_date IS NULL THEN 'never_priced'
            WHEN order_time::DATE < first_date THEN 'before_first_price'
            WHEN order_time::DATE > last_date THEN 'after_last_price'
            ELSE 'in_panel' END AS outcome,
       count(*) AS line_count, coalesce(sum(quantity), 0) AS quantity
FROM sku_sales LEFT JOIN ({PAIR_SPANS}) USING (store_id, sku_id)
GROUP BY ALL
"""

STOCKOUT_SPELLS = f"""
WITH days AS (
  SELECT store_id, sku_id, date, stock_status, sum(quantity) AS sold
  FROM ({PRICE_FILL_DAILY}) JOIN ({DEMAND_GRID}) USING (store_id, sku_id, date) GROUP BY ALL
), spells AS (
  SELECT store_id, sku_id, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
         sum(sold) AS quantity
  FROM (SELECT *, date - row_number() OVER (PARTITION BY store_id, sku_id ORDER BY date)::INT AS run
        FROM days WHERE stock_status = 0)
  GROUP BY store_id, sku_id, run
)
SELECT store_id, sku_id, start_date, end_date, day_count, end_date = last_date AS ongoing, quantity,
       (SELECT avg(sold) FROM days d
        WHERE d.store_id = s.store_id AND d.sku_id = s.sku_id AND d.stock_status = 1
          AND d.date BETWEEN s.start_date - 28 AND s.start_date - 1) AS prior_daily_mean
FROM spells s JOIN ({PAIR_SPANS}) USING (store_id, sku_id)
"""

PROMOTION_LIFT = f"""
WITH history AS ({_HISTORY}), baselines AS (
  SELECT store_id, sku_id, channel, avg(quantity) AS baseline
  FROM history ANTI JOIN sku_prom USING (store_id, sku_id, date, channel) GROUP BY ALL
)
SELECT promotion_type, channel, count(*) AS promoted_days, sum(quantity) AS quantity,
       sum(baseline) AS baseline_quantity,
       if(sum(baseline) > 0, sum(quantity) / sum(baseline), NULL) AS lift
FROM history
JOIN baselines USING (store_id, sku_id, channel)
JOIN (SELECT DISTINCT store_id, sku_id, date, channel, coalesce(promotion_type, 0) AS promotion_type
      FROM sku_prom) USING (store_id, sku_id, date, channel)
GROUP BY ALL
"""

WEATHER_DEMAND_PROFILE = f"""
SELECT coalesce(item_first_cate_cd, 0) AS item_first_cate_cd, channel,
       coalesce(weather_type, 0) AS weather_type,
       CASE WHEN max_temperature IS NULL THEN 'unknown' WHEN max_temperature < 10 THEN 'cold'
            WHEN max_temperature >= 28 THEN 'hot' ELSE 'mild' END AS temperature_band,
       count(*) AS series_days, sum(quantity) AS quantity, sum(baseline) AS baseline_quantity,
       if(sum(baseline) > 0, sum(quantity) / sum(baseline), NULL) AS demand_index
FROM (SELECT *, avg(quantity) OVER (PARTITION BY store_id, sku_id, channel) AS baseline
      FROM ({_HISTORY}))
LEFT JOIN sku_info USING (sku_id)
LEFT JOIN (SELECT DISTINCT * FROM store_weather) USING (store_id, date)
GROUP BY ALL
"""

DEMAND_INTERMITTENCY = f"""
SELECT store_id, sku_id, channel, count(*) AS day_count, count(sale) AS sale_days,
       1 - count(sale) / count(*) AS idle_share, max(idle_for) AS longest_idle_run,
       avg(sale) AS mean_sale, stddev_samp(sale) AS std_sale,
       max(date) FILTER (quantity > 0) AS last_sale_date
FROM (
  SELECT *, if(quantity > 0, quantity, NULL) AS sale,
         date - coalesce(max(date) FILTER (quantity > 0) OVER w, min(date) OVER w - 1) AS idle_for
  FROM ({_HISTORY}) WINDOW w AS (PARTITION BY store_id, sku_id, channel ORDER BY date)
)
GROUP BY ALL
"""

CATEGORY_REVENUE_TOTALS = f"""
SELECT date_trunc('month', date)::DATE AS month_start, depth,
       if(depth >= 1, coalesce(item_first_cate_cd, 0), -1) AS item_first_cate_cd,
       if(depth >= 2, coalesce(item_second_cate_cd, 0), -1) AS item_second_cate_cd,
       if(depth >= 3, coalesce(item_third_cate_cd, 0), -1) AS item_third_cate_cd,
       count(*) AS line_count, count(*) - count(original_price) AS unpriced_lines,
       sum(quantity) AS quantity, coalesce(sum(quantity * original_price), 0) AS revenue
FROM (SELECT *, order_time::DATE AS date, unnest([0, 1, 2, 3]) AS depth FROM sku_sales
      WHERE sku_id IS NOT NULL AND order_time IS NOT NULL AND quantity IS NOT NULL)
LEFT JOIN ({PRICE_FILL_DAILY}) USING (store_id, sku_id, date)
LEFT JOIN sku_info USING (sku_id)
GROUP BY ALL
"""

BASKET_PAIR_COUNTS = """
WITH items AS (
  SELECT *, count(*) OVER (PARTITION BY store_id, sku_id) AS sku_orders,
         count(DISTINCT order_id) OVER (PARTITION BY store_id) AS store_orders
  FROM (SELECT DISTINCT store_id, order_id, sku_id FROM sku_sales
        WHERE channel = 2 AND sku_id IS NOT NULL AND quantity > 0)
)
SELECT a.store_id, a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders,
       a.sku_orders AS orders_a, b.sku_orders AS orders_b,
       count(*) * a.store_orders / (a.sku_orders * b.sku_orders) AS lift
FROM items a
JOIN items b ON a.store_id = b.store_id AND a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.store_id, a.sku_id, b.sku_id, a.sku_orders, b.sku_orders, a.store_orders
"""
