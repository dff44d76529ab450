"""DuckDB SQL equivalents of the evaluation reports."""

from shelfcast.plans.features_sql import DAILY_SALES, PAIR_DAYS, PRICE_FILL_DAILY
from shelfcast.plans.stocking_sql import ENSEMBLE_MEAN, IS_MEMBER, PLAN_FROM_FORECASTS

_IN_ARCHIVE_PERIOD = "BETWEEN DATE '2023-08-04' AND DATE '2023-08-17'"
_UNNEST_MEMBERS = "unnest(['partial_30', 'partial_90', 'partial_365', 'all']) AS model"

FORECAST_COVERAGE_CHECK = f"""
SELECT store_id, model, count(expected) AS expected_keys,
       count(expected) FILTER (copies IS NULL) AS missing_keys,
       count(copies) FILTER (expected IS NULL) AS extra_keys,
       count(copies) FILTER (quantity IS NULL) AS null_keys,
       count(copies) FILTER (quantity < 0) AS negative_keys,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows
FROM (
  SELECT store_id, {_UNNEST_MEMBERS}
  FROM (SELECT store_id FROM forecast_archive UNION SELECT store_id FROM sku_price_and_status)
)
LEFT JOIN (
  SELECT *
  FROM (SELECT *, true AS expected, {_UNNEST_MEMBERS}
        FROM (SELECT *, unnest([1, 2]) AS channel FROM ({PAIR_DAYS}) WHERE date {_IN_ARCHIVE_PERIOD}))
  FULL JOIN (SELECT *, count(*) AS copies FROM forecast_archive GROUP BY ALL)
    USING (store_id, sku_id, date, channel, model)
) USING (store_id, model)
GROUP BY ALL
"""

SCORED_FORECASTS = f"""
SELECT f.*, coalesce(s.quantity, 0) AS actual, f.quantity - actual AS error
FROM (
  SELECT DISTINCT * FROM forecast_archive WHERE {IS_MEMBER}
  UNION ALL SELECT store_id, sku_id, date, channel, 'ensemble', quantity FROM ({ENSEMBLE_MEAN})
) f
LEFT JOIN ({DAILY_SALES}) s USING (store_id, sku_id, date, channel)
WHERE f.quantity IS NOT NULL
"""

ACCURACY_BY_LEAD_DAY = f"""
SELECT model, channel, (date - DATE '2023-08-03')::INT AS lead_day, count(*) AS forecasts,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM ({SCORED_FORECASTS}) GROUP BY ALL
"""

ACCURACY_BY_VOLUME = f"""
SELECT model,
       CASE WHEN volume >= 70 THEN 'fast' WHEN volume >= 14 THEN 'medium' ELSE 'slow' END AS band,
       count(DISTINCT (store_id, sku_id, channel)) AS series_count, count(*) AS forecasts,
       sqrt(avg(error * error)) AS rmse,
       sum(abs(error)) / nullif(sum(abs(actual)), 0) AS relative_error
FROM ({SCORED_FORECASTS})
LEFT JOIN (
  SELECT store_id, sku_id, channel, sum(quantity) AS volume
  FROM ({DAILY_SALES}) WHERE date {_IN_ARCHIVE_PERIOD} GROUP BY ALL
) USING (store_id, sku_id, channel)
GROUP BY ALL
"""

_HIERARCHY_TOTALS = "\nUNION ALL\n".join(
    f"SELECT '{level}' AS level_name, sum(error) AS error, sum(actual) AS actual "
    f"FROM scored GROUP BY {group_keys}"
    for level, group_keys in (
        ("chain", "date"),
        ("store", "date, store_id"),
        ("category", "date, category"),
        ("store_category", "date, store_id, category"),
        ("sku", "date, sku_id"),
        ("store_sku", "date, store_id, sku_id"),
        ("series", "date, store_id, sku_id, channel"),
    )
)

ACCURACY_BY_HIERARCHY = f"""
WITH scored AS (
  SELECT *, coalesce(item_first_cate_cd, 0) AS category
  FROM ({SCORED_FORECASTS}) LEFT JOIN sku_info USING (sku_id) WHERE model = 'ensemble'
)
SELECT level_name, count(*) AS group_count, sqrt(avg(error * error)) AS rmse,
       sum(abs(error)) / nullif(sum(abs(actual)), 0) AS relative_error
FROM ({_HIERARCHY_TOTALS}) GROUP BY ALL
"""

POLICY_CASES = f"""
SELECT greatest(f.quantity, 0) AS y, greatest(actual, 0) AS demand,
       coalesce(original_price, 0) AS price
FROM ({SCORED_FORECASTS}) f LEFT JOIN ({PRICE_FILL_DAILY}) USING (store_id, sku_id, date)
WHERE model = 'ensemble'
"""


def _grid_search_sql(alphas_expr: str, betas_expr: str, stock_expr: str) -> str:
    return f"""
    SELECT alpha_pct::INT AS alpha_pct, beta_pct::INT AS beta_pct,
           sum(stock)::BIGINT AS stock_units, sum(least(stock, demand)) AS sold_units,
           sum(price * (least(stock, demand) - 0.15 * stock)) AS profit,
           row_number() OVER (ORDER BY round(profit, 6) DESC, alpha_pct, beta_pct)::INT
             AS profit_rank
    FROM (
      SELECT *, alpha_pct / 100 AS alpha, beta_pct / 100 AS beta, ceil({stock_expr}) AS stock
      FROM (SELECT *, unnest({betas_expr}) AS beta_pct
            FROM (SELECT *, unnest({alphas_expr}) AS alpha_pct FROM ({POLICY_CASES})))
    )
    GROUP BY alpha_pct, beta_pct
    """


TUNE_LINEAR_POLICY = _grid_search_sql(
    "range(100, 200, 3)", "[0, 50, 100, 200]", "alpha * y + beta"
)

TUNE_EXPONENTIAL_POLICY = _grid_search_sql(
    "[2, 5, 10, 20, 50, 100]", "range(83, 184, 10)", "y * (exp(-alpha * y) + beta)"
)

PLAN_BACKTEST = f"""
SELECT store_id, date, sum(stock)::BIGINT AS stock_units, sum(demand) AS demand_units,
       sum(sold) AS sold_units, demand_units - sold_units AS lost_units,
       stock_units - sold_units AS left_units, sum(price * (sold - 0.15 * stock)) AS profit,
       sold_units / nullif(demand_units, 0) AS fill_rate
FROM (
  SELECT store_id, date, x_k + x_m AS stock, if(net > 0, net, 0) AS demand,
         least(stock, demand) AS sold, coalesce(original_price, 0) AS price
  FROM ({PLAN_FROM_FORECASTS})
  LEFT JOIN ({PRICE_FILL_DAILY}) USING (store_id, sku_id, date)
  LEFT JOIN (
    SELECT store_id, sku_id, date, sum(quantity) AS net
    FROM ({DAILY_SALES}) WHERE channel IN (1, 2) GROUP BY ALL
  ) USING (store_id, sku_id, date)
)
GROUP BY store_id, date
"""

ONLINE_ORDERS_FROM_BACK = f"""
SELECT store_id, date, count(*) AS order_count, count(*) FILTER (every) AS all_back,
       count(*) FILTER (NOT any_one) AS none_back, count(*) FILTER (any_one AND NOT every) AS mixed
FROM (
  SELECT store_id, date, order_id,
         bool_and(coalesce(x_m, 0) > 0) AS every, bool_or(coalesce(x_m, 0) > 0) AS any_one
  FROM (SELECT *, order_time::DATE AS date FROM sku_sales)
  LEFT JOIN ({PLAN_FROM_FORECASTS}) USING (store_id, sku_id, date)
  WHERE channel = 2 AND sku_id IS NOT NULL AND quantity > 0 AND date {_IN_ARCHIVE_PERIOD}
  GROUP BY ALL
)
GROUP BY ALL
"""

REPLAY_ORDER_FULFILMENT = f"""
WITH items AS (
  SELECT store_id, order_time::DATE AS date, order_id, channel, sku_id, sum(quantity) AS wanted,
         min(min(order_time)) OVER (PARTITION BY store_id, order_time::DATE, order_id, channel)
           AS at_time
  FROM sku_sales
  WHERE channel IN (1, 2) AND sku_id IS NOT NULL AND quantity > 0 AND order_time::DATE {_IN_ARCHIVE_PERIOD}
  GROUP BY store_id, order_time::DATE, order_id, channel, sku_id
), used AS (
  SELECT *, coalesce(x_k, 0) AS k, coalesce(x_m, 0) AS m, row_number() OVER turns AS turn,
         sum(if(channel = 1, wanted, 0)) OVER turns AS shop,
         sum(if(channel = 2, wanted, 0)) OVER turns AS web,
         least(k, shop + greatest(web - m, 0)) AS k_used,
         least(m, web + greatest(shop - k, 0)) AS m_used
  FROM items LEFT JOIN ({PLAN_FROM_FORECASTS}) USING (store_id, sku_id, date)
  WINDOW turns AS (PARTITION BY store_id, sku_id, date ORDER BY at_time, order_id, channel)
), taken AS (
  SELECT *, k_used - lag(k_used, 1, 0) OVER turns AS front,
         m_used - lag(m_used, 1, 0) OVER turns AS back, wanted - front - back AS lost
  FROM used WINDOW turns AS (PARTITION BY store_id, sku_id, date ORDER BY turn)
)
SELECT store_id, date, order_id, channel, min(at_time) AS order_time, sum(wanted) AS demand_units,
       sum(if(front < 1e-9, 0, front)) AS front_units, sum(if(back < 1e-9, 0, back)) AS back_units,
       sum(if(lost < 1e-9, 0, lost)) AS lost_units,
       if(front_units > 0, if(back_units > 0, 'both', 'front'), if(back_units > 0, 'back', 'none'))
         AS picked_from
FROM taken GROUP BY store_id, date, order_id, channel
"""
