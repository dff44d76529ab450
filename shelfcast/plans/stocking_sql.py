"""DuckDB reference queries for stock levels and allocation."""

from shelfcast.plans.features_sql import LAGGED_SALES_FEATURES

IS_MEMBER = "model IN ('partial_30', 'partial_90', 'partial_365', 'all')"

ENSEMBLE_MEAN = f"""
SELECT store_id, sku_id, date, channel, count(y)::INT AS members,
       if(count(y) = 4, sum(y) / 4, NULL) AS quantity
FROM (SELECT DISTINCT *, if({IS_MEMBER}, quantity, NULL) AS y FROM forecast_archive)
GROUP BY store_id, sku_id, date, channel
"""


def _exponential_stock_sql(forecast_col: str) -> str:
    return f"if({forecast_col} > 0, ceil({forecast_col} * (exp(-{forecast_col} / 10) + 1.23::DOUBLE)), 0)::BIGINT"


def _stock_grid_sql(stock_sql: str, stores_table: str, start_date: str) -> str:
    return f"""
    SELECT store_id, sku_id, date,
           coalesce(max(stock) FILTER (channel = 1), 0) AS x_k,
           coalesce(max(stock) FILTER (channel = 2), 0) AS x_m
    FROM (
      SELECT store_id, sku_id, DATE '{start_date}' + unnest(range(14))::INT AS date
      FROM (SELECT store_id, unnest((SELECT list(sku_id) FROM sku_info)) AS sku_id
            FROM (SELECT DISTINCT store_id FROM {stores_table}))
    )
    LEFT JOIN ({stock_sql}) USING (store_id, sku_id, date)
    GROUP BY ALL
    """


def _ranking_sql(grid_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER ranked AS back_rank, (sum(x_m) OVER ranked)::BIGINT AS x_m_cumsum,
           (sum(x_k + x_m) OVER (PARTITION BY store_id, date))::BIGINT AS x_sum,
           back_rank <= 200 AS within_count, 5 * x_m_cumsum <= 2 * x_sum AS within_share
    FROM (
      SELECT store_id, sku_id, date,
             if(g.x_k = 0, g.x_m, g.x_k) AS x_k, if(g.x_k = 0, 0, g.x_m) AS x_m
      FROM ({grid_sql}) g
    )
    WINDOW ranked AS (PARTITION BY store_id, date ORDER BY x_m DESC, sku_id)
    """


def _plan_sql(
    ranking_sql: str, back_stock_condition: str = "within_count AND within_share"
) -> str:
    return f"""
    SELECT store_id, sku_id, date, if(keeps, x_k, x_k + x_m) AS x_k, if(keeps, x_m, 0) AS x_m
    FROM (SELECT *, {back_stock_condition} AS keeps FROM ({ranking_sql}))
    """


STOCK_EXPONENTIAL = f"""
SELECT store_id, sku_id, date, channel, quantity AS forecast,
       {_exponential_stock_sql("quantity")} AS stock
FROM ({ENSEMBLE_MEAN})
"""

STOCK_LINEAR = f"""
SELECT store_id, sku_id, date, channel, quantity AS forecast,
       if(quantity > 0, ceil(1.51::DOUBLE * quantity), 0)::BIGINT AS stock
FROM ({ENSEMBLE_MEAN})
"""

STOCK_GRID = _stock_grid_sql(STOCK_EXPONENTIAL, "forecast_archive", "2023-08-04")

BACK_STOCK_RANKING = _ranking_sql(STOCK_GRID)

PLAN_FROM_FORECASTS = _plan_sql(BACK_STOCK_RANKING)

PLAN_WITH_SKU_SHARE_LIMIT = _plan_sql(
    BACK_STOCK_RANKING,
    "within_share AND "
    "5 * back_rank <= count(*) FILTER (x_k + x_m > 0) OVER (PARTITION BY store_id, date)",
)

_MOVING_AVERAGE_STOCK = f"""
SELECT *, {_exponential_stock_sql("sales_7_pw_mean")} AS stock FROM ({LAGGED_SALES_FEATURES})
"""

MOVING_AVERAGE_PLAN = _plan_sql(
    _ranking_sql(
        _stock_grid_sql(_MOVING_AVERAGE_STOCK, "sku_price_and_status", "2023-09-01")
    )
)

PLAN_AUDIT = f"""
SELECT plan_name, store_id, date,
       count(*) FILTER (x_k + x_m > 0) AS stocked_skus, count(*) FILTER (x_m > 0) AS back_skus,
       sum(x_k + x_m)::BIGINT AS units, sum(x_m)::BIGINT AS back_units,
       min(least(x_k, x_m)) >= 0 AS non_negative, bool_and(x_k + x_m = total) AS conserved,
       count(*) FILTER (x_k + x_m > 0 AND x_k <= 0) = 0 AS front_present,
       5 * back_skus <= stocked_skus AS sku_share_ok, 5 * back_units <= 2 * units AS unit_share_ok
FROM (
  SELECT 'unallocated' AS plan_name, * FROM ({STOCK_GRID})
  UNION ALL SELECT 'allocated', * FROM ({PLAN_FROM_FORECASTS})
  UNION ALL SELECT 'share_limited', * FROM ({PLAN_WITH_SKU_SHARE_LIMIT})
)
JOIN (SELECT store_id, sku_id, date, x_k + x_m AS total FROM ({STOCK_GRID}))
  USING (store_id, sku_id, date)
GROUP BY plan_name, store_id, date
"""

CAPACITY_LIMIT_SWEEP = f"""
SELECT store_id, max_back_skus, max_back_pct, count(*) FILTER (kept > 0) AS back_sku_days,
       sum(kept)::BIGINT AS back_units, sum(x_m - kept)::BIGINT AS moved_units
FROM (
  SELECT *, if(back_rank <= max_back_skus AND 100 * x_m_cumsum <= max_back_pct * x_sum, x_m, 0)
            AS kept
  FROM (SELECT *, unnest([20, 30, 40, 50]) AS max_back_pct
        FROM (SELECT *, unnest([25, 50, 100, 200, 400]) AS max_back_skus
              FROM ({BACK_STOCK_RANKING})))
)
GROUP BY ALL
"""
