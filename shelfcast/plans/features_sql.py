"""Unoptimised DuckDB SQL equivalents of the feature tables, using dense grids and full windows."""

PAIR_SPANS = """
SELECT store_id, sku_id, min(date) AS first_date, max(date) AS last_date
FROM sku_price_and_status GROUP BY ALL
"""

PAIR_DAYS = f"""
SELECT store_id, sku_id, first_date + unnest(range(last_date - first_date + 1))::INT AS date
FROM ({PAIR_SPANS})
"""

DAILY_SALES = """
SELECT store_id, sku_id, order_time::DATE AS date, channel, coalesce(sum(quantity), 0) AS quantity
FROM sku_sales
WHERE sku_id IS NOT NULL AND order_time IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
"""

PRICE_FILL_DAILY = f"""
SELECT d.*, salable_status, stock_status, original_price, p.date < d.date AS is_filled
FROM ({PAIR_DAYS}) d
ASOF JOIN (SELECT DISTINCT * FROM sku_price_and_status) p
  ON d.store_id = p.store_id AND d.sku_id = p.sku_id AND d.date >= p.date
"""

PRICE_FILL_MISSING_VALUES = f"""
SELECT store_id, sku_id, date,
       last_value(salable_status IGNORE NULLS) OVER w AS salable_status,
       last_value(stock_status IGNORE NULLS) OVER w AS stock_status,
       last_value(original_price IGNORE NULLS) OVER w AS original_price,
       (date - max(date) FILTER (p.original_price IS NOT NULL) OVER w)::INT AS price_age_days
FROM ({PAIR_DAYS})
LEFT JOIN (SELECT DISTINCT * FROM sku_price_and_status) p USING (store_id, sku_id, date)
WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY date)
"""

_QUANTILES = ",\n".join(
    f"quantile_cont(p, {pct / 100}) AS price_quantile_{pct}"
    for pct in (25, 75, 50, 5, 95, 10, 90)
)

PRICE_SERIES_STATS = f"""
SELECT store_id, sku_id, count(*) AS day_count, max(p) AS price_max, min(p) AS price_min,
       avg(p) AS price_mean, stddev_samp(p) AS price_std, median(p) AS price_median,
       CASE WHEN count(p) < 3 THEN NULL WHEN min(p) = max(p) THEN 0
            ELSE count(p) / ((count(p) - 1) * (count(p) - 2)) * sum(pow((p - m) / s, 3))
       END AS price_skew,
       {_QUANTILES},
       count(DISTINCT p) AS price_nunique
FROM (
  SELECT store_id, sku_id, original_price AS p,
         avg(original_price) OVER w AS m, stddev_samp(original_price) OVER w AS s
  FROM ({PRICE_FILL_DAILY}) WINDOW w AS (PARTITION BY store_id, sku_id)
)
GROUP BY store_id, sku_id
"""

SKUS_PER_PRICE_POINT = f"""
SELECT store_id, original_price, count(DISTINCT sku_id) AS sku_nunique, count(*) AS sku_days
FROM ({PRICE_FILL_DAILY}) WHERE original_price IS NOT NULL GROUP BY ALL
"""

PRICE_RATIOS = f"""
SELECT store_id, sku_id, date, p AS original_price,
       nullif(p / max(p) OVER (PARTITION BY store_id, sku_id), 'NaN') AS price_norm,
       nullif(p / coalesce(lag(p) OVER (PARTITION BY store_id, sku_id ORDER BY date), 0), 'NaN')
         AS price_momentum,
       nullif(p / avg(p) OVER (PARTITION BY store_id, sku_id, month(date)), 'NaN')
         AS price_momentum_m,
       nullif(p / avg(p) OVER (PARTITION BY store_id, sku_id, year(date)), 'NaN')
         AS price_momentum_y
FROM (SELECT *, original_price AS p FROM ({PRICE_FILL_DAILY}))
"""

PRICE_STATS_TO_DATE = f"""
SELECT store_id, sku_id, date, original_price,
       max(original_price) OVER w AS price_max, min(original_price) OVER w AS price_min,
       avg(original_price) OVER w AS price_mean, stddev_samp(original_price) OVER w AS price_std,
       count(DISTINCT original_price) OVER w AS price_nunique,
       original_price / nullif(max(original_price) OVER w, 0) AS price_norm
FROM ({PRICE_FILL_DAILY})
WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY date)
"""

DEMAND_GRID = f"""
SELECT store_id, sku_id, date, channel, coalesce(quantity, 0) AS quantity
FROM (SELECT *, unnest([1, 2]) AS channel FROM ({PAIR_DAYS}))
LEFT JOIN ({DAILY_SALES}) USING (store_id, sku_id, date, channel)
"""


def _full_window_sql(agg_func: str, window_days: int, lag_days: int) -> str:
    frame = f"(series ROWS BETWEEN {lag_days + window_days - 1} PRECEDING AND {lag_days} PRECEDING)"
    return f"if(count(*) OVER {frame} = {window_days}, {agg_func}(quantity) OVER {frame}, NULL)"


_ROLLING = ",\n".join(
    f"""coalesce({_full_window_sql("avg", n, 14)}, 0) AS sales_{n}_pw_mean,
    coalesce({_full_window_sql("stddev_samp", n, 14)}, 0) AS sales_{n}_pw_std,
    coalesce(nullif({_full_window_sql("avg", n, 14)} / {_full_window_sql("avg", n, 15)} - 1, 'NaN'), 0)
      AS sales_{n}_pw_mean_change""" for n in (1, 3, 5, 7, 14, 21, 30, 60, 90)
)

LAGGED_SALES_FEATURES = f"""
SELECT store_id, sku_id, date, channel, {_ROLLING}
FROM ({DEMAND_GRID})
WINDOW series AS (PARTITION BY store_id, sku_id, channel ORDER BY date)
"""

CALENDAR_FEATURES = f"""
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       (isodow(date) - 1)::INT AS dayofweek, dayofyear(date)::INT AS dayofyear,
       quarter(date)::INT AS quarter,
       month(date - 1) != month(date) AS is_month_start,
       month(date + 1) != month(date) AS is_month_end,
       quarter(date - 1) != quarter(date) AS is_quarter_start,
       quarter(date + 1) != quarter(date) AS is_quarter_end,
       year(date - 1) != year(date) AS is_year_start,
       year(date + 1) != year(date) AS is_year_end,
       day(last_day(date))::INT AS days_in_month,
       day(last_day(make_date(year(date), 2, 1))) = 29 AS is_leap_year
FROM (SELECT DISTINCT date FROM ({PAIR_DAYS}))
"""

_CATEGORIES = "item_first_cate_cd, item_second_cate_cd, item_third_cate_cd"
_ENCODINGS = ",\n".join(
    f"{agg_func}(price) OVER (PARTITION BY {group_keys}) AS enc_{group_keys.replace(', ', '_')}_{suffix}"
    for group_keys in (
        "store_id",
        "sku_id",
        "channel",
        "store_id, sku_id",
        "store_id, channel",
        "sku_id, channel",
        "store_id, sku_id, channel",
        "item_first_cate_cd",
        "item_first_cate_cd, item_second_cate_cd",
        _CATEGORIES,
        "brand_code",
        f"{_CATEGORIES}, brand_code",
    )
    for agg_func, suffix in (("avg", "mean"), ("stddev_samp", "std"))
)

PRICE_ENCODINGS = f"""
SELECT store_id, sku_id, channel, {_ENCODINGS}
FROM (
  SELECT store_id, sku_id, unnest([1, 2]) AS channel, coalesce(original_price, 0) AS price,
         coalesce(item_first_cate_cd, 0) AS item_first_cate_cd,
         coalesce(item_second_cate_cd, 0) AS item_second_cate_cd,
         coalesce(item_third_cate_cd, 0) AS item_third_cate_cd,
         coalesce(brand_code, 0) AS brand_code
  FROM ({PRICE_FILL_DAILY}) LEFT JOIN sku_info USING (sku_id)
)
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, channel) = 1
"""
