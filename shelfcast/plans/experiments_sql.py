"""DuckDB SQL equivalent of the feature health profile."""

from shelfcast.plans.preparation_sql import BUILD_FEATURE_PANEL

FEATURE_HEALTH_PROFILE = f"""
SELECT feature, period, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(*) FILTER (isinf(value)) AS infinite_rows,
       min(value) FILTER (isfinite(value)) AS finite_min,
       max(value) FILTER (isfinite(value)) AS finite_max
FROM (
  SELECT if(date < DATE '2023-09-01', 'history', 'horizon') AS period,
         COLUMNS(* EXCLUDE (date, quantity))::DOUBLE
  FROM ({BUILD_FEATURE_PANEL})
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (period))))
GROUP BY ALL
"""
