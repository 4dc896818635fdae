"""Reference DuckDB SQL for the sales forecast, used in tests to validate the Spark job."""

from tallyveil.models.sql import SALES_BY_REGION_SQL

SALES_FORECAST_SQL = f"""
WITH history AS (
    SELECT region_name, order_month, month(order_month) AS season,
           12 * year(order_month) + season AS x, net_sales_amount::DOUBLE AS y,
           x - avg(x) OVER (PARTITION BY region_name, season) AS dx
    FROM ({SALES_BY_REGION_SQL})
    WHERE order_month IS NOT NULL AND net_sales_amount IS NOT NULL
),
future AS (
    SELECT *, ((SELECT max(order_month) FROM history) + to_months(unnest(range(1, 13))))::DATE
        AS forecast_month
    FROM (
        SELECT region_name, count(*)::INT AS history_months,
               coalesce(sum(dx * y) / nullif(sum(dx * dx), 0), 0) AS monthly_trend
        FROM history
        GROUP BY ALL
    )
)
SELECT future.region_name, forecast_month, history_months, monthly_trend,
       avg(y + monthly_trend * (12 * year(forecast_month) + season - x)) AS forecast_amount
FROM future LEFT JOIN history ON season = month(forecast_month)
    AND history.region_name IS NOT DISTINCT FROM future.region_name
GROUP BY ALL
"""
