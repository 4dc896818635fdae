"""Reference DuckDB queries for the sales reports, used in tests to validate the Spark jobs."""

from tallyveil.masking.sql import hash_sql
from tallyveil.models.sql import (
    AVERAGE_ORDER_VALUE_SQL,
    FCT_ORDERS_SQL,
    ORDERS_WITH_ITEMS_SQL,
    STG_CUSTOMERS_SQL,
    STG_LINEITEMS_SQL,
    STG_ORDERS_SQL,
)

SALES_ROLLUP_SQL = f"""
SELECT *, {AVERAGE_ORDER_VALUE_SQL} AS avg_order_value
FROM (
    SELECT CASE grouping(region_name, nation_name, order_year)
               WHEN 0 THEN 'nation_year' WHEN 2 THEN 'region_year' WHEN 3 THEN 'region'
               WHEN 6 THEN 'year' ELSE 'total' END AS grain,
           region_name, nation_name, order_year, count(*) AS order_count,
           count(DISTINCT customer_key) AS customer_count, sum(net_sales_amount) AS net_sales_amount
    FROM (SELECT *, year(order_date)::INT AS order_year FROM ({FCT_ORDERS_SQL}))
    GROUP BY GROUPING SETS (
        (region_name, nation_name, order_year), (region_name, order_year),
        region_name, order_year, ()
    )
)
"""

SALES_TREND_SQL = f"""
WITH facts AS (FROM ({FCT_ORDERS_SQL}) WHERE order_month IS NOT NULL),
calendar AS (
    SELECT region_name, unnest(
        (SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM facts)
    )::DATE AS order_month
    FROM (SELECT DISTINCT region_name FROM facts)
),
monthly AS (
    SELECT calendar.*, coalesce(sum(net_sales_amount), 0) AS net
    FROM calendar LEFT JOIN facts ON facts.order_month = calendar.order_month
        AND facts.region_name IS NOT DISTINCT FROM calendar.region_name
    GROUP BY ALL
)
SELECT region_name, order_month, net AS net_sales_amount,
       sum(net) OVER (PARTITION BY region_name, year(order_month) ORDER BY order_month)
           AS year_to_date,
       (net - lag(net) OVER series) / nullif(lag(net) OVER series, 0) AS month_growth,
       (net - lag(net, 12) OVER series) / nullif(lag(net, 12) OVER series, 0) AS year_growth
FROM monthly
WINDOW series AS (PARTITION BY region_name ORDER BY order_month)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT region_name, order_year,
       (row_number() OVER (market ORDER BY net DESC, customer_key))::INT AS sales_rank,
       customer_key, order_count, net AS net_sales_amount,
       net / nullif(sum(net) OVER market, 0) AS sales_share
FROM (
    SELECT region_name, year(order_date)::INT AS order_year, customer_key,
           count(*) AS order_count, sum(net_sales_amount) AS net
    FROM ({FCT_ORDERS_SQL})
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND net_sales_amount IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY region_name, order_year)
QUALIFY sales_rank <= 10
"""

TRAILING_CUSTOMERS_SQL = f"""
WITH facts AS (FROM ({FCT_ORDERS_SQL}) WHERE customer_key IS NOT NULL AND order_month IS NOT NULL),
ages AS (
    SELECT months.*, customer_key, datediff('month', facts.order_month, months.order_month) AS age
    FROM (SELECT DISTINCT region_name, order_month FROM facts) AS months
    JOIN facts ON facts.region_name IS NOT DISTINCT FROM months.region_name
    WHERE age >= 0
)
SELECT region_name, order_month, count(DISTINCT customer_key) FILTER (age < 1) AS customers_1m,
       count(DISTINCT customer_key) FILTER (age < 3) AS customers_3m,
       count(DISTINCT customer_key) FILTER (age < 12) AS customers_12m
FROM ages
GROUP BY ALL
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT c_custkey AS customer_key, count(order_key) AS order_count,
       sum(net_sales_amount) AS net_sales_amount, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT order_month)::INT AS active_months,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM (SELECT DISTINCT c_custkey FROM src_customer WHERE c_custkey IS NOT NULL)
LEFT JOIN (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) gap
    FROM ({ORDERS_WITH_ITEMS_SQL})
) ON customer_key = c_custkey
GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
    FROM ({ORDERS_WITH_ITEMS_SQL})
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT customer_key) / cohort_size AS retention,
       sum(net_sales_amount) AS net_sales_amount
FROM dated JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""

GROSS_TO_NET_SQL = f"""
SELECT market_segment, order_month, count(*) AS line_count,
       coalesce(sum(extended_price) FILTER (discount IS NOT NULL), 0)::DECIMAL(22,2)
           AS gross_amount,
       coalesce(sum(extended_price::DECIMAL(19,2) * discount), 0) AS discount_amount,
       coalesce(sum(net_amount), 0) AS net_amount,
       coalesce(sum(net_amount * tax), 0) AS tax_amount,
       coalesce(sum(net_amount) FILTER (return_flag = 'R'), 0) AS returned_amount
FROM ({STG_ORDERS_SQL})
JOIN ({STG_LINEITEMS_SQL}) USING (order_key)
LEFT JOIN ({STG_CUSTOMERS_SQL}) USING (customer_key)
GROUP BY ALL
"""

SHIPPING_LAG_SQL = f"""
SELECT order_priority, order_month, len(lags) AS line_count,
       len(list_filter(lags, lambda days: days < 0)) AS early_lines,
       lags[(len(lags) + 1) // 2] AS median_days, lags[(9 * len(lags) + 9) // 10] AS p90_days,
       lags[-1] AS max_days
FROM (
    SELECT order_priority, order_month, list_sort(list((ship_date - order_date)::INT)) AS lags
    FROM ({STG_ORDERS_SQL}) JOIN ({STG_LINEITEMS_SQL}) USING (order_key)
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
    GROUP BY ALL
)
"""

RESTATEMENTS_SQL = """
SELECT order_month, count(*) AS line_count, count(*) FILTER (late) AS late_lines,
       coalesce(sum(net) FILTER (NOT late), 0) AS net_at_close, coalesce(sum(net), 0) AS net_final,
       max(visible_at) AS settled_at
FROM (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month,
           l_extendedprice::DECIMAL(19,2) * (1 - l_discount) AS net,
           greatest(src_orders.loaded_at, src_lineitem.loaded_at) AS visible_at,
           visible_at >= order_month + INTERVAL 1 MONTH AS late
    FROM src_orders JOIN src_lineitem ON o_orderkey = l_orderkey
    WHERE o_orderdate IS NOT NULL
)
GROUP BY ALL
"""

SALES_BY_REGION_AS_OF_SQL = f"""
WITH placed AS (
    SELECT *, coalesce(
        (SELECT [if(change_type = 'D', NULL, c_nationkey)] FROM customer_updates
         WHERE c_custkey = customer_key AND changed_at::DATE <= order_date
         ORDER BY changed_at DESC, change_id DESC LIMIT 1),
        (SELECT [min(c_nationkey)] FROM src_customer WHERE c_custkey = customer_key)
    )[1] AS nation_key
    FROM ({ORDERS_WITH_ITEMS_SQL})
)
SELECT r_name AS region_name, order_month, count(*) AS order_count,
       sum(net_sales_amount) AS net_sales_amount
FROM placed
LEFT JOIN src_nation ON nation_key = n_nationkey
LEFT JOIN src_region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

SALES_BY_MASKED_PREFECTURE_SQL = f"""
WITH homes AS (
    SELECT account_id, {hash_sql("prefecture")} AS digest FROM src_address
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC, digest) = 1
)
SELECT digest AS prefecture, order_month, count(*) AS order_count,
       count(DISTINCT customer_key) AS customer_count, sum(net_sales_amount) AS net_sales_amount
FROM ({ORDERS_WITH_ITEMS_SQL}) LEFT JOIN homes ON account_id = customer_key
GROUP BY ALL
"""
