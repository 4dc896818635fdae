"""Batch DuckDB reference queries for the expected final output of the streaming jobs."""

from tallyveil.masking.sql import masked_address_columns_sql
from tallyveil.models.sql import DIM_CUSTOMERS_SQL, STG_LINEITEMS_SQL

DISTINCT_LINES_SQL = f"SELECT DISTINCT * FROM ({STG_LINEITEMS_SQL})"

MATCHED_LINES_SQL = """
SELECT l_orderkey AS order_key, l_linenumber AS line_number, line.loaded_at AS line_loaded_at,
       (l_extendedprice::DECIMAL(19,2) * (1 - l_discount))::DECIMAL(26,4) AS net_amount,
       o_custkey AS customer_key, header.loaded_at AS order_loaded_at
FROM src_lineitem AS line
LEFT JOIN src_orders AS header ON l_orderkey = o_orderkey AND header.loaded_at
    BETWEEN line.loaded_at - INTERVAL 60 DAY AND line.loaded_at + INTERVAL 2 DAY
"""

MASKED_ARRIVALS_SQL = f"""
SELECT 'SECURE_LEVEL_' || level AS reader_role, {masked_address_columns_sql("level")}, loaded_at
FROM (SELECT *, unnest([0, 1]) AS level FROM src_address)
"""

DAILY_ORDER_CHECKS_SQL = """
SELECT *, null_order_keys + null_customer_keys + unknown_customers = 0 AS passed
FROM (
    SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
           count(*) FILTER (o_orderkey IS NULL) AS null_order_keys,
           count(*) FILTER (o_custkey IS NULL) AS null_customer_keys,
           count(o_custkey) FILTER (c_custkey IS NULL) AS unknown_customers,
           count(*) FILTER (loaded_at::DATE - o_orderdate > 2) AS late_rows
    FROM src_orders LEFT JOIN (SELECT DISTINCT c_custkey FROM src_customer) ON o_custkey = c_custkey
    GROUP BY ALL
)
"""

CHANGED_SOURCE_CUSTOMERS_SQL = """
SELECT * FROM src_customer ANTI JOIN customer_updates USING (c_custkey)
UNION ALL BY NAME
SELECT * FROM customer_updates
QUALIFY change_type <> 'D'
    AND row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC) = 1
"""

CHANGED_DIMENSION_SQL = DIM_CUSTOMERS_SQL.replace(
    "FROM src_customer", f"FROM ({CHANGED_SOURCE_CUSTOMERS_SQL})"
)
