"""DuckDB SQL reference implementations of the models, used to verify the Spark jobs in tests."""

STG_CUSTOMERS_SQL = """
SELECT c_custkey AS customer_key, c_name AS customer_name, c_nationkey AS nation_key,
       c_mktsegment AS market_segment, c_acctbal AS account_balance
FROM src_customer
"""

STG_ORDERS_SQL = """
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
       o_totalprice AS total_price, o_orderdate AS order_date,
       date_trunc('month', o_orderdate)::DATE AS order_month, o_orderpriority AS order_priority
FROM src_orders
"""

STG_LINEITEMS_SQL = """
SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_quantity AS quantity,
       l_extendedprice AS extended_price, l_discount AS discount, l_tax AS tax,
       (l_extendedprice::DECIMAL(19,2) * (1 - l_discount))::DECIMAL(26,4) AS net_amount,
       l_returnflag AS return_flag, l_shipdate AS ship_date
FROM src_lineitem
"""

STG_NATIONS_SQL = """
SELECT n_nationkey AS nation_key, n_name AS nation_name, n_regionkey AS region_key FROM src_nation
"""

STG_REGIONS_SQL = (
    "SELECT r_regionkey AS region_key, r_name AS region_name FROM src_region"
)

ORDERS_WITH_ITEMS_SQL = f"""
SELECT order_key, customer_key, order_date, order_month, order_status,
       count(line_number) AS line_item_count, sum(quantity)::DECIMAL(22,2) AS total_quantity,
       sum(net_amount)::DECIMAL(36,4) AS net_sales_amount
FROM ({STG_ORDERS_SQL}) JOIN ({STG_LINEITEMS_SQL}) USING (order_key)
GROUP BY ALL
"""

DIM_CUSTOMERS_SQL = """
SELECT c_custkey AS customer_key, c_name AS customer_name, c_mktsegment AS market_segment,
       c_acctbal AS account_balance, n_name AS nation_name, r_name AS region_name
FROM src_customer
LEFT JOIN src_nation ON c_nationkey = n_nationkey
LEFT JOIN src_region ON n_regionkey = r_regionkey
"""

FCT_ORDERS_SQL = f"""
SELECT order_key, customer_key, customer_name, region_name, nation_name, order_date, order_month,
       order_status, line_item_count, total_quantity, net_sales_amount
FROM ({ORDERS_WITH_ITEMS_SQL}) LEFT JOIN ({DIM_CUSTOMERS_SQL}) USING (customer_key)
"""

# DuckDB divides decimals as doubles, so compute the exact average in integer millionths.
AVERAGE_ORDER_VALUE_SQL = """
((sign(net_sales_amount) * ((abs(net_sales_amount * 10000)::HUGEINT * 200 + order_count)
  // (2 * order_count)))::DECIMAL(31,0) * 0.000001)::DECIMAL(38,6)
"""

SALES_BY_REGION_SQL = f"""
SELECT *, {AVERAGE_ORDER_VALUE_SQL} AS avg_order_value
FROM (
    SELECT region_name, order_month, count(*) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           sum(total_quantity)::DECIMAL(32,2) AS total_quantity,
           sum(net_sales_amount) AS net_sales_amount
    FROM ({FCT_ORDERS_SQL})
    GROUP BY ALL
)
"""

SHARED_SALES_BY_REGION_SQL = f"""
WITH src_region AS (FROM region),
src_nation AS (FROM nation),
src_customer AS (FROM customer),
src_orders AS (SELECT * REPLACE (o_orderdate::DATE AS o_orderdate) FROM orders),
src_lineitem AS (
    SELECT * REPLACE (
        TRY_CAST(l_quantity::VARCHAR AS DECIMAL(12,2)) AS l_quantity,
        TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12,2)) AS l_extendedprice,
        TRY_CAST(l_discount::VARCHAR AS DECIMAL(12,2)) AS l_discount)
    FROM lineitem
)
{SALES_BY_REGION_SQL}
"""

ADDRESS_SQL = """
SELECT account_id, country, zip, prefecture, city, address, tel, fax FROM src_address
"""
