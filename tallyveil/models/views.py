"""Spark SQL for sales models materialized as views. ``{0}``, ... are input placeholders.

A catalog can only store a view as SQL text. Each query is equivalent to its function in ``sales``.
"""

from tallyveil.models.sales import ORDER_GRAIN, ORDER_MEASURES

_GRAIN_COLUMNS_SQL = ", ".join(ORDER_GRAIN)
_SCALED_MEASURES_SQL = ", ".join(
    f"CAST({name} * headers AS {dtype}) AS {name}"
    for name, dtype in ORDER_MEASURES.items()
)

ORDERS_WITH_ITEMS = f"""
SELECT {_GRAIN_COLUMNS_SQL}, {_SCALED_MEASURES_SQL}
FROM (SELECT {_GRAIN_COLUMNS_SQL}, count(*) AS headers FROM {{0}} GROUP BY ALL)
JOIN (
    SELECT order_key, count(line_number) AS line_item_count, sum(quantity) AS total_quantity,
           sum(net_amount) AS net_sales_amount
    FROM {{1}} GROUP BY ALL
) USING (order_key)"""

CUSTOMER_DIMENSION = """
SELECT customer_key, customer_name, market_segment, account_balance, nation_name, region_name
FROM {0} LEFT JOIN {1} USING (nation_key) LEFT JOIN {2} USING (region_key)"""

ORDER_FACT = f"""
SELECT order_key, customer_key, customer_name, region_name, nation_name, order_date, order_month,
       order_status, {", ".join(ORDER_MEASURES)}
FROM {{0}} LEFT JOIN {{1}} USING (customer_key)"""

SALES_BY_REGION = """
SELECT region_name, order_month, count(*) AS order_count,
       count(DISTINCT customer_key) AS customer_count,
       CAST(sum(total_quantity) AS decimal(32,2)) AS total_quantity,
       CAST(sum(net_sales_amount) AS decimal(38,4)) AS net_sales_amount,
       CAST(try_divide(sum(net_sales_amount), count(*)) AS decimal(38,6)) AS avg_order_value
FROM {0} GROUP BY region_name, order_month"""
