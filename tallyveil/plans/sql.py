"""DuckDB reference queries that give the expected results of the multi-step jobs in tests."""

from tallyveil.incremental.sql import substitute_merged_orders
from tallyveil.masking.sql import DECLARED_TAGS_SQL, hash_sql, redact_sql
from tallyveil.models.sql import DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL, SALES_BY_REGION_SQL
from tallyveil.quality.sql import CHECK_REPORT_SQL, SALES_MODELS_SQL
from tallyveil.sources.sql import SEED_ROWS_SQL

_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', '{materialization}', count(*) FROM {name}"
    for materialization, names in {
        "seed": ["raw_address"],
        "view": [
            "stg_customers",
            "stg_orders",
            "stg_lineitems",
            "stg_nations",
            "stg_regions",
        ],
        "ephemeral": ["int_orders_with_items"],
        "table": ["address", "dim_customers", "fct_orders", "mart_sales_by_region"],
    }.items()
    for name in names
)

RELATION_REPORT_SQL = f"""
WITH checks AS ({CHECK_REPORT_SQL}), {SALES_MODELS_SQL},
raw_address AS ({SEED_ROWS_SQL}),
address AS (FROM raw_address),
sizes(relation_name, materialization, row_count) AS ({_ROW_COUNTS_SQL})
SELECT sizes.*, count(passed)::INT AS check_count,
       (count(*) FILTER (NOT passed))::INT AS failed_checks
FROM sizes LEFT JOIN checks ON model_name = relation_name
GROUP BY ALL
"""

VALIDATED_SALES_BY_REGION_SQL = """
WITH good_customers AS (
    FROM src_customer WHERE c_custkey IS NOT NULL QUALIFY count(*) OVER (PARTITION BY c_custkey) = 1
),
good_orders AS (
    FROM (FROM src_orders QUALIFY count(*) OVER (PARTITION BY o_orderkey) = 1)
    SEMI JOIN good_customers ON o_custkey = c_custkey
)
""" + SALES_BY_REGION_SQL.replace("src_customer", "good_customers").replace(
    "src_orders", "good_orders"
)

FACT_DIFF_SQL = f"""
WITH prod AS ({FCT_ORDERS_SQL}),
dev AS ({substitute_merged_orders(FCT_ORDERS_SQL)}),
differing AS ((FROM prod EXCEPT ALL FROM dev) UNION ALL (FROM dev EXCEPT ALL FROM prod)),
sides AS (
    SELECT order_key, count(*) FILTER (side < 0) AS prod_rows,
           count(*) FILTER (side > 0) AS dev_rows,
           coalesce(sum(if(side > 0, net_sales_amount, -net_sales_amount)), 0) AS net_change
    FROM (SELECT *, -1 AS side FROM prod UNION ALL SELECT *, 1 FROM dev)
    GROUP BY ALL
)
SELECT order_key,
       CASE WHEN prod_rows = 0 THEN 'added' WHEN dev_rows = 0 THEN 'removed' ELSE 'changed' END
           AS difference,
       prod_rows, dev_rows, net_change
FROM sides SEMI JOIN differing USING (order_key)
"""

SAMPLE_COUNTS_SQL = """
SELECT c_custkey AS customer_key, customer_rows,
       (SELECT count(*) FROM src_orders WHERE o_custkey = c_custkey) AS order_rows,
       (SELECT count(*) FROM src_address WHERE account_id = c_custkey) AS address_rows,
       (SELECT count(*)
        FROM (SELECT DISTINCT o_custkey, o_orderkey FROM src_orders)
        JOIN src_lineitem ON l_orderkey = o_orderkey
        WHERE o_custkey = c_custkey) AS line_rows
FROM (SELECT c_custkey, count(*) AS customer_rows FROM src_customer GROUP BY ALL)
WHERE sha256(c_custkey::VARCHAR)[1] IN ('0', '1')
"""

VISIBLE_TAGGED_VALUES_SQL = f"""
WITH names(relation_name, value) AS (
    SELECT 'stg_customers', c_name FROM src_customer
    UNION ALL SELECT 'dim_customers', customer_name FROM ({DIM_CUSTOMERS_SQL})
    UNION ALL SELECT 'fct_orders', customer_name FROM ({FCT_ORDERS_SQL})
),
address AS (
    SELECT unnest(['country', 'zip', 'prefecture', 'city', 'address', 'tel', 'fax']) AS column_name,
           unnest([country, zip, prefecture, city, address, tel, fax]) AS value
    FROM ({SEED_ROWS_SQL})
),
cells(relation_name, column_name, tag_name, tag_value, value) AS (
    SELECT relation_name, 'customer_name', 'masking_policy_secure_level_1', 'mask_hash', value
    FROM names
    UNION ALL
    SELECT 'stg_customers', 'market_segment', 'masking_policy_secure_level_2', 'mask_anonymous',
           c_mktsegment
    FROM src_customer
    UNION ALL
    SELECT 'address', column_name, tags[1].tag_name, tags[1].tag_value, value
    FROM address JOIN ({DECLARED_TAGS_SQL}) USING (column_name)
    WHERE model_name = 'mp_address' AND len(tags) > 0
)
SELECT * EXCLUDE (value),
       if(tag_value = 'mask_hash', {hash_sql("value")}, {redact_sql("value")}) AS seen_value,
       count(*) AS row_count
FROM cells
GROUP BY ALL
"""
