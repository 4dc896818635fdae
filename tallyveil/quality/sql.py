"""DuckDB reference queries that give the expected results of the data quality jobs in tests."""

from tallyveil.models import sql as models

SALES_MODELS_SQL = f"""
stg_customers AS ({models.STG_CUSTOMERS_SQL}),
stg_orders AS ({models.STG_ORDERS_SQL}),
stg_lineitems AS ({models.STG_LINEITEMS_SQL}),
stg_nations AS ({models.STG_NATIONS_SQL}),
stg_regions AS ({models.STG_REGIONS_SQL}),
int_orders_with_items AS ({models.ORDERS_WITH_ITEMS_SQL}),
dim_customers AS ({models.DIM_CUSTOMERS_SQL}),
fct_orders AS ({models.FCT_ORDERS_SQL}),
mart_sales_by_region AS ({models.SALES_BY_REGION_SQL})
"""

_PRIMARY_KEYS = (
    ("stg_customers", "customer_key"),
    ("stg_orders", "order_key"),
    ("stg_nations", "nation_key"),
    ("stg_regions", "region_key"),
    ("int_orders_with_items", "order_key"),
    ("dim_customers", "customer_key"),
    ("fct_orders", "order_key"),
)
_FOREIGN_KEYS = {
    ("stg_orders", "customer_key"): "stg_customers",
    ("stg_lineitems", "order_key"): "stg_orders",
}
_NOT_NULL_COLUMNS = (
    ("fct_orders", "net_sales_amount"),
    ("mart_sales_by_region", "region_name"),
    ("mart_sales_by_region", "order_month"),
    ("mart_sales_by_region", "net_sales_amount"),
)


def _build_check_sql(
    model: str, column: str, check_name: str, failure_clause: str
) -> str:
    return f"""
    SELECT '{model}' AS model_name, '{column}' AS column_name, '{check_name}' AS check_name,
           count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT value FROM (SELECT {column} AS value FROM {model}) {failure_clause})
    """


_CHECK_QUERIES = (
    *(
        _build_check_sql(
            *key, "unique", "WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"
        )
        for key in _PRIMARY_KEYS
    ),
    *(
        _build_check_sql(*key, "not_null", "WHERE value IS NULL")
        for key in (*_PRIMARY_KEYS, *_FOREIGN_KEYS, *_NOT_NULL_COLUMNS)
    ),
    *(
        _build_check_sql(
            *key,
            "relationships",
            f"ANTI JOIN {parent} ON value = {key[1]} WHERE value NOTNULL",
        )
        for key, parent in _FOREIGN_KEYS.items()
    ),
)

CHECK_REPORT_SQL = f"WITH {SALES_MODELS_SQL} {' UNION ALL '.join(_CHECK_QUERIES)}"

DUPLICATE_KEYS_SQL = """
SELECT model_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'stg_customers' AS model_name, c_custkey AS key_value FROM src_customer
    UNION ALL SELECT 'stg_orders', o_orderkey FROM src_orders
    UNION ALL SELECT 'stg_nations', n_nationkey FROM src_nation
    UNION ALL SELECT 'stg_regions', r_regionkey FROM src_region
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

NULL_KEY_ROWS_SQL = """
SELECT 'stg_orders' AS model_name, 'order_key' AS column_name, o_orderkey AS order_key,
       o_custkey AS customer_key, NULL::INT AS line_number, o_orderdate AS row_date,
       o_totalprice AS amount
FROM src_orders WHERE o_orderkey IS NULL
UNION ALL
SELECT 'stg_orders', 'customer_key', o_orderkey, o_custkey, NULL, o_orderdate, o_totalprice
FROM src_orders WHERE o_custkey IS NULL
UNION ALL
SELECT 'stg_lineitems', 'order_key', l_orderkey, NULL, l_linenumber, l_shipdate, l_extendedprice
FROM src_lineitem WHERE l_orderkey IS NULL
"""

ORPHAN_ROWS_SQL = """
SELECT 'stg_orders' AS model_name, o_custkey AS missing_key, o_orderkey AS order_key,
       NULL::INT AS line_number
FROM src_orders ANTI JOIN src_customer ON o_custkey = c_custkey
WHERE o_custkey IS NOT NULL
UNION ALL
SELECT 'stg_lineitems', l_orderkey, l_orderkey, l_linenumber
FROM src_lineitem ANTI JOIN src_orders ON l_orderkey = o_orderkey
WHERE l_orderkey IS NOT NULL
"""

DUPLICATE_LINE_KEYS_SQL = """
SELECT l_orderkey AS order_key, l_linenumber AS line_number, count(*) AS occurrences,
       count(DISTINCT (l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_shipdate))
           AS versions
FROM src_lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

DOCUMENTED_RULES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS checked_rows, count(*) FILTER (bad) AS failures,
           count(DISTINCT value) FILTER (bad) AS bad_values, failures = 0 AS passed
    FROM (SELECT {column} AS value, ({column} {predicate}) IS NOT TRUE AS bad FROM src_{table})
    WHERE value IS NOT NULL
    """
    for rule, table, column, predicate in (
        ("order_status", "orders", "o_orderstatus", "IN ('F', 'O', 'P')"),
        ("return_flag", "lineitem", "l_returnflag", "IN ('R', 'A', 'N')"),
        ("discount_range", "lineitem", "l_discount", "BETWEEN 0 AND 1"),
        ("tax_range", "lineitem", "l_tax", "BETWEEN 0 AND 1"),
        (
            "customer_nation",
            "customer",
            "c_nationkey",
            "IN (SELECT n_nationkey FROM src_nation)",
        ),
        (
            "nation_region",
            "nation",
            "n_regionkey",
            "IN (SELECT r_regionkey FROM src_region)",
        ),
    )
)

QUARANTINE_OUTCOMES_SQL = """
WITH customers AS (
    SELECT 'customer' AS source_name, c_custkey AS key, CASE
        WHEN c_custkey IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY c_custkey) > 1 THEN 'repeated_key'
        ELSE 'accepted' END AS outcome
    FROM src_customer
), headers AS (
    SELECT 'orders' AS source_name, o_orderkey AS key, CASE
        WHEN o_orderkey IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY o_orderkey) > 1 THEN 'repeated_key'
        WHEN o_custkey IN (SELECT key FROM customers WHERE outcome = 'accepted') THEN 'accepted'
        ELSE 'no_parent' END AS outcome
    FROM src_orders
), lines AS (
    SELECT 'lineitem' AS source_name, l_orderkey AS key, CASE
        WHEN l_orderkey IS NULL THEN 'null_key'
        WHEN l_orderkey IN (SELECT key FROM headers WHERE outcome = 'accepted') THEN 'accepted'
        ELSE 'no_parent' END AS outcome
    FROM src_lineitem
)
SELECT source_name, outcome, count(*) AS row_count, count(DISTINCT key) AS distinct_keys
FROM (FROM customers UNION ALL FROM headers UNION ALL FROM lines)
GROUP BY ALL
"""

LINE_RECONCILIATION_SQL = f"""
WITH {SALES_MODELS_SQL}, weights AS (
    SELECT order_key, count(*) AS weight
    FROM stg_orders LEFT JOIN dim_customers USING (customer_key)
    GROUP BY ALL
)
SELECT date_trunc('month', ship_date)::DATE AS ship_month,
       CASE WHEN order_key IS NULL THEN 'null_key' WHEN weight IS NULL THEN 'no_order'
            WHEN weight = 1 THEN 'once' ELSE 'multiplied' END AS fate,
       count(*) AS line_count, sum(net_amount) AS staged_net,
       sum(net_amount * coalesce(weight, 0)::INT) AS mart_net
FROM stg_lineitems LEFT JOIN weights USING (order_key)
GROUP BY ALL
"""

MISMATCHED_TOTALS_SQL = f"""
WITH totals AS (
    SELECT order_key, count(*) AS lines,
           if(count(net_amount * tax) = count(*), round(sum(net_amount * (1 + tax)), 2), NULL)
               ::DECIMAL(38,2) AS line_total
    FROM ({models.STG_LINEITEMS_SQL})
    GROUP BY ALL
)
SELECT order_key, total_price, coalesce(lines, 0) AS line_count, line_total, CASE
    WHEN lines IS NULL THEN 'no_lines'
    WHEN line_total IS NULL OR total_price IS NULL THEN 'incomplete'
    WHEN abs(line_total - total_price) > 0.01 THEN 'mismatch' END AS finding
FROM ({models.STG_ORDERS_SQL}) LEFT JOIN totals USING (order_key)
WHERE order_key IS NOT NULL AND finding IS NOT NULL
"""

LOAD_DELAYS_SQL = """
SELECT source_name, load_month, delays[(len(delays) + 1) // 2] AS median_days,
       delays[(99 * len(delays) + 99) // 100] AS p99_days, delays[-1] AS max_days,
       len(delays) AS row_count
FROM (
    SELECT source_name, date_trunc('month', loaded_at)::DATE AS load_month,
           list_sort(list((loaded_at::DATE - happened)::INT)) AS delays
    FROM (
        SELECT 'orders' AS source_name, o_orderdate AS happened, loaded_at FROM src_orders
        UNION ALL SELECT 'lineitem', l_shipdate, loaded_at FROM src_lineitem
        UNION ALL SELECT 'customer_updates', changed_at::DATE, loaded_at FROM customer_updates
        UNION ALL SELECT 'order_updates', changed_at::DATE, loaded_at FROM order_updates
    )
    WHERE happened IS NOT NULL
    GROUP BY ALL
)
"""
