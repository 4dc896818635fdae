"""DuckDB reference queries that compute the expected final state of the incremental tables."""

from tallyveil.masking.sql import masked_address_columns_sql
from tallyveil.models.sql import SALES_BY_REGION_SQL

CHANGED_SOURCE_ORDERS_SQL = """
SELECT * FROM src_orders ANTI JOIN order_updates USING (o_orderkey)
UNION ALL BY NAME
SELECT * FROM order_updates
QUALIFY change_type <> 'D'
    AND row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, change_id DESC) = 1
"""

MERGED_ORDERS_SQL = f"""
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
       o_totalprice AS total_price, o_orderdate AS order_date,
       date_trunc('month', o_orderdate)::DATE AS order_month, o_orderpriority AS order_priority,
       change_id AS last_change_id
FROM ({CHANGED_SOURCE_ORDERS_SQL})
"""


def substitute_merged_orders(query: str) -> str:
    """Rewrite ``query`` to read the merged orders instead of the source orders."""
    return query.replace("FROM src_orders", f"FROM ({CHANGED_SOURCE_ORDERS_SQL})")


CORRECTED_SALES_BY_REGION_SQL = substitute_merged_orders(SALES_BY_REGION_SQL)

CUSTOMER_HISTORY_SQL = """
WITH states AS (
    SELECT *, if(change_type = 'D', NULL, {'n': c_name, 'k': c_nationkey, 's': c_mktsegment}) state
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY c_custkey, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY c_custkey ORDER BY changed_at)
)
SELECT c_custkey AS customer_key, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY c_custkey ORDER BY changed_at) AS valid_to,
       c_name AS customer_name, c_nationkey AS nation_key, c_mktsegment AS market_segment,
       valid_to IS NULL AS is_current
FROM turns
QUALIFY change_type <> 'D'
"""

CURRENT_MASKED_ADDRESSES_SQL = f"""
SELECT {masked_address_columns_sql("0")}, loaded_at
FROM (
    FROM src_address
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY loaded_at DESC, country DESC, zip DESC, prefecture DESC, city DESC, address DESC,
                 tel DESC, fax DESC) = 1
)
"""
