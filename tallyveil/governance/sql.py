"""DuckDB reference queries used by the tests to validate the Spark governance jobs."""

import string

from tallyveil.incremental.sql import CUSTOMER_HISTORY_SQL
from tallyveil.masking.sql import (
    DECLARED_TAGS_SQL,
    masked_address_columns_sql,
    hash_sql,
)
from tallyveil.models.sql import DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL


def _upper(column: str) -> str:
    return (
        f"translate({column}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )


_CLEARANCE_LEVEL_SQL = """CASE held_role WHEN 'SECURE_LEVEL_0' THEN 0 WHEN 'SECURE_LEVEL_1' THEN 1
    WHEN 'SECURE_LEVEL_2' THEN 2 ELSE -1 END"""

_GRANTS_CTE = f"""
grants AS (
    SELECT {_upper("role_name")} AS role, grantee_type, {_upper("grantee_name")} AS grantee,
           granted_at, revoked_at
    FROM role_grants
)
"""

ROLE_CLOSURE_SQL = f"""
WITH RECURSIVE {_GRANTS_CTE},
links AS (FROM grants WHERE revoked_at IS NULL AND grantee_type = 'ROLE'),
held(role_name, held_role, depth) USING KEY (role_name, held_role) AS (
    SELECT role, role, 0
    FROM (SELECT role FROM grants WHERE revoked_at IS NULL UNION SELECT grantee FROM links)
    UNION ALL
    SELECT DISTINCT held.role_name, links.role, held.depth + 1
    FROM held
    JOIN links ON links.grantee = held.held_role
    ANTI JOIN recurring.held AS known
        ON known.role_name = held.role_name AND known.held_role = links.role
)
FROM held
"""

USER_CLEARANCE_SQL = f"""
WITH {_GRANTS_CTE},
holdings AS (
    SELECT grantee AS user_name, role_name, held_role, {_CLEARANCE_LEVEL_SQL} AS level
    FROM grants LEFT JOIN ({ROLE_CLOSURE_SQL}) ON role = role_name AND revoked_at IS NULL
    WHERE grantee_type = 'USER'
)
SELECT user_name, count(DISTINCT role_name)::INT AS direct_roles,
       count(DISTINCT held_role)::INT AS held_roles, max(level) AS clearance,
       first(role_name ORDER BY level DESC, role_name) FILTER (level >= 0) AS via_role
FROM holdings
GROUP BY ALL
"""

ANSWERED_READS_SQL = f"""
WITH requests AS (
    SELECT read_id, account_id, max({_CLEARANCE_LEVEL_SQL}) AS clearance
    FROM (
        SELECT read_id, account_id, coalesce(held_role, {_upper("reads.role_name")}) AS held_role
        FROM address_reads AS reads
        LEFT JOIN ({ROLE_CLOSURE_SQL}) AS held ON held.role_name = {_upper("reads.role_name")}
    )
    GROUP BY ALL
)
SELECT read_id, clearance, {masked_address_columns_sql("clearance")}
FROM requests JOIN src_address USING (account_id)
"""

READ_AUDIT_SQL = f"""
WITH RECURSIVE {_GRANTS_CTE},
reads AS (
    SELECT read_id, {_upper("user_name")} AS reader, {_upper("role_name")} AS session_role, read_at
    FROM address_reads
),
held(read_id, read_at, holder, held_role) AS (
    (
        SELECT read_id, read_at, 'session', session_role FROM reads
        UNION ALL
        SELECT read_id, read_at, 'user', role
        FROM reads JOIN grants ON grantee = reader AND grantee_type = 'USER'
        WHERE granted_at <= read_at AND coalesce(revoked_at > read_at, true)
    )
    UNION
    SELECT read_id, read_at, holder, role
    FROM held JOIN grants ON grantee = held_role AND grantee_type = 'ROLE'
    WHERE granted_at <= read_at AND coalesce(revoked_at > read_at, true)
)
SELECT read_id, max({_CLEARANCE_LEVEL_SQL}) FILTER (holder = 'session') AS clearance,
       count(*) FILTER (holder = 'user' AND held_role = session_role) > 0 AS user_held_role
FROM reads JOIN held USING (read_id)
GROUP BY ALL
"""

ACCOUNT_EXPOSURE_SQL = f"""
SELECT account_id, count(*) AS read_count, count(*) FILTER (clearance >= 1) AS place_reads,
       count(*) FILTER (clearance >= 2) AS contact_reads,
       count(DISTINCT {_upper("user_name")}) FILTER (clearance >= 1) AS plaintext_users,
       count(*) FILTER (clearance >= 1 AND NOT user_held_role) AS improper_reads,
       max(read_at) FILTER (clearance >= 1 AND NOT user_held_role) AS last_improper_read_at
FROM address_reads JOIN ({READ_AUDIT_SQL}) USING (read_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
"""

UNUSED_CLEARANCE_SQL = f"""
WITH recent AS (
    SELECT {_upper("user_name")} AS user_name, clearance AS used
    FROM address_reads JOIN ({READ_AUDIT_SQL}) USING (read_id)
    WHERE (SELECT max(read_at)::DATE FROM address_reads) - read_at::DATE < 180
)
SELECT user_name, clearance, coalesce(max(used), -1) AS used_clearance, count(used) AS recent_reads
FROM ({USER_CLEARANCE_SQL}) LEFT JOIN recent USING (user_name)
WHERE clearance > 0
GROUP BY ALL
HAVING clearance > used_clearance
"""

TAG_GAPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT [model_name, column_name] AS node, derived_from, CASE
        WHEN 'masking_policy_secure_level_2' IN [tag.tag_name FOR tag IN tags] THEN 2
        WHEN 'masking_policy_secure_level_1' IN [tag.tag_name FOR tag IN tags] THEN 1
        ELSE 0 END AS declared_level
    FROM ({DECLARED_TAGS_SQL})
),
derivations AS (
    SELECT [origin.model_name, origin.column_name] AS parent, node AS child
    FROM (SELECT node, unnest(derived_from) AS origin FROM nodes)
    WHERE parent IN (SELECT node FROM nodes)
),
links AS (
    SELECT 'downstream' AS direction, parent AS node, child AS neighbour FROM derivations
    UNION SELECT 'upstream', child, parent FROM derivations
),
reached(direction, node, level, distance) USING KEY (direction, node, level) AS (
    SELECT DISTINCT direction, neighbour, declared_level, 1 FROM links JOIN nodes USING (node)
    UNION ALL
    SELECT DISTINCT reached.direction, neighbour, reached.level, reached.distance + 1
    FROM reached
    JOIN links ON links.direction = reached.direction AND links.node = reached.node
    ANTI JOIN recurring.reached AS known ON known.direction = reached.direction
        AND known.node = neighbour AND known.level = reached.level
)
SELECT node[1] AS model_name, node[2] AS column_name, direction, declared_level,
       max(level) AS required_level, arg_max(distance, level) AS distance
FROM reached JOIN nodes USING (node)
GROUP BY ALL
HAVING max(level) > declared_level
"""

_LINEAGE_EDGES_CTE = """
links AS (
    SELECT owner, model_columns.model_name AS parent
    FROM (SELECT model_name AS owner, unnest(derived_from) AS origin FROM model_columns)
    LEFT JOIN model_columns ON origin.model_name = model_name AND origin.column_name = column_name
)
"""

MODEL_IMPACT_SQL = f"""
WITH RECURSIVE {_LINEAGE_EDGES_CTE},
paths(ancestor, model, hops) USING KEY (ancestor, model) AS (
    SELECT DISTINCT model_name, model_name, 0 FROM model_columns
    WHERE model_name IN ('raw_address', 'mp_address')
    UNION ALL
    SELECT DISTINCT paths.ancestor, owner, paths.hops + 1
    FROM paths
    JOIN links ON parent = paths.model
    ANTI JOIN recurring.paths AS known ON known.ancestor = paths.ancestor AND known.model = owner
)
SELECT ancestor AS changed_model, model AS model_name, hops AS distance FROM paths
"""

DOCUMENTATION_COVERAGE_SQL = f"""
WITH {_LINEAGE_EDGES_CTE}
SELECT model_name, count(*) AS column_count,
       count(*) FILTER (trim(description, ' ') <> '') AS described_columns,
       count(*) FILTER (len(tags) > 0) AS tagged_columns,
       (SELECT count(*) FROM links WHERE owner = model_name) AS lineage_links,
       (SELECT count(*) FROM links WHERE owner = model_name AND parent IS NULL) AS broken_links
FROM ({DECLARED_TAGS_SQL})
GROUP BY model_name
"""

ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE numbers AS (
    SELECT DISTINCT account_id, number
    FROM (SELECT account_id, unnest([tel, fax]) AS number FROM src_address)
    WHERE account_id IS NOT NULL AND regexp_matches(number, '[1-9]')
),
reachable(account_id, other) AS (
    SELECT account_id, account_id FROM src_address WHERE account_id IS NOT NULL
    UNION
    SELECT reachable.account_id, theirs.account_id
    FROM reachable
    JOIN numbers AS mine ON mine.account_id = other
    JOIN numbers AS theirs ON theirs.number = mine.number
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""

PROPAGATED_TAGS_SQL = f"""
WITH RECURSIVE own AS (
    SELECT [model_name, column_name] AS node, tag.tag_name,
           if(tag.tag_value = 'mask_hash', 'mask_hash', 'mask_anonymous') AS tag_value
    FROM (SELECT model_name, column_name, unnest(tags) AS tag FROM ({DECLARED_TAGS_SQL}))
    WHERE tag.tag_name IN ('masking_policy_secure_level_1', 'masking_policy_secure_level_2')
),
links AS (
    SELECT [origin.model_name, origin.column_name] AS node, [model_name, column_name] AS child
    FROM (SELECT model_name, column_name, unnest(derived_from) AS origin FROM model_columns)
),
reached(node, tag_name, tag_value, is_own) AS (
    SELECT *, true FROM own
    UNION
    SELECT child, tag_name, tag_value, false FROM reached JOIN links USING (node)
)
SELECT model_name, column_name, max(tag_name) AS tag_name, min(tag_value) AS tag_value,
       [max(tag_name), min(tag_value)] IS DISTINCT FROM
           [max(tag_name) FILTER (is_own), min(tag_value) FILTER (is_own)] AS inherited,
       coalesce(data_type, 'string') = 'string' AS storable
FROM reached JOIN model_columns ON node = [model_name, column_name]
GROUP BY ALL
"""

RECEIVED_BY_ROLE_SQL = f"""
WITH {_GRANTS_CTE},
roles AS (
    SELECT role AS role_name FROM grants
    UNION SELECT grantee FROM grants WHERE grantee_type = 'ROLE'
),
cleared AS (
    SELECT role_name, max({_CLEARANCE_LEVEL_SQL}) AS clearance
    FROM (
        SELECT role_name, role_name AS held_role FROM roles
        UNION ALL SELECT role_name, held_role FROM ({ROLE_CLOSURE_SQL})
    )
    GROUP BY ALL
),
received AS (
    SELECT clearance, count(*) AS all_rows,
           count(*) FILTER (regexp_full_match(city, '[0-9a-f]{{64}}')) AS cities,
           count(*) FILTER (tel = '***') AS tels
    FROM (
        SELECT level AS clearance, {masked_address_columns_sql("level")}
        FROM (SELECT *, unnest([0, 1, 2]) AS level FROM src_address)
    )
    GROUP BY ALL
)
SELECT role_name, clearance, coalesce(all_rows, 0) AS row_count,
       coalesce(cities, 0) AS hashed_cities, coalesce(tels, 0) AS starred_tels
FROM cleared LEFT JOIN received USING (clearance)
"""

ROWS_AFTER_ERASURE_SQL = f"""
FROM (
    SELECT 'address' AS relation_name, 'SECURE_LEVEL_' || level AS reader_role,
           {masked_address_columns_sql("level")}
    FROM (SELECT *, unnest([0, 1, 2]) AS level FROM src_address)
    UNION ALL BY NAME
    SELECT 'customer_history' AS relation_name, 'SECURE_LEVEL_' || level AS reader_role,
           customer_key AS account_id, valid_from, valid_to,
           if(level >= 1, customer_name, {hash_sql("customer_name")}) AS customer_name, nation_key,
           market_segment, is_current
    FROM (SELECT *, unnest([0, 1, 2]) AS level FROM ({CUSTOMER_HISTORY_SQL}))
)
ANTI JOIN erasure_requests USING (account_id)
"""

ERASURE_TRACES_SQL = f"""
SELECT relation_name, NULL::VARCHAR AS area, NULL::VARCHAR AS folder, account_id,
       count(*) AS row_count
FROM (
    SELECT 'dim_customers' AS relation_name, customer_key AS account_id FROM ({DIM_CUSTOMERS_SQL})
    UNION ALL SELECT 'fct_orders', customer_key FROM ({FCT_ORDERS_SQL})
)
SEMI JOIN erasure_requests USING (account_id)
GROUP BY relation_name, account_id
"""
