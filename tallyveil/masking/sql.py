"""DuckDB reference queries that the tests use to verify the Spark masking jobs."""

from tallyveil.models.sql import FCT_ORDERS_SQL
from tallyveil.sources.sql import SEED_ROWS_SQL


def hash_sql(column: str) -> str:
    return f"if({column} = '', '', sha256({column}))"


def redact_sql(column: str) -> str:
    return f"if({column} = '', '', '***')"


def masked_address_columns_sql(clearance: str) -> str:
    """Build the masked address select list, given the reader's clearance as a SQL expression."""
    return f"""
    account_id, country, if({clearance} >= 2, zip, {redact_sql("zip")}) AS zip,
    if({clearance} >= 1, prefecture, {hash_sql("prefecture")}) AS prefecture,
    if({clearance} >= 1, city, {hash_sql("city")}) AS city,
    if({clearance} >= 2, address, {redact_sql("address")}) AS address,
    if({clearance} >= 2, tel, {redact_sql("tel")}) AS tel,
    if({clearance} >= 2, fax, {redact_sql("fax")}) AS fax
    """


_TEXT_COLUMNS = ["country", "zip", "prefecture", "city", "address", "tel", "fax"]

DECLARED_TAGS_SQL = """
SELECT *, coalesce(list_filter(
    tag_settings, lambda tag: tag.meta_key = 'tag' AND tag.tag_type = 'masking_policy'), []) AS tags
FROM model_columns
"""

HASHED_PLACES_SQL = f"""
SELECT account_id, prefecture, city FROM (SELECT {masked_address_columns_sql("0")} FROM src_address)
"""

ANONYMISED_CONTACTS_SQL = f"""
SELECT account_id, zip, address, tel, fax FROM (SELECT {masked_address_columns_sql("0")} FROM src_address)
"""

LEVEL_1_POLICY_SQL = f"""
SELECT account_id, 'SECURE_LEVEL_' || level AS reader_role,
       if(level >= 1, city, {hash_sql("city")}) AS tagged_hash,
       if(level >= 1, city, {redact_sql("city")}) AS tagged_anonymous
FROM (SELECT *, unnest([0, 1, 2]) AS level FROM src_address)
"""

LEVEL_2_POLICY_SQL = f"""
SELECT account_id, reader_role,
       if(reader_role = 'SECURE_LEVEL_1', {hash_sql("tel")}, tel) AS tagged_hash,
       if(reader_role = 'SECURE_LEVEL_1', {redact_sql("tel")}, tel) AS tagged_anonymous
FROM (
    SELECT *, unnest(['SECURE_LEVEL_1', 'SECURE_LEVEL_2', 'DEVELOPER']) AS reader_role
    FROM src_address
)
"""

PUBLISHED_ADDRESSES_SQL = f"""
SELECT 'SECURE_LEVEL_' || level AS reader_role, {masked_address_columns_sql("level")}
FROM (SELECT *, unnest([0, 1, 2]) AS level FROM ({SEED_ROWS_SQL}))
"""

STORED_ANNOTATIONS_SQL = f"""
SELECT column_name, description, tags[1].tag_name AS tag_name, tags[1].tag_value AS tag_value,
       value_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE loaded_at)) FROM src_address)
    ON COLUMNS(*) INTO NAME column_name VALUE value_count
)
LEFT JOIN (FROM ({DECLARED_TAGS_SQL}) WHERE model_name = 'mp_address') USING (column_name)
"""

DECLARATION_PROBLEMS_SQL = f"""
WITH tags AS (
    SELECT model_name, column_name, data_type, len(tags) AS all_tags, unnest(tags) AS tag
    FROM ({DECLARED_TAGS_SQL})
)
SELECT model_name, column_name, problem, count(*)::INT AS tag_count
FROM (
    SELECT *, 'unknown_tag' AS problem FROM tags WHERE coalesce(tag.tag_name, '')
        NOT IN ('masking_policy_secure_level_1', 'masking_policy_secure_level_2')
    UNION ALL SELECT *, 'bad_value' FROM tags
        WHERE coalesce(tag.tag_value, '') NOT IN ('mask_hash', 'mask_anonymous')
    UNION ALL SELECT *, 'several_tags' FROM tags WHERE all_tags > 1
    UNION ALL SELECT *, 'not_string' FROM tags WHERE data_type <> 'string'
)
GROUP BY ALL
"""

_DECLARED_MASK_COLUMNS_SQL = ", ".join(f"""CASE
        WHEN tag['{name}'] IS NULL OR level >= right(tag['{name}'].tag_name, 1)::INT THEN {name}
        WHEN tag['{name}'].tag_value = 'mask_hash' THEN {hash_sql(name)}
        ELSE {redact_sql(name)} END AS {name}""" for name in _TEXT_COLUMNS)

MASKED_AS_DECLARED_SQL = f"""
WITH declared AS (
    SELECT map(list(column_name), list(tags[1])) FROM ({DECLARED_TAGS_SQL})
    WHERE model_name = 'mp_address'
)
SELECT 'SECURE_LEVEL_' || level AS reader_role, account_id, {_DECLARED_MASK_COLUMNS_SQL}
FROM (SELECT *, (FROM declared) AS tag, unnest([0, 1]) AS level FROM src_address)
"""

SEED_PLACE_MATCHES_SQL = f"""
SELECT account_id, {hash_sql("prefecture")} AS prefecture, {hash_sql("city")} AS city, seed_rows
FROM src_address
JOIN (SELECT prefecture, city, count(*) AS seed_rows FROM ({SEED_ROWS_SQL}) GROUP BY ALL)
    USING (prefecture, city)
"""

LAST_FOUR_MASKED_SQL = f"""
SELECT account_id, country, {redact_sql("zip")} AS zip, {hash_sql("prefecture")} AS prefecture,
       {hash_sql("city")} AS city, {redact_sql("address")} AS address,
       {redact_sql("tel")} || if(length(tel) > 4, right(tel, 4), '') AS tel,
       {redact_sql("fax")} || if(length(fax) > 4, right(fax, 4), '') AS fax
FROM src_address
"""

MASKED_FACT_SQL = f"""
SELECT order_key, {hash_sql("customer_name")} AS customer_name, region_name,
       order_month AS order_date,
       (net_sales_amount - (net_sales_amount % 100 + 100) % 100)::DECIMAL(36,4) AS net_sales_amount
FROM ({FCT_ORDERS_SQL})
"""

COLUMN_VISIBILITY_SQL = " UNION ALL ".join(f"""
    SELECT 'SECURE_LEVEL_{level}' AS reader_role, '{name}' AS column_name,
           count(*) FILTER ({name} IS NULL) AS null_rows,
           count(*) FILTER ({name} = '') AS empty_rows,
           count(*) FILTER ({name} = '***') AS starred_rows,
           count(DISTINCT {name}) AS distinct_values,
           count(*) FILTER (plain NOT IN ('', '***') AND plain = {name}) AS plaintext_rows
    FROM (SELECT {name} AS plain, {masked_address_columns_sql(str(level))} FROM src_address)
    """ for level in range(3) for name in _TEXT_COLUMNS)

GROUP_SIZES_SQL = f"""
SELECT country, prefecture, city, count(*) AS row_count,
       count(DISTINCT account_id) AS account_count, count(DISTINCT account_id) < 5 AS at_risk
FROM (SELECT {masked_address_columns_sql("0")} FROM src_address)
GROUP BY ALL
"""

HASH_EXPOSURE_SQL = f"""
WITH known AS (SELECT unnest([prefecture, city]) AS value FROM ({SEED_ROWS_SQL})),
cells AS (
    SELECT country, unnest(['prefecture', 'city']) AS column_name,
           nullif(unnest([prefecture, city]), '') AS value
    FROM src_address
)
SELECT country, column_name, count(value) AS hashed_rows,
       count(value) FILTER (exposed) AS exposed_rows, count(DISTINCT value) AS hashed_values,
       count(DISTINCT value) FILTER (exposed) AS exposed_values
FROM (SELECT *, value IN (FROM known) AS exposed FROM cells)
GROUP BY ALL
"""

RETAGGED_ADDRESSES_SQL = f"""
SELECT 'SECURE_LEVEL_' || level AS reader_role, account_id,
       if(level >= 1, country, {redact_sql("country")}) AS country, {hash_sql("zip")} AS zip,
       prefecture, {hash_sql("city")} AS city, {redact_sql("address")} AS address,
       {redact_sql("tel")} AS tel, {redact_sql("fax")} AS fax
FROM (SELECT *, unnest([0, 1]) AS level FROM src_address)
"""
