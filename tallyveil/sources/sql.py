"""DuckDB reference queries that the tests compare the Spark source and seed jobs against."""

SOURCE_SCAN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS source_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) AS distinct_keys, min({key}) AS min_key, max({key}) AS max_key,
           max({loaded_at}) AS last_loaded_at
    FROM src_{name}
    """
    for name, key, loaded_at in (
        ("customer", "c_custkey", "loaded_at"),
        ("orders", "o_orderkey", "loaded_at"),
        ("lineitem", "l_orderkey", "loaded_at"),
        ("nation", "n_nationkey", "NULL::TIMESTAMP"),
        ("region", "r_regionkey", "NULL::TIMESTAMP"),
    )
)

CHECKED_RECORDS_SQL = """
SELECT *, CASE
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'bad_quoting'
    WHEN len(fields) <> 8 THEN 'field_count'
    WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_account_id'
END AS reason
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')) AS fields
    FROM address_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
)
"""

SEED_ROWS_SQL = f"""
SELECT TRY_CAST(fields[1] AS BIGINT) AS account_id, fields[2] AS country, fields[3] AS zip,
       fields[4] AS prefecture, fields[5] AS city, fields[6] AS address, fields[7] AS tel,
       fields[8] AS fax
FROM ({CHECKED_RECORDS_SQL})
WHERE reason IS NULL
"""

SEED_REJECTS_SQL = f"""
SELECT file_id, line_no, reason, line_text FROM ({CHECKED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""

SEED_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_id, unnest(fields) AS value, unnest(
        ['account_id', 'country', 'zip', 'prefecture', 'city', 'address', 'tel', 'fax']
    ) AS column_name
    FROM ({CHECKED_RECORDS_SQL})
    WHERE reason IS NULL
), counts AS (
    SELECT file_id, column_name, count(value) AS value_count,
           count(*) FILTER (regexp_full_match(value, '-?[0-9]{{1,18}}')) AS numbers,
           count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS zero_led_values
    FROM cells
    GROUP BY ALL
)
SELECT file_id, column_name, value_count,
       if(value_count > 0 AND numbers = value_count, 'bigint', 'string') AS inferred_type,
       if(column_name = 'address', 'string', inferred_type) AS resolved_type, zero_led_values,
       resolved_type = 'bigint' AND zero_led_values > 0 AS needs_override
FROM counts
"""
