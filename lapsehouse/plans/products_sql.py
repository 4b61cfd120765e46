"""DuckDB statements stating what the product and staging jobs return, used to test them."""

from __future__ import annotations

from lapsehouse.plans.clients_sql import with_ctes

#: Non-banner product lines split on '|', with the reject reason (NULL when valid).
PRODUCT_FIELDS = """
product_fields AS (
    SELECT source_file, line_no, line, string_split(line, '|') AS f,
           CAST(len(string_split(line, '|')) AS INTEGER) AS field_count
    FROM product_lines WHERE line_no <> 1),
product_checked AS (
    SELECT *, CASE WHEN field_count <> 4 THEN 'field_count'
                   WHEN trim(f[1]) = '' THEN 'empty_code' END AS reason
    FROM product_fields)
"""

VALID_PRODUCT_LINES = """
valid_product_lines AS (
    SELECT source_file, line_no, upper(trim(f[1])) AS product_code,
           nullif(trim(f[2]), '') AS product_name, nullif(trim(f[3]), '') AS tier,
           upper(nullif(trim(f[4]), '')) AS status,
           coalesce(upper(nullif(trim(f[4]), '')) = 'ACTIVE', false) AS is_active,
           f[1] AS raw_code
    FROM product_checked WHERE reason IS NULL)
"""

INCOMING_PRODUCTS = """
incoming_products AS (
    SELECT product_code, product_name, tier, is_active
    FROM (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY source_file DESC, line_no DESC) AS rn
          FROM valid_product_lines)
    WHERE rn = 1)
"""

DIM_PRODUCTS = """
merged_products AS (
    SELECT coalesce(s.product_code, i.product_code) AS product_code, s.product_key,
           CASE WHEN i.product_code IS NOT NULL THEN i.product_name ELSE s.product_name END AS product_name,
           CASE WHEN i.product_code IS NOT NULL THEN i.tier ELSE s.tier END AS tier,
           CASE WHEN i.product_code IS NOT NULL THEN i.is_active ELSE s.is_active END AS is_active,
           s.product_code IS NULL AS is_new
    FROM product_dim_state s FULL OUTER JOIN incoming_products i ON s.product_code = i.product_code),
dim_products AS (
    SELECT CASE WHEN is_new THEN (SELECT coalesce(max(product_key), 0) FROM product_dim_state)
                                 + row_number() OVER (PARTITION BY is_new ORDER BY product_code)
                ELSE product_key END AS product_key,
           product_code, product_name, tier, is_active
    FROM merged_products)
"""

PRODUCT_CTES = (PRODUCT_FIELDS, VALID_PRODUCT_LINES, INCOMING_PRODUCTS, DIM_PRODUCTS)

PARSE_PRODUCT_LINES = with_ctes(PRODUCT_FIELDS, VALID_PRODUCT_LINES) + """
SELECT source_file, line_no, product_code, product_name, tier, status, is_active FROM valid_product_lines
"""

REJECTED_PRODUCT_LINES = with_ctes(PRODUCT_FIELDS) + """
SELECT source_file, line_no, line, field_count, reason FROM product_checked WHERE reason IS NOT NULL
"""

PRODUCT_CODE_COLLISIONS = with_ctes(PRODUCT_FIELDS, VALID_PRODUCT_LINES) + """
SELECT product_code, count(DISTINCT raw_code) AS raw_forms, count(*) AS lines,
       list_sort(list(DISTINCT raw_code)) AS spellings
FROM valid_product_lines GROUP BY product_code HAVING count(DISTINCT raw_code) >= 2
"""

BUILD_PRODUCT_DIMENSION = with_ctes(PRODUCT_FIELDS, VALID_PRODUCT_LINES, INCOMING_PRODUCTS) + """
SELECT row_number() OVER (ORDER BY product_code) AS product_key, product_code, product_name, tier, is_active
FROM incoming_products
"""

UPSERT_PRODUCT_DIMENSION = with_ctes(*PRODUCT_CTES) + """
SELECT product_key, product_code, product_name, tier, is_active FROM dim_products
"""

PRODUCT_DIMENSION_CHANGES = with_ctes(PRODUCT_FIELDS, VALID_PRODUCT_LINES, INCOMING_PRODUCTS) + """
SELECT coalesce(s.product_code, i.product_code) AS product_code,
       CASE WHEN s.product_code IS NULL THEN 'new'
            WHEN i.product_code IS NULL THEN 'absent'
            WHEN s.is_active IS DISTINCT FROM i.is_active OR s.product_name IS DISTINCT FROM i.product_name
                 OR s.tier IS DISTINCT FROM i.tier THEN 'changed'
            ELSE 'unchanged' END AS change,
       CASE WHEN s.product_code IS NULL OR i.product_code IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN s.is_active IS DISTINCT FROM i.is_active THEN 'is_active' END,
                              CASE WHEN s.product_name IS DISTINCT FROM i.product_name THEN 'product_name' END,
                              CASE WHEN s.tier IS DISTINCT FROM i.tier THEN 'tier' END],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM product_dim_state s FULL OUTER JOIN incoming_products i ON s.product_code = i.product_code
"""

STAGE_RAW_INPUTS = with_ctes(PRODUCT_FIELDS) + """
SELECT 'clients' AS table_name, (SELECT count(*) FROM client_records) AS rows_staged, 0 AS rows_rejected
UNION ALL
SELECT 'products', count(*) FILTER (WHERE field_count = 4), count(*) FILTER (WHERE field_count <> 4)
FROM product_checked
UNION ALL
SELECT 'lapses', (SELECT count(*) FROM lapse_records), 0
"""

STAGED_ROWS_BY_FILE = with_ctes(PRODUCT_FIELDS) + """
SELECT 'clients' AS table_name, source_file, count(*) AS rows_staged, 0 AS rows_rejected,
       min(received_at) AS first_arrival, max(received_at) AS last_arrival
FROM client_records GROUP BY source_file
UNION ALL
SELECT 'products', source_file, count(*) FILTER (WHERE field_count = 4), count(*) FILTER (WHERE field_count <> 4),
       NULL, NULL
FROM product_checked GROUP BY source_file
UNION ALL
SELECT 'lapses', source_file, count(*), 0, min(ingested_at), max(ingested_at)
FROM lapse_records GROUP BY source_file
"""
