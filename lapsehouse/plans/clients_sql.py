"""DuckDB statements stating what the client-feed jobs return, used to test them.

Each constant is one SQL statement over the raw tables registered as views
under their own names. Shared steps are common table expressions, composed
with :func:`with_ctes`.
"""

from __future__ import annotations


def with_ctes(*ctes: str) -> str:
    """``WITH a, b, ...`` of the given common table expressions (``name AS (...)``)."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


#: Newest staged row per client id: latest received_at, then line_no, then file.
NEWEST_CLIENTS = """
newest_clients AS (
    SELECT client_id, name, income, province, source_file, line_no, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id
                                       ORDER BY received_at DESC, line_no DESC, source_file DESC) AS rn
          FROM client_records)
    WHERE rn = 1)
"""

#: Classification of an income text held in column ``income`` of ``{src}``.
_INCOME_CLASS = """
CASE WHEN income IS NULL OR trim(income) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
            '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
            'nan', 'null') THEN 'missing'
     WHEN regexp_full_match(trim(income), '[+-]?[0-9]+([.][0-9]+)?')
          AND length(ltrim(regexp_extract(trim(income), '^[+-]?([0-9]+)', 1), '0')) <= 12
          AND TRY_CAST(trim(income) AS DECIMAL(14,2)) IS NOT NULL THEN 'valid'
     ELSE 'malformed' END
"""

CLASSIFIED_NEWEST = f"""
classified_newest AS (
    SELECT *, {_INCOME_CLASS} AS outcome,
           CASE WHEN {_INCOME_CLASS} = 'valid' THEN TRY_CAST(trim(income) AS DECIMAL(14,2)) END AS income_value
    FROM newest_clients)
"""

INCOMING_CLIENTS = """
incoming_clients AS (
    SELECT client_id, name, income_value AS income, province FROM classified_newest)
"""


def median_of(col: str) -> str:
    """Exact median of a money column, rounded half away from zero to cents."""
    return (
        f"CAST(CAST(round(quantile_cont(CAST({col} * 100 AS DOUBLE), 0.5)) AS BIGINT) * 0.01 AS DECIMAL(14,2))"
    )


#: Type 1 upsert of the incoming clients onto client_dim_state, new keys after the highest key.
KEYED_CLIENTS = """
merged_clients AS (
    SELECT coalesce(s.client_id, i.client_id) AS client_id, s.client_key,
           CASE WHEN i.client_id IS NOT NULL THEN i.name ELSE s.name END AS name,
           CASE WHEN i.client_id IS NOT NULL THEN i.income ELSE s.income END AS income,
           CASE WHEN i.client_id IS NOT NULL THEN i.province ELSE s.province END AS province,
           CASE WHEN i.client_id IS NOT NULL THEN false ELSE s.income_imputed END AS income_imputed,
           s.client_id IS NULL AS is_new
    FROM client_dim_state s FULL OUTER JOIN incoming_clients i ON s.client_id = i.client_id),
keyed_clients AS (
    SELECT client_id, name, income, province, income_imputed,
           CASE WHEN is_new THEN (SELECT coalesce(max(client_key), 0) FROM client_dim_state)
                                 + row_number() OVER (PARTITION BY is_new ORDER BY client_id)
                ELSE client_key END AS client_key
    FROM merged_clients)
"""

#: Client dimension after the upsert, gaps filled from known, non-imputed incomes.
DIM_CLIENTS = f"""
known_dim_incomes AS (
    SELECT province, income FROM keyed_clients WHERE income IS NOT NULL AND NOT income_imputed),
province_fill AS (
    SELECT province, {median_of('income')} AS m FROM known_dim_incomes
    WHERE province IS NOT NULL GROUP BY province HAVING count(*) >= 30),
national_fill AS (SELECT {median_of('income')} AS m FROM known_dim_incomes),
dim_clients AS (
    SELECT k.client_key, k.client_id, k.name,
           CASE WHEN k.income IS NOT NULL THEN k.income
                ELSE coalesce(p.m, (SELECT m FROM national_fill)) END AS income,
           k.province,
           (k.income IS NULL OR k.income_imputed) AS income_imputed
    FROM keyed_clients k LEFT JOIN province_fill p ON k.province = p.province)
"""

#: Client dimension from an empty start.
INITIAL_CLIENTS = f"""
initial_keyed AS (
    SELECT row_number() OVER (ORDER BY client_id) AS client_key, client_id, name, income, province
    FROM incoming_clients),
initial_known AS (SELECT province, income FROM initial_keyed WHERE income IS NOT NULL),
initial_province_fill AS (
    SELECT province, count(*) AS n, {median_of('income')} AS m FROM initial_known GROUP BY province),
initial_national AS (SELECT {median_of('income')} AS m FROM initial_known),
initial_clients AS (
    SELECT k.client_key, k.client_id, k.name,
           CASE WHEN k.income IS NOT NULL THEN k.income
                WHEN p.n >= 30 AND k.province IS NOT NULL THEN p.m
                ELSE (SELECT m FROM initial_national) END AS income,
           k.province,
           k.income IS NULL AS income_imputed,
           CASE WHEN k.income IS NOT NULL THEN NULL
                WHEN p.n >= 30 AND k.province IS NOT NULL THEN 'province'
                ELSE 'national' END AS basis
    FROM initial_keyed k LEFT JOIN initial_province_fill p ON k.province = p.province)
"""

LATEST_CLIENT_RECORDS = with_ctes(NEWEST_CLIENTS) + "SELECT * FROM newest_clients"

RANK_CLIENT_VERSIONS = """
WITH distinct_rows AS (
    SELECT source_file, line_no, any_value(client_id) AS client_id, any_value(received_at) AS received_at,
           count(*) AS copies
    FROM client_records GROUP BY source_file, line_no)
SELECT client_id, source_file, line_no,
       CAST(row_number() OVER (PARTITION BY client_id
                               ORDER BY received_at DESC, line_no DESC, source_file DESC) AS INTEGER) AS version_rank,
       CAST(count(*) OVER (PARTITION BY client_id) AS INTEGER) AS versions,
       CAST(copies AS INTEGER) AS copies
FROM distinct_rows
"""

DUPLICATE_CLIENT_IDS = """
SELECT client_id, count(*) AS row_count FROM client_records GROUP BY client_id HAVING count(*) > 1
"""

DUPLICATED_CLIENT_ROWS = """
SELECT client_id, source_file, line_no, any_value(name) AS name, any_value(income) AS income,
       any_value(province) AS province, CAST(count(*) AS INTEGER) AS copies
FROM client_records
WHERE client_id IN (SELECT client_id FROM client_records GROUP BY client_id HAVING count(*) > 1)
GROUP BY client_id, source_file, line_no
"""

#: Every staged row except one copy of its id's newest row.
_ARCHIVED = """
ranked_rows AS (
    SELECT *, row_number() OVER (PARTITION BY client_id
                                 ORDER BY received_at DESC, line_no DESC, source_file DESC) AS rn
    FROM client_records),
archived AS (SELECT * FROM ranked_rows WHERE rn > 1)
"""

ARCHIVE_DUPLICATE_CLIENTS = with_ctes(_ARCHIVED) + f"""
SELECT row_number() OVER (ORDER BY client_id, received_at, line_no, source_file) AS audit_id,
       client_id, name,
       CASE WHEN {_INCOME_CLASS} = 'valid' THEN TRY_CAST(trim(income) AS DECIMAL(14,2)) END AS income,
       province, 'ARCHIVED' AS action, 'Duplicate - kept more recent record' AS reason,
       TIMESTAMPTZ '2027-01-10 06:00:00+00' AS archived_at
FROM archived
"""

DEDUP_RECONCILIATION = with_ctes(_ARCHIVED) + """
SELECT (SELECT count(*) FROM client_records) AS staged_rows,
       (SELECT count(DISTINCT client_id) FROM client_records) AS surviving_clients,
       (SELECT count(*) FROM archived) AS archived_rows,
       (SELECT count(*) FROM (SELECT client_id FROM client_records GROUP BY client_id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM client_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM client_records)) AS exact_copies
"""

PARSE_CLIENT_INCOME = f"""
WITH distinct_rows AS (
    SELECT source_file, line_no, any_value(client_id) AS client_id, any_value(income) AS income
    FROM client_records GROUP BY source_file, line_no)
SELECT source_file, line_no, client_id, income AS income_text,
       CASE WHEN {_INCOME_CLASS} = 'valid' THEN TRY_CAST(trim(income) AS DECIMAL(14,2)) END AS income,
       {_INCOME_CLASS} AS outcome
FROM distinct_rows
"""

CLIENTS_MISSING_INCOME = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST) + """
SELECT client_id, province, income AS income_text, outcome FROM classified_newest
WHERE outcome IN ('missing', 'malformed')
"""

PROVINCE_INCOME_MEDIANS = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST) + f"""
SELECT province, count(*) AS known_incomes, {median_of('income_value')} AS median_income,
       count(*) >= 30 AND province IS NOT NULL AS meets_threshold
FROM classified_newest WHERE outcome = 'valid' GROUP BY province
"""

NATIONAL_INCOME_MEDIAN = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST) + f"""
SELECT count(*) AS known_incomes, {median_of('income_value')} AS median_income
FROM classified_newest WHERE outcome = 'valid'
"""

IMPUTE_CLIENT_INCOME = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST, INCOMING_CLIENTS, INITIAL_CLIENTS) + """
SELECT client_id, province, income, basis FROM initial_clients WHERE basis IS NOT NULL
"""

BUILD_CLIENT_DIMENSION = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST, INCOMING_CLIENTS, INITIAL_CLIENTS) + """
SELECT client_key, client_id, name, income, province, income_imputed FROM initial_clients
"""

IMPUTATION_SUMMARY_BY_PROVINCE = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST, INCOMING_CLIENTS, INITIAL_CLIENTS) + """
SELECT province, count(*) AS clients,
       count(*) FILTER (WHERE NOT income_imputed) AS known_incomes,
       count(*) FILTER (WHERE income_imputed) AS imputed,
       CASE WHEN count(*) FILTER (WHERE NOT income_imputed) >= 30 AND province IS NOT NULL
            THEN 'province' ELSE 'national' END AS basis,
       max(income) FILTER (WHERE income_imputed) AS fill_value
FROM initial_clients GROUP BY province
"""

UPSERT_CLIENT_DIMENSION = with_ctes(
    NEWEST_CLIENTS, CLASSIFIED_NEWEST, INCOMING_CLIENTS, KEYED_CLIENTS, DIM_CLIENTS
) + "SELECT client_key, client_id, name, income, province, income_imputed FROM dim_clients"

ASSIGN_CLIENT_KEYS = """
WITH new_ids AS (
    SELECT DISTINCT client_id FROM client_records
    WHERE client_id NOT IN (SELECT client_id FROM client_dim_state))
SELECT client_id,
       (SELECT coalesce(max(client_key), 0) FROM client_dim_state) + row_number() OVER (ORDER BY client_id) AS client_key
FROM new_ids
"""

CLIENT_DIMENSION_CHANGES = with_ctes(NEWEST_CLIENTS, CLASSIFIED_NEWEST, INCOMING_CLIENTS) + """
SELECT coalesce(s.client_id, i.client_id) AS client_id,
       CASE WHEN s.client_id IS NULL THEN 'new'
            WHEN i.client_id IS NULL THEN 'absent'
            WHEN s.income IS DISTINCT FROM i.income OR s.name IS DISTINCT FROM i.name
                 OR s.province IS DISTINCT FROM i.province THEN 'changed'
            ELSE 'unchanged' END AS change,
       CASE WHEN s.client_id IS NULL OR i.client_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN s.income IS DISTINCT FROM i.income THEN 'income' END,
                              CASE WHEN s.name IS DISTINCT FROM i.name THEN 'name' END,
                              CASE WHEN s.province IS DISTINCT FROM i.province THEN 'province' END],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM client_dim_state s FULL OUTER JOIN incoming_clients i ON s.client_id = i.client_id
"""

CHECK_DUPLICATE_CLIENTS = """
WITH n AS (SELECT count(*) AS n FROM (SELECT client_id FROM client_records GROUP BY client_id HAVING count(*) > 1))
SELECT 'Duplicate clients' AS check_name, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       n AS rows_affected,
       CASE WHEN n = 0 THEN 'No duplicate client_ids found'
            ELSE 'Found ' || n || ' duplicate client records' END AS description
FROM n
"""
