"""DuckDB statements stating what the fact, view and delivery-quality jobs return."""

from __future__ import annotations

from lapsehouse.plans.clients_sql import (
    CLASSIFIED_NEWEST,
    DIM_CLIENTS,
    INCOMING_CLIENTS,
    KEYED_CLIENTS,
    NEWEST_CLIENTS,
    with_ctes,
)
from lapsehouse.plans.products_sql import PRODUCT_CTES

CALENDAR = """
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
           CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month_number,
           rpad(monthname(d), 9, ' ') AS month_name, isodow(d) IN (6, 7) AS is_weekend
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY)))
"""

RESOLVED_LAPSES = """
resolved_lapses AS (
    SELECT l.*, CAST(strftime(l.lapse_date, '%Y%m%d') AS INTEGER) AS lapse_date_key,
           c.client_key, c.name AS client_name, c.income, c.province, c.income_imputed,
           p.product_key, p.product_code AS dim_product_code, p.product_name, p.tier, p.is_active
    FROM lapse_records l
    LEFT JOIN dim_clients c ON l.client_id = c.client_id
    LEFT JOIN dim_products p ON upper(trim(l.product_code)) = p.product_code)
"""

ANALYTICAL = """
analytical AS (
    SELECT r.policy_id, r.premium_amount, r.lapse_status,
           TIMESTAMPTZ '2027-01-10 06:00:00+00' AS loaded_at,
           d.full_date, d.year, d.month_number, d.month_name, d.is_weekend,
           r.client_id, r.client_name, r.income, r.province, r.income_imputed,
           r.dim_product_code AS product_code, r.product_name, r.tier, r.is_active
    FROM resolved_lapses r JOIN dim_date d ON r.lapse_date_key = d.date_key
    WHERE r.client_key IS NOT NULL AND r.product_key IS NOT NULL)
"""

#: Everything up to the resolved lapses: dimensions after this run's upserts.
WAREHOUSE_CTES = (
    NEWEST_CLIENTS, CLASSIFIED_NEWEST, INCOMING_CLIENTS, KEYED_CLIENTS, DIM_CLIENTS, *PRODUCT_CTES, CALENDAR,
    RESOLVED_LAPSES,
)
#: Up to the analytical view.
VIEW_CTES = (*WAREHOUSE_CTES, ANALYTICAL)

#: All columns but lapse_id, which may be any unique number.
LOAD_LAPSE_FACTS = with_ctes(*WAREHOUSE_CTES) + """
SELECT policy_id, premium_amount, lapse_status, TIMESTAMPTZ '2027-01-10 06:00:00+00' AS loaded_at,
       lapse_date_key, client_key, product_key
FROM resolved_lapses
"""

#: All columns but lapse_id.
ANALYTICAL_LAPSES = with_ctes(*VIEW_CTES) + "SELECT * FROM analytical"

_ISSUES = """
issue_rows AS (
    SELECT *,
           client_key IS NULL AS no_client,
           product_key IS NULL AS no_product,
           lapse_date IS NULL OR lapse_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' AS bad_date,
           premium_amount IS NULL AS no_premium,
           coalesce(premium_amount < 0, false) AS negative_premium
    FROM resolved_lapses)
"""

VALIDATE_LAPSE_RECORDS = with_ctes(*WAREHOUSE_CTES, _ISSUES) + """
, grouped AS (
    SELECT source_file, row_index, bool_or(no_client) AS no_client, bool_or(no_product) AS no_product,
           bool_or(bad_date) AS bad_date, bool_or(no_premium) AS no_premium,
           bool_or(negative_premium) AS negative_premium, count(*) > 1 AS repeated
    FROM issue_rows GROUP BY source_file, row_index)
SELECT source_file, row_index,
       list_filter([CASE WHEN bad_date THEN 'bad_date' END,
                    CASE WHEN negative_premium THEN 'negative_premium' END,
                    CASE WHEN no_client THEN 'no_client' END,
                    CASE WHEN no_premium THEN 'no_premium' END,
                    CASE WHEN no_product THEN 'no_product' END,
                    CASE WHEN repeated THEN 'repeated' END], lambda x: x IS NOT NULL) AS issues
FROM grouped
WHERE no_client OR no_product OR bad_date OR no_premium OR negative_premium OR repeated
"""

LAPSE_FILE_QUALITY = with_ctes(*WAREHOUSE_CTES, _ISSUES) + """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE no_client) AS no_client,
       count(*) FILTER (WHERE no_product) AS no_product,
       count(*) FILTER (WHERE bad_date) AS bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lapse_records) d WHERE d.source_file = i.source_file)
           AS repeated_rows
FROM issue_rows i GROUP BY source_file
"""

ORPHAN_CLIENT_IDS = with_ctes(*WAREHOUSE_CTES) + """
SELECT client_id, count(*) AS lapses, CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total,
       min(ingested_at) AS first_ingested
FROM resolved_lapses WHERE client_key IS NULL GROUP BY client_id
"""

ORPHAN_PRODUCT_CODES = with_ctes(*WAREHOUSE_CTES) + """
SELECT upper(trim(product_code)) AS product_code, count(*) AS lapses, count(DISTINCT product_code) AS raw_forms
FROM resolved_lapses WHERE product_key IS NULL GROUP BY upper(trim(product_code))
"""

LATE_LAPSE_ARRIVALS = """
SELECT DISTINCT source_file, row_index, policy_id, lapse_date, ingested_at,
       CAST(CAST(timezone('UTC', ingested_at) AS DATE) - lapse_date AS INTEGER) AS lag_days
FROM lapse_records
WHERE lapse_date IS NOT NULL AND CAST(timezone('UTC', ingested_at) AS DATE) - lapse_date > 90
"""

EXACT_DUPLICATE_LAPSES = """
SELECT source_file, row_index, count(*) AS copies
FROM lapse_records
GROUP BY client_id, product_code, lapse_date, policy_id, premium_amount, lapse_status, source_file, row_index,
         ingested_at
HAVING count(*) >= 2
"""

POLICY_LATEST_STATUS = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY policy_id
                                 ORDER BY lapse_date DESC, ingested_at DESC, source_file DESC, row_index DESC) AS rn,
           count(*) OVER (PARTITION BY policy_id) AS events
    FROM lapse_records WHERE policy_id IS NOT NULL AND lapse_date IS NOT NULL)
SELECT policy_id, lapse_date, lapse_status, premium_amount, events FROM ranked WHERE rn = 1
"""

APPEND_NEW_LAPSE_FILES = """
SELECT source_file, count(*) AS rows, count(*) AS facts
FROM lapse_records
GROUP BY source_file
HAVING min(ingested_at) >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

CHECK_INVALID_DATES = """
WITH n AS (SELECT count(*) AS n FROM lapse_records
           WHERE lapse_date IS NULL OR lapse_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31')
SELECT 'Invalid dates in facts' AS check_name, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       n AS rows_affected,
       CASE WHEN n = 0 THEN 'All fact dates are valid'
            ELSE 'Found ' || n || ' facts with invalid/missing dates' END AS description
FROM n
"""
