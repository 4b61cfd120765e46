"""DuckDB statements stating what the quality checks, check log and refresh jobs return."""

from __future__ import annotations

from lapsehouse.plans.clients_sql import with_ctes
from lapsehouse.plans.facts_sql import VIEW_CTES, WAREHOUSE_CTES


def _check(name: str, pass_text: str, fail_before: str, fail_after: str, count_sql: str) -> str:
    return f"""
SELECT '{name}' AS check_name, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, n AS rows_affected,
       CASE WHEN n = 0 THEN '{pass_text}' ELSE '{fail_before}' || n || '{fail_after}' END AS description
FROM ({count_sql}) AS c(n)"""


_NULL_INCOMES = ("Null incomes post-imputation", "All client incomes populated",
                 "Found ", " clients with NULL income after imputation")
_DUPLICATES = ("Duplicate clients", "No duplicate client_ids found", "Found ", " duplicate client records")
_ORPHAN_CLIENTS = ("Orphaned facts - missing clients", "All facts reference valid clients",
                   "Found ", " facts with invalid client_key")
_ORPHAN_PRODUCTS = ("Orphaned facts - missing products", "All facts reference valid products",
                    "Found ", " facts with invalid product_key")
_INVALID_DATES = ("Invalid dates in facts", "All fact dates are valid", "Found ", " facts with invalid/missing dates")


def _run_checks_body() -> str:
    parts = [
        (0, _NULL_INCOMES, "SELECT count(*) FROM dim_clients WHERE income IS NULL"),
        (1, _DUPLICATES, "SELECT count(*) FROM (SELECT client_id FROM dim_clients GROUP BY client_id HAVING count(*) > 1)"),
        (2, _ORPHAN_CLIENTS, "SELECT count(*) FROM resolved_lapses WHERE client_key IS NULL"),
        (3, _ORPHAN_PRODUCTS, "SELECT count(*) FROM resolved_lapses WHERE product_key IS NULL"),
        (4, _INVALID_DATES,
         "SELECT count(*) FROM resolved_lapses WHERE lapse_date_key IS NULL "
         "OR lapse_date_key NOT IN (SELECT date_key FROM dim_date)"),
    ]
    selects = [f"SELECT {order} AS check_order, * FROM ({_check(*spec, sql)})" for order, spec, sql in parts]
    return "run_checks AS (\n" + "\nUNION ALL\n".join(selects) + ")"


RUN_CHECKS = _run_checks_body()

QUALITY_CHECKS = with_ctes(*WAREHOUSE_CTES, RUN_CHECKS) + """
SELECT check_name, status, rows_affected, description FROM run_checks
"""

CHECK_NULL_INCOMES = _check(*_NULL_INCOMES, "SELECT count(*) FROM client_dim_state WHERE income IS NULL")

CHECK_ORPHAN_CLIENTS = with_ctes(*WAREHOUSE_CTES, RUN_CHECKS) + """
SELECT check_name, status, rows_affected, description FROM run_checks WHERE check_order = 2
"""

CHECK_ORPHAN_PRODUCTS = with_ctes(*WAREHOUSE_CTES, RUN_CHECKS) + """
SELECT check_name, status, rows_affected, description FROM run_checks WHERE check_order = 3
"""

QUALITY_SUMMARY = """
SELECT check_name, status, rows_affected, description, check_timestamp
FROM check_log ORDER BY check_timestamp DESC, check_id DESC LIMIT 5
"""

LATEST_RUN_CHECKS = """
SELECT check_name, run_id, status, rows_affected, check_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY check_timestamp DESC, check_id DESC) AS rn
      FROM check_log)
WHERE rn = 1
"""

CHECK_HISTORY_TREND = """
SELECT check_name, CAST(date_trunc('month', timezone('UTC', check_timestamp)) AS DATE) AS month,
       count(*) AS entries, count(*) FILTER (WHERE status = 'FAIL') AS failures,
       count(DISTINCT run_id) AS runs, max(rows_affected) AS max_rows_affected
FROM check_log GROUP BY 1, 2
"""

LOG_CHECKS_WITH_RETRY = with_ctes(*WAREHOUSE_CTES, RUN_CHECKS) + """
, retried AS (SELECT arg_max(run_id, check_id) AS run_id FROM check_log),
kept AS (SELECT * FROM check_log WHERE run_id <> (SELECT run_id FROM retried))
SELECT check_id, run_id, check_name, check_timestamp, status, rows_affected, description FROM kept
UNION ALL
SELECT (SELECT coalesce(max(check_id), 0) FROM kept) + 1 + check_order, (SELECT run_id FROM retried), check_name,
       TIMESTAMPTZ '2027-01-10 06:00:00+00', status, rows_affected, description
FROM run_checks
"""

REFRESH_WAREHOUSE = with_ctes(*VIEW_CTES) + """
, ranked_rows AS (
    SELECT row_number() OVER (PARTITION BY client_id
                              ORDER BY received_at DESC, line_no DESC, source_file DESC) AS rn
    FROM client_records)
SELECT 'dim_date' AS output_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL SELECT 'dim_clients', (SELECT count(*) FROM dim_clients)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fct_lapses', (SELECT count(*) FROM lapse_records)
UNION ALL SELECT 'duplicates_audit', (SELECT count(*) FROM ranked_rows WHERE rn > 1)
UNION ALL SELECT 'quality_checks', 5
UNION ALL SELECT 'analytical_lapses', (SELECT count(*) FROM analytical)
"""
