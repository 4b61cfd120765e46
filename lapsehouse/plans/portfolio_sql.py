"""DuckDB statements stating what the jobs in ``portfolio`` return."""

from __future__ import annotations

from lapsehouse.plans.clients_sql import with_ctes
from lapsehouse.plans.facts_sql import VIEW_CTES, WAREHOUSE_CTES

_SPELLS = """
events AS (
    SELECT DISTINCT *, lower(trim(lapse_status)) AS status FROM lapse_records
    WHERE lower(trim(lapse_status)) IN ('lapsed', 'reinstated') AND policy_id IS NOT NULL AND lapse_date IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY lapse_date, ingested_at, source_file, row_index) AS n FROM events),
changes AS (
    SELECT b.* FROM numbered b LEFT JOIN numbered a ON a.policy_id = b.policy_id AND a.n = b.n - 1
    WHERE a.status IS DISTINCT FROM b.status),
spells AS (
    SELECT client_id, product_code, policy_id, lapse_date AS lapsed_on,
           (SELECT min(e.lapse_date) FROM changes e WHERE e.policy_id = c.policy_id AND e.n > c.n) AS reinstated_on
    FROM changes c WHERE status = 'lapsed')
"""

CLIENTS_WITH_CONCURRENT_LAPSES = with_ctes(_SPELLS) + """
, counted AS (
    SELECT s.client_id, d.day, count(*) AS policies, list(s.policy_id ORDER BY s.policy_id) AS ids
    FROM spells s JOIN (SELECT DISTINCT client_id, lapsed_on AS day FROM spells) d
      ON s.client_id = d.client_id AND s.lapsed_on <= d.day AND coalesce(s.reinstated_on > d.day, true)
    WHERE s.client_id IN (SELECT client_id FROM client_records)
    GROUP BY s.client_id, d.day HAVING count(*) >= 2)
SELECT client_id, policies AS peak_policies, day AS peak_on, ids AS policies
FROM counted QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY policies DESC, day) = 1
"""

LAPSE_CUBE = with_ctes(*VIEW_CTES) + """
, monthly AS (SELECT *, CAST(date_trunc('month', full_date) AS DATE) AS month FROM analytical)
SELECT province, tier, month, grouping(province) = 1 AS all_provinces, grouping(tier) = 1 AS all_tiers,
       grouping(month) = 1 AS all_months, count(*) AS lapses, count(DISTINCT client_id) AS clients,
       CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total
FROM monthly GROUP BY CUBE (province, tier, month)
"""

EXACT_ROLLING_CLIENTS = with_ctes(*VIEW_CTES) + """
, lapse_days AS (SELECT DISTINCT full_date, client_id FROM analytical)
SELECT d.full_date, count(DISTINCT client_id) FILTER (WHERE l.full_date > d.full_date - 30) AS clients_30d,
       count(DISTINCT client_id) AS clients_365d
FROM dim_date d LEFT JOIN lapse_days l ON l.full_date BETWEEN d.full_date - 364 AND d.full_date
GROUP BY d.full_date
"""

LAPSE_DURATION_CURVE = with_ctes(*WAREHOUSE_CTES, _SPELLS) + """
, watched AS (
    SELECT tier, coalesce(reinstated_on <= DATE '2026-12-31', false) AS ended,
           datediff('day', lapsed_on, least(reinstated_on, DATE '2026-12-31')) AS days
    FROM spells s LEFT JOIN dim_products p ON p.product_code = upper(trim(s.product_code))
    WHERE lapsed_on <= DATE '2026-12-31'),
ends AS (
    SELECT tier, days, count(*) AS reinstated,
           (SELECT count(*) FROM watched w WHERE w.tier IS NOT DISTINCT FROM e.tier AND w.days >= e.days) AS at_risk
    FROM watched e WHERE ended GROUP BY tier, days)
SELECT tier, CAST(days AS INTEGER) AS days, at_risk, reinstated,
       product(1 - reinstated / at_risk) OVER (PARTITION BY tier ORDER BY days) AS still_lapsed
FROM ends
"""
