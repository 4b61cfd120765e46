"""DuckDB statements stating what the reports over the analytical view return."""

from __future__ import annotations

from lapsehouse.plans.clients_sql import with_ctes
from lapsehouse.plans.facts_sql import VIEW_CTES

_VIEW = with_ctes(*VIEW_CTES)

MONTHLY_LAPSES_BY_PRODUCT = _VIEW + """
SELECT year, month_number, product_code, count(*) AS lapses,
       CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total, count(DISTINCT client_id) AS clients
FROM analytical GROUP BY year, month_number, product_code
"""

PREMIUM_AT_RISK_BY_PROVINCE_TIER = _VIEW + """
SELECT province, tier, count(*) AS lapses, CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total,
       CAST(sum(premium_amount) AS DOUBLE) / nullif(count(premium_amount), 0) AS avg_premium
FROM analytical GROUP BY province, tier
"""

WEEKEND_LAPSE_SHARE = _VIEW + """
SELECT year, month_number, count(*) AS lapses, count(*) FILTER (WHERE is_weekend) AS weekend_lapses,
       count(*) FILTER (WHERE is_weekend) / count(*) AS weekend_share
FROM analytical GROUP BY year, month_number
"""

LAPSE_STATUS_MIX_BY_MONTH = _VIEW + """
, mix AS (SELECT year, month_number, lapse_status, count(*) AS lapses FROM analytical
          GROUP BY year, month_number, lapse_status)
SELECT year, month_number, lapse_status, lapses,
       lapses / sum(lapses) OVER (PARTITION BY year, month_number) AS share
FROM mix
"""

TOP_PRODUCTS_BY_LAPSED_PREMIUM = _VIEW + """
, per_product AS (
    SELECT product_code, any_value(product_name) AS product_name, any_value(tier) AS tier, count(*) AS lapses,
           CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total
    FROM analytical WHERE lower(trim(lapse_status)) = 'lapsed' GROUP BY product_code)
SELECT CAST(row_number() OVER (ORDER BY premium_total DESC, product_code) AS INTEGER) AS rank,
       product_code, product_name, tier, lapses, premium_total
FROM per_product WHERE premium_total IS NOT NULL
ORDER BY premium_total DESC, product_code LIMIT 10
"""

REPEAT_LAPSE_POLICIES = _VIEW + """
SELECT policy_id, count(*) AS lapses, count(DISTINCT full_date) AS distinct_days,
       min(full_date) AS first_lapse, max(full_date) AS last_lapse,
       coalesce(list_sort(list(DISTINCT lapse_status) FILTER (WHERE lapse_status IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS statuses
FROM analytical WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) >= 2
"""

CLIENT_LAPSE_PROFILE = _VIEW + """
SELECT client_id, any_value(client_name) AS client_name, any_value(province) AS province,
       any_value(income) AS income, any_value(income_imputed) AS income_imputed, count(*) AS lapses,
       CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total, count(DISTINCT product_code) AS products,
       min(full_date) AS first_lapse, max(full_date) AS last_lapse
FROM analytical GROUP BY client_id
"""

INCOME_BAND_LAPSES = _VIEW + """
SELECT CASE WHEN income IS NULL THEN 'unknown' WHEN income < 20000 THEN 'under 20000'
            WHEN income < 50000 THEN '20000-49999' WHEN income < 100000 THEN '50000-99999'
            ELSE '100000 and over' END AS income_band,
       income_imputed, count(*) AS lapses, count(DISTINCT client_id) AS clients,
       CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total
FROM analytical GROUP BY 1, 2
"""

INACTIVE_PRODUCT_LAPSES = _VIEW + """
SELECT product_code, any_value(product_name) AS product_name, count(*) AS lapses,
       CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total, max(full_date) AS last_lapse
FROM analytical WHERE NOT is_active GROUP BY product_code
"""

PROVINCE_LAPSE_RATES = _VIEW + """
, on_file AS (SELECT province, count(*) AS clients FROM dim_clients GROUP BY province),
lapsing AS (SELECT province, count(DISTINCT client_id) AS lapsing_clients, count(*) AS lapses
            FROM analytical GROUP BY province)
SELECT o.province, o.clients, coalesce(l.lapsing_clients, 0) AS lapsing_clients,
       coalesce(l.lapses, 0) AS lapses, 1000.0 * coalesce(l.lapses, 0) / o.clients AS lapses_per_1000
FROM on_file o LEFT JOIN lapsing l ON o.province IS NOT DISTINCT FROM l.province
"""

DAILY_LAPSE_CALENDAR = _VIEW + """
, per_day AS (SELECT full_date, count(*) AS lapses, CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total
              FROM analytical GROUP BY full_date)
SELECT d.date_key, d.full_date, d.is_weekend, coalesce(p.lapses, 0) AS lapses, p.premium_total
FROM dim_date d LEFT JOIN per_day p ON d.full_date = p.full_date
"""

LAPSE_REINSTATEMENT_RATES = _VIEW + """
, per_policy AS (
    SELECT policy_id, product_code,
           min(full_date) FILTER (WHERE lower(trim(lapse_status)) = 'lapsed') AS first_lapse,
           max(full_date) FILTER (WHERE lower(trim(lapse_status)) = 'reinstated') AS last_reinstated
    FROM analytical WHERE policy_id IS NOT NULL GROUP BY policy_id, product_code)
SELECT CAST(year(first_lapse) AS SMALLINT) AS year, CAST(month(first_lapse) AS SMALLINT) AS month_number,
       product_code, count(*) AS lapsed_policies,
       count(*) FILTER (WHERE coalesce(last_reinstated > first_lapse, false)) AS reinstated_policies,
       count(*) FILTER (WHERE coalesce(last_reinstated > first_lapse, false)) / count(*) AS reinstatement_rate
FROM per_policy WHERE first_lapse IS NOT NULL GROUP BY 1, 2, 3
"""
