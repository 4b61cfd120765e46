"""DuckDB statements stating the final results of the streaming jobs, used to test them."""

from __future__ import annotations

STREAM_MONTHLY_LAPSE_COUNTS = """
SELECT CAST(date_trunc('month', lapse_date) AS DATE) AS month, upper(trim(product_code)) AS product_code,
       count(*) AS lapses, CAST(sum(premium_amount) AS DECIMAL(24,2)) AS premium_total
FROM lapse_records WHERE lapse_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_INGEST_QUALITY = """
WITH known AS (
    SELECT DISTINCT code FROM (
        SELECT product_code AS code FROM product_dim_state
        UNION ALL
        SELECT upper(trim(string_split(line, '|')[1])) FROM product_lines
        WHERE line_no <> 1 AND len(string_split(line, '|')) = 4 AND trim(string_split(line, '|')[1]) <> ''))
SELECT time_bucket(INTERVAL 1 DAY, timezone('UTC', ingested_at)) AS window_start,
       time_bucket(INTERVAL 1 DAY, timezone('UTC', ingested_at)) + INTERVAL 1 DAY AS window_end,
       count(*) AS rows,
       count(*) FILTER (WHERE lapse_date IS NULL OR lapse_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31')
           AS bad_date,
       count(*) FILTER (WHERE k.code IS NULL) AS no_product
FROM lapse_records l LEFT JOIN known k ON upper(trim(l.product_code)) = k.code
GROUP BY 1, 2
"""

STREAM_CLIENT_UPSERTS = """
SELECT client_id, name, income, province, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY client_id
                                   ORDER BY received_at DESC, line_no DESC, source_file DESC) AS rn
      FROM client_records)
WHERE rn = 1
"""

STREAM_DEDUP_LAPSES = """
SELECT DISTINCT client_id, product_code, lapse_date, policy_id, premium_amount, lapse_status, source_file,
       row_index, ingested_at
FROM lapse_records
"""
