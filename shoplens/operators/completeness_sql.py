"""DuckDB statements of the completeness reports (test oracles)."""

from shoplens.operators.common_sql import CLEAN, DAILY, LONG, PRICED, with_ctes

COMPLETENESS_LONG_SQL = with_ctes(PRICED, DAILY, LONG) + "SELECT * FROM long"

_CALENDAR = """calendar AS (
  SELECT s.company, s.shop_id, CAST(d.day AS DATE) AS sale_date,
         EXISTS (SELECT 1 FROM priced p WHERE p.status = 'valid' AND p.shop_id = s.shop_id
                 AND p.sale_date = CAST(d.day AS DATE)) AS reported
  FROM (SELECT DISTINCT company, shop_id FROM clean
        WHERE joined_on <= DATE '2024-01-31' AND (left_on IS NULL OR left_on > DATE '2024-01-31')) s
  CROSS JOIN (SELECT unnest(range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY)) AS day) d)"""

CALENDAR_COMPLETENESS_SQL = with_ctes(CLEAN, PRICED, _CALENDAR) + "SELECT * FROM calendar"

MISSING_DAYS_PER_SHOP_SQL = with_ctes(PRICED, DAILY, LONG) + """
SELECT company, shop_id, count(*) FILTER (WHERE reported >= 1) AS n_reported,
       count(*) FILTER (WHERE reported = 0) AS n_missing,
       min(sale_date) FILTER (WHERE reported = 0) AS first_missing
FROM long GROUP BY company, shop_id"""

SHOP_REPORTING_GAPS_SQL = with_ctes(CLEAN, PRICED, _CALENDAR) + """
SELECT company, shop_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, CAST(count(*) AS INT) AS n_days
FROM (SELECT *, sale_date - CAST(row_number() OVER (PARTITION BY company, shop_id ORDER BY sale_date) AS INT) AS grp
      FROM calendar WHERE NOT reported)
GROUP BY company, shop_id, grp"""

SILENT_ACTIVE_SHOPS_SQL = with_ctes(CLEAN) + """
SELECT DISTINCT shop_id, company, shop_format FROM clean
WHERE joined_on <= DATE '2024-01-31' AND (left_on IS NULL OR left_on > DATE '2024-01-31')
  AND shop_id NOT IN (SELECT shop_id FROM shop_sales)"""
