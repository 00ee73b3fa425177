"""DuckDB statements of the promotion reports (test oracles)."""

from shoplens.operators.common_sql import CLEAN, PRICED, PROMOTED_LINES, SHOP_PROMOTIONS, with_ctes

_AUDIT = f"""audit AS (
  SELECT sp.*, l.unit_gross, l.sale_date, true AS sold
  FROM shop_promos sp JOIN promoted_lines l
    ON l.company = sp.company AND l.shop_id = sp.shop_id AND l.ean_number = sp.promo_ean
  UNION ALL
  SELECT sp.*, CAST(NULL AS DOUBLE), CAST(NULL AS DATE), false
  FROM shop_promos sp
  WHERE NOT EXISTS (SELECT 1 FROM promoted_lines l WHERE l.company = sp.company AND l.shop_id = sp.shop_id
                    AND l.ean_number = sp.promo_ean))"""

SHOP_PROMOTIONS_SQL = with_ctes(PRICED, SHOP_PROMOTIONS) + "SELECT * FROM shop_promos"

PROMOTION_AUDIT_SQL = with_ctes(PRICED, SHOP_PROMOTIONS, PROMOTED_LINES, _AUDIT) + """
SELECT promo_type, promo_name, valid_from, valid_to, company, promo_ean, shelf_price, item_status, shop_id,
       unit_gross, sale_date, sold FROM audit"""

PROMO_PRICE_COMPLIANCE_SQL = with_ctes(PRICED, SHOP_PROMOTIONS, PROMOTED_LINES) + """
SELECT sp.promo_name, sp.company, sp.promo_ean, sp.valid_from, sp.valid_to, sp.shop_id, l.sale_date, l.unit_gross,
       sp.shelf_price, l.unit_gross - sp.shelf_price AS price_diff, l.unit_gross <= sp.shelf_price AS compliant
FROM shop_promos sp JOIN promoted_lines l
  ON l.company = sp.company AND l.shop_id = sp.shop_id AND l.ean_number = sp.promo_ean
WHERE l.sale_date BETWEEN sp.valid_from AND sp.valid_to"""

PROMOTION_EFFECTIVENESS_SQL = with_ctes(PRICED, PROMOTED_LINES, """promos AS (
  SELECT DISTINCT company, promo_name, promo_ean, valid_from, valid_to, shelf_price FROM promotions)""") + """
SELECT p.company, p.promo_name, p.promo_ean, p.valid_from, p.valid_to, p.shelf_price,
       count(DISTINCT l.shop_id) AS n_selling_shops, count(l.shop_id) AS n_lines,
       count(l.shop_id) FILTER (WHERE l.unit_gross <= p.shelf_price) AS n_compliant,
       CASE WHEN count(l.shop_id) > 0
            THEN 100.0 * count(l.shop_id) FILTER (WHERE l.unit_gross <= p.shelf_price) / count(l.shop_id) END
         AS compliance_pct
FROM promos p LEFT JOIN promoted_lines l
  ON l.company = p.company AND l.ean_number = p.promo_ean AND l.sale_date BETWEEN p.valid_from AND p.valid_to
GROUP BY p.company, p.promo_name, p.promo_ean, p.valid_from, p.valid_to, p.shelf_price"""

PROMOTION_PERIOD_SALES_SQL = with_ctes(PRICED, PROMOTED_LINES, """promos AS (
  SELECT DISTINCT company, promo_ean, valid_from, valid_to FROM promotions
  WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL)""", f"""sums AS (
  SELECT p.company, p.promo_ean, p.valid_from, p.valid_to,
         CAST(greatest(0, least(p.valid_to, DATE '2024-01-31') - greatest(p.valid_from, DATE '2024-01-01') + 1)
              AS INT) AS in_days,
         CAST(coalesce(sum(CAST(l.quantity AS DECIMAL(18,2)))
              FILTER (WHERE l.sale_date BETWEEN p.valid_from AND p.valid_to), 0) AS DOUBLE) AS qty_in,
         CAST(coalesce(sum(CAST(l.quantity AS DECIMAL(18,2)))
              FILTER (WHERE NOT (l.sale_date BETWEEN p.valid_from AND p.valid_to)), 0) AS DOUBLE) AS qty_out
  FROM promos p LEFT JOIN promoted_lines l
    ON l.company = p.company AND l.ean_number = p.promo_ean
   AND l.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY p.company, p.promo_ean, p.valid_from, p.valid_to)""") + """
SELECT company, promo_ean, valid_from, valid_to, in_days, CAST(31 - in_days AS INT) AS out_days, qty_in, qty_out,
       CASE WHEN in_days > 0 THEN qty_in / in_days END AS daily_qty_in,
       CASE WHEN 31 - in_days > 0 THEN qty_out / (31 - in_days) END AS daily_qty_out
FROM sums"""

PROMOTED_PRODUCTS_UNSOLD_SQL = with_ctes(PRICED, PROMOTED_LINES) + """
SELECT DISTINCT company, promo_name, promo_ean FROM promotions p
WHERE NOT EXISTS (SELECT 1 FROM promoted_lines l WHERE l.company = p.company AND l.ean_number = p.promo_ean)"""

_CHECK_OK = """(
  regexp_full_match(CAST(promo_ean AS VARCHAR), '[0-9]+')
  AND length(CAST(promo_ean AS VARCHAR)) IN (8, 13, 14)
  AND TRY_CAST(right(CAST(promo_ean AS VARCHAR), 1) AS INT) = (10 - (
        SELECT coalesce(sum(TRY_CAST(substr(reverse(substr(CAST(promo_ean AS VARCHAR), 1, length(CAST(promo_ean AS VARCHAR)) - 1)), i, 1) AS INT)
                            * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END), 0)
        FROM range(1, length(CAST(promo_ean AS VARCHAR))) t(i)) % 10) % 10)"""

PROMOTION_DEFINITION_CHECKS_SQL = with_ctes(CLEAN, f"""rows AS (
  SELECT promo_type, promo_name, valid_from, valid_to, company, promo_ean, shelf_price, item_status,
         count(*) AS n, {_CHECK_OK} AS ean_ok
  FROM promotions
  GROUP BY promo_type, promo_name, valid_from, valid_to, company, promo_ean, shelf_price, item_status)""") + """
SELECT 'date_null' AS rule, promo_name, company, promo_ean, valid_from, valid_to FROM rows
  WHERE valid_from IS NULL OR valid_to IS NULL
UNION ALL SELECT 'dates_reversed', promo_name, company, promo_ean, valid_from, valid_to FROM rows
  WHERE valid_to < valid_from
UNION ALL SELECT 'unknown_company', promo_name, company, promo_ean, valid_from, valid_to FROM rows
  WHERE company NOT IN (SELECT company FROM clean)
UNION ALL SELECT 'repeated_row', promo_name, company, promo_ean, valid_from, valid_to FROM rows WHERE n > 1
UNION ALL SELECT 'price_null', promo_name, company, promo_ean, valid_from, valid_to FROM rows
  WHERE shelf_price IS NULL
UNION ALL SELECT 'bad_ean', promo_name, company, promo_ean, valid_from, valid_to FROM rows WHERE NOT ean_ok"""

PROMOTION_AUDIT_DISPLAY_SQL = with_ctes(PRICED, SHOP_PROMOTIONS, PROMOTED_LINES, _AUDIT) + """
SELECT coalesce(promo_type, 'BRAK') AS promo_type, coalesce(promo_name, 'BRAK') AS promo_name,
       coalesce(strftime(valid_from, '%Y-%m-%d'), 'BRAK') AS valid_from,
       coalesce(strftime(valid_to, '%Y-%m-%d'), 'BRAK') AS valid_to,
       coalesce(company, 'BRAK') AS company, coalesce(CAST(promo_ean AS VARCHAR), 'BRAK') AS promo_ean,
       coalesce(CAST(CAST(shelf_price AS DECIMAL(38,2)) AS VARCHAR), 'BRAK') AS shelf_price,
       coalesce(item_status, 'BRAK') AS item_status, CAST(shop_id AS VARCHAR) AS shop_id,
       coalesce(CAST(CAST(unit_gross AS DECIMAL(38,2)) AS VARCHAR), 'BRAK') AS unit_gross,
       coalesce(strftime(sale_date, '%Y-%m-%d'), 'BRAK') AS sale_date
FROM audit"""


PROMOTION_COMPLIANCE_BY_SHOP_SQL = with_ctes(PRICED, SHOP_PROMOTIONS, PROMOTED_LINES) + """
SELECT sp.company, sp.shop_id, sp.promo_name, sp.promo_ean, sp.valid_from, sp.valid_to, sp.shelf_price,
       count(*) AS n_lines, count(*) FILTER (WHERE l.unit_gross <= sp.shelf_price) AS n_compliant,
       min(l.unit_gross) AS min_unit_gross, max(l.unit_gross) AS max_unit_gross,
       100.0 * count(*) FILTER (WHERE l.unit_gross <= sp.shelf_price) / count(*) AS compliance_pct
FROM shop_promos sp JOIN promoted_lines l
  ON l.company = sp.company AND l.shop_id = sp.shop_id AND l.ean_number = sp.promo_ean
WHERE l.sale_date BETWEEN sp.valid_from AND sp.valid_to
GROUP BY sp.company, sp.shop_id, sp.promo_name, sp.promo_ean, sp.valid_from, sp.valid_to, sp.shelf_price"""
