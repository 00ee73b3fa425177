"""DuckDB statements of the product reports (test oracles)."""

from shoplens.operators.common_sql import CLEAN, PRICED, dsum, ean_number, with_ctes

_PRODUCTS = f"""products AS (
  SELECT company, ean_number, count(*) AS n_lines, {dsum('quantity')} AS quantity,
         {dsum('net_total')} AS net_total, {dsum('gross_total')} AS gross_total,
         count(DISTINCT shop_id) AS n_shops
  FROM (SELECT *, {ean_number('ean')} AS ean_number FROM priced WHERE status = 'valid' AND company IS NOT NULL)
  GROUP BY company, ean_number)"""

PRODUCT_TURNOVER_BY_COMPANY_SQL = with_ctes(PRICED, _PRODUCTS) + "SELECT * FROM products"

TOP_PRODUCTS_PER_COMPANY_SQL = with_ctes(PRICED, _PRODUCTS) + """
SELECT company, ean_number, net_total, CAST(rn AS INT) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY net_total DESC, ean_number) AS rn
      FROM products WHERE ean_number IS NOT NULL)
WHERE rn <= 10"""

SHOP_PRICE_DEVIATION_SQL = with_ctes(PRICED, f"""lines AS (
  SELECT company, shop_id, {ean_number('ean')} AS ean_number, unit_gross FROM priced
  WHERE status = 'valid' AND company IS NOT NULL AND unit_gross > 0)""", """ref AS (
  SELECT company, ean_number, median(unit_gross) AS ref_price FROM lines
  WHERE ean_number IS NOT NULL GROUP BY company, ean_number)""", """shops AS (
  SELECT company, ean_number, shop_id,
         CAST(sum(CAST(unit_gross AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS shop_avg_price
  FROM lines WHERE ean_number IS NOT NULL GROUP BY company, ean_number, shop_id)""") + """
SELECT s.company, s.ean_number, s.shop_id, s.shop_avg_price, r.ref_price,
       (s.shop_avg_price - r.ref_price) * 100 / r.ref_price AS deviation_pct
FROM shops s JOIN ref r ON r.company = s.company AND r.ean_number = s.ean_number
WHERE abs(s.shop_avg_price - r.ref_price) * 100 / r.ref_price > 10"""

_T = "regexp_replace(ean, '^\\s+|\\s+$', '', 'g')"
EAN_QUALITY_SQL = f"""
SELECT ean, count(*) AS n_lines,
       CASE WHEN ean IS NULL THEN 'null'
            WHEN NOT regexp_full_match({_T}, '[0-9]+') THEN 'not_digits'
            WHEN length({_T}) NOT IN (8, 13, 14) THEN 'bad_length'
            WHEN TRY_CAST(right({_T}, 1) AS INT) <> (10 - (
                   SELECT sum(TRY_CAST(substr(reverse(substr({_T}, 1, length({_T}) - 1)), i, 1) AS INT)
                              * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)
                   FROM range(1, length({_T})) t(i)) % 10) % 10 THEN 'bad_check'
            ELSE 'ok' END AS kind,
       CASE WHEN ean IS NOT NULL THEN ean <> {_T}
              OR (length({_T}) = 14 AND starts_with({_T}, '0') AND regexp_full_match({_T}, '[0-9]+')) END AS padded
FROM shop_sales GROUP BY ean"""

ASSORTMENT_GAPS_SQL = with_ctes(CLEAN, PRICED, f"""sold AS (
  SELECT company, shop_id, {ean_number('ean')} AS ean_number, {dsum('net_total')} AS net_total FROM priced
  WHERE status = 'valid' AND company IS NOT NULL AND {ean_number('ean')} IS NOT NULL GROUP BY 1, 2, 3)""",
    """members AS (
  SELECT DISTINCT company, shop_format, shop_id FROM clean SEMI JOIN sold USING (company, shop_id))""") + f"""
SELECT p.company, p.shop_format, m.shop_id, p.ean_number, p.n_shops, p.n_selling,
       100.0 * p.n_selling / p.n_shops AS share_pct, p.net_total / p.n_selling AS avg_net_total
FROM (SELECT company, shop_format, ean_number, count(*) AS n_selling, {dsum('net_total')} AS net_total,
             any_value(n_shops) AS n_shops
      FROM sold JOIN members USING (company, shop_id)
      JOIN (SELECT company, shop_format, count(*) AS n_shops FROM members GROUP BY 1, 2) USING (company, shop_format)
      GROUP BY company, shop_format, ean_number) p
JOIN members m ON m.company = p.company AND m.shop_format = p.shop_format
WHERE 100.0 * p.n_selling / p.n_shops >= 50
  AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.company = m.company AND s.shop_id = m.shop_id
                  AND s.ean_number = p.ean_number)"""
