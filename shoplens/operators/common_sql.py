"""Building blocks for the DuckDB statements that state the reports' results
independently of the Spark code (used by the tests as oracles).

Each statement runs over views named after the input tables: ``shop_registry``,
``shop_sales``, ``promotions`` and ``sales_file_lines``.  Money sums go through
DECIMAL(18,2), the plain SQL way of summing exactly to the cent.
"""


def r2(expr: str) -> str:
    """Round to 2 places, ties to even, without a negative zero."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def dsum(expr: str) -> str:
    """Exact sum to the cent of a rounded amount, nulls as 0, as a double."""
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(18,2))), 0) AS DOUBLE)"


def ean_number(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


CLEAN = """clean AS (
  SELECT *, CAST(year(joined_on) AS INT) AS joined_year, CAST(month(joined_on) AS INT) AS joined_month,
         CAST(year(left_on) AS INT) AS left_year, CAST(month(left_on) AS INT) AS left_month
  FROM shop_registry
  WHERE joined_on IS NOT NULL AND company IS NOT NULL AND shop_format IS NOT NULL)"""

_GROSS = "s.quantity * s.unit_gross"
_COST = "s.quantity * s.unit_cost"
PRICED = f"""priced AS (
  SELECT r.company, s.shop_id, s.ean,
         {r2('s.quantity')} AS quantity, {r2('s.vat_rate')} AS vat_rate, {r2('s.unit_cost')} AS unit_cost,
         {r2('s.unit_gross')} AS unit_gross, {r2('s.unit_net')} AS unit_net, s.sale_date,
         {r2(_COST)} AS cost_total, {r2('s.quantity * s.unit_net')} AS net_total, {r2(_GROSS)} AS gross_total,
         {r2(f'CASE WHEN {_GROSS} <> 0 THEN ({_GROSS} - {_COST}) / ({_GROSS}) * 100 END')} AS margin_pct,
         CASE WHEN {r2(_GROSS)} >= 10000 THEN 'anomalous' ELSE 'valid' END AS status
  FROM shop_sales s LEFT JOIN shop_registry r ON s.shop_id = r.shop_id)"""

DAILY = f"""daily AS (
  SELECT company, shop_id, sale_date, {dsum('cost_total')} AS cost_total,
         {dsum('gross_total')} AS gross_total, {dsum('net_total')} AS net_total
  FROM priced
  WHERE status = 'valid' AND company IS NOT NULL AND sale_date IS NOT NULL
  GROUP BY company, shop_id, sale_date)"""

TURNOVER = f"""turnover AS (
  SELECT company, shop_id, {dsum('net_total')} AS net_total FROM daily GROUP BY company, shop_id)"""

LONG = """days AS (SELECT DISTINCT sale_date FROM daily),
last_day AS (SELECT shop_id, max(sale_date) AS sale_date FROM daily GROUP BY shop_id),
shops AS (SELECT d.shop_id, max(d.company) AS company FROM daily d JOIN last_day l
          ON d.shop_id = l.shop_id AND d.sale_date = l.sale_date GROUP BY d.shop_id),
counts AS (SELECT shop_id, sale_date, count(*) AS reported FROM daily GROUP BY shop_id, sale_date),
long AS (
  SELECT s.company, s.shop_id, d.sale_date, coalesce(c.reported, 0) AS reported,
         CASE coalesce(c.reported, 0) WHEN 1 THEN 'reported' WHEN 0 THEN 'missing' ELSE 'other' END AS status
  FROM shops s CROSS JOIN days d LEFT JOIN counts c ON c.shop_id = s.shop_id AND c.sale_date = d.sale_date)"""

SHOP_PROMOTIONS = """reporting AS (
  SELECT DISTINCT company, shop_id FROM priced WHERE status = 'valid' AND company IS NOT NULL),
shop_promos AS (
  SELECT r.shop_id, p.promo_type, p.promo_name, p.valid_from, p.valid_to, p.company, p.promo_ean,
         p.shelf_price, p.item_status
  FROM reporting r JOIN promotions p ON p.company = r.company)"""

PROMOTED_LINES = f"""promoted_lines AS (
  SELECT company, shop_id, {ean_number('ean')} AS ean_number, unit_gross, quantity, sale_date
  FROM priced WHERE status = 'valid' AND company IS NOT NULL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
