"""DuckDB statements of the delivery and data-quality reports (test oracles)."""

from shoplens.operators.common_sql import DAILY, PRICED, dsum, r2, with_ctes

_LINE_GROSS = r2("quantity * unit_gross")

DELIVERY_MANIFEST_SQL = f"""
SELECT shop_id, file_name, received_at, count(*) AS n_lines, min(sale_date) AS min_sale_date,
       max(sale_date) AS max_sale_date, {dsum(_LINE_GROSS)} AS gross_total
FROM shop_sales GROUP BY shop_id, file_name, received_at"""

_KEPT = """kept AS (
  SELECT s.* FROM shop_sales s
  WHERE NOT EXISTS (
    SELECT 1 FROM shop_sales o
    WHERE o.shop_id = s.shop_id AND o.sale_date IS NOT DISTINCT FROM s.sale_date
      AND (o.received_at > s.received_at OR (o.received_at = s.received_at AND o.file_name > s.file_name))))"""

SALES_DELIVERY_UPSERT_SQL = with_ctes(_KEPT) + "SELECT * FROM kept"

REDELIVERED_SHOP_DAYS_SQL = with_ctes(_KEPT) + """
SELECT a.shop_id, a.sale_date, a.n_deliveries, a.first_received_at, a.last_received_at, a.n_lines_all,
       (SELECT count(*) FROM kept k WHERE k.shop_id = a.shop_id AND k.sale_date = a.sale_date) AS n_lines_latest
FROM (SELECT shop_id, sale_date, count(DISTINCT (file_name, received_at)) AS n_deliveries,
             min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS n_lines_all
      FROM shop_sales WHERE sale_date IS NOT NULL GROUP BY shop_id, sale_date) a
WHERE a.n_deliveries >= 2"""

CORRECTED_DAILY_TURNOVER_SQL = with_ctes(_KEPT, PRICED.replace("FROM shop_sales s", "FROM kept s"), DAILY) + \
    "SELECT * FROM daily"

LATE_DELIVERIES_SQL = """
SELECT shop_id, file_name, received_at, min_sale_date, n_lines, delay_days
FROM (SELECT shop_id, file_name, received_at, min(sale_date) AS min_sale_date, count(*) AS n_lines,
             CAST(CAST(received_at AS DATE) - min(sale_date) AS INT) AS delay_days
      FROM shop_sales GROUP BY shop_id, file_name, received_at)
WHERE min_sale_date IS NOT NULL AND delay_days > 3"""

DUPLICATE_SALES_LINES_SQL = """
SELECT shop_id, ean, quantity, vat_rate, unit_cost, unit_gross, unit_net, sale_date, file_name, received_at,
       count(*) AS n_copies
FROM shop_sales GROUP BY ALL HAVING count(*) > 1"""

OUT_OF_PERIOD_SALES_SQL = """
SELECT shop_id, sale_date, count(*) AS n_lines, min(received_at) AS first_received_at
FROM shop_sales WHERE sale_date IS NULL OR sale_date < DATE '2024-01-01' OR sale_date > DATE '2024-01-31'
GROUP BY shop_id, sale_date"""

UNKNOWN_SHOP_SALES_SQL = f"""
SELECT shop_id, count(*) AS n_lines, min(sale_date) AS first_date, max(sale_date) AS last_date,
       {dsum(_LINE_GROSS)} AS gross_total
FROM shop_sales WHERE shop_id NOT IN (SELECT shop_id FROM shop_registry) GROUP BY shop_id"""

DEPARTED_SHOP_SALES_SQL = """
SELECT r.shop_id, r.left_on, count(*) AS n_lines, max(s.sale_date) AS last_date
FROM (SELECT DISTINCT shop_id, left_on FROM shop_registry WHERE left_on IS NOT NULL) r
JOIN shop_sales s ON s.shop_id = r.shop_id AND s.sale_date IS NOT NULL AND r.left_on < s.sale_date
GROUP BY r.shop_id, r.left_on"""

def _daily_of(lines: str, name: str) -> str:
    return f"{name} AS (WITH {PRICED.replace('FROM shop_sales s', f'FROM {lines} s')}, {DAILY} SELECT * FROM daily)"


_IN_TIME = "(SELECT * FROM shop_sales WHERE received_at <= TIMESTAMP '2024-02-03 00:00:00')"
MONTH_CLOSE_RESTATEMENT_SQL = with_ctes(
    _KEPT, _KEPT.replace("kept AS", "known AS").replace("shop_sales", _IN_TIME), _daily_of("known", "b"),
    _daily_of("kept", "a")) + """
SELECT company, shop_id, sale_date,
       CASE WHEN b.net_total IS NULL THEN 'added' WHEN a.net_total IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.gross_total AS gross_before, a.gross_total AS gross_after, b.net_total AS net_before, a.net_total AS net_after
FROM b FULL JOIN a USING (company, shop_id, sale_date)
WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  AND (a.net_total IS DISTINCT FROM b.net_total OR a.gross_total IS DISTINCT FROM b.gross_total
       OR a.cost_total IS DISTINCT FROM b.cost_total)"""
