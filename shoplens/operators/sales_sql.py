"""DuckDB statements of the sales-line reports (test oracles)."""

from shoplens.operators.common_sql import DAILY, PRICED, dsum, r2, with_ctes
from shoplens.operators.registry_sql import REGISTRY_HISTORY

FRANCHISEE_SALES_REPORTS_SQL = with_ctes(PRICED) + "SELECT * FROM priced"

MANAGEMENT_REPORTS_SQL = with_ctes(PRICED, DAILY) + "SELECT * FROM daily"

ANOMALY_SUMMARY_SQL = with_ctes(PRICED) + f"""
SELECT company, shop_id, count(*) AS n_anomalies, {dsum('gross_total')} AS gross_total,
       max(gross_total) AS max_gross_total, min(sale_date) AS first_date
FROM priced WHERE status = 'anomalous' GROUP BY company, shop_id"""

RETURN_LINES_SUMMARY_SQL = with_ctes(PRICED) + f"""
SELECT company, shop_id, count(*) AS n_returns, -{dsum('quantity')} AS qty_returned,
       -{dsum('gross_total')} AS gross_returned
FROM priced WHERE quantity < 0 GROUP BY company, shop_id"""

NEGATIVE_MARGIN_LINES_SQL = with_ctes(PRICED) + """
SELECT company, shop_id, ean, sale_date, quantity, unit_cost, unit_gross, margin_pct
FROM priced WHERE status = 'valid' AND margin_pct < 0"""

TURNOVER_BY_VAT_RATE_SQL = with_ctes(PRICED) + f"""
SELECT company, vat_rate, count(*) AS n_lines, {dsum('gross_total')} AS gross_total,
       {dsum('net_total')} AS net_total,
       CAST(coalesce(sum(CAST(gross_total AS DECIMAL(18,2))), 0)
            - coalesce(sum(CAST(net_total AS DECIMAL(18,2))), 0) AS DOUBLE) AS vat_amount
FROM priced WHERE status = 'valid' GROUP BY company, vat_rate"""

VAT_CONSISTENCY_CHECK_SQL = f"""
SELECT shop_id, ean, sale_date, vat_rate, unit_gross, unit_net, expected_net
FROM (SELECT *, {r2('unit_gross * 100 / (100 + vat_rate)')} AS expected_net FROM shop_sales
      WHERE unit_gross IS NOT NULL AND unit_net IS NOT NULL AND vat_rate IS NOT NULL AND vat_rate > -100)
WHERE abs(unit_net - expected_net) > 0.01 + 1e-9"""

_FATE = """CASE WHEN status = 'anomalous' THEN 'anomalous' WHEN company IS NULL THEN 'no_company'
  WHEN sale_date IS NULL THEN 'no_date' ELSE 'reported' END"""
_LINES = f"SELECT count(*) AS n, {dsum('gross_total')} AS g FROM"
_DELIVERED = f"(SELECT {r2('quantity * unit_gross')} AS gross_total FROM shop_sales)"
TURNOVER_RECONCILIATION_SQL = with_ctes(PRICED, f"d AS ({_LINES} {_DELIVERED})", f"a AS ({_LINES} priced)") + f"""
SELECT 'delivered' AS step, n AS n_lines, g AS gross_total FROM d
UNION ALL SELECT 'added_by_registry', a.n - d.n, round(a.g - d.g, 2) FROM a, d
UNION ALL SELECT step, count(p.fate), {dsum('p.gross_total')}
FROM (VALUES ('anomalous'), ('no_company'), ('no_date'), ('reported')) s(step)
LEFT JOIN (SELECT *, {_FATE} AS fate FROM priced) p ON p.fate = s.step GROUP BY step"""

TURNOVER_BY_COMPANY_AT_SALE_SQL = with_ctes(REGISTRY_HISTORY, f"""lines AS (
  SELECT shop_id, sale_date, {r2('quantity * unit_cost')} AS cost_total, {r2('quantity * unit_gross')} AS gross_total,
         {r2('quantity * unit_net')} AS net_total
  FROM shop_sales WHERE sale_date IS NOT NULL)""") + f"""
SELECT company, shop_id, count(DISTINCT sale_date) AS n_days, {dsum('cost_total')} AS cost_total,
       {dsum('gross_total')} AS gross_total, {dsum('net_total')} AS net_total
FROM (SELECT l.*, coalesce(
        (SELECT max(struct_pack(f := valid_from, c := company)) FROM history h
         WHERE h.shop_id = l.shop_id AND h.valid_from <= l.sale_date),
        (SELECT min(struct_pack(f := valid_from, c := company)) FROM history h WHERE h.shop_id = l.shop_id)).c AS company
      FROM lines l WHERE gross_total < 10000 OR gross_total IS NULL)
WHERE company IS NOT NULL GROUP BY company, shop_id"""
