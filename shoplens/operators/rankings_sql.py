"""DuckDB statements of the turnover and ranking reports (test oracles)."""

from shoplens.operators.common_sql import CLEAN, DAILY, LONG, PRICED, TURNOVER, dsum, with_ctes

_BASE = with_ctes(PRICED, DAILY, TURNOVER)


def _ranked(order: str, extreme: str) -> str:
    return f"""
SELECT company, shop_id, net_total, CAST(rn AS INT) AS rank,
       net_total = {extreme}(net_total) OVER (PARTITION BY company) AS is_extreme
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY net_total {order}, shop_id) AS rn FROM turnover)
WHERE rn <= 10"""


SHOP_TURNOVER_SQL = _BASE + "SELECT * FROM turnover"
TOP_SHOPS_SQL = _BASE + _ranked("DESC", "max")
BOTTOM_SHOPS_SQL = _BASE + _ranked("ASC", "min")

SHOP_TURNOVER_PERCENTILE_SQL = _BASE + """
SELECT company, shop_id, net_total, CAST(rank_asc AS INT) AS rank_asc,
       CASE WHEN n > 1 THEN (rank_asc - 1) / (n - 1.0) ELSE 0.0 END AS pct_rank
FROM (SELECT *, rank() OVER (PARTITION BY company ORDER BY net_total) AS rank_asc,
             count(*) OVER (PARTITION BY company) AS n FROM turnover)"""

PERIOD_SHOP_RANKING_SQL = with_ctes(PRICED, DAILY, f"""period AS (
  SELECT company, shop_id, {dsum('net_total')} AS net_total FROM daily
  WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY company, shop_id)""") + """
SELECT 'top' AS side, company, shop_id, net_total, CAST(rn AS INT) AS rank,
       net_total = max(net_total) OVER (PARTITION BY company) AS is_extreme
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY net_total DESC, shop_id) AS rn FROM period)
WHERE rn <= 10
UNION ALL
SELECT 'bottom', company, shop_id, net_total, CAST(rn AS INT),
       net_total = min(net_total) OVER (PARTITION BY company)
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY net_total ASC, shop_id) AS rn FROM period)
WHERE rn <= 10"""

COMPANY_TURNOVER_SHARE_SQL = _BASE + f"""
SELECT company, net_total,
       CASE WHEN sum(net_total) OVER () <> 0 THEN 100.0 * net_total / sum(net_total) OVER () END AS share_pct
FROM (SELECT company, {dsum('net_total')} AS net_total FROM turnover GROUP BY company)"""

NETWORK_DAILY_TURNOVER_SQL = with_ctes(PRICED, DAILY) + f"""
SELECT sale_date, count(DISTINCT shop_id) AS n_shops, {dsum('cost_total')} AS cost_total,
       {dsum('gross_total')} AS gross_total, {dsum('net_total')} AS net_total
FROM daily GROUP BY sale_date"""

MONTHLY_SHOP_TURNOVER_SQL = with_ctes(PRICED, DAILY) + f"""
SELECT company, shop_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n_days,
       {dsum('cost_total')} AS cost_total, {dsum('gross_total')} AS gross_total, {dsum('net_total')} AS net_total
FROM daily GROUP BY company, shop_id, date_trunc('month', sale_date)"""

SHOP_MONTH_TO_DATE_TURNOVER_SQL = with_ctes(PRICED, DAILY) + """
SELECT company, shop_id, sale_date, net_total,
       CAST(sum(CAST(net_total AS DECIMAL(18,2))) OVER (
         PARTITION BY company, shop_id, date_trunc('month', sale_date) ORDER BY sale_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS mtd_net_total
FROM daily"""

WEEKDAY_TURNOVER_PROFILE_SQL = with_ctes(PRICED, DAILY) + f"""
SELECT company, CAST(isodow(sale_date) AS INT) AS weekday, count(*) AS n_shop_days,
       {dsum('net_total')} AS net_total, {dsum('net_total')} / count(*) AS avg_net
FROM daily GROUP BY company, isodow(sale_date)"""

SHOP_SALES_PER_AREA_SQL = with_ctes(CLEAN, PRICED, DAILY, TURNOVER) + """
SELECT t.company, t.shop_id, c.sales_area, c.tills, t.net_total,
       CASE WHEN c.sales_area > 0 THEN t.net_total / c.sales_area END AS net_per_sqm,
       CASE WHEN c.tills > 0 THEN t.net_total / c.tills END AS net_per_till
FROM turnover t JOIN (SELECT DISTINCT shop_id, company, sales_area, tills FROM clean) c
  ON c.shop_id = t.shop_id AND c.company = t.company"""

TURNOVER_BY_FORMAT_SQL = with_ctes(CLEAN, PRICED, DAILY) + f"""
SELECT company, shop_format, n_shops, net_total, gross_total, cost_total,
       CASE WHEN gross_total <> 0 THEN 100 * (gross_total - cost_total) / gross_total END AS margin_pct
FROM (SELECT d.company, f.shop_format, count(DISTINCT d.shop_id) AS n_shops,
             {dsum('d.net_total')} AS net_total, {dsum('d.gross_total')} AS gross_total,
             {dsum('d.cost_total')} AS cost_total
      FROM daily d JOIN (SELECT DISTINCT shop_id, company, shop_format FROM clean) f
        ON f.shop_id = d.shop_id AND f.company = d.company
      GROUP BY d.company, f.shop_format)"""

SHOP_SCORECARD_SQL = with_ctes(PRICED, DAILY, TURNOVER, LONG) + f"""
SELECT t.company, t.shop_id, t.net_total,
       CAST(rank() OVER (PARTITION BY t.company ORDER BY t.net_total DESC) AS INT) AS rank_in_company,
       coalesce((SELECT count(*) FROM long l WHERE l.shop_id = t.shop_id AND l.reported >= 1), 0) AS days_reported,
       coalesce((SELECT count(*) FROM priced p WHERE p.status = 'anomalous' AND p.company = t.company
                 AND p.shop_id = t.shop_id), 0) AS n_anomalies,
       (SELECT CASE WHEN {dsum('gross_total')} <> 0
                    THEN 100 * ({dsum('gross_total')} - {dsum('cost_total')}) / {dsum('gross_total')} END
        FROM daily d WHERE d.company = t.company AND d.shop_id = t.shop_id) AS margin_pct
FROM turnover t"""

COMPANY_KPI_SUMMARY_SQL = with_ctes(CLEAN, PRICED, DAILY, LONG) + f"""
SELECT c.company,
       (SELECT count(*) FROM clean a WHERE a.company = c.company AND a.left_on IS NULL) AS n_active,
       (SELECT count(DISTINCT shop_id) FROM daily d WHERE d.company = c.company) AS n_reporting_shops,
       (SELECT {dsum('net_total')} FROM daily d WHERE d.company = c.company) AS net_total,
       (SELECT {dsum('gross_total')} FROM daily d WHERE d.company = c.company) AS gross_total,
       (SELECT {dsum('cost_total')} FROM daily d WHERE d.company = c.company) AS cost_total,
       (SELECT CASE WHEN {dsum('gross_total')} <> 0
                    THEN 100 * ({dsum('gross_total')} - {dsum('cost_total')}) / {dsum('gross_total')} END
        FROM daily d WHERE d.company = c.company) AS margin_pct,
       (SELECT count(*) FROM priced p WHERE p.status = 'anomalous' AND p.company = c.company) AS n_anomalies,
       (SELECT 100.0 * count(*) FILTER (WHERE reported >= 1) / nullif(count(*), 0) FROM long l
        WHERE l.company = c.company) AS completeness_pct
FROM (SELECT DISTINCT company FROM clean) c"""

SHOP_FORMAT_TURNOVER_PER_SQM_SQL = with_ctes(CLEAN, PRICED, DAILY, TURNOVER, """pairs AS (
  SELECT v.*, t.net_total FROM (SELECT DISTINCT shop_id, company, shop_format, sales_area FROM clean
                                WHERE sales_area > 0) v JOIN turnover t USING (shop_id, company))""",
    f"formats AS (SELECT shop_format, {dsum('net_total')} / sum(sales_area) AS f FROM pairs GROUP BY shop_format)") + f"""
SELECT company, shop_format, count(DISTINCT shop_id) AS n_shops, {dsum('net_total')} AS net_total,
       sum(sales_area) AS area_total, {dsum('net_total')} / sum(sales_area) AS net_per_sqm,
       any_value(f) AS format_net_per_sqm,
       CASE WHEN any_value(f) <> 0 THEN 100 * {dsum('net_total')} / sum(sales_area) / any_value(f) END AS index_pct
FROM pairs JOIN formats USING (shop_format) GROUP BY company, shop_format"""

DELIVERY_PUNCTUALITY_BY_SHOP_SQL = """WITH counted AS (
  SELECT shop_id, file_name, received_at, sale_date, count(*) AS n FROM shop_sales GROUP BY ALL),
dated AS (
  SELECT *, CAST(received_at AS DATE) - sale_date AS delay,
         row_number() OVER (PARTITION BY shop_id, file_name, received_at ORDER BY n DESC, sale_date DESC) AS rn
  FROM counted WHERE sale_date <= CAST(received_at AS DATE)),
shops AS (
  SELECT d.shop_id, count(*) AS n_deliveries, count(delay) AS n_dated, count(*) FILTER (delay <= 1) AS n_next_day,
         avg(delay) AS mean_delay_days
  FROM (SELECT DISTINCT shop_id, file_name, received_at FROM counted) d
  LEFT JOIN (SELECT * FROM dated WHERE rn = 1) t
    ON t.shop_id = d.shop_id AND t.file_name = d.file_name AND t.received_at = d.received_at
  GROUP BY d.shop_id),
scored AS (SELECT *, CASE WHEN n_dated > 0 THEN 100.0 * n_next_day / n_dated END AS pct FROM shops)
SELECT shop_id, n_deliveries, n_dated, n_next_day, pct AS next_day_pct, mean_delay_days,
       CASE WHEN n_dated > 0 THEN rank() OVER (ORDER BY pct DESC NULLS LAST, mean_delay_days) END AS rank
FROM scored"""
