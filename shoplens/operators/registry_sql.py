"""DuckDB statements of the registry reports (test oracles)."""

from shoplens.operators.common_sql import CLEAN, with_ctes

_COLS = ("shop_id, shop_name, company, shop_format, sales_area, total_area, tills, joined_on, left_on, "
         "employees, apprentices, stock_system, promo_standard")

LOAD_SHOP_REGISTRY_SQL = with_ctes(CLEAN) + "SELECT * FROM clean"

COMPANY_LIST_SQL = with_ctes(CLEAN) + "SELECT DISTINCT company FROM clean"

COMPANY_ROSTER_SQL = with_ctes(CLEAN) + f"""
SELECT {_COLS} FROM clean WHERE company = (SELECT min(company) FROM clean)"""

ACTIVE_SHOPS_SQL = with_ctes(CLEAN) + f"SELECT {_COLS} FROM clean WHERE left_on IS NULL"

ACTIVE_SHOPS_AS_OF_SQL = with_ctes(CLEAN) + f"""
SELECT {_COLS} FROM clean
WHERE joined_on <= DATE '2024-01-31' AND (left_on IS NULL OR left_on > DATE '2024-01-31')"""

ACTIVE_PER_COMPANY_SQL = with_ctes(CLEAN) + """
SELECT c.company, count(a.company) AS n_shops
FROM (SELECT DISTINCT company FROM clean) c
LEFT JOIN (SELECT company FROM clean WHERE left_on IS NULL) a ON a.company = c.company
GROUP BY c.company"""

FORMAT_MIX_SQL = with_ctes(CLEAN, """counts AS (
  SELECT c.company, f.shop_format,
         (SELECT count(*) FROM clean a WHERE a.left_on IS NULL AND a.company = c.company
                                        AND a.shop_format = f.shop_format) AS n_shops
  FROM (SELECT DISTINCT company FROM clean) c CROSS JOIN (SELECT DISTINCT shop_format FROM clean) f)""",
                            """shares AS (
  SELECT *, CASE WHEN sum(n_shops) OVER (PARTITION BY company) > 0
                 THEN 100.0 * n_shops / sum(n_shops) OVER (PARTITION BY company) END AS share_pct
  FROM counts)""") + """
SELECT company, shop_format, n_shops, share_pct,
       CASE WHEN share_pct IS NOT NULL THEN printf('%.1f%%', share_pct) || chr(10) || CAST(n_shops AS VARCHAR) END
         AS share_label
FROM shares"""

NETWORK_REPORTS_SQL = with_ctes(CLEAN) + """
SELECT company, 'joined' AS event, joined_year AS year, count(*) AS n_shops FROM clean GROUP BY company, joined_year
UNION ALL
SELECT company, 'left' AS event, left_year AS year, count(*) AS n_shops FROM clean
WHERE left_on IS NOT NULL GROUP BY company, left_year"""

NETWORK_SIZE_BY_YEAR_SQL = with_ctes(CLEAN) + """
SELECT c.company, CAST(y.year AS INT) AS year,
       (SELECT count(*) FROM clean s WHERE s.company = c.company
          AND s.joined_on <= make_date(CAST(y.year AS INT), 12, 31)
          AND (s.left_on IS NULL OR s.left_on > make_date(CAST(y.year AS INT), 12, 31))) AS n_shops
FROM (SELECT DISTINCT company FROM clean) c
CROSS JOIN (SELECT unnest(range((SELECT min(joined_year) FROM clean), 2025)) AS year) y"""

REGISTRY_QUALITY_ISSUES_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY shop_id) AS n_same_id FROM shop_registry),
rules AS (
  SELECT shop_id, 'company_null' AS rule, company, shop_format, joined_on, left_on FROM r WHERE company IS NULL
  UNION ALL SELECT shop_id, 'format_null', company, shop_format, joined_on, left_on FROM r WHERE shop_format IS NULL
  UNION ALL SELECT shop_id, 'joined_null', company, shop_format, joined_on, left_on FROM r WHERE joined_on IS NULL
  UNION ALL SELECT shop_id, 'left_before_joined', company, shop_format, joined_on, left_on FROM r
    WHERE left_on < joined_on
  UNION ALL SELECT shop_id, 'joined_in_future', company, shop_format, joined_on, left_on FROM r
    WHERE joined_on > DATE '2024-01-31'
  UNION ALL SELECT shop_id, 'repeated_id', company, shop_format, joined_on, left_on FROM r WHERE n_same_id > 1
  UNION ALL SELECT shop_id, 'untrimmed_text', company, shop_format, joined_on, left_on FROM r
    WHERE company <> regexp_replace(company, '^\\s+|\\s+$', '', 'g')
       OR shop_format <> regexp_replace(shop_format, '^\\s+|\\s+$', '', 'g'))
SELECT * FROM rules"""

REGISTRY_DUPLICATE_IDS_SQL = f"""
SELECT shop_id, count(*) AS n_rows, count(DISTINCT company) AS n_companies,
       count(DISTINCT ({_COLS})) = 1 AS identical
FROM shop_registry GROUP BY shop_id HAVING count(*) > 1"""

JOINING_COHORT_RETENTION_SQL = with_ctes(CLEAN) + """
SELECT company, joined_year, CAST(age AS INT) AS age, count(*) AS n_joined,
       count(*) FILTER (left_on IS NULL OR left_on > make_date(joined_year + age, 12, 31)) AS n_remaining,
       100.0 * count(*) FILTER (left_on IS NULL OR left_on > make_date(joined_year + age, 12, 31)) / count(*)
         AS retention_pct
FROM (SELECT *, unnest(range(0, 2023 - joined_year + 1)) AS age FROM clean WHERE joined_year <= 2023)
GROUP BY company, joined_year, age"""

# A state per shop and snapshot; a period starts where the snapshot before shows another state or none.
REGISTRY_HISTORY = """dates AS (
  SELECT snapshot_on, row_number() OVER (ORDER BY snapshot_on) AS i FROM (SELECT DISTINCT snapshot_on FROM registry_snapshots)),
states AS (
  SELECT shop_id, i, snapshot_on, company, shop_format FROM (
    SELECT s.*, d.i, row_number() OVER (PARTITION BY shop_id, snapshot_on
                                        ORDER BY company NULLS LAST, shop_format NULLS LAST) AS rn
    FROM registry_snapshots s JOIN dates d USING (snapshot_on)) WHERE rn = 1),
starts AS (
  SELECT s.* FROM states s LEFT JOIN states b ON b.shop_id = s.shop_id AND b.i = s.i - 1
  WHERE b.shop_id IS NULL OR b.company IS DISTINCT FROM s.company OR b.shop_format IS DISTINCT FROM s.shop_format),
history AS (
  SELECT a.shop_id, a.company, a.shop_format, a.snapshot_on AS valid_from,
         (SELECT min(d.snapshot_on) FROM dates d WHERE d.i > a.i AND NOT EXISTS (
            SELECT 1 FROM states x WHERE x.shop_id = a.shop_id AND x.i = d.i
              AND x.company IS NOT DISTINCT FROM a.company AND x.shop_format IS NOT DISTINCT FROM a.shop_format))
           AS valid_to
  FROM starts a)"""

REGISTRY_CHANGE_HISTORY_SQL = with_ctes(REGISTRY_HISTORY) + "SELECT * FROM history"
