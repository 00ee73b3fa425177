"""Sketch-based estimates stay within their stated error of the exact values."""

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplens.functions.ean import ean_number
from shoplens.plans import queries as q


def test_approx_distinct(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sales = q._inputs(spark, d).tables.sales
    exact = {r.shop_id: r.n for r in sales.groupBy("shop_id").agg(F.count_distinct("ean").alias("n")).collect()}
    for r in q.approx_distinct_products_per_shop(spark, d).collect():
        assert abs(r.approx_products - exact[r.shop_id]) <= 0.1 * exact[r.shop_id]
    priced = q.franchisee_sales_reports(spark, d)
    valid = priced.where("status = 'valid'").withColumn("n", ean_number("ean")).where("n IS NOT NULL")
    exact2 = {r.n: r.c for r in valid.groupBy("n").agg(F.count_distinct("shop_id").alias("c")).collect()}
    got = q.approx_distinct_shops_per_product(spark, d).collect()
    assert len(got) == len(exact2)
    for r in got:
        assert abs(r.approx_shops - exact2[r.ean_number]) <= 0.1 * exact2[r.ean_number]


def _exact_quantile(values, qtl):
    values = sorted(values)
    n = len(values)
    return values[max(0, math.ceil(qtl * n) - 1)], values


def test_margin_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    priced = q.franchisee_sales_reports(spark, d)
    by_company = defaultdict(list)
    for r in priced.where("status = 'valid' AND company IS NOT NULL AND margin_pct IS NOT NULL").collect():
        by_company[r.company].append(r.margin_pct)
    for r in q.approx_margin_quantiles_by_company(spark, d).collect():
        for qtl, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact, values = _exact_quantile(by_company[r.company], qtl)
            n = len(values)
            rank = sum(1 for v in values if v <= est)
            assert abs(est - exact) <= 0.02 * abs(exact) or abs(rank - math.ceil(qtl * n)) <= 0.01 * n + 1


def test_approx_top_products(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    priced = q.franchisee_sales_reports(spark, d)
    counts = defaultdict(Counter)
    for r in (priced.where("status = 'valid' AND company IS NOT NULL").withColumn("n", ean_number("ean"))
              .where("n IS NOT NULL").select("company", "n").collect()):
        counts[r.company][r.n] += 1
    got = defaultdict(dict)
    for r in q.approx_top_products(spark, d).collect():
        got[r.company][r.ean_number] = r.est_lines
    for company, c in counts.items():
        n_total = sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        listed = got[company]
        assert len(listed) <= 10
        for ean, cnt in c.items():
            if cnt >= c10 + 0.01 * n_total:
                assert ean in listed
        for ean, est in listed.items():
            assert c[ean] >= c10 - 0.01 * n_total
            assert abs(est - c[ean]) <= 0.01 * n_total
