"""Relations between reports that must hold on any data."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import queries as q
from tests.oracle import diff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_split_and_turnover_add_up(spark, data_dir):
    priced = q.franchisee_sales_reports(spark, data_dir)
    counts = {r.status: r["count"] for r in priced.groupBy("status").count().collect()}
    assert set(counts) <= {"valid", "anomalous"}
    assert sum(counts.values()) == priced.count()
    cents = F.sum(F.rint(F.col("net_total") * 100).cast("long"))
    want = (priced.where("status = 'valid' AND company IS NOT NULL AND sale_date IS NOT NULL")
            .select(cents).first()[0] or 0)
    got = q.management_reports(spark, data_dir).select(cents).first()[0]
    assert got == want


def test_active_equals_joins_minus_departures(spark, data_dir):
    history = {(r.company, r.event): r.n for r in q.network_reports(spark, data_dir)
               .groupBy("company", "event").agg(F.sum("n_shops").alias("n")).collect()}
    for r in q.active_per_company(spark, data_dir).collect():
        assert r.n_shops == history.get((r.company, "joined"), 0) - history.get((r.company, "left"), 0)


def test_shares_sum_to_100(spark, data_dir):
    for r in (q.format_mix(spark, data_dir).groupBy("company")
              .agg(F.sum("share_pct").alias("s"), F.sum("n_shops").alias("n")).collect()):
        assert (r.s is None and r.n == 0) or abs(r.s - 100) < 1e-9
    total = q.company_turnover_share(spark, data_dir).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in q.shop_scorecard(spark, data_dir).collect()])
        assert not diff(*results)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
