"""Physical plans: filters and columns reach the scan, no Python in the hot
path, per-task top-k before the shuffle, and the small registry side is
broadcast."""

import os

import pytest
from shoplens.plans import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan(q.management_reports(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(sale_date), IsNotNull(shop_id)]" in text
    assert "ReadSchema: struct<shop_id:bigint,quantity:double,unit_cost:double,unit_gross:double," \
           "unit_net:double,sale_date:date>" in text
    assert "BroadcastHashJoin" in text


def test_top_lists_limit_per_task(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    for name in ("top_shops", "bottom_shops", "top_products_per_company"):
        text = plan(getattr(q, name)(spark, d))
        assert "WindowGroupLimit" in text, name


@pytest.mark.parametrize("name", ["product_turnover_by_company"])
def test_tasks_that_read_lines_hold_no_sums(spark, data_root, name):
    """Nearly every line has a group of its own, so sums are taken only after the shuffle."""
    df = getattr(q, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split(" Exchange hashpartitioning")[-1]
    assert "Scan parquet" in before_shuffle and "HashAggregate" not in before_shuffle
