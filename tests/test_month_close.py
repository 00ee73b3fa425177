"""Reports that close and compare months, on small inputs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import rankings, registry, sales
from shoplens.plans import registry_history as history
from tests.builders import  line, shop

D, T = dt.date, dt.datetime


def _sales(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES_SCHEMA)


def test_stored_history_grows_by_snapshots(spark, tmp_path):
    days = [D(2023, 11, 30), D(2023, 12, 31), D(2024, 1, 31), D(2024, 2, 29)]
    states = [("North", "North", "South", "South"), (None, None, "gone", None), ("gone", "East", "East", "gone"),
              ("East", "gone", "East", "East")]
    rows = [(day, *shop(i, company, "MINI", None)) for i, row in enumerate(states) for day, company in zip(days, row)
            if company != "gone"]
    rows += [(days[3], *shop(0, "West", "MINI", None)), (None, *shop(8, "lost", "MINI", None))]
    snapshots, root = spark.createDataFrame(rows, schemas.SNAPSHOTS_SCHEMA), str(tmp_path)
    history.start_registry_history(snapshots.where(F.col("snapshot_on") < days[0]), root)
    for day in (days[0], days[1], days[1], days[2], days[3], days[3]):
        got = history.add_registry_snapshot(snapshots.where(F.col("snapshot_on") == day), root)
        want = registry.registry_change_history(snapshots.where(F.col("snapshot_on") <= day))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    with pytest.raises(ValueError):
        history.add_registry_snapshot(snapshots.where(F.col("snapshot_on") == days[2]), root)


def test_history_and_turnover_follow_a_shop_that_moved(spark):
    days = [D(2023, 11, 30), D(2023, 12, 31), D(2024, 1, 31)]
    rows = [(day, *shop(1, company, "MINI", D(2019, 1, 1))) for day, company in zip(days, ("North", "North", "South"))]
    rows += [(days[0], *shop(2, None, "MINI", None)), (days[2], *shop(2, None, "MINI", None))]
    snapshots = spark.createDataFrame([*rows, rows[0]], schemas.SNAPSHOTS_SCHEMA)
    history = registry.registry_change_history(snapshots)
    assert {tuple(r) for r in history.collect()} == {
        (1, "North", "MINI", days[0], days[2]), (1, "South", "MINI", days[2], None),
        (2, None, "MINI", days[0], days[1]), (2, None, "MINI", days[2], None)}
    lines = _sales(spark, [line(s, "1", 1.0, 23.0, 1.0, 2.0, 1.5, day) for s, day in
                           [(1, D(2023, 1, 1)), (1, D(2024, 1, 30)), (1, D(2024, 1, 31)), (2, D(2024, 1, 2))]])
    got = sales.turnover_by_company_at_sale(lines, history)
    assert {tuple(r) for r in got.collect()} == {("North", 1, 2, 2.0, 4.0, 3.0), ("South", 1, 1, 1.0, 2.0, 1.5)}


def test_punctuality_ranks_by_share_then_delay(spark):
    def delivery(shop_id, name, sold, days):
        return line(shop_id, "1", 1.0, 23.0, 1.0, 2.0, 1.5, sold, name, T(2024, 1, 10, 6) + dt.timedelta(days=days))
    day = D(2024, 1, 10)
    got = rankings.delivery_punctuality_by_shop(_sales(spark, [
        delivery(1, "a", day, 1), delivery(1, "b", day, 3), delivery(2, "a", day, 0), delivery(2, "b", day, 2),
        delivery(3, "a", day, 1), delivery(4, "a", D(2205, 1, 1), 1), delivery(4, "b", None, 1)]))
    assert {(r.shop_id, r.n_dated, r.next_day_pct, r.mean_delay_days, r["rank"]) for r in got.collect()} == {
        (1, 2, 50.0, 2.0, 3), (2, 2, 50.0, 1.0, 2), (3, 1, 100.0, 1.0, 1), (4, 0, None, None, None)}


def test_retention_counts_down_from_the_joining_year(spark):
    clean = registry.clean_registry(spark.createDataFrame(
        [shop(1, "North", "MINI", D(2021, 3, 1)), shop(2, "North", "MINI", D(2021, 5, 1), D(2022, 6, 1)),
         shop(3, "North", "MINI", D(2021, 5, 1), D(2020, 6, 1)), shop(4, "North", "MINI", D(2024, 5, 1))],
        schemas.REGISTRY_SCHEMA))
    got = registry.joining_cohort_retention(clean)
    assert sorted((r.joined_year, r.age, r.n_joined, r.n_remaining) for r in got.collect()) == [
        (2021, 0, 3, 2), (2021, 1, 3, 1), (2021, 2, 3, 1)]
