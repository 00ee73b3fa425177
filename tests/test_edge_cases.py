"""Hand-made edge cases: rounding, nulls, unknown and departed shops, ties."""

import datetime as dt

import pytest

from shoplens.plans import queries as q
from tests.builders import EDGE_PROMOTIONS, EDGE_REGISTRY, EDGE_SALES, write_tables

D = dt.date


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), EDGE_REGISTRY, EDGE_SALES, EDGE_PROMOTIONS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_and_active(spark, edge_dir):
    assert rows(q.load_shop_registry(spark, edge_dir), "shop_id") == [(1,), (2,), (3,), (4,), (7,)]
    assert rows(q.active_shops(spark, edge_dir), "shop_id") == [(1,), (3,), (7,)]
    assert rows(q.active_per_company(spark, edge_dir), "company", "n_shops") == [("North", 3), ("South", 0)]


def test_network_history(spark, edge_dir):
    got = rows(q.network_reports(spark, edge_dir), "company", "event", "year", "n_shops")
    assert got == [("North", "joined", 2019, 2), ("North", "joined", 2021, 2), ("North", "left", 2022, 1),
                   ("South", "joined", 2020, 1), ("South", "left", 2030, 1)]


def test_format_mix(spark, edge_dir):
    got = {(r.company, r.shop_format): (r.n_shops, r.share_pct, r.share_label)
           for r in q.format_mix(spark, edge_dir).collect()}
    assert got[("North", "MINI")][0] == 2 and got[("North", "MINI")][2] == "66.7%\n2"
    assert got[("North", "MARKET")][2] == "33.3%\n1"
    assert got[("North", "SUPER")] == (0, 0.0, "0.0%\n0")
    assert all(v == (0, None, None) for k, v in got.items() if k[0] == "South")


def test_anomaly_split_and_margins(spark, edge_dir):
    priced = q.franchisee_sales_reports(spark, edge_dir)
    status = rows(priced, "shop_id", "ean", "status")
    assert sum(1 for s in status if s[2] == "anomalous") == 2
    assert sum(1 for s in status if s[2] == "valid") == 9
    by_line = {(r.shop_id, r.ean, r.sale_date): r for r in priced.collect()}
    first = by_line[(1, "0111", D(2024, 1, 2))]
    assert first.margin_pct == 39.02
    half_even = by_line[(1, "222", D(2024, 1, 2))]
    assert (half_even.quantity, half_even.gross_total, half_even.cost_total, half_even.margin_pct) == \
        (0.12, 0.12, 0.08, 40.0)
    assert by_line[(2, "222", D(2024, 1, 3))].margin_pct is None
    assert by_line[(7, "555", D(2024, 1, 2))].margin_pct is None
    assert by_line[(99, "111", D(2024, 1, 5))].company is None


def test_daily_turnover(spark, edge_dir):
    got = rows(q.management_reports(spark, edge_dir), "shop_id", "sale_date", "cost_total", "gross_total",
               "net_total")
    assert got == [
        (1, D(2024, 1, 2), 6.08, 9.96, 8.12),
        (1, D(2024, 1, 20), -3.0, -4.92, -4.0),
        (2, D(2024, 1, 3), 0.0, 0.0, 0.0),
        (2, D(2024, 1, 4), 0.0, 0.0, 0.0),
        (5, D(2024, 1, 2), 3.0, 5.1, 4.15),
        (7, D(2024, 1, 2), 2.0, 0.0, 0.0),
    ]


def test_completeness(spark, edge_dir):
    long = q.completeness_long(spark, edge_dir)
    cells = {(r.shop_id, r.sale_date): r.reported for r in long.collect()}
    days = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 20)]
    assert [cells[(1, d)] for d in days] == [1, 0, 0, 1]
    assert [cells[(2, d)] for d in days] == [0, 1, 1, 0]
    assert [cells[(5, d)] for d in days] == [1, 0, 0, 0]
    assert [cells[(7, d)] for d in days] == [1, 0, 0, 0]
    assert len(cells) == 16


def test_rankings(spark, edge_dir):
    top = [r for r in q.top_shops(spark, edge_dir).collect() if r.company == "North"]
    assert [(r.shop_id, r.rank, r.is_extreme) for r in sorted(top, key=lambda r: r.rank)] == \
        [(1, 1, True), (2, 2, False), (7, 3, False)]
    bottom = [r for r in q.bottom_shops(spark, edge_dir).collect() if r.company == "North"]
    assert [(r.shop_id, r.is_extreme) for r in sorted(bottom, key=lambda r: r.rank)] == \
        [(2, True), (7, True), (1, False)]


def test_calendar_and_gaps(spark, edge_dir):
    grid = q.calendar_completeness(spark, edge_dir).collect()
    # shop 4 leaves in 2030, so it still belongs to the network at the month's end
    assert {r.shop_id for r in grid} == {1, 3, 4, 7}
    assert len(grid) == 4 * 31
    gaps = rows(q.shop_reporting_gaps(spark, edge_dir), "shop_id", "gap_start", "gap_end", "n_days")
    assert (3, D(2024, 1, 1), D(2024, 1, 31), 31) in gaps
    assert [g for g in gaps if g[0] == 1] == [(1, D(2024, 1, 1), D(2024, 1, 1), 1),
                                              (1, D(2024, 1, 3), D(2024, 1, 19), 17),
                                              (1, D(2024, 1, 21), D(2024, 1, 31), 11)]


def test_completeness_matrix_is_the_pivot_of_the_long_form(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.01")
    long = q.completeness_long(spark, d).collect()
    wide = q.completeness_matrix(spark, d)
    days = sorted({r.sale_date for r in long})
    assert wide.columns == ["company", "shop_id", *[day.isoformat() for day in days]]
    want = {}
    for r in long:
        want.setdefault((r.company, r.shop_id), {})[r.sale_date.isoformat()] = r.reported
    got = {(r.company, r.shop_id): {k: v for k, v in r.asDict().items() if k not in ("company", "shop_id")}
           for r in wide.collect()}
    assert got == want
