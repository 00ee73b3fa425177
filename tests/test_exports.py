"""The text of the CSV exports becomes tables and reports; what cannot be read is reported."""

import datetime as dt
import io
import os
import tracemalloc

import pyarrow as pa

from shoplens import schemas
from shoplens.plans import ingest
from shoplens.sources.exports import parse_promotion_export, parse_registry_export
from tests.builders import EDGE_REGISTRY, line

D = dt.date
HEADER = "Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, text) for i, text in enumerate(lines)], schemas.FILE_LINES_SCHEMA)


def test_registry_export(spark):
    parsed = parse_registry_export(_lines(spark, "shops.csv", [
        "any header",
        '1,"Corner ""A"", east",North ,MINI,100.5,,2,2019-3-1,,4,0,SYS,NA\r',
        "2,B,North,MINI,1e3,,2.0,2019-02-30,soon,4,0,SYS,full",
        "",
        "3,C,North,MINI",
        "x,D,North,MINI,,,,2019-03-01,,,,,",
        ",E,North,MINI,,,,2019-03-01,,,,,",
        '4,"F,North,MINI,,,,2019-03-01,,,,,',
    ]))
    first, second = parsed.lines.orderBy("line_no").collect()
    assert (first.shop_name, first.company, first.sales_area) == ('Corner "A", east', "North ", 100.5)
    assert (first.joined_on, first.promo_standard, first.unreadable) == (D(2019, 3, 1), None, None)
    assert (second.sales_area, second.tills, second.joined_on) == (None, None, None)
    assert second.unreadable == "sales_area,tills,joined_on,left_on"
    assert {(r.line_no, r.reason) for r in parsed.rejected_lines.collect()} == {
        (5, "field_count"), (6, "bad_shop_id"), (7, "shop_id_null"), (8, "field_count")}
    assert {(r.line_no, r.column) for r in parsed.unreadable_values.collect()} == {
        (3, "sales_area"), (3, "tills"), (3, "joined_on"), (3, "left_on")}


def test_promotion_export_keeps_lines_with_missing_values(spark):
    parsed = parse_promotion_export(_lines(spark, "promotions.csv", [
        "any header", "leaflet,P1,2024-1-2,2024-01-14,,111,4.92,", "leaflet,P2,2024-1-2,x,North,11.5,-.5,ok"]))
    one, two = parsed.lines.orderBy("line_no").collect()
    assert (one.valid_from, one.company, one.item_status, one.unreadable) == (D(2024, 1, 2), None, None, None)
    assert (two.valid_to, two.promo_ean, two.shelf_price, two.unreadable) == (None, None, -0.5, "valid_to,promo_ean")


def _text(rows, n):
    return [",".join("" if v is None else str(v) for v in row[:n]) for row in rows]


def test_daily_load_counts_the_last_file_and_repeats_nothing(spark, tmp_path):
    registry = spark.createDataFrame(EDGE_REGISTRY, schemas.REGISTRY_SCHEMA)
    old = _lines(spark, "a.csv", [HEADER, "1,111,1,23,1,2,1.5,2024-01-02", "1,111,1,23,1,2,1.5,2024-01-03"])
    new = _lines(spark, "b.csv", [HEADER, "1,111,5,23,1,2,1.5,2024-01-02", "1,111,5,23,1,2,1.5,2024-01-02"])
    want = {(D(2024, 1, 2), 15.0), (D(2024, 1, 3), 1.5)}
    for root, runs in (("in_order", [old, new, old]), ("reversed", [new, old]), ("at_once", [old.unionAll(new)])):
        for i, files in enumerate(runs):
            daily = ingest.load_deliveries(files, registry, str(tmp_path / root), f"run{i}")
        assert {(r.sale_date, r.net_total) for r in daily.collect()} == want, root


def test_daily_load_reads_and_renews_only_the_days_that_arrive(spark, tmp_path):
    """The lines of another day are made unreadable; a correction leaves a day without valid lines."""
    registry, root = spark.createDataFrame(EDGE_REGISTRY, schemas.REGISTRY_SCHEMA), str(tmp_path / "sales")
    first = _lines(spark, "a.csv", [HEADER, "1,111,1,23,1,2,1.5,2024-01-02", "1,111,1,23,1,2,1.5,2024-01-03",
                                    "1,111,1,23,1,2,1.5,"])
    ingest.load_deliveries(first, registry, root, "monday")
    untouched = [p for p in (tmp_path / "sales").glob("*/**/sale_date=2024-01-02/*.parquet") if "turnover" not in str(p)]
    assert len(untouched) == 2
    for path in untouched:
        path.write_bytes(b"not a table")
    fix = _lines(spark, "b.csv", [HEADER, "1,111,99999,23,1,2,1.5,2024-01-03", "1,111,2,23,1,2,1.5,"])
    daily = ingest.load_deliveries(fix, registry, root, "tuesday")
    assert [(r.sale_date, r.net_total) for r in daily.collect()] == [(D(2024, 1, 2), 1.5)]
    of_fix = ingest.current_sales(spark, root).where("sale_date is null or sale_date > '2024-01-02'").collect()
    assert {(r.sale_date, r.quantity, r.file_name) for r in of_fix} == {
        (D(2024, 1, 3), 99999.0, "b.csv"), (None, 2.0, "b.csv")}
    nothing = ingest.load_deliveries(_lines(spark, "c.csv", ["no header"]), registry, root, "wednesday")
    assert nothing.count() == 1
    assert ingest.load_deliveries(first.limit(0), registry, str(tmp_path / "empty"), "monday").count() == 0
