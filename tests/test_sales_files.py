"""Parsing delivered sales CSV lines agrees with a plain Python parser."""

import csv
import datetime as dt
import io
import os
import re

from shoplens.sources.sales_files import parse_sales_files
from shoplens.sources.tables import read_file_lines
from tests.builders import write_tables

HEADER = ["Shop_ID", "Kod", "Ilosc", "StawkaVAT", "shop_zn", "shop_sb", "shop_sn", "data"]
MARKERS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}


def python_parse(lines):
    files = {}
    for name, no, text in lines:
        files.setdefault(name, {})[no] = text
    out = []
    for name, by_no in files.items():
        head = by_no.get(1)
        if head is None:
            continue
        head = head[:-1] if head.endswith("\r") else head
        fields = next(csv.reader(io.StringIO(head))) if head else [""]
        if fields == HEADER and head == ",".join(HEADER):
            extra = 0
        elif len(fields) == 9 and fields[1:] == HEADER and head.endswith("," + ",".join(HEADER)):
            extra = 1
        else:
            continue
        for no, text in sorted(by_no.items()):
            if no == 1:
                continue
            text = text[:-1] if text.endswith("\r") else text
            if not text.strip():
                continue
            vals = next(csv.reader(io.StringIO(text)))
            if len(vals) != 8 + extra:
                continue
            vals = [None if v in MARKERS else v for v in vals[extra:]]
            shop, ean, *nums, day = vals
            if shop is None or not re.fullmatch(r"-?[0-9]+", shop):
                continue
            if any(n is not None and not re.fullmatch(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)", n) for n in nums):
                continue
            date = None
            if day is not None:
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
                    continue
                try:
                    date = dt.date.fromisoformat(day)
                except ValueError:
                    continue
            out.append((name, no, int(shop), ean, *[None if n is None else float(n) for n in nums], date))
    return sorted(out, key=lambda r: (r[0], r[1]))


# Made-up delivery lines for the test, including broken ones.
TRICKY = [
    ("a.csv", 1, ",Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data\r"),
    ("a.csv", 2, '0,7,"5900,1",1.5,23,1.00,2.00,1.63,2024-01-02\r'),
    ("a.csv", 3, '1,7,"a""b",NA,23,1.00,2.00,1.63,2024-01-02'),
    ("a.csv", 4, "2,7,123,\"2,5\",23,1.00,2.00,1.63,2024-01-02"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "3,,123,1,23,1.00,2.00,1.63,2024-01-02"),
    ("a.csv", 7, "4,7,123,1,23,1.00,2.00,1.63,02.01.2024"),
    ("a.csv", 8, "5,7,123,1,23,1.00,2.00,1.63,2024-02-30"),
    ("a.csv", 9, "6,7,123,1,23"),
    ("a.csv", 10, "7,7,123,-.5,N/A,1.,2.00,1.63,"),
    ("b.csv", 1, "Kod,Shop_ID,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"),
    ("b.csv", 2, "123,7,1,23,1.00,2.00,1.63,2024-01-02"),
    ("c.csv", 1, "Shop_ID;Kod;Ilosc;StawkaVAT;shop_zn;shop_sb;shop_sn;data"),
    ("d.csv", 1, "Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"),
    ("e.csv", 1, "Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"),
    ("e.csv", 2, "8,0590,1,8,1.00,2.00,1.85,2024-01-31"),
    ("e.csv", 3, "x9,0590,1,8,1.00,2.00,1.85,2024-01-31"),
    ("e.csv", 4, "   "),
]


def _check(spark, lines_df, raw):
    parsed = parse_sales_files(lines_df)
    got = sorted(tuple(r) for r in parsed.lines.collect())
    assert got == python_parse(raw)
    return parsed


def test_tricky_lines(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "t"), file_lines=TRICKY)
    parsed = _check(spark, read_file_lines(spark, f"{folder}/sales_file_lines.parquet"), TRICKY)
    assert {r.file_name for r in parsed.rejected_files.collect()} == {"b.csv", "c.csv"}
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.rejected_lines.collect()}
    assert reasons[("a.csv", 4)] == "bad_number"
    assert reasons[("a.csv", 6)] == "shop_id_null"
    assert reasons[("a.csv", 7)] == "bad_date" and reasons[("a.csv", 8)] == "bad_date"
    assert reasons[("a.csv", 9)] == "field_count"
    assert reasons[("e.csv", 3)] == "bad_shop_id"
    accepted = {(r.file_name, r.line_no): r for r in parsed.lines.collect()}
    assert accepted[("a.csv", 2)].ean == "5900,1"
    assert accepted[("a.csv", 3)].ean == 'a"b' and accepted[("a.csv", 3)].quantity is None
    assert accepted[("a.csv", 10)].quantity == -0.5 and accepted[("a.csv", 10)].sale_date is None


def test_delivered_files(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "sales_file_lines.parquet")
    df = read_file_lines(spark, path)
    _check(spark, df, [tuple(r) for r in df.collect()])


def test_ingest_job_writes_lines_and_quarantine(spark, scratch):
    from shoplens.plans.ingest import ingest_sales_files

    folder = write_tables(spark, os.path.join(scratch, "t"), file_lines=TRICKY)
    lines = read_file_lines(spark, f"{folder}/sales_file_lines.parquet")
    out = os.path.join(scratch, "ingest")
    for _ in range(2):  # a rerun of the same run replaces its output
        ingest_sales_files(lines, out, "2024-02-01")
    accepted = spark.read.parquet(f"{out}/lines").collect()
    assert len(accepted) == len(python_parse(TRICKY))
    rejected = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{out}/rejected_lines").collect()}
    assert ("a.csv", 9, "field_count") in rejected
    files = {(r.file_name, r.reason) for r in spark.read.parquet(f"{out}/rejected_files").collect()}
    assert files == {("b.csv", "bad_header"), ("c.csv", "bad_header")}


def test_odd_lines_are_parsed_or_rejected_and_spare_the_others(spark):
    # lines made up for the test: very many quotes, line ends inside fields, and headers that only look right
    header = ",".join(HEADER)
    many = '"' + '""' * 50_000 + '"'
    lines = {
        "a.csv": [header, f"1,{many},1,23,1,1,1,2024-01-02", "2,x,1.5\u2028,23,1,1,1,2024-01-02",
                  "3,x,1.5\r,23,1,1,1,2024-01-02", "4,\"a\u2028,\"\"b\"\"\",1.5,23,1,1,1,2024-01-02", "\u2028",
                  "5,x,1,23,1,1,1,2024-01-02\r", "6,x,1,23,1,1,1,2024-01-02\r\r", "7," + '"a",' * 4000, "8,x,1e5,23,1,1,1,",
                  "99999999999999999999,x,1,23,1,1,1,2024-01-02", "9,\"open,1,23,1,1,1,2024-01-02", ""],
        "b.csv": ["no," + header + "\r\r", "1,1,x,1,23,1,1,1,2024-01-02"],
        "c.csv": [many + "," + header + "\r", "1,1,x,1,23,1,1,1,2024-01-02"],
        "d.csv": ['"a,b",' + header, "1,1,x,1,23,1,1,1,2024-01-02"],
        "e.csv": ["a,b," + header, "1,1,1,x,1,23,1,1,1,2024-01-02"]}
    rows = [(name, i + 1, line) for name, file in lines.items() for i, line in enumerate(file)]
    parsed = parse_sales_files(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    got = {(r.file_name, r.line_no): (r.shop_id, r.ean, r.quantity) for r in parsed.lines.collect()}
    assert got == {("a.csv", 2): (1, '"' * 50_000, 1.0), ("a.csv", 5): (4, 'a\u2028,"b"', 1.5), ("a.csv", 7): (5, "x", 1.0),
                   ("c.csv", 2): (1, "x", 1.0), ("d.csv", 2): (1, "x", 1.0)}
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.rejected_lines.collect()}
    assert reasons == {("a.csv", 3): "bad_number", ("a.csv", 4): "bad_number", ("a.csv", 6): "field_count",
                       ("a.csv", 8): "bad_date", ("a.csv", 9): "field_count", ("a.csv", 10): "bad_number",
                       ("a.csv", 11): "bad_shop_id", ("a.csv", 12): "field_count"}
    assert {r.file_name: r.reason for r in parsed.rejected_files.collect()} == {"b.csv": "bad_header", "e.csv": "bad_header"}
