"""CSV exports round-trip into the same tables and reports as Parquet."""

import datetime as dt
import os

import pytest

from shoplens.operators import rankings, sales
from shoplens.sources.csv_files import CsvTables, read_export_lines, read_sales_file_lines
from tests.builders import EDGE_PROMOTIONS, EDGE_REGISTRY, EDGE_SALES, write_tables
from tests.oracle import diff

# Export headers of the registry and promotion files, by position.
REGISTRY_HEADER = ["Shop_ID", "Nazwa_Sklepu", "Nazwa_Spolki", "Format_Sklepu", "Powierzchnia_Sali",
                   "Powierzchnia_Ogolem", "Ilosc_Kas", "data_wstapienia", "data_wystapienia", "Liczba_Pracownikow",
                   "Liczba_Uczniow", "Program_Magazynowy", "Standard_promocji"]
PROMOTIONS_HEADER = ["Typ promocji", "Nazwa promocji", "Data od", "Data do", "Spolka", "EAN produktu",
                     "Cena brutto - polka", "Status towaru"]
SALES_HEADER = ",Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"


def _fmt(v):
    if v is None:
        return ""
    if isinstance(v, str) and ("," in v or '"' in v):
        return '"' + v.replace('"', '""') + '"'
    return str(v)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    root = tmp_path_factory.mktemp("csv")
    with open(root / "shops.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(REGISTRY_HEADER) + "\n")
        for row in EDGE_REGISTRY:
            fh.write(",".join(_fmt(v) for v in row) + "\n")
    with open(root / "promotions.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(PROMOTIONS_HEADER) + "\n")
        for row in EDGE_PROMOTIONS:
            fh.write(",".join(_fmt(v) for v in row) + "\n")
    folder = root / "sales"
    folder.mkdir()
    by_file = {}
    for row in EDGE_SALES:
        by_file.setdefault(row[8], []).append(row)
    for name, rows in by_file.items():
        with open(folder / name, "w", encoding="utf-8") as fh:
            fh.write(SALES_HEADER + "\n")
            for i, r in enumerate(rows):
                fh.write(",".join([str(i), *[_fmt(v) for v in r[:8]]]) + "\n")
        stamp = dt.datetime(2024, 2, 1, 6, 0).timestamp()
        os.utime(folder / name, (stamp, stamp))
    with open(folder / "notes.txt", "w") as fh:
        fh.write("not a sales file\n")
    return str(root)


def test_csv_round_trip(spark, exports, tmp_path):
    csv = CsvTables(spark, f"{exports}/shops.csv", f"{exports}/sales", f"{exports}/promotions.csv")
    parquet_dir = write_tables(spark, str(tmp_path / "pq"), EDGE_REGISTRY, EDGE_SALES, EDGE_PROMOTIONS)
    from shoplens.sources.tables import Tables
    pq = Tables(spark, parquet_dir)
    assert not diff([tuple(r) for r in csv.registry.collect()], [tuple(r) for r in pq.registry.collect()])
    assert not diff([tuple(r) for r in csv.promotions.collect()], [tuple(r) for r in pq.promotions.collect()])
    cols = ["shop_id", "ean", "quantity", "vat_rate", "unit_cost", "unit_gross", "unit_net", "sale_date", "file_name"]
    assert not diff([tuple(r) for r in csv.sales.select(*cols).collect()],
                    [tuple(r) for r in pq.sales.select(*cols).collect()])
    assert {r.received_at for r in csv.sales.collect()} == {dt.datetime(2024, 2, 1, 6, 0)}
    top_csv = rankings.shop_turnover(sales.daily_turnover(sales.price_lines(csv.sales, csv.registry)))
    top_pq = rankings.shop_turnover(sales.daily_turnover(sales.price_lines(pq.sales, pq.registry)))
    assert not diff([tuple(r) for r in top_csv.collect()], [tuple(r) for r in top_pq.collect()])


def test_several_sales_inputs_read_as_one(spark, data_root):
    from shoplens.sources.tables import read_sales

    one = os.path.join(data_root, "sf0.001", "shop_sales.parquet")
    both = read_sales(spark, [one, os.path.join(data_root, "odd", "shop_sales.parquet")])
    assert both.count() == read_sales(spark, one).count() + read_sales(
        spark, os.path.join(data_root, "odd", "shop_sales.parquet")).count()


def test_large_files_are_read_in_parts_with_the_right_line_numbers(spark, tmp_path):
    # made up for the test: lines of very different lengths, some empty, in files with and without a last line break
    files = {f"f{k}.csv": [f"{k}:{i}" * (i * 7 % 23) + "\r" * (i % 3) for i in range(400)] for k in range(3)}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines + [""] * (name == "f1.csv")).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        numbered = read_sales_file_lines(spark, str(tmp_path))
        got = {(r.file_name, r.line_no): r.line for r in numbered.collect()}
        one = {r.line_no: r.line for r in read_export_lines(spark, str(tmp_path / "f0.csv")).collect()}
        parts = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert parts > 10 and {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if v}
    assert one[400] == want["f0.csv", 400]
