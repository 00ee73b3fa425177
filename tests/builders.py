"""Small hand-made inputs written as Parquet tables for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from shoplens import schemas

D = dt.date


def shop(shop_id, company, shop_format, joined_on, left_on=None, **kw):
    row = dict.fromkeys(schemas.REGISTRY_COLUMNS)
    row.update(shop_id=shop_id, company=company, shop_format=shop_format, joined_on=joined_on, left_on=left_on,
               shop_name=f"Shop {shop_id}", sales_area=100.0, tills=2)
    row.update(kw)
    return tuple(row[c] for c in schemas.REGISTRY_COLUMNS)


def line(shop_id, ean, quantity, vat_rate, unit_cost, unit_gross, unit_net, sale_date,
         file_name=None, received_at=None):
    file_name = file_name or f"f_{shop_id}_{sale_date}.csv"
    received_at = received_at or dt.datetime.combine((sale_date or D(2024, 1, 1)) + dt.timedelta(days=1),
                                                     dt.time(6, 0))
    return (shop_id, ean, quantity, vat_rate, unit_cost, unit_gross, unit_net, sale_date, file_name, received_at)


def promo(promo_name, company, promo_ean, valid_from, valid_to, shelf_price, promo_type="leaflet",
          item_status="LISTED"):
    return (promo_type, promo_name, valid_from, valid_to, company, promo_ean, shelf_price, item_status)


def write_tables(spark: SparkSession, folder: str, registry=(), sales=(), promotions=(), file_lines=()) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows, schema in [("shop_registry", registry, schemas.REGISTRY_SCHEMA),
                               ("shop_sales", sales, schemas.SALES_SCHEMA),
                               ("promotions", promotions, schemas.PROMOTIONS_SCHEMA),
                               ("sales_file_lines", file_lines, schemas.FILE_LINES_SCHEMA)]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# The hand-made network: North and South with a few edge cases each.
EDGE_REGISTRY = [
    shop(1, "North", "MINI", D(2019, 3, 1)),
    shop(2, "North", "MARKET", D(2019, 7, 15), D(2022, 5, 31)),
    shop(3, "North", "MINI", D(2021, 1, 10)),
    shop(4, "South", "SUPER", D(2020, 2, 1), D(2030, 1, 1)),
    shop(5, "South", None, D(2020, 6, 1)),
    shop(6, None, "MINI", D(2018, 1, 1)),
    shop(7, "North", "MARKET", D(2021, 9, 1)),
]
EDGE_SALES = [
    line(1, "0111", 2.0, 23.0, 3.00, 4.92, 4.00, D(2024, 1, 2)),
    line(1, "222", 0.125, 5.0, 0.60, 1.00, 0.96, D(2024, 1, 2)),
    line(1, "333", 100.0, 23.0, 60.00, 100.00, 81.30, D(2024, 1, 3)),
    line(1, "0111", -1.0, 23.0, 3.00, 4.92, 4.00, D(2024, 1, 20)),
    line(2, "222", 0.0, 5.0, 0.60, 1.00, 0.96, D(2024, 1, 3)),
    line(2, "444", None, 8.0, 1.00, 2.16, 2.00, D(2024, 1, 4)),
    line(5, "111", 1.0, 23.0, 3.00, 5.10, 4.15, D(2024, 1, 2)),
    line(6, "111", 1.0, 23.0, 3.00, 4.92, 4.00, D(2024, 1, 5)),
    line(99, "111", 1.0, 23.0, 3.00, 4.92, 4.00, D(2024, 1, 5)),
    line(7, "555", 1.0, 23.0, 2.00, 0.00, 0.00, D(2024, 1, 2)),
    line(7, "333", 3.0, 23.0, 2000.00, 3333.332, 2710.03, D(2024, 1, 4)),
]
EDGE_PROMOTIONS = [
    promo("P1", "North", 111, D(2024, 1, 1), D(2024, 1, 14), 4.92),
    promo("P2", "North", 333, D(2024, 1, 1), D(2024, 1, 31), 99.00),
    promo("P3", "South", 111, D(2024, 1, 1), D(2024, 1, 31), 4.99),
]
