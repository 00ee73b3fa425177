"""Declared schemas of the inputs and the column orders of the main outputs."""

from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("shop_format", T.StringType()),
    T.StructField("sales_area", T.DoubleType()),
    T.StructField("total_area", T.DoubleType()),
    T.StructField("tills", T.IntegerType()),
    T.StructField("joined_on", T.DateType()),
    T.StructField("left_on", T.DateType()),
    T.StructField("employees", T.IntegerType()),
    T.StructField("apprentices", T.IntegerType()),
    T.StructField("stock_system", T.StringType()),
    T.StructField("promo_standard", T.StringType()),
])
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]

SALES_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("ean", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("vat_rate", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("unit_gross", T.DoubleType()),
    T.StructField("unit_net", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
# The eight columns a delivered sales file carries (no delivery metadata).
SALES_LINE_COLUMNS = SALES_COLUMNS[:8]

# One row per shop and registry snapshot.
SNAPSHOTS_SCHEMA = T.StructType([T.StructField("snapshot_on", T.DateType()), *REGISTRY_SCHEMA.fields])

PROMOTIONS_SCHEMA = T.StructType([
    T.StructField("promo_type", T.StringType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("promo_ean", T.LongType()),
    T.StructField("shelf_price", T.DoubleType()),
    T.StructField("item_status", T.StringType()),
])
PROMOTION_COLUMNS = [f.name for f in PROMOTIONS_SCHEMA.fields]

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Priced sales line: the franchisee sales report row.
PRICED_LINE_COLUMNS = [
    "company", "shop_id", "ean", "quantity", "vat_rate", "unit_cost", "unit_gross",
    "unit_net", "sale_date", "cost_total", "net_total", "gross_total", "margin_pct", "status",
]

DAILY_TURNOVER_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()), T.StructField("shop_id", T.LongType()),
    T.StructField("sale_date", T.DateType()), T.StructField("cost_total", T.DoubleType()),
    T.StructField("gross_total", T.DoubleType()), T.StructField("net_total", T.DoubleType()),
])
DAILY_TURNOVER_COLUMNS = DAILY_TURNOVER_SCHEMA.names

# A shop's company and format from one registry snapshot until another (null: still).
HISTORY_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("company", T.StringType()),
    T.StructField("shop_format", T.StringType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

# Header names of delivered sales CSV files, in the order of SALES_LINE_COLUMNS.
SALES_FILE_HEADER = ["Shop_ID", "Kod", "Ilosc", "StawkaVAT", "shop_zn", "shop_sb", "shop_sn", "data"]
