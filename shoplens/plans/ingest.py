"""The batch ingest jobs for delivered sales files and for the CSV exports.

Parses a set of delivered files (as numbered lines) and writes three tables
under ``out_root``: ``lines`` (accepted, typed sales lines), ``rejected_lines``
(file, line number, text and reason) and ``rejected_files`` (file and reason).
Each run writes under its own ``run_id`` folder with an overwrite of that
folder only, so running the same run again replaces its output instead of
appending it twice, and earlier runs stay untouched.

``ingest_exports`` turns the exports of one month into the tables that every report
reads; ``load_deliveries`` is the daily run over newly landed sales files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.deliveries import sales_delivery_upsert
from shoplens.operators.sales import daily_turnover, price_lines
from shoplens.schemas import (DAILY_TURNOVER_COLUMNS, DAILY_TURNOVER_SCHEMA, FILE_LINES_SCHEMA, PROMOTION_COLUMNS,
                              REGISTRY_COLUMNS, SALES_COLUMNS, SALES_SCHEMA)
from shoplens.sources.exports import ParsedExport, parse_promotion_export, parse_registry_export
from shoplens.sources.sales_files import ParsedFiles, parse_sales_files

RUN_COLUMN = "run_id"
OUTPUTS = ("lines", "rejected_lines", "rejected_files")


def _write_parts(df: DataFrame, path: str, *keys: str) -> None:
    """Write the folders of the key values in ``df``; other folders stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


def ingest_sales_files(file_lines: DataFrame, out_root: str, run_id: str) -> ParsedFiles:
    """Parse and write one ingest run, accepted lines by sale day; returns the parsed relations."""
    parsed = parse_sales_files(file_lines)
    by_day = parsed.lines.hint("rebalance", "sale_date")
    for name, df in zip(OUTPUTS, (by_day, parsed.rejected_lines, parsed.rejected_files)):
        keys = (RUN_COLUMN, "sale_date") if df is by_day else (RUN_COLUMN,)
        _write_parts(df.withColumn(RUN_COLUMN, F.lit(run_id)), f"{out_root.rstrip('/')}/{name}", *keys)
    return parsed


def _write_table(df: DataFrame, out_root: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}.parquet")


def _write_export(parsed: ParsedExport, columns: list[str], out_root: str, table: str) -> None:
    _write_table(parsed.lines.select(*columns), out_root, table)
    _write_table(parsed.rejected_lines, out_root, f"{table}_rejected_lines")
    _write_table(parsed.unreadable_values, out_root, f"{table}_unreadable_values")


def ingest_registry_export(file_lines: DataFrame, out_root: str) -> ParsedExport:
    """Write ``shop_registry``, its rejected lines and its unreadable values."""
    parsed = parse_registry_export(file_lines)
    _write_export(parsed, REGISTRY_COLUMNS, out_root, "shop_registry")
    return parsed


def ingest_promotion_export(file_lines: DataFrame, out_root: str) -> ParsedExport:
    """Write ``promotions``, its rejected lines and its unreadable values."""
    parsed = parse_promotion_export(file_lines)
    _write_export(parsed, PROMOTION_COLUMNS, out_root, "promotions")
    return parsed


def ingest_exports(registry_lines: DataFrame, sales_lines: DataFrame, promotion_lines: DataFrame, out_root: str,
                   arrivals: DataFrame | None = None) -> None:
    """Write the tables of one reporting run from the text of its exports, with
    everything that was set aside beside them.  ``arrivals`` gives ``received_at``
    per file name; without it the time is null."""
    ingest_registry_export(registry_lines, out_root)
    ingest_promotion_export(promotion_lines, out_root)
    parsed = parse_sales_files(sales_lines)
    received = F.lit(None).cast("timestamp_ntz")
    lines = (parsed.lines.withColumn("received_at", received) if arrivals is None
             else parsed.lines.join(arrivals, "file_name", "left"))
    _write_table(lines.select(*SALES_COLUMNS), out_root, "shop_sales")
    _write_table(parsed.rejected_lines, out_root, "shop_sales_rejected_lines")
    _write_table(parsed.rejected_files, out_root, "shop_sales_rejected_files")
    _write_table(sales_lines.select(*FILE_LINES_SCHEMA.names), out_root, "sales_file_lines")


def load_deliveries(file_lines: DataFrame, registry: DataFrame, out_root: str, run_id: str) -> DataFrame:
    """Load one run of landed sales files, bring the current sales and the daily
    turnover up to date, and return the turnover as written.

    The accepted lines of all runs stay under ``lines``.  ``current_sales`` and
    ``daily_turnover`` are stored by sale day, and a run renews only the days that its
    files hold, from all lines landed for them; lines of other days are not read.  So
    repeating a run, or landing a file twice, changes nothing, and a run that stopped is
    simply run again with its files.  Files carry no arrival time: of the files holding a
    shop's day, the one with the greatest name counts.  A day's companies are those of the
    registry given when the day was last renewed.
    """
    spark, root = file_lines.sparkSession, out_root.rstrip("/")
    lines = ingest_sales_files(file_lines, root, run_id).lines
    landed = spark.read.schema(T.StructType([*lines.schema.fields, T.StructField(RUN_COLUMN, T.StringType())])).parquet(
        f"{root}/lines")
    days = [r.sale_date for r in landed.where(F.col(RUN_COLUMN) == run_id).select("sale_date").distinct().collect()]
    renewed = F.col("sale_date").isin([day for day in days if day is not None])
    if None in days:
        renewed = renewed | F.col("sale_date").isNull()
    of_days = (landed.where(renewed).dropDuplicates(["file_name", "line_no"])
               .withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    current = sales_delivery_upsert(of_days.select(*SALES_COLUMNS)).hint("rebalance", "sale_date")
    _write_parts(current, f"{root}/current_sales", "sale_date")
    current = current_sales(spark, root).where(renewed)
    # a row without a company keeps a day's folder, so that turnover which is gone is replaced too
    turnover = daily_turnover(price_lines(current, registry)).unionByName(
        current.select("sale_date").distinct(), allowMissingColumns=True)
    _write_parts(turnover.hint("rebalance", "sale_date"), f"{root}/daily_turnover", "sale_date")
    return current_daily_turnover(spark, root)


def current_sales(spark: SparkSession, out_root: str) -> DataFrame:
    """The current sales table of ``load_deliveries``."""
    return spark.read.schema(SALES_SCHEMA).parquet(f"{out_root.rstrip('/')}/current_sales").select(*SALES_COLUMNS)


def current_daily_turnover(spark: SparkSession, out_root: str) -> DataFrame:
    """The daily turnover of ``load_deliveries``."""
    stored = spark.read.schema(DAILY_TURNOVER_SCHEMA).parquet(f"{out_root.rstrip('/')}/daily_turnover")
    return stored.where(F.col("company").isNotNull()).select(*DAILY_TURNOVER_COLUMNS)
