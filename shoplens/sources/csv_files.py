"""Readers for the CSV exports the reporting workflow starts from.

* the shop registry: one comma-separated file with a header, 13 columns in
  the registry's order (shop id, name, company, format, sales area, total
  area, tills, joined, left, employees, apprentices, stock system, promotion
  standard);
* the sales: a folder of delivered files (``*.csv``), parsed with the rules of
  ``shoplens.sources.sales_files``; ``received_at`` is the file's modification
  time;
* the promotions: one file, 8 columns (type, name, valid from, valid to,
  company, promoted bar code, shelf price, item status).

Columns are taken by position, as the exports label them in Polish (see
``shoplens.sources.exports`` for how values are read and reported).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.session import checkpoint_root
from shoplens.sources.exports import parse_promotion_export, parse_registry_export
from shoplens.sources.sales_files import parse_sales_files


def _numbered_lines(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    """file_name, line_no (from 1), line and the file's modification time.

    Large files are read in parts by many tasks.  A part's lines are numbered in the
    order they are read; the lines of the parts before it, counted per part, give their
    numbers in the file.  The lines are stored in between, so that counting and numbering
    see the same parts.
    """
    checkpoint_root(spark)
    lines = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("_metadata.file_block_start").alias("_part"), F.monotonically_increasing_id().alias("_read"),
        F.col("value").alias("line")).checkpoint()
    earlier = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("file_name", "_part").agg(F.min("_read").alias("_first"), F.count(F.lit(1)).alias("_lines"))
             .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    line_no = (F.col("_before") + F.col("_read") - F.col("_first") + 1).cast("int")
    return lines.join(parts, ["file_name", "_part"]).select("file_name", line_no.alias("line_no"), "line", "_modified")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of one exported file."""
    return _numbered_lines(spark, spark.read, path).drop("_modified")


def read_sales_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file of ``folder`` (not recursive) as numbered lines,
    with the file's modification time."""
    return _numbered_lines(spark, spark.read.option("pathGlobFilter", "*.csv"), folder)


def arrivals(lines: DataFrame) -> DataFrame:
    """When each file arrived: its modification time."""
    return lines.select("file_name", F.col("_modified").cast("timestamp_ntz").alias("received_at")).distinct()


def type_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sales lines of delivered files with the file name and its modification
    time as ``received_at``; malformed lines and files are left out (see
    ``parse_sales_files`` for the reasons)."""
    parsed = parse_sales_files(lines.drop("_modified")).lines
    return parsed.join(arrivals(lines), "file_name").select(*schemas.SALES_COLUMNS)


class CsvTables:
    """The inputs of one run read from the CSV exports; usable wherever the
    Parquet ``Tables`` are (for example ``ReportInputs`` and the monthly run)."""

    def __init__(self, spark: SparkSession, registry_csv: str, sales_folder: str, promotions_csv: str):
        self.spark = spark
        self._paths = (registry_csv, sales_folder, promotions_csv)

    @cached_property
    def registry(self) -> DataFrame:
        parsed = parse_registry_export(read_export_lines(self.spark, self._paths[0]))
        return parsed.lines.select(*schemas.REGISTRY_COLUMNS)

    @cached_property
    def sales(self) -> DataFrame:
        return type_sales_lines(self._sales_lines)

    @cached_property
    def promotions(self) -> DataFrame:
        parsed = parse_promotion_export(read_export_lines(self.spark, self._paths[2]))
        return parsed.lines.select(*schemas.PROMOTION_COLUMNS)

    @cached_property
    def file_lines(self) -> DataFrame:
        return self._sales_lines.drop("_modified")

    @cached_property
    def _sales_lines(self) -> DataFrame:
        return read_sales_file_lines(self.spark, self._paths[1])
