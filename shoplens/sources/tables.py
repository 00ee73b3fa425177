"""Parquet tables of the registry, sales, promotions and raw sales file lines.

Each reader applies the declared schema, so columns keep their types whatever
the writer inferred, and Catalyst can prune columns and push filters into the
Parquet scan.  ``Tables`` bundles the readers for one data folder that holds
``shop_registry``, ``shop_sales``, ``promotions`` and ``sales_file_lines``, and
where they are used ``registry_file_lines``, ``promotion_file_lines`` and
``registry_snapshots``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


Paths = str | list[str]


def _read(spark: SparkSession, path: Paths, schema) -> DataFrame:
    """Read one or several Parquet paths (files, folders or globs) as one
    table: several months or batches of sales are simply scanned together."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*[f.name for f in schema.fields])


def read_registry(spark: SparkSession, path: Paths) -> DataFrame:
    return _read(spark, path, schemas.REGISTRY_SCHEMA)


def read_sales(spark: SparkSession, path: Paths) -> DataFrame:
    return _read(spark, path, schemas.SALES_SCHEMA)


def read_promotions(spark: SparkSession, path: Paths) -> DataFrame:
    return _read(spark, path, schemas.PROMOTIONS_SCHEMA)


def read_file_lines(spark: SparkSession, path: Paths) -> DataFrame:
    return _read(spark, path, schemas.FILE_LINES_SCHEMA)


class Tables:
    """The inputs of one reporting run, read lazily from ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.path("shop_registry"))

    @cached_property
    def sales(self) -> DataFrame:
        return read_sales(self.spark, self.path("shop_sales"))

    @cached_property
    def promotions(self) -> DataFrame:
        return read_promotions(self.spark, self.path("promotions"))

    @cached_property
    def file_lines(self) -> DataFrame:
        return read_file_lines(self.spark, self.path("sales_file_lines"))

    @cached_property
    def registry_file_lines(self) -> DataFrame:
        return read_file_lines(self.spark, self.path("registry_file_lines"))

    @cached_property
    def promotion_file_lines(self) -> DataFrame:
        return read_file_lines(self.spark, self.path("promotion_file_lines"))

    @cached_property
    def registry_snapshots(self) -> DataFrame:
        return _read(self.spark, self.path("registry_snapshots"), schemas.SNAPSHOTS_SCHEMA)
