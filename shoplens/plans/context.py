"""The derived relations every report starts from, for one set of inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import completeness, rankings, registry, sales
from shoplens.sources.tables import Tables


class ReportInputs:
    """Lazily derived relations: cleaned registry, priced lines, daily
    turnover, completeness and shop turnover.  Nothing is computed until a
    report is evaluated; each property is one logical plan that Catalyst
    optimises together with the report built on it."""

    def __init__(self, tables: Tables, threshold: float = sales.ANOMALY_THRESHOLD):
        self.tables = tables
        self.threshold = threshold

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> "ReportInputs":
        return cls(Tables(spark, data_dir), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def clean(self) -> DataFrame:
        return registry.clean_registry(self.tables.registry)

    @cached_property
    def priced(self) -> DataFrame:
        return sales.price_lines(self.tables.sales, self.tables.registry, self.threshold)

    @cached_property
    def daily(self) -> DataFrame:
        return sales.daily_turnover(self.priced)

    @cached_property
    def long(self) -> DataFrame:
        return completeness.completeness_long(self.daily)

    @cached_property
    def turnover(self) -> DataFrame:
        return rankings.shop_turnover_from_lines(self.priced)
