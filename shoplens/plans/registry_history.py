"""The stored history of the shop registry, extended snapshot by snapshot.

Each snapshot adds a version of the history under ``as_of=<date>``, made from the
version before it.  Nothing written earlier is changed, so adding a snapshot again, also
after a stop, only replaces its own version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.registry import extend_change_history, registry_change_history
from shoplens.schemas import HISTORY_SCHEMA

VERSION = "as_of"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, T.StructField(VERSION, T.DateType())])).parquet(root)


def _write_version(history: DataFrame, root: str, as_of: dt.date | None) -> None:
    (history.withColumn(VERSION, F.lit(as_of).cast("date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(root))


def _last_date(df: DataFrame, column: str) -> dt.date | None:
    return df.agg(F.max(column)).first()[0]


def start_registry_history(snapshots: DataFrame, root: str) -> None:
    """Write the history of all ``snapshots`` as the first version."""
    _write_version(registry_change_history(snapshots), root, _last_date(snapshots, "snapshot_on"))


def add_registry_snapshot(snapshot: DataFrame, root: str) -> DataFrame:
    """Add the registry of one date to the history under ``root`` and return the new version.

    Dates must be added in order; only the last one can be added again.
    """
    spark, day = snapshot.sparkSession, _last_date(snapshot, "snapshot_on")
    if day is None:
        return registry_history(spark, root)
    versions = _versions(spark, root)
    newest = _last_date(versions, VERSION)
    if newest is not None and newest > day:
        raise ValueError(f"the history already reaches {newest}; a snapshot of {day} comes too late")
    before = _last_date(versions.where(F.col(VERSION) < F.lit(day)), VERSION)
    history = versions.where(F.col(VERSION) == F.lit(before).cast("date")).drop(VERSION)
    _write_version(extend_change_history(history, snapshot, day), root, day)
    return registry_history(spark, root)


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the stored history."""
    versions = _versions(spark, root)
    newest = F.lit(_last_date(versions, VERSION)).cast("date")
    return versions.where(F.col(VERSION) == newest).drop(VERSION)
