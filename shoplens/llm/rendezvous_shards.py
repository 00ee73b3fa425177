"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a waiting time for every record from a hash of the record's
key and the shard's number: exponential with the shard's weight as its rate.
The record goes to the shard with the shortest time, so shard ``s`` receives a
share of the keys in proportion to its weight.  The draws of different shards
are independent, hence adding a shard moves only the records it wins, and
removing one moves only the records it held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collections.abc import Mapping


def _waiting_time(keys: list[Column], shard: int, weight: float) -> Column:
    """-ln(u) / weight, with u in (0, 1) from 53 bits of the hash of key and shard."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.lit(float(weight))


def winning_shard(keys: list[Column], weights: Mapping[int, float]) -> Column:
    """The shard number a record key belongs to, for shards with these weights.

    Equal times (practically impossible) go to the smaller shard number.
    """
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("at least one shard, and positive weights, are needed")
    draws = [F.struct(_waiting_time(keys, s, w).alias("time"), F.lit(s).alias("shard"))
             for s, w in sorted(weights.items())]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(df: DataFrame, key_columns: list[str], weights: Mapping[int, float],
                  shard_column: str = "shard") -> DataFrame:
    """Add each record's shard number, an int.

    A record's shard depends on its key and the weights alone, so repeated keys
    share a shard.  Null keys count as one key.  An existing column named
    ``shard_column`` is replaced.  No rows move between tasks.
    """
    return df.withColumn(shard_column, winning_shard([F.col(k) for k in key_columns], weights).cast("int"))


def number_slots(df: DataFrame, shard_column: str = "shard", slot_column: str = "slot",
                 buckets: int = 256) -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    All columns must be comparable; pass identifying columns only and join texts
    later.  Identical records are counted as one row first and get consecutive
    slots, so a record repeated in a third of the table is one row of the
    numbering.  Every shard is cut into ``buckets`` parts by a hash of the whole
    record; a part is numbered on its own and shifted by the sizes of the parts
    before it, so no task holds a shard.  The numbering is the same on every run.
    """
    columns = [c for c in df.columns if c.lower() != slot_column.lower()]
    named = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    shard = f"c{[c.lower() for c in columns].index(shard_column.lower())}"
    keys = named.columns
    distinct = (named.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")))
    before = Window.unboundedPreceding
    starts = (distinct.groupBy(F.col(shard).alias("s"), F.col("part").alias("p")).agg(F.sum("copies").alias("size"))
              .select("s", "p", F.coalesce(F.sum("size").over(
                  Window.partitionBy("s").orderBy("p").rowsBetween(before, -1)), F.lit(0)).alias("start")))
    inside = F.coalesce(F.sum("copies").over(
        Window.partitionBy(shard, "part").orderBy(*keys).rowsBetween(before, -1)), F.lit(0))
    placed = (distinct.withColumn("inside", inside)
              .join(starts, F.col(shard).eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))))
    first = F.col("start") + F.col("inside")
    return placed.select(*[F.col(k).alias(c) for k, c in zip(keys, columns)],
                         F.explode(F.sequence(first, first + F.col("copies") - 1)).alias(slot_column))
