"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    most_bytes: int = 48_000_000) -> list[tuple[str, int]]:
    """At most ``rows`` (text, label) pairs of at most ``most_bytes`` in all, the same ones on every run.

    Labels other than 0 and 1, labels without doc_id, and texts that alone hold over a
    fiftieth of ``most_bytes`` are left out.  Documents are taken in the order of a hash,
    first among the labels, then among their texts, so a repeated id cannot exceed the
    bounds.  Only the chosen labels are broadcast.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(rows))
    size = F.octet_length("text")
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(size <= most_bytes // 50)
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
             .select("text", "label", F.xxhash64("doc_id", "text").alias("_order")).orderBy("_order", "label").limit(rows))
    # the running total passes over the sample alone, which has at most ``rows`` rows
    so_far = F.sum(size).over(Window.orderBy("_order", "label").rowsBetween(Window.unboundedPreceding, 0))
    return [(r["text"], r["label"]) for r in texts.withColumn("_so_far", so_far)
            .where(F.col("_so_far") <= most_bytes).select("text", "label").collect()]
