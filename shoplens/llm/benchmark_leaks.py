"""Benchmark items inside training documents, found by MinHash containment search.

How much of a short item lies inside a long document does not show in the similarity
of the two, so items are sketched and documents are searched whole.  Items are
partitioned by size.  An item's sketch holds the smallest hashes of its word shingles,
so many for its partition that a document holding the required share of the item
cannot miss all of them.  Documents that hit a sketch are candidates, and the share of
the item's shingles that they hold is then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, make) -> Column:
    """``make`` of every run of SHINGLE_WORDS words; none for shorter texts."""
    n = F.size(words) - (SHINGLE_WORDS - 1)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: make(F.slice(words, i, SHINGLE_WORDS))))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table of counted size; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= rows else df


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """item and hash: the smallest shingle hashes of every item.

    Items of up to ``2 ** p`` distinct shingles form partition ``p``; there,
    ``floor((1 - containment) * 2 ** p) + 1`` hashes are enough never to miss.
    """
    hashed = items.select("item", F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s))).alias("hashes"))
    partition = F.ceil(F.log2(F.size("hashes")))
    kept = F.floor(F.lit(1 - containment + 1e-9) * F.pow(F.lit(2.0), partition)).cast("int") + 1
    return hashed.select("item", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), kept)).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8,
               broadcast_rows: int = 500_000) -> DataFrame:
    """Documents that hold at least ``containment`` of a benchmark item's 5-word shingles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Words are compared in lower case and without punctuation.  Returns
    doc_id, text_hash (XXH64 of the text, which tells rows of one doc_id apart),
    item_id, shared (shingles found), shingles (distinct ones in the item) and
    containment.  Documents without a leak do not occur; rows repeated exactly occur
    once.  Null texts hold nothing, and items of fewer than five words are no evidence
    and are never found.  Items with equal id and text count once.  The benchmark's
    shingles and the ids of candidate documents are broadcast only if at most
    ``broadcast_rows``.  Candidates are checkpointed, so they are searched once.
    """
    items = (benchmark.select("item_id", _words(F.col("text")).alias("words")).distinct()
             .select(F.struct("item_id", F.xxhash64("words").alias("text_hash")).alias("item"),
                     F.array_distinct(_shingles(F.col("words"), lambda w: F.array_join(w, " "))).alias("shingles"))
             .where(F.size("shingles") > 0))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    hashes = rows.select("doc_id", "text_hash", F.explode(
        _shingles(F.col("words"), lambda w: F.xxhash64(F.array_join(w, " ")))).alias("hash"))
    candidates = (hashes.join(_small(item_sketches(items, containment), broadcast_rows), "hash")
                  .select("doc_id", "text_hash", "item").distinct().checkpoint())
    hit = candidates.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    # whole texts meet the hits, so a shuffle would not carry the words of all documents
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hit_rows = (texts.join(_small(hit, broadcast_rows), same, "left_semi")
                .select("doc_id", "text_hash", _words(F.col("text")).alias("words")))
    held = (hit_rows.select("doc_id", "text_hash", F.explode(F.array_distinct(
        _shingles(F.col("words"), lambda w: F.array_join(w, " ")))).alias("shingle")).distinct())
    wanted = items.select("item", F.size("shingles").alias("shingles"), F.explode("shingles").alias("shingle"))
    found = (held.join(_small(wanted, broadcast_rows), "shingle").groupBy("doc_id", "text_hash", "item", "shingles")
             .agg(F.count(F.lit(1)).alias("shared")))
    share = F.col("shared") / F.col("shingles")
    pairs = candidates.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), F.col("item").alias("i"))
    return (found.where(share >= containment)
            .join(pairs, same & (F.col("item.text_hash") == F.col("i.text_hash"))
                  & F.col("item.item_id").eqNullSafe(F.col("i.item_id")), "left_semi")
            .select("doc_id", "text_hash", F.col("item.item_id").alias("item_id"), "shared", "shingles",
                    share.alias("containment")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents without a leak, with all their columns."""
    leaks = find_leaks(docs, benchmark, containment).select(F.col("doc_id").alias("_leak_id"),
                                                            F.col("text_hash").alias("_leak_hash")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col("_leak_id"))
                     & (F.xxhash64(docs["text"]) == F.col("_leak_hash")), "left_anti")
