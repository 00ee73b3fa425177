"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles.  Two fingerprints that differ in at most ``r`` bits agree
closely in one of several segments: with ``m`` segments, within ``r // m`` bits in one
of the first ``r % m + 1``, or within one bit less in one of the others.  So every
fingerprint is filed under its segments' values, looked up under the values in a
small Hamming ball around them, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components

BITS = 64


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    joined, digest = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[last:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 4) -> DataFrame:
    """``id_column`` and ``fingerprint`` (a long with the 64 bits) of every row, whole texts read."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    # ids travel as text, which keeps null apart from every number
    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(read, "id string, fingerprint long").select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "fingerprint")


def segment_plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(first bit, bits, ball radius) of the segments in which close fingerprints must meet."""
    width, extra = divmod(BITS, segments)
    plan, start = [], 0
    for s in range(segments):
        size = width + (s < extra)
        radius = distance // segments - (s > distance % segments)
        if radius >= 0:
            plan.append((start, size, radius))
        start += size
    return plan


def _entries(fingerprint: Column, distance: int, segments: int) -> Column:
    """An array of (segment, value, probe): where the fingerprint is filed and looked up.

    Of two values that differ in one bit only one has it clear, so only clear bits are
    flipped when the ball has radius 1: the pair still meets, once.
    """
    found = []
    for s, (start, size, radius) in enumerate(segment_plan(distance, segments)):
        value = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << size) - 1))
        found.append(F.array(F.struct(F.lit(s).alias("segment"), value.alias("value"), F.lit(False).alias("probe"))))
        masks = [sum(1 << b for b in flips) for n in range(1, radius + 1) for flips in combinations(range(size), n)]
        if masks:
            flipped = F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: F.struct(
                F.lit(s).alias("segment"), value.bitwiseXOR(m).alias("value"), F.lit(True).alias("probe")))
            found.append(F.filter(flipped, lambda e: e["value"] > value) if radius == 1 else flipped)
    return F.concat(*found)


def spanning_links(home: np.ndarray, probe: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Enough links within ``distance`` bits to connect what is connected inside one table entry.

    ``home`` are the fingerprints filed there, ``probe`` those that look it up.  All
    fingerprints found from one already reached leave the search, so a dense group
    costs a few passes and yields fewer links than members.
    """
    links = []
    while home.size:
        frontier, home = [(home[0], True)], home[1:]
        while frontier and (home.size or probe.size):
            x, filed = frontier.pop()
            near = np.bitwise_count(home ^ x) <= distance
            if near.any():
                links += [(x, y) for y in home[near]]
                frontier += [(y, True) for y in home[near]]
                home = home[~near]
            if filed and probe.size:
                near = np.bitwise_count(probe ^ x) <= distance
                if near.any():
                    links += [(x, y) for y in probe[near]]
                    frontier += [(y, False) for y in probe[near]]
                    probe = probe[~near]
    return links


def _search(distance: int, rows_at_once: int = 500_000, few: int = 4):
    """Links among rows sorted by entry, filed fingerprints first.

    Rows are taken some at a time.  Where a cut falls inside an entry, the
    fingerprints filed there are kept for the lookups that follow.
    """
    def links_of(key: np.ndarray, value: np.ndarray, probe: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, key.size))
        filed = np.add.reduceat((~probe).astype(np.int64), starts)
        a, b = [], []
        for i in range(few):  # entries with few filed fingerprints, all at once
            runs = np.flatnonzero((filed > i) & (filed <= few) & (sizes > i + 1))
            rest = sizes[runs] - i - 1
            left = np.repeat(starts[runs] + i, rest)
            right = left + 1 + np.arange(rest.sum()) - np.repeat(np.cumsum(rest) - rest, rest)
            near = np.bitwise_count(value[left] ^ value[right]) <= distance
            a.append(value[left[near]])
            b.append(value[right[near]])
        for run in np.flatnonzero(filed > few):
            members = value[starts[run]:starts[run] + sizes[run]]
            found = np.array(spanning_links(members[:filed[run]], members[filed[run]:], distance),
                             np.uint64).reshape(-1, 2)
            a.append(found[:, 0])
            b.append(found[:, 1])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= rows_at_once:
                rows = pd.concat(held)
                key, value, probe = (rows[c].to_numpy() for c in ("entry", "fingerprint", "probe"))
                yield links_of(key, value.view(np.uint64), probe)
                held = [rows[(key == key[-1]) & ~probe]]
                n = 0
        if held:
            rows = pd.concat(held)
            if len(rows):
                yield links_of(rows["entry"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64),
                               rows["probe"].to_numpy())

    return run


def _full_entries(filed: DataFrame, distance: int, segments: int, block: int) -> DataFrame:
    """Table entries that hold or attract more than ``block`` fingerprints: s, v, filed_blocks, lookup_blocks.

    ``filed`` counts the fingerprints (n) filed under each segment and value.  Those of
    one value look up the values in the ball around it, so lookups are counted from
    the fuller values alone; all others together add less than ``block`` to an entry.
    """
    plan = segment_plan(distance, segments)
    balls = [[sum(1 << b for b in flips) for n in range(1, radius + 1) for flips in combinations(range(size), n)]
             for _, size, radius in plan]
    fuller = filed.where(F.col("n") * max(1, *map(len, balls)) > block).checkpoint()
    n_lookups = fuller.select("s", "v", F.lit(0).cast("long").alias("n"))
    for s, masks in enumerate(balls):
        if masks:
            ball = F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: F.col("v").bitwiseXOR(m))
            met = fuller.where(F.col("s") == s).select("s", F.col("v").alias("own"), F.explode(ball).alias("v"), "n")
            n_lookups = n_lookups.unionByName((met.where("v > own") if plan[s][2] == 1 else met).drop("own"))
    n_lookups = n_lookups.groupBy("s", "v").agg(F.sum("n").alias("lookups"))
    return (n_lookups.join(filed, ["s", "v"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
            .where((F.col("n") > block) | (F.col("lookups") > block))
            .select("s", "v", F.ceil(F.col("n") / block).alias("filed_blocks"),
                    F.greatest(F.ceil(F.col("lookups") / block), F.lit(1)).alias("lookup_blocks")))


def _dealt_entries(prints: DataFrame, distance: int, segments: int, block: int) -> DataFrame:
    """entry, fingerprint and probe: what is compared together, full table entries split."""
    fp = F.col("fingerprint")
    prints = prints.toDF("fingerprint")
    entries = (prints.select("fingerprint", F.explode(_entries(fp, distance, segments)).alias("e"))
               .select("fingerprint", "e.segment", "e.value", "e.probe"))
    filed = (prints.select(F.explode(F.filter(_entries(fp, distance, segments), lambda e: ~e["probe"])).alias("e"))
             .groupBy(F.col("e.segment").alias("s"), F.col("e.value").alias("v")).agg(F.count(F.lit(1)).alias("n")))
    full = _full_entries(filed, distance, segments, block)

    def blocks(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(
            F.expr("cast(array() as array<bigint>)"))

    def task(i: Column, j: Column, lookup: Column) -> Column:
        return F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"), lookup.cast("long").alias("lookup"))

    own = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("probe"), F.col("lookup_blocks")).otherwise(
        F.greatest("filed_blocks", F.lit(1))))
    with_filed = F.transform(F.filter(blocks(F.col("filed_blocks")), lambda other: other != own),
                             lambda other: task(F.least(own, other), F.greatest(own, other), F.lit(-1)))
    tasks = (F.when(F.col("filed_blocks").isNull(), F.array(task(F.lit(0), F.lit(0), F.lit(0))))
             .when(F.col("probe"), F.transform(blocks(F.col("filed_blocks")), lambda i: task(i, i, own)))
             .otherwise(F.concat(with_filed, F.transform(blocks(F.col("lookup_blocks")), lambda n: task(own, own, n)))))
    return (entries.join(full, (F.col("segment") == F.col("s")) & (F.col("value") == F.col("v")), "left")
            .withColumn("task", F.explode(tasks))
            # a hash names the entry; two entries that share one only add comparisons
            .select(F.xxhash64("segment", "value", "task.i", "task.j", "task.lookup").alias("entry"),
                    "fingerprint", "probe"))


def fingerprint_links(prints: DataFrame, distance: int = 4, segments: int = 3,
                      block: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    ``prints`` has one column of distinct longs.  More segments mean fewer lookups and
    fuller table entries; 3 suit up to some 100 million fingerprints.  An entry that
    holds or attracts more than ``block`` fingerprints is split: those filed there and
    those that look it up are dealt over blocks, and each pair of blocks that can hold a
    link is searched by its own task, so every pair is still compared.  Lookups of such
    an entry are dropped before the shuffle if nothing is filed under it.
    """
    return (_dealt_entries(prints, distance, segments, block).repartition("entry")
            .sortWithinPartitions("entry", "probe").mapInPandas(_search(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs``: ``id_column``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id of the group.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Null ids stay rows of their own and
    name a group only if it has no other id.  Other columns are ignored.  Equal
    fingerprints are one node of the search, however many documents have them.
    """
    prints = add_fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("low")).checkpoint()
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), distance))
    placed = (nodes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    # only groups of several fingerprints are looked up again
    lowest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    names = placed.join(lowest, "root").select(F.col("fingerprint").alias("f"), "component_id")
    return (prints.join(names, F.col("fingerprint") == F.col("f"), "left")
            .select(id_column, "fingerprint", "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    The smallest doc_id stays; rows without one stay only in groups that have no other,
    and of rows that repeat a doc_id and its text one stays.
    """
    number = F.when(F.col("doc_id").isNull(), F.lit("without id")).otherwise(
        F.format_string("%020d", F.col("doc_id").cast("long")))
    key = F.concat(number, F.lit(" "), F.hex(F.xxhash64("text")))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), "key", "text", shingle_words, distance)
    kept = groups.select(F.coalesce("component_id", "key").alias("_kept_key")).distinct()
    return (docs.withColumn("_key", key).join(kept, F.col("_key") == F.col("_kept_key"), "left_semi")
            .dropDuplicates(["_key"]).drop("_key"))
