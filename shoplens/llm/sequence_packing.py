"""Documents packed into training sequences of one length with hardly any padding.

Documents are cut into full sequences and a rest, and the rests are packed best fit
decreasing: the longest first, each into the open sequence with the least room that
still holds it.  Such a packing depends only on how many pieces of each length there
are.  So Spark counts the lengths, the packing is planned once for all pieces of a
length together, and each piece finds its place by its number among those of its
length.  The plan's size follows from the sequence length, not from the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.distinct_words import WordEncoder, text_blocks
from shoplens.llm.rendezvous_shards import number_slots

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """The token ids of all texts in pieces of at most ``length`` ids.

    ``docs`` has doc_id (integer or null) and text; other columns are ignored.  A null
    text is empty, and every text ends with ``end_id``, so each row gives a piece.  All
    pieces of a document but the last are full.  ``start`` counts the document's ids
    before the piece, ``doc_tokens`` all its ids; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                values, starts = encoder.encode(texts)
                # each text's end id goes before the ids of the next one
                values = np.insert(values.astype("<u4"), starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                sizes = np.diff(starts)
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                at = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                ends = np.minimum(at + length, sizes[doc]) + starts[doc]
                bounds = np.concatenate([[0], ends * 4]).astype(np.int32)
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first).take(pa.array(doc)), pa.array(at), pa.array(ends - at - starts[doc]),
                     pa.array(sizes[doc]), ids], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class OpenSequences:
    """A segment tree over the room left in open sequences.

    A leaf holds the sequences with that much room, as ranges of their numbers; an inner
    node tells whether any leaf below it holds some.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, held: bool) -> None:
        node = room + self.leaves
        self.any[node] = held
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room, True)

    def take_tightest(self, need: int) -> tuple[int, int, int] | None:
        """Take out a range of sequences with the least room that is at least ``need``."""
        node = need + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.ranges[room].pop()
        if not self.ranges[room]:
            self._mark(room, False)
        return room, first, count


def plan_packing(counts: dict[int, int], length: int) -> pd.DataFrame:
    """Where the pieces of each length go, packed best fit decreasing.

    ``counts`` maps lengths from 1 to ``length`` to numbers of pieces.  A row places
    pieces number ``nth`` and following of one ``size``: ``each`` of them go into sequence
    ``sequence``, from ``offset`` on, as many into the next one, and so on.  Equal pieces
    are placed together, as best fit puts them into one sequence until it is too full.
    """
    sequences, used, rows = OpenSequences(length), 0, []
    for size in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[size]:
            left = counts[size] - placed
            room, first, count = sequences.take_tightest(size) or (length, used, -(-left // (length // size)))
            used = max(used, first + count)
            each = room // size
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            rows.append((size, placed, first, each, length - room))
            sequences.add(room - each * size, first, full)
            if rest:
                sequences.add(room - rest * size, first + full, 1)
            untouched = full + (rest > 0)
            sequences.add(room, first + untouched, count - untouched)
            placed += full * each + rest
    return pd.DataFrame(rows, columns=["size", "nth", "sequence", "each", "offset"], dtype=np.int64)


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces, so that sequences of ``length`` ids have little padding.

    ``pieces`` has doc_id, start and length (1 to ``length``) and further comparable
    columns, all of which are moved twice: leave ``ids`` out and join them later if they
    are needed.  It is evaluated twice, so pass a stored table.  Sequences are numbered
    from 0; in each, the pieces follow one another from offset 0.  The places depend on
    the pieces alone, not on how Spark has dealt them out; rows that are equal in all
    columns get places of their own.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(counts, length)
    # pieces in the order of size and number have one number each, by which the plan is searched
    before, total = {}, 0
    for size in sorted(counts, reverse=True):
        before[size], total = total, total + counts[size]
    first = np.array([before[s] for s in plan["size"]], np.int64) + plan["nth"].to_numpy()
    bases = np.zeros(length + 1, np.int64)
    bases[list(before)] = list(before.values())

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        row = plan.iloc[np.searchsorted(first, bases[size] + nth, side="right") - 1]
        step, copy = np.divmod(nth.to_numpy() - row["nth"].to_numpy(), row["each"].to_numpy())
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + step,
                             "offset": row["offset"].to_numpy() + copy * size.to_numpy()})

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = number_slots(pieces.select(*columns), "length", "_nth")
    return (numbered.withColumn("_place", place("length", "_nth"))
            .select(*columns, "_place.sequence_id", "_place.offset"))


def join_sequences(packed: DataFrame, length: int, padding_id: int) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens, and ``length`` ids with the padding at the end.

    ``packed`` has sequence_id, offset, length and ids.  A sequence never holds more than
    ``length`` pieces.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    data = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    pad = F.lit(np.array([padding_id], "<u4").tobytes())
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), data.alias("ids"))
            .withColumn("ids", F.concat("ids", F.unhex(F.repeat(F.hex(pad), (F.lit(length) - F.col("n_tokens")).cast("int"))))))
