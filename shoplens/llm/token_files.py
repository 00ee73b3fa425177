"""Documents as files of token ids with compact document boundaries.

A file holds the ids of consecutive documents as one array, an Elias-Fano list of
where each document starts, and one of the document numbers.  A reader finds any
document with two selects and reads only its ids.  Layout, little-endian:

    magic ``TOKENS01`` | bytes per id, documents, documents without a number, ids,
    bytes of the starts, bytes of the numbers (u64 each) | ids | starts | numbers

Files are written by the tasks that hold the documents, under names that no other
task uses.  The manifest that ``write_token_files`` returns lists the files of the
tasks that succeeded, so repeated tasks leave unused files but no wrong result.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.distinct_words import WordEncoder, text_blocks
from shoplens.llm.elias_fano import EliasFano
from shoplens.llm.storage import open_file, write_file

MAGIC = b"TOKENS01"
_HEAD = struct.Struct("<8s6Q")
MOST_READERS = 10_000
MANIFEST = "path string, task long, file long, documents long, tokens long"


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def pack_file(ids: list[bytes], numbers: list[int | None], dtype: np.dtype) -> Iterator[bytes]:
    """The chunks of one file; documents without a number come first."""
    sizes = np.array([len(x) // dtype.itemsize for x in ids], np.int64)
    starts = EliasFano.encode(np.concatenate([[0], np.cumsum(sizes)]))
    known = [n for n in numbers if n is not None]
    ordinals = EliasFano.encode(known)
    yield _HEAD.pack(MAGIC, dtype.itemsize, len(ids), len(ids) - len(known), int(sizes.sum()), len(starts),
                     len(ordinals))
    yield from ids
    yield starts
    yield ordinals


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self.file = open_file(path)
        magic, width, self.documents, self.unnumbered, self.tokens, a, b = _HEAD.unpack(self.file.read(_HEAD.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.dtype = np.dtype(f"<u{width}")
        self.file.seek(_HEAD.size + self.tokens * width)
        self.starts, self.numbers = EliasFano(self.file.read(a)), EliasFano(self.file.read(b))

    def number(self, i: int) -> int | None:
        return None if i < self.unnumbered else self.numbers.select(i - self.unnumbered)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids number ``start`` to ``stop`` (excluded) of the whole file."""
        self.file.seek(_HEAD.size + start * self.dtype.itemsize)
        return np.frombuffer(self.file.read((stop - start) * self.dtype.itemsize), self.dtype)

    def document(self, i: int) -> np.ndarray:
        start, stop = self.starts.slice(i, i + 2)
        return self.ids(int(start), int(stop))

    def blocks(self, size: int = 512) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
        """Numbers, starts (one more than documents) and ids, a block of documents at a time."""
        for i in range(0, self.documents, size):
            n = min(size, self.documents - i)
            bare = max(0, min(n, self.unnumbered - i))
            at = max(0, i - self.unnumbered)
            numbers = [None] * bare + self.numbers.slice(at, at + n - bare).tolist()
            starts = self.starts.slice(i, i + n + 1)
            yield numbers, starts, self.ids(int(starts[0]), int(starts[-1]))

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      file_tokens: int = 16_000_000) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the ids in ascending doc_id order.

    ``docs`` has doc_id (integer) and text; other columns are ignored.  Null texts
    are empty, rows without doc_id come first, repeated rows are all written.  Rows
    of one doc_id are ordered by a hash of their text, which also splits an id that
    holds many rows over several tasks.  A file is closed once it holds
    ``file_tokens`` ids; the document it then holds stays whole.

    Returns the manifest: path, task and file (their order is the order of the
    documents), documents and tokens.  Evaluating it writes the files, so keep it
    as a table or a checkpoint.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        ids, numbers, size, files = [], [], 0, 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/part-{task:06d}-{files:06d}-{uuid.uuid4().hex}.tokens"
            write_file(path, pack_file(ids, numbers, encoder.dtype))
            return pa.RecordBatch.from_pydict({
                "path": [path], "task": pa.array([task], pa.int64()), "file": pa.array([files], pa.int64()),
                "documents": pa.array([len(ids)], pa.int64()),
                "tokens": pa.array([size // encoder.dtype.itemsize], pa.int64())})

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_blocks(batch.column("text")):
                values, starts = encoder.encode(texts)
                for number, a, b in zip(doc_ids[first:], starts[:-1], starts[1:]):
                    ids.append(values[a:b].tobytes() + end)
                    numbers.append(number)
                    size += len(ids[-1])
                    if size >= file_tokens * encoder.dtype.itemsize:
                        yield close()
                        ids, numbers, size, files = [], [], 0, files + 1
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, MANIFEST)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it, in all files; the CRC-32 is
    that of the document's ids as little-endian unsigned 32-bit integers.  Only the
    manifest, a row for each file, passes through the running total.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                file = TokenFile(path)
                for numbers, starts, ids in file.blocks():
                    at = starts - starts[0]
                    wide = memoryview(ids.astype("<u4").tobytes())
                    yield pd.DataFrame({
                        "doc_id": pd.array(numbers, "Int64"), "start": starts[:-1] + before, "n_tokens": np.diff(at),
                        "ids_crc32": [zlib.crc32(wide[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:])]})
                file.close()

    earlier = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    # a row stands for a whole file, so the number of tasks follows the files, not the manifest's bytes
    return (files.repartition(max(1, min(manifest.count(), MOST_READERS)), "path")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
