"""Web pages as WARC records in seekable Zstandard archives.

Records are compressed in independent frames of a bounded size.  A skippable frame at
the end holds the seek table of the Zstandard seekable format (the compressed and
uncompressed size of each frame), so a reader finds any frame from the footer, and an
index maps each record to its frame and its offset there.  One record is read by
decompressing one frame.

Pages with equal payloads are stored once: the page with the smallest id is a
``response`` and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import open_file, write_file

# numbers of the Zstandard seekable format
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MOST_READERS = 10_000
INDEX = "page_id long, path string, frame long, offset long, length long"


def record_id(page_id: int | None) -> str:
    """A stable record identifier made from the page's number."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One record; a revisit keeps the HTTP head and the payload's length and digest, not the payload."""
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", "WARC-Target-URI: " + " ".join((url or "").split()),
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
            f"X-Page-Number: {'' if page_id is None else page_id}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}",
                 f"X-Refers-To-Page: {refers_to}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of the record at the start of ``data``."""
    raw = bytes(data)
    end = raw.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in raw[:end].decode().split("\r\n")[1:])
    block = raw[end + 4:end + 4 + int(fields["Content-Length"])]
    return fields, block[block.index(b"\r\n\r\n") + 4:]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: (compressed, uncompressed) size of every frame."""
    body = np.array(frames, "<u4").tobytes() + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


class SeekableArchive:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        self.file.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError(f"no seek table: {path}")
        self.file.seek(size - 9 - 8 * count)
        self.sizes = np.frombuffer(self.file.read(8 * count), "<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])

    def frame(self, i: int) -> bytes:
        self.file.seek(int(self.starts[i]))
        return zstandard.ZstdDecompressor().decompress(self.file.read(int(self.sizes[i, 0])),
                                                       max_output_size=int(self.sizes[i, 1]))

    def close(self) -> None:
        self.file.close()


def mark_revisits(pages: DataFrame, shared_bytes: int = 100) -> DataFrame:
    """Add payload (binary), digest and refers_to to page_id, url and html.

    Payloads of at least ``shared_bytes`` that several pages have are stored with the
    smallest page_id; ``refers_to`` names it on the other pages.  Rows that repeat the
    smallest id are all stored, and rows without page_id are stored unless another page
    has their payload.  Null pages have an empty payload.  The pages are not grouped:
    digests are counted where they are read, and only those that repeat are joined back.
    """
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    shared = (rows.where(F.octet_length("payload") >= shared_bytes).groupBy(F.col("digest").alias("d"))
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("d", "first"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return (rows.join(shared, F.col("digest") == F.col("d"), "left")
            .select("page_id", "url", "payload", "digest", refers.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-31T00:00:00Z", frame_bytes: int = 1 << 20,
                   archive_bytes: int = 64 << 20, level: int = 3) -> DataFrame:
    """Write the pages of ``mark_revisits`` as archives and return the record index.

    A frame is closed at ``frame_bytes`` of records and an archive at ``archive_bytes``
    of compressed data; a longer record has a frame of its own.  The index has page_id,
    path, frame, and the record's offset and length in the uncompressed frame.  Every
    attempt of a task writes under new names and the index names only the files of
    tasks that succeeded.  Evaluating the index writes the files, so keep it as a table
    or a checkpoint.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=level)
        path, done, frames, packed, held, index = "", [], [], 0, [], []

        def close_frame() -> None:
            nonlocal packed, held
            if held:
                data = b"".join(held)
                done.append(compressor.compress(data))
                frames.append((len(done[-1]), len(data)))
                packed, held = packed + len(done[-1]), []

        def close_archive() -> pd.DataFrame:
            close_frame()
            write_file(path, [*done, seek_table(frames)])
            return pd.DataFrame(index, columns=["page_id", "path", "frame", "offset", "length"]).astype(
                {"page_id": "Int64"})

        size = 0
        for batch in batches:
            for page, url, payload, digest, refers in zip(*(batch[c] for c in batch.columns)):
                path = path or f"{folder}/{uuid.uuid4().hex}.warc.zst"
                page = None if page is None else int(page)
                record = warc_record(page, url, bytes(payload), digest, None if refers is None else int(refers), date)
                if size + len(record) > frame_bytes:
                    close_frame()
                    size = 0
                    if packed >= archive_bytes:
                        yield close_archive()
                        path, done, frames, packed, index = f"{folder}/{uuid.uuid4().hex}.warc.zst", [], [], 0, []
                index.append((page, path, len(frames), size, len(record)))
                held.append(record)
                size += len(record)
        if index:
            yield close_archive()

    # numbers travel as text, which keeps null apart from every number
    return pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest",
                        F.col("refers_to").cast("string").alias("refers_to")).mapInPandas(write, INDEX)


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed record back from its frame.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  Stored
    payloads are measured and hashed again; those of revisits are described by their
    header.  Each archive is read by one task, a frame at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, path = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.path != path:
                    if archive:
                        archive.close()
                    archive, path = SeekableArchive(row.path), row.path
                frame = memoryview(archive.frame(row.frame))
                for offset, length in zip(row.offsets, row.lengths):
                    fields, payload = parse_record(frame[offset:offset + length])
                    stored = fields["WARC-Type"] == "response"
                    rows.append((int(fields["X-Page-Number"]) if fields["X-Page-Number"] else None,
                                 len(payload) if stored else int(fields["X-Payload-Length"]),
                                 hashlib.sha256(payload).hexdigest() if stored
                                 else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 fields["WARC-Type"], None if stored else int(fields["X-Refers-To-Page"])))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})
        if archive:
            archive.close()

    frames = index.groupBy("path", "frame").agg(F.collect_list("offset").alias("offsets"),
                                                F.collect_list("length").alias("lengths"))
    # a row stands for a whole frame, so the number of tasks follows the archives, not the index's bytes
    archives = index.select("path").distinct().count()
    return frames.repartition(max(1, min(archives, MOST_READERS)), "path").sortWithinPartitions("path", "frame").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
