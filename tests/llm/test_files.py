"""Token files and page archives: what is written comes back."""

import hashlib
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.distinct_words import WordEncoder
from shoplens.llm.elias_fano import EliasFano
from shoplens.llm.storage import _resolve
from shoplens.llm.token_files import TokenFile, read_token_files, write_token_files
from shoplens.llm.warc_bundles import SeekableArchive, mark_revisits, parse_record, read_archives, write_archives


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-10 ** 12, 10 ** 12), max_size=1500).map(sorted))
def test_elias_fano_returns_every_value(values):
    coded = EliasFano(EliasFano.encode(values))
    assert len(coded) == len(values) and coded.slice(0, len(values)).tolist() == values
    for i in range(0, len(values), 97):
        assert coded.select(i) == values[i]


def test_boundaries_take_little_space():
    starts = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert len(EliasFano.encode(starts)) * 8 < 13 * len(starts)
    with pytest.raises(ValueError):
        EliasFano.encode([3, 2])


def test_token_files_hold_the_library_ids_in_order(documents, scratch, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    manifest = write_token_files(documents, scratch, path, end_id=1, file_tokens=20).checkpoint()
    got = sorted(read_token_files(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, -7, 1, 2, 3, 5, 5, 6]
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    start = 0
    for r in got:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    file = TokenFile(manifest.orderBy("task", "file").first()["path"])
    assert file.number(0) is None and file.document(0)[-1] == 1
    assert read_token_files(write_token_files(documents.limit(0), scratch, path, 1).checkpoint()).count() == 0


def test_every_character_before_a_sign_gets_the_library_ids(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(path), WordEncoder(path)
    texts = ["VALİLİĞİ, 2024", "হয়, x", "पढ़, x", "<|endoftext|>a <|ENDOFTEXT|> x<|startoftext|>.", "a|B don't DON'T, it's.So", "", " \t",
             *(f"a{c}, b{c}. {c}'s" for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() or c.isspace())]
    want = library.encode_batch_fast(texts, add_special_tokens=False)
    ids, starts = encoder.encode(pa.array(texts, pa.large_string()))
    assert not [t for t, w, a, b in zip(texts, want, starts, starts[1:]) if ids[a:b].tolist() != w.ids]


def test_archives_store_equal_pages_once(spark, scratch):
    long, short = "<p>é</p>" * 30, "<p>short</p>"
    pages = spark.createDataFrame([(5, "http://a.example/", long, "d"), (3, None, long, "d"), (9, "u", long, "d"),
                                   (3, None, long, "d"), (None, "u", long, "d"), (1, "u", short, "d"), (2, "u", short, "d"),
                                   (4, "u", None, "d")], "page_id long, url string, html string, digest string")
    index = write_archives(mark_revisits(pages), scratch, frame_bytes=900).checkpoint()
    got = sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                 for r in read_archives(index).collect())
    want = []
    for r in pages.collect():
        data = (r["html"] or "").encode()
        revisit = len(data) >= 100 and r["page_id"] != 3
        want.append((str(r["page_id"]), len(data), hashlib.sha256(data).hexdigest(),
                     "revisit" if revisit else "response", 3 if revisit else None))
    assert got == sorted(want)
    row = index.where("page_id = 5").first()
    fields, payload = parse_record(memoryview(SeekableArchive(row["path"]).frame(row["frame"]))[row["offset"]:])
    assert fields["WARC-Target-URI"] == "http://a.example/" and payload == b""
    assert read_archives(write_archives(mark_revisits(pages.limit(0)), scratch).checkpoint()).count() == 0


def test_hadoop_names_of_s3_are_known():
    filesystem, name = _resolve("s3a://bucket/folder/file?region=eu-west-1")
    assert filesystem.type_name == "s3" and name == "bucket/folder/file"
