"""Packing documents into sequences: every id once, and as tight as best fit decreasing packs them."""

import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.queries import packed_documents
from shoplens.llm.sequence_packing import cut_documents, join_sequences, pack_pieces, plan_packing


def packed_one_by_one(counts: dict[int, int], length: int) -> list[int]:
    """The room left in each sequence after placing single pieces, the longest first."""
    rooms = []
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if fitting:
                rooms[min(fitting)[1]] -= size
            else:
                rooms.append(length - size)
    return sorted(rooms)


@settings(max_examples=150, deadline=None)
@given(st.sampled_from([1, 7, 16, 50]).flatmap(lambda n: st.tuples(
    st.just(n), st.dictionaries(st.integers(1, n), st.integers(1, 30), max_size=12))))
def test_the_plan_equals_packing_pieces_one_by_one(case):
    length, counts = case
    plan, used = plan_packing(counts, length), Counter()
    spans = []
    for size, count in counts.items():
        rows = plan[plan["size"] == size].sort_values("nth")
        for nth in range(count):
            row = rows[rows["nth"] <= nth].iloc[-1]
            step, copy = divmod(nth - row["nth"], row["each"])
            spans.append((row["sequence"] + step, row["offset"] + copy * size, size))
    for sequence, offset, size in sorted(spans):
        assert offset == used[sequence]
        used[sequence] += size
    assert sorted(length - n for n in used.values()) == packed_one_by_one(counts, length)


def test_sequences_hold_every_document(documents, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library, length = Tokenizer.from_file(path), 16
    # the long text is made up for the test: it is cut into full sequences and a rest
    rows = documents.collect() + [(9, "one two three four five six seven " * 30)]
    docs = documents.sparkSession.createDataFrame(rows, "doc_id long, text string")
    pieces = cut_documents(docs.selectExpr("*", "1 AS length", "'x' AS ids"), path, 1, length).checkpoint()
    packed = pack_pieces(pieces, length).checkpoint()
    got = {}
    for r in sorted(packed.collect(), key=lambda r: (str(r["doc_id"]), r["doc_tokens"], r["start"])):
        got.setdefault(str(r["doc_id"]), []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    want = {}
    for doc_id, text in rows:
        want.setdefault(str(doc_id), []).extend(library.encode(text or "", add_special_tokens=False).ids + [1])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()} and got["9"] == want["9"]
    assert packed.groupBy("doc_id", "start").count().where("count > 1").collect()[0][0] == 5  # the repeated row
    sequences = join_sequences(packed, length, padding_id=0).collect()
    assert all(len(s["ids"]) == 4 * length and s["n_tokens"] <= length for s in sequences)
    assert sorted(s["sequence_id"] for s in sequences) == list(range(len(sequences)))
    assert sum(s["n_tokens"] for s in sequences) == sum(map(len, want.values()))
    assert pack_pieces(pieces.limit(0), length).count() == 0


def test_packing_a_table_fills_its_sequences(spark, data_root):
    got = packed_documents(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert list(got) == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    used = got.groupby("sequence_id")["length"].sum()
    assert used.max() <= 2048 and used.iloc[:-1].mean() > 0.97 * 2048
    assert (got.groupby("doc_id")["length"].sum() == got.groupby("doc_id")["doc_tokens"].first()).all()
