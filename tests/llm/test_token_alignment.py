"""Token alignment against comparing all pairs of tokens of a text."""

import bisect
import os
from collections import Counter, defaultdict

import pytest

from shoplens.llm.queries import document_alignments
from shoplens.llm.token_alignment import align_documents, byte_level_table, rate_alignments

# made up for the test: white space of all kinds, special tokens as text, and texts that cannot be restored
TEXTS = ["", None, "a", "  two  spaces\nand \n a line ", " x", "x ", "\n \n", "a\n\n b", "<|endoftext|> <s> </s> <unk>",
         "a▁x", "漢字 🎉 é \xa0 　 b", "a\tb \t c", "\x00 \x85 a", "don't I'll 's. It's, so;it-is", "x" * 3000, "a\r\n b",
         "  k  j", "The quick brown fox. Étés à Łódź, übergroß!", "The quick brown fox. Étés à Łódź, übergroß!"]


@pytest.fixture(scope="module")
def aligners(spark):
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def aligned_by_hand(text: str | None, a, b) -> tuple:
    """n_a, n_b, groups and counted links of one text, from all pairs of tokens."""
    if not text:
        return 0, 0, "", {}
    table = byte_level_table()
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
    data = [[bytes(table[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
             for i in ids[1]]]
    if any(b"".join(side) != (" " + text).encode() for side in data):
        return 0, 0, "", {}
    spans = []
    for side in data:
        at, found = 0, []
        for token in side:
            found.append((at, at + len(token)))
            at += len(token)
        spans.append(found)
    shared = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
    groups = defaultdict(lambda: ([], []))
    for side in (0, 1):
        for token, (_, end) in zip(ids[side], spans[side]):
            groups[bisect.bisect_left(shared, end)][side].append(str(token))
    links = Counter((x, y) for x, (s, t) in zip(ids[0], spans[0]) for y, (u, v) in zip(ids[1], spans[1]) if s < v and u < t)
    text_form = ";".join("|".join(",".join(side) for side in groups[i]) for i in range(len(shared)))
    return len(ids[0]), len(ids[1]), text_form, dict(links)


def test_alignments_equal_those_from_all_pairs(spark, aligners):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(aligners[0]), SentencePieceProcessor(model_file=aligners[1])
    a.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").coalesce(1)
    aligned = align_documents(docs, *aligners).checkpoint()
    want = {i: aligned_by_hand(t, a, b) for i, t in enumerate(TEXTS)}
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], {(x["a"], x["b"]): x["n"] for x in r["links"]})
           for r in aligned.collect()}
    assert got == want and want[9][0] == 0 < want[8][0]

    total = sum((Counter(links) for *_, links in want.values()), Counter())
    most = defaultdict(int)
    for (_, y), n in total.items():
        most[y] = max(most[y], n)
    rated = {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in rate_alignments(aligned, "doc_id").collect()}
    assert rated == {i: (sum(links.values()), sum(n for p, n in links.items() if total[p] == most[p[1]]),
                         sum(n * total[p] for p, n in links.items())) for i, (*_, links) in want.items()}
    assert rate_alignments(align_documents(docs.limit(0), *aligners), "doc_id").count() == 0


def test_alignment_of_a_table_describes_every_document(spark, data_root):
    got = document_alignments(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert list(got) == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert got["doc_id"].is_unique and len(got) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert (got["n_links"] == got["n_a"] + got["n_b"] - got["n_groups"]).all()
