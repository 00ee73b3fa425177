"""Piece encoding, both classifiers, and rules proven on labels."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import queries as q
from shoplens.llm import toxicity_network as t
from shoplens.llm.piece_bpe import PieceBpe, decode_pieces, encode_pieces
from shoplens.llm.quality_classifier import FtrlClassifier, score_quality
from shoplens.llm.risk_controlled_rules import binomial_tail, choose_cutoffs, judge_documents
from shoplens.llm.text_measures import measure_texts


def test_pieces_match_the_library(spark, documents, tokenizers):
    import sentencepiece

    path = f"{tokenizers}/piece_bpe_32k.model"
    library, own, r = sentencepiece.SentencePieceProcessor(model_file=path), PieceBpe(path), random.Random(3)
    parts = ["a", "the", "ing", " ", "   ", " " * 17, "\n", "1", "é", "漢字", "🎉", "▁", "'", "//", "<s>", "aaaa", "\x00"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 14)))
        ids = library.encode(text)
        assert np.frombuffer(own.encode(text), "<i4").tolist() == ids
        assert own.decode(ids) == library.decode(ids)
    for _ in range(1000):
        ids = [r.choice([r.randrange(3, 259), r.randrange(32000)]) for _ in range(r.randint(0, 8))]
        assert own.decode(ids) == library.decode(ids)
    clash = documents.withColumn("IDS", F.lit("replaced"))
    assert encode_pieces(clash, path, decoded_column="decoded").collect() == decode_pieces(encode_pieces(clash, path), path).collect()
    for row in decode_pieces(encode_pieces(clash, path), path).collect():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_quality_scores_separate_held_out_documents(spark, documents, data_root):
    data = os.path.join(data_root, "sf0.1")
    held = (q.document_quality_scores(spark, data, 1500).where("held_out")
            .join(q.table(spark, data, "labels"), "doc_id").select("predicted", "quality").collect())
    assert sum(r["predicted"] == r["quality"] for r in held) / len(held) > 0.95
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents, FtrlClassifier()).collect()}
    assert set(scores.values()) == {0.5}


def test_network_gradients_match_differences():
    net, r = t.ToxicityNetwork(), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    codes = t.word_codes(["one", "two", "three"])
    windows = r.integers(-1, 3, (5, t.WINDOW))
    windows[:, 0] = 0
    labels = np.array([0, 1, 0, 1, 1.0])
    _, g = net.gradients(codes, windows, labels)
    for name in ("inp", "rec", "att", "out", "bias", "gram", "word"):
        at = np.unravel_index(np.abs(g[name]).argmax(), g[name].shape)
        losses = []
        for step in (1e-3, -2e-3):
            net.p[name][at] += step
            losses.append(net.gradients(codes, windows, labels)[0])
        net.p[name][at] += 1e-3
        assert g[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-5)


def test_word_codes_are_hashes_of_all_ngrams():
    words = ["a", "été", "ananas", "漢字𝒳x", "pneumonoultra"]
    rows, grams, starts = t.word_codes(words)
    for i, word in enumerate(words):
        marked = f"^{word}$"
        want = [zlib.crc32(marked[a:a + n].encode()) % t.TABLE for a in range(len(marked)) for n in (3, 4, 5, 6)
                if a + n <= len(marked)]
        assert rows[i] == zlib.crc32(word.encode()) % t.TABLE and grams[starts[i]:starts[i + 1]].tolist() == want


def test_long_texts_score_as_short_ones_do():
    net, r = t.ToxicityNetwork(), random.Random(4)
    texts = [" ".join(f"w{r.randrange(500)}" for _ in range(n)) for n in (0, 1, 31, 32, 33, 700, 2500)]
    together = net.score_texts(texts)
    assert net.score_texts(texts, words_at_once=30) == pytest.approx(together, abs=1e-6)


def test_network_finds_bad_words_anywhere(spark, documents):
    r = random.Random(2)
    calm = [f"word{i}" for i in range(40)]

    def text(bad: int, n: int) -> str:
        words = r.choices(calm, k=n)
        if bad:
            words[r.randrange(n)] = r.choice(["scoundrel", "scoundrels"])
        return " ".join(words)

    rows = [(text(i % 2, r.randint(5, 150)), i % 2) for i in range(400)]
    net = t.ToxicityNetwork().fit(rows, rounds=3, steps=40)
    new = [(text(i % 2, r.randint(5, 300)), i % 2) for i in range(100)]
    assert np.mean((net.score_texts([x for x, _ in new]) >= 0.5) == [y for _, y in new]) > 0.9
    scores = [row["score"] for row in t.score_toxicity(documents, net).collect()]
    assert all(0 <= s <= 1 for s in scores) and len(scores) == 8
    assert len(t.ToxicityNetwork().fit([]).score_texts(["", None, "a"])) == 3


def test_measures_of_odd_texts(spark):
    eight = "a b c d e f g h"
    texts = [None, "", " \n\n ", "x\nx\n\ny\nx ", f"{eight} {eight}", f"{eight} a b c d e f g h i j", "a " * 12, "50% <b> é|#!"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in measure_texts(rows.withColumn("n_words", F.lit("x"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (4, 4, 0, 1, 0), 4: (16, 16, 0, 0, 16),
                   5: (18, 18, 0, 0, 16), 6: (12, 12, 0, 0, 12), 7: (3, 10, 5, 0, 0)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 300), (2, 1000), (7, 1000), (30, 5000), (9, 10), (0, 0)]
    df = spark.createDataFrame(cases, "hits long, trials long")
    for r in df.withColumn("p", binomial_tail(F.col("hits"), F.col("trials"), 0.01)).collect():
        k, n = r["hits"], r["trials"]
        exact = sum(math.comb(n, i) * 0.01 ** i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1.0
        assert r["p"] == pytest.approx(exact, rel=1e-9)


def test_rules_need_proof_and_then_reject(spark):
    good = [(i, "en", "plain words " * 1 + " ".join(f"w{i}x{j}" for j in range(30))) for i in range(2400)]
    bad = [(i, "en", " ".join(f"w{i}x{j}***" for j in range(30))) for i in range(2400, 2460)]
    few = [(i, "de", " ".join(f"w{i}x{j}***" for j in range(30))) for i in range(3000, 3010)]
    measured = measure_texts(spark.createDataFrame(good + bad + few + [(None, None, None)], "doc_id long, lang string, text string"))
    labels = spark.createDataFrame([(i, int(i < 2400)) for i, _, _ in good + bad + few] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    cutoffs = choose_cutoffs(measured, labels)
    assert [(r["stratum"], r["rule"]) for r in cutoffs.collect()] == [("en", "symbol_share")]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(measured, cutoffs).collect()}
    assert all(kept[i] for i in range(2400)) and not any(kept[i] for i in range(2400, 2460))
    assert all(kept[i] for i in range(3000, 3010)) and kept[None] is False
    assert judge_documents(measured, choose_cutoffs(measured, labels.limit(0))).count() == len(kept)


def test_all_rules_together_keep_the_limit(spark):
    """Each measure is high in its own 0.7 % of the good documents: one rule alone would pass, all four may not."""
    def text(i):
        words = [f"w{i}x{j}" for j in range(40)]
        odd = {0: [w + "***" for w in words], 1: [w.upper() for w in words], 2: (words[:10] * 2 + words[20:])}
        return " ".join(odd.get(i % 143, words)) if i < 20_000 else " ".join(w.upper() + "***" for w in words)

    rows = [(i, "en", text(i)) for i in range(21_000)]
    measured = measure_texts(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    labels = spark.createDataFrame([(i, int(i < 20_000)) for i in range(21_000)], "doc_id long, quality int")
    judged = judge_documents(measured, choose_cutoffs(measured, labels))
    rejected = judged.where((F.col("doc_id") < 20_000) & (F.size("failed_rules") > 0)).count()
    assert rejected <= 200
