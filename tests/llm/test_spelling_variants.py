"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from shoplens.llm.spelling_variants import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed: int, letters: str, count: int) -> list[str]:
    """Random words, half of them one to three random edits away from another one."""
    r = random.Random(seed)
    words = ["".join(r.choices(letters, k=r.randint(4, 12))) for _ in range(count)]
    for w in words[:count]:
        for _ in range(r.randint(1, 3)):
            i = r.randrange(len(w))
            w = w[:i] + r.choice(["", r.choice(letters), w[i] + r.choice(letters)]) + w[i + 1:]
        words.append(w)
    return sorted({w for w in words if len(w) >= 4})


def test_all_words_within_one_edit_are_found(spark):
    # few letters give many equal grams and ties of their frequencies
    for seed, letters in enumerate(["ab", "abcé", "abcdefghijklmnop𝒳"]):
        words = made_up_words(seed, letters, 150)
        df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(3)
        got = sorted((r["word"], r["other"], r["other_n"]) for r in near_words(df).collect())
        assert got == sorted((a, b, i) for a in words for i, b in enumerate(words) if one_edit(a, b))


def test_words_follow_ever_more_frequent_forms(spark):
    # made up for the test: a slip of a slip, a tie, a form that is not frequent enough, and odd rows
    counts = {"behaviour": 400, "behavour": 30, "behavur": 3, "similarly": 50, "similarby": 50, "similaruy": 2,
              "receive": 9, "recieve": 2, "receeve": 1, "short": 100, "shorts": 100, "lonesome": 5}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "behaviour": (None, "behaviour", 400, 1, None), "behavour": ("behaviour", "behaviour", 30, 2, 400),
        "behavur": ("behavour", "behaviour", 3, 1, 30), "similarly": (None, "similarly", 50, 2, None),
        "similarby": (None, "similarby", 50, 2, None), "similaruy": ("similarby", "similarby", 2, 2, 50),
        "receive": (None, "receive", 9, 0, None), "recieve": (None, "recieve", 2, 0, None),
        "lonesome": (None, "lonesome", 5, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_keep_accents_and_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ-2024, Łódź!"), (2, None), (3, ""), (None, "x" * 5000)],
                                 "doc_id long, text string")
    assert Counter((r["doc_id"], r["word"]) for r in letter_runs(docs).collect()) == Counter(
        [(1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "ód"), (None, "x" * 5000)])
