"""Spelling variants: which words of a corpus are slips of a far more frequent word.

Words within one edit of each other are found by pivotal grams.  All words order their
letter pairs (grams) alike, rare ones first.  The few rarest of a word are its gram
prefix; two disjoint ones of these are its pivots.  One edit spoils at most one pivot, so
of two words within one edit, one has an intact pivot in the other's prefix.  The edit
lies wholly left or wholly right of it, and there in one half.  Everything else is equal,
at positions that follow from the two lengths.  That equal text is the join key, so that
common endings bring no crowds of candidates together.  Candidates are then compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_BUCKETS = 1 << 16
SHORTEST = 4  # letters; shorter words have fewer than the three grams of a prefix
_BASE, _MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters (A-Z, a-z, U+00C0-U+00FF) of whole texts.

    Only A-Z are put in lower case.  Null texts have no words.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length("word") == F.length("word")
    return found.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(
        F.translate("word", capitals, capitals.lower())))


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers and the code points (a row for each word) of the words of every length."""
    lengths = words.str.len().to_numpy()
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(rows):
            n = int(lengths[rows[0]])
            yield rows, np.frombuffer("".join(words.iloc[rows]).encode("utf-32-le"), "<u4").reshape(len(rows), n).astype(np.uint64)


def _grams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every gram, and the bucket in which it is counted."""
    grams = letters[:, :-1] << np.uint64(21) | letters[:, 1:]
    return grams, (grams * _BASE >> np.uint64(48)).astype(np.int64)


def gram_frequencies(words: DataFrame) -> np.ndarray:
    """How many grams of all words fall into each of ``GRAM_BUCKETS`` buckets."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(GRAM_BUCKETS, np.int64)
        for batch in batches:
            for _, letters in _by_length(batch["word"]):
                total += np.bincount(_grams(letters)[1].ravel(), minlength=GRAM_BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    frequencies = np.zeros(GRAM_BUCKETS, np.int64)
    for row in words.select("word").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        frequencies[row["bucket"]] = row["n"]
    return frequencies


def prefixes_and_pivots(letters: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which grams of each word are in its prefix, and where its two pivots start.

    A prefix holds the three rarest grams and all that equal one of them.  The pivots
    are its two grams without a common letter whose frequencies have the least sum.
    """
    ranks = np.empty(GRAM_BUCKETS, np.uint64)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(GRAM_BUCKETS, dtype=np.uint64)
    grams, buckets = _grams(letters)
    order = ranks[buckets] << np.uint64(42) | grams
    prefix = order <= np.partition(order, 2, axis=1)[:, 2:3]
    never = np.int64(1) << np.int64(61)
    cost = np.where(prefix, frequencies[buckets], never)
    # the cheapest gram up to each position, then the cheapest pair whose second gram starts there
    cheapest = np.minimum.accumulate(cost, axis=1)
    second = (cost[:, 2:] + cheapest[:, :-2]).argmin(axis=1) + 2
    allowed = np.arange(cost.shape[1]) <= (second - 2)[:, None]
    return prefix, np.stack([np.where(allowed, cost, 2 * never).argmin(axis=1), second], axis=1)


def _equal_text_keys(letters: np.ndarray, word: np.ndarray, gram: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of what two words within one edit share if the gram at ``gram`` of ``word`` is intact.

    ``other`` is the length of the word found through its prefix.  Its letters on the
    edited side of the gram are halved; a key stands for all but one half.
    """
    count, n = letters.shape
    start = np.zeros((count, n + 1), np.uint64)  # hashes of the first letters
    for i in range(n):
        start[:, i + 1] = start[:, i] * _BASE + letters[:, i] + np.uint64(1)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE)]), dtype=np.uint64)
    right, left = other - gram - 2, gram + other - n
    kept = [  # letters kept at the start and at the end
        (gram + 2 + right // 2, 0 * gram, right >= 0), (gram + 2, right - right // 2, right >= 0),
        (left // 2, n - gram, left >= 0), (0 * gram, n - gram + left - left // 2, left >= 0)]
    keys, words = [], []
    for head, tail, valid in kept:
        valid = valid & (head + tail <= n)
        w, a, b = word[valid], head[valid], tail[valid]
        end = start[w, n] - start[w, n - b] * powers[b]
        x = (start[w, a] ^ end * _MIX_A) + (a * 1_000_003 + b * 1009 + other).astype(np.uint64) * _MIX_B
        keys.append((x ^ x >> np.uint64(29)) * _MIX_A)
        words.append(w)
    return np.concatenate(keys).view(np.int64), np.concatenate(words)


def _entries(words: DataFrame, frequencies: np.ndarray, pivots: bool) -> DataFrame:
    """key, word and n: the index entries of all prefixes, or what all pivots look for."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, letters in _by_length(batch["word"]):
                prefix, chosen = prefixes_and_pivots(letters, frequencies)
                n = letters.shape[1]
                if pivots:
                    word, gram, others = np.repeat(np.arange(len(rows)), 2), chosen.ravel(), (n - 1, n, n + 1)
                else:
                    (word, gram), others = np.nonzero(prefix), (n,)
                for other in others:
                    keys, found = _equal_text_keys(letters, word, gram, other)
                    yield pd.DataFrame({"key": keys, "word": batch["word"].to_numpy()[rows[found]],
                                        "n": batch["n"].to_numpy()[rows[found]]})

    return words.select("word", "n").mapInPandas(run, "key long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct words of at least four letters and a number ``n`` for each; it is
    evaluated three times.  Returns word, other and other_n, each pair in both directions.
    """
    frequencies = gram_frequencies(words)
    indexed = _entries(words, frequencies, pivots=False).toDF("key", "other", "other_n")
    found = (_entries(words, frequencies, pivots=True).join(indexed, "key")
             .where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)))
    both = F.array(F.struct("word", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return found.select(F.inline(both)).distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """The last word on each word's way from form to form.

    Every round doubles the steps taken.  Forms grow more frequent at each step, so ways end.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                          F.col("further").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").limit(1).count():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of a corpus under the spelling they are most likely meant to be.

    ``words`` has a row for each occurrence, in a column ``word``; nulls are ignored.  Words
    with fewer than ``least_letters`` letters or ``least_count`` occurrences are left out.
    Returns for each other word:

    * n, its occurrences, and n_near, how many words are one edit away;
    * form, the most frequent of these (of equals the first in code-point order), and
      its occurrences form_n, if they are at least ``ratio`` times ``n``; else null;
    * root, the word reached by going from form to form.
    """
    if least_letters < SHORTEST or ratio < 2:
        raise ValueError(f"words need at least {SHORTEST} letters, and forms twice the occurrences")
    counted = (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_count).checkpoint())
    best = (near_words(counted).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("_best")))
    likely = -F.col("_best.minus") >= ratio * F.col("n")
    grouped = (counted.join(best, "word", "left")
               .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                       F.when(likely, F.col("_best.other")).alias("form"),
                       F.when(likely, -F.col("_best.minus")).alias("form_n")).checkpoint())
    roots = _follow(grouped.where(F.col("form").isNotNull()))
    return (grouped.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
