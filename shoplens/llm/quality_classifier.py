"""Document quality by logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep most
weights at zero, and a document's score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
REPEATED = zlib.crc32(b"<same word again>")


class _Hashes(dict):
    """Hashes of words, remembered up to a number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 150_000:
            self.clear()
        value = self[word] = zlib.crc32(word.lower().encode())
        return value


_hashes = _Hashes()


def ngram_features(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text's words and word pairs, and their values, of length 1 in all.

    Words are runs of letters and digits, in lower case, or of other signs.  A word that
    follows itself counts as one fixed word, so repetition looks alike in any language.
    Feature 0 is constant; an empty text has no other.
    """
    words = _TOKEN.findall(text or "")
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    again = np.concatenate([[False], h[1:] == h[:-1]])[:h.size]
    second = np.where(again, np.uint64(REPEATED), h)
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + second[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([second * np.uint64(0x9E3779B97F4A7C15), pairs]) >> np.uint64(64 - bits)
    index, counts = np.unique(mixed, return_counts=True)
    values = counts / max(1.0, float(np.sqrt((counts.astype(np.float64) ** 2).sum())))
    return np.concatenate([[0], index.astype(np.int64) + 1]), np.concatenate([[1.0], values])


class FtrlClassifier:
    """Logistic regression whose weights follow the regularised leader, coordinate by coordinate."""

    def __init__(self, bits: int = 20, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.bits, self.rate, self.smooth, self.l1, self.l2 = bits, rate, smooth, l1, l2
        self.z = np.zeros(2 ** bits + 1)
        self.n = np.zeros(2 ** bits + 1)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(index)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        n = self.n[index]
        self.z[index] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.rate * w
        self.n[index] = n + gradient ** 2

    def fit(self, rows: list[tuple[str, int]], passes: int = 5, seed: int = 7) -> "FtrlClassifier":
        features = [(*ngram_features(text, self.bits), label) for text, label in rows]
        order = np.random.default_rng(seed)
        for _ in range(passes):
            for i in order.permutation(len(features)):
                self.learn(*features[i])
        return self


def score_quality(docs: DataFrame, model: FtrlClassifier, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability of good quality, from the whole text.

    Null and empty texts get the score of the constant alone.  An untrained model scores
    0.5.  A column named ``score_column`` is replaced; the others stay.
    """
    weights = model.weights()
    used = np.flatnonzero(weights)
    sparse, bits = (used, weights[used]), model.bits  # tasks receive the weights that are not zero

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = np.zeros(2 ** bits + 1)
        w[sparse[0]] = sparse[1]
        for texts in batches:
            logits = np.zeros(len(texts))
            for i, text in enumerate(texts):
                index, values = ngram_features(text, bits)
                logits[i] = w[index] @ values
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    return docs.withColumn(score_column, F.pandas_udf(score, "double")(F.col(text_column)))
