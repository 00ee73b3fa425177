"""Toxicity by a small recurrent network that reads texts in overlapping windows.

A word is the sum of what is known about it as a whole (an embedding of its hash) and
about its characters (the mean embedding of its character n-grams, repeated ones each time), so unseen forms of
known words are recognised.  A gated recurrent layer reads each window in both
directions, attention weighs its positions, and a linear unit scores it.  A document is
as toxic as its worst window, corrected for the number of windows.  Training and scoring
use numpy only.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STEP = 32, 24
TABLE, WIDTH, HIDDEN = 1 << 14, 8, 8
_WORD = re.compile(r"[^\W_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _crc_table() -> np.ndarray:
    """CRC-32 (reflected polynomial 0xEDB88320) of every single byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def word_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table rows of words, those of their character n-grams (3 to 6, with word ends), and where each word's start.

    The n-grams of all words are hashed together: each step adds one more character to
    the hashes that begin at every character.
    """
    marked = [f"^{w}$" for w in words]
    data = np.frombuffer("".join(marked).encode(), np.uint8)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters
    width = np.diff(np.append(at, len(data)))
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.repeat(np.cumsum(sizes), sizes)
    first, crc = np.arange(len(at)), np.full(len(at), 0xFFFFFFFF, np.uint32)
    grams = np.full((len(at), 4), -1, np.int32)
    for k in range(6):
        inside = first + k < ends[first]
        first, crc = first[inside], crc[inside]
        for byte in range(4):
            there = width[first + k] > byte
            if not there.any():
                break
            crc[there] = _CRC[(crc[there] ^ data[at[first[there] + k] + byte]) & 0xFF] ^ crc[there] >> 8
        if k >= 2:
            grams[first, k - 2] = ~crc % TABLE
    counts = (grams >= 0).sum(axis=1)
    starts = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
    rows = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32, len(words)) % TABLE
    return rows, grams[grams >= 0], starts


def window_starts(words: int) -> np.ndarray:
    """Starts of windows that cover all words; a short text has one window."""
    return np.arange(0, max(1, words - (WINDOW - STEP)), STEP)


class ToxicityNetwork:
    def __init__(self, seed: int = 11):
        r = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return (r.standard_normal(shape) * scale).astype(np.float32)

        self.p = {
            "word": start(TABLE, WIDTH, scale=0.1), "gram": start(TABLE, WIDTH, scale=0.3),
            "inp": start(2, 2 * WIDTH, 3 * HIDDEN, scale=0.4), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "rec": start(2, HIDDEN, 3 * HIDDEN, scale=0.3), "att": start(2 * HIDDEN, scale=0.3),
            "out": start(2 * HIDDEN, scale=0.3), "shift": np.zeros(1, np.float32)}
        self.final = np.array([1.0, 0.0, 0.0])  # weights of the worst window, of the log number of windows, constant
        self._words: dict[str, int] = {}
        self._inputs = np.zeros((0, 2, 3 * HIDDEN), np.float32)

    def __getstate__(self) -> dict:
        return {"p": self.p, "final": self.final, "_words": {}, "_inputs": np.zeros((0, 2, 3 * HIDDEN), np.float32)}

    # words to inputs
    def represent(self, rows: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        means = np.add.reduceat(self.p["gram"][grams], starts[:-1], axis=0) / np.diff(starts)[:, None]
        return np.concatenate([self.p["word"][rows], means], axis=1).astype(np.float32)

    def _gate_inputs(self, words: list[str], at_once: int = 10_000) -> np.ndarray:
        """What each word adds to the gates, in both directions."""
        parts = [np.einsum("ni,dio->ndo", self.represent(*word_codes(words[i:i + at_once])), self.p["inp"])
                 for i in range(0, len(words), at_once)]
        return np.concatenate(parts) if parts else self._inputs[:0]

    # windows to scores; ``x`` are the gates' inputs (2, windows, WINDOW, 3 * HIDDEN), the second read backwards
    def _run(self, x: np.ndarray, there: np.ndarray, keep: bool = False):
        h = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((2, x.shape[1], WINDOW, HIDDEN), np.float32), []
        for t in range(WINDOW):
            u = h @ self.p["rec"]
            gates = _sigmoid(x[:, :, t, :2 * HIDDEN] + u[..., :2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[:, :, t, 2 * HIDDEN:] + r * u[..., 2 * HIDDEN:])
            if keep:
                steps.append((h, z, r, new, u[..., 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[:, :, t] = h
        both = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        weight = np.where(there, both @ self.p["att"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, both)
        return pooled @ self.p["out"] + self.p["shift"], (steps, both, weight, pooled)

    def gradients(self, codes: tuple[np.ndarray, np.ndarray, np.ndarray], windows: np.ndarray,
                  labels: np.ndarray) -> tuple[float, dict]:
        """Mean log loss of windows (numbers of words in ``codes``, -1 for no word) and its gradients."""
        p, there = self.p, windows >= 0
        rows = self.represent(*codes)
        v = np.where(there[..., None], rows[windows], 0)
        v = np.stack([v, v[:, ::-1]])
        x = np.einsum("dbti,dio->dbto", v, p["inp"]) + p["bias"][:, None]
        logit, (steps, both, weight, pooled) = self._run(x, there, keep=True)
        loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
        d = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled.T @ d, "shift": np.array([d.sum()])}
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("bh,bth->bt", d_pooled, both)
        d_raw = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        g["att"] = np.einsum("bt,bth->h", d_raw, both)
        d_both = weight[..., None] * d_pooled[:, None] + d_raw[..., None] * p["att"]
        d_states = np.stack([d_both[..., :HIDDEN], d_both[:, ::-1, HIDDEN:]])
        d_x, d_h, g["rec"] = np.empty_like(x), np.zeros_like(steps[0][0]), np.zeros_like(p["rec"])
        for t in reversed(range(WINDOW)):
            h, z, r, new, u = steps[t]
            d_h = d_h + d_states[:, :, t]
            d_new = d_h * (1 - z) * (1 - new ** 2)
            d_z = d_h * (h - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_x[:, :, t] = np.concatenate([d_z, d_r, d_new], axis=2)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=2)
            g["rec"] += h.transpose(0, 2, 1) @ d_u
            d_h = d_h * z + d_u @ p["rec"].transpose(0, 2, 1)
        g["bias"] = d_x.sum(axis=(1, 2))[:, None]
        g["inp"] = np.einsum("dbti,dbto->dio", v, d_x)
        d_v = np.einsum("dbto,dio->dbti", d_x, p["inp"])
        d_v = d_v[0] + d_v[1][:, ::-1]
        d_rows = np.zeros_like(rows)
        np.add.at(d_rows, windows[there], d_v[there])
        g["word"], g["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(g["word"], codes[0], d_rows[:, :WIDTH])
        sizes = np.diff(codes[2])
        np.add.at(g["gram"], codes[1], np.repeat(d_rows[:, WIDTH:] / sizes[:, None], sizes, axis=0))
        return loss, g

    # scoring
    def _numbers(self, words: list[str]) -> np.ndarray:
        """Row numbers of words in the remembered inputs."""
        known = self._words
        new = [w for w in dict.fromkeys(words) if w not in known]
        if len(known) + len(new) > 250_000:
            known.clear()
            self._inputs, new = self._inputs[:0], list(dict.fromkeys(words))
        if new:
            x = self._gate_inputs(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            if len(known) > len(self._inputs):
                grown = np.zeros((max(2 * len(self._inputs), len(known), 4096), 2, 3 * HIDDEN), np.float32)
                grown[:len(known) - len(new)] = self._inputs[:len(known) - len(new)]
                self._inputs = grown
            self._inputs[len(known) - len(new):len(known)] = x
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def window_scores(self, text: str) -> np.ndarray:
        """The score of every overlapping window of a whole text."""
        words = _WORD.findall(text.lower())
        scores = []
        starts = window_starts(len(words))
        for i in range(0, len(starts), 512):
            first, last = starts[i], starts[min(i + 512, len(starts)) - 1] + WINDOW
            numbers = np.full(last - first, -1)
            part = words[first:last]
            if part:
                numbers[:len(part)] = self._numbers(part)
            scores.append(self._score(np.lib.stride_tricks.sliding_window_view(numbers, WINDOW)[::STEP]))
        return np.concatenate(scores)

    def _score(self, windows: np.ndarray) -> np.ndarray:
        there = windows >= 0
        if not len(self._inputs):
            return np.repeat(self.p["shift"], len(windows))
        x = np.where(there[..., None, None], self._inputs[windows], 0).transpose(2, 0, 1, 3)
        x = np.stack([x[0], x[1][:, ::-1]]) + self.p["bias"][:, None]
        return self._run(x, there)[0]

    def _evidence(self, scores: np.ndarray) -> np.ndarray:
        return np.array([scores.max(), np.log(len(scores)), 1.0])

    def score_texts(self, texts: list[str], words_at_once: int = 20_000) -> np.ndarray:
        """The toxicity of whole texts; the words and windows of several texts are read together."""
        out, held, waiting = [], [], 0

        def flush() -> None:
            if not held:
                return
            numbers, at, windows = self._numbers([w for words in held for w in words]), 0, []
            for words in held:
                padded = np.full(window_starts(len(words))[-1] + WINDOW, -1)
                padded[:len(words)] = numbers[at:at + len(words)]
                windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP])
                at += len(words)
            scores = np.split(self._score(np.concatenate(windows)), np.cumsum([len(w) for w in windows])[:-1])
            out.extend(self._evidence(s) @ self.final for s in scores)
            held.clear()

        for text in texts:
            words = _WORD.findall((text or "").lower())
            if waiting + len(words) > words_at_once:
                flush()
                waiting = 0
            if len(words) > words_at_once:
                out.append(self._evidence(self.window_scores(text)) @ self.final)
            else:
                held.append(words)
                waiting += len(words)
        flush()
        return _sigmoid(np.array(out))

    # training
    def fit(self, rows: list[tuple[str, int]], rounds: int = 5, steps: int = 80, batch: int = 128,
            rate: float = 0.01, seed: int = 5) -> "ToxicityNetwork":
        """Learn from whole texts with labels 0 and 1.

        Labels are of texts, not windows, so training alternates: the worst window of each
        text under the current network stands for the text, beside a random one of a clean
        text.  At first the windows are random.  With one kind of label only, the network
        stays as it is and every score is that label's share.
        """
        labels = np.array([y for _, y in rows], np.float32)
        if not labels.size or labels.min() == labels.max():
            self.final = np.array([0.0, 0.0, 0.0 if not labels.size else 6.0 * (2 * labels[0] - 1)])
            return self
        r, moments, t = np.random.default_rng(seed), {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}, 0
        number: dict[str, int] = {}
        windows = []
        for text, _ in rows:
            words = [number.setdefault(w, len(number)) for w in _WORD.findall(text.lower())]
            ids = np.full(window_starts(len(words))[-1] + WINDOW, -1, np.int32)
            ids[:len(words)] = words
            windows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STEP])
        vocabulary = list(number)
        del number
        sides = [np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)]
        worst = None
        for _ in range(rounds):
            for _ in range(steps):
                picked = np.concatenate([r.choice(side, batch // 2) for side in sides])
                chosen = np.stack([windows[i][worst[i] if worst is not None and (labels[i] or k % 2) else
                                              r.integers(len(windows[i]))] for k, i in enumerate(picked)])
                used, flat = np.unique(chosen, return_inverse=True)
                gap = int(used[0] == -1)
                if len(used) == gap:
                    continue
                _, g = self.gradients(word_codes([vocabulary[i] for i in used[gap:]]), flat.reshape(chosen.shape) - gap,
                                      labels[picked])
                t += 1
                for k, value in self.p.items():
                    m, v = moments[k]
                    m += 0.1 * (g[k] - m)
                    v += 0.01 * (g[k] ** 2 - v)
                    value -= (rate * m / (1 - 0.9 ** t) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-6)).astype(np.float32)
            self._inputs = self._gate_inputs(vocabulary)
            scores = [np.concatenate([self._score(w[i:i + 512]) for i in range(0, len(w), 512)]) for w in windows]
            worst = [int(s.argmax()) for s in scores]
        self._words, self._inputs = {}, self._inputs[:0]
        self._calibrate(np.array([self._evidence(s) for s in scores]), labels)
        return self

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit the final weights by Newton steps on the log loss, lightly held to small values."""
        w = np.zeros(3)
        for _ in range(30):
            q = _sigmoid(x @ w)
            hessian = (x * (q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(3)
            w -= np.linalg.solve(hessian, x.T @ (q - y) + 0.1 * w)
        self.final = w


def score_toxicity(docs: DataFrame, model: ToxicityNetwork, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, from all windows of the whole text.

    Null and empty texts are one window without words.  A column named ``score_column``
    is replaced; the others stay.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score_texts(texts.tolist()), dtype="float64")

    return docs.withColumn(score_column, F.pandas_udf(score, "double")(F.col(text_column)))
