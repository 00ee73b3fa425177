"""Token ids of many texts at once, with each distinct word encoded only once.

Texts of a corpus repeat their words, so Arrow cuts a batch of texts into words and
numbers the distinct ones; the tokenizer sees only words it has not met before, and
numpy puts the ids of whole texts together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LONG_WORD = 100
LETTER_BEFORE_SIGN = r"([A-Za-z0-9])([!-&(-/:-@\[-`{}~])"


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``offsets[p]`` to ``offsets[p + 1]`` of ``values``, one after another, and their offsets."""
    sizes = np.diff(offsets)[picks]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if ends.size else 0
    at = np.arange(total) + np.repeat(offsets[:-1][picks] - (ends - sizes), sizes)
    return values[at], np.concatenate([[0], ends])


class WordMemory:
    """The ids of words; ``encode`` is asked for words not met lately.

    Words are kept in two generations.  Once the younger one holds ``remember`` words it
    becomes the older one, whose words are forgotten unless they were met again.  Words of
    over ``LONG_WORD`` letters are not kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], dtype: np.dtype, remember: int = 200_000):
        self.encode, self.dtype, self.remember = encode, np.dtype(dtype), remember
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where those of each word start."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.young) > self.remember:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        missing = [w for w in distinct if w not in young]
        young.update((w, old[w]) for w in missing if w in old)
        new = [w for w in missing if w not in old]
        if new:
            young.update((w, np.array(ids, self.dtype).tobytes()) for w, ids in zip(new, self.encode(new)))
        pieces = [young[w] for w in distinct]
        for word in new:
            if len(word) > LONG_WORD:
                del young[word]
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
        return gather(np.frombuffer(b"".join(pieces), self.dtype), starts // self.dtype.itemsize,
                      coded.indices.to_numpy(zero_copy_only=False))


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and joins nothing across white space.

    Nor may it join a letter or digit to an ASCII sign other than an apostrophe.  The ids
    are those of encoding the whole text.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)

        def encode(words: list[str]) -> list[Sequence[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 2 ** 16 else "<u4")
        self.memory = WordMemory(encode, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where those of each text start."""
        # special tokens are written in lower case, so texts that may hold them keep theirs
        plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(plain)
        coded = words.flatten().dictionary_encode()
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(coded.dictionary, LETTER_BEFORE_SIGN, r"\1 \2"))
        ids, starts = self.memory.ids(parts.flatten())
        ids, starts = gather(ids, starts[parts.offsets.to_numpy()], coded.indices.to_numpy(zero_copy_only=False))
        return ids, starts[words.offsets.to_numpy()]


def text_blocks(texts: pa.Array, most_bytes: int = 8_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` with the number of their first text.

    A part holds about ``most_bytes``; a longer text is a part of its own.  Nulls
    become empty texts.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        part = texts.slice(first, last - first)
        # arrays cut from a larger one keep its offsets, so the part is copied
        yield first, pa.concat_arrays([part, part.slice(0, 0)])
        first = last
