"""Which ids of two tokenizers stand for the same text.

Both tokenizers cut a text into tokens, each a range of its bytes.  Where a token of both
ends, a group of tokens closes; inside a group, every pair of tokens whose ranges overlap
is a link.  Arrow finds them for many documents at once: it flattens the id lists, sums
byte lengths up to each token's end, joins the ends of both sides, and counts the links of
each document.  Spark adds these counts up over the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.distinct_words import LETTER_BEFORE_SIGN, WordMemory, gather, text_blocks

SPACE = "▁"
# Texts are cut before spaces, except those with a space beside other white space, of which
# both tokenizers may make one token.
_BLANK = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
WIDE_GAP = rf"^ | \z|  |{_BLANK} {_BLANK}"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups string, "
           "links array<struct<a: int, b: int, n: int>>")


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes are numbered from U+0100.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairedEncoder:
    """Encodes texts, each after a space, with a byte-level BPE (A) and a SentencePiece model (B).

    B puts the space there itself.  Special tokens have no meaning: their names are text.
    Each distinct word is encoded once, with both; in memory, B's ids follow A's and are
    numbered on from A's vocabulary.
    """

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        table = byte_level_table()
        self.a_bytes = [bytes(map(table.get, t)) if set(t) <= table.keys() else b""
                        for t in map(self.a.id_to_token, range(self.a.get_vocab_size()))]
        self.b_bytes, joined = [], []
        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size()))):
            if self.b.is_byte(i):
                self.b_bytes.append(bytes([int(piece[3:5], 16)]))
            elif self.b.is_control(i) or self.b.is_unknown(i):
                self.b_bytes.append(b"")
            else:
                self.b_bytes.append(piece.replace(SPACE, " ").encode())
                joined.append(piece)
        self.sizes = [pa.array([len(x) for x in side], pa.int64()) for side in (self.a_bytes, self.b_bytes)]
        # texts are cut before spaces, and before signs, only where no piece of B goes on
        self.at_spaces = not any(SPACE in p.lstrip(SPACE) for p in joined)
        self.at_signs = not any(re.search(LETTER_BEFORE_SIGN, p) for p in joined)
        self.signs = {c for c in map(chr, range(33, 127)) if re.match(LETTER_BEFORE_SIGN, "a" + c)}
        self.memory = WordMemory(self._encode_words, np.int32, remember=150_000)

    def _encode_words(self, words: list[str], rests: bool = True) -> list[list[int]]:
        """The ids of both sides for a space and each word.

        A word that starts with an ``a`` before a sign is the rest of a longer one, and the
        ``a`` stands for the letter before the cut.
        """
        shift, rests, out = len(self.a_bytes), rests and self.at_signs, []
        a_ids = self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        for word, a, b in zip(words, a_ids, self.b.encode(words, num_threads=1)):
            known = 1 if rests and word[:1] == "a" and word[1:2] in self.signs else 0
            out.append(a.ids[known:] + [i + shift for i in b[known:]])
        return out

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """The ids of both sides, a list for each text.

        Empty texts, and those that either side's ids don't give back, have none.
        """
        whole = np.full(len(texts), True)
        if self.at_spaces:
            whole = pc.match_substring_regex(texts, WIDE_GAP).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        coded = words.flatten().dictionary_encode()
        cut = pc.replace_substring_regex(coded.dictionary, LETTER_BEFORE_SIGN, r"\1 a\2") if self.at_signs else coded.dictionary
        parts = pc.split_pattern(cut, " ")
        ids, starts = self.memory.ids(parts.flatten())
        ids, starts = gather(ids, starts[parts.offsets.to_numpy()], coded.indices.to_numpy(zero_copy_only=False))
        starts = starts[words.offsets.to_numpy()]
        uncut = self._encode_words(texts.filter(pa.array(whole)).to_pylist(), rests=False)
        ids = np.concatenate([ids, *[np.array(x, np.int32) for x in uncut]])
        starts = np.concatenate([starts, starts[-1] + np.cumsum([len(x) for x in uncut], dtype=np.int64)])
        order = np.argsort(np.concatenate([np.flatnonzero(~whole), np.flatnonzero(whole)]), kind="stable")
        ids, starts = gather(ids, starts, order)

        # ids that stand for other bytes than the text's (a space for U+2581, nothing for what
        # is unknown) always stand for fewer, so the lengths tell which texts they give back
        in_b = ids >= len(self.a_bytes)
        wanted = pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1
        valid, sides = wanted > 1, []
        for chosen, shift, lengths in ((~in_b, 0, self.sizes[0]), (in_b, len(self.a_bytes), self.sizes[1])):
            side, bounds = ids[chosen] - shift, np.concatenate([[0], np.cumsum(chosen)])[starts]
            total = np.concatenate([[0], np.cumsum(lengths.to_numpy()[side])])
            valid = valid & (np.diff(total[bounds]) == wanted)
            sides.append((side, np.diff(bounds)))
        return [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts * valid)]).astype(np.int32),
                                         side[np.repeat(valid, counts)]) for side, counts in sides]


@lru_cache(maxsize=2)
def _encoder(a_path: str, b_path: str) -> PairedEncoder:
    return PairedEncoder(a_path, b_path)


def _token_ends(ids: pa.ListArray, sizes: pa.Array, side: str) -> pa.Table:
    """A row for each token: its id, and the document and byte where it ends, as one number."""
    doc, flat = pc.list_parent_indices(ids), pc.list_flatten(ids)
    total = pc.cumulative_sum(pc.take(sizes, flat)).to_numpy()
    before = np.concatenate([[0], total])[ids.offsets.to_numpy()[:-1]]
    doc = doc.to_numpy()
    return pa.table({"at": doc.astype(np.int64) << 40 | total - before[doc], side: flat})


def _join_lists(starts: np.ndarray, values: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values), separator)


def align_ids(a: pa.ListArray, b: pa.ListArray, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Table:
    """n_a, n_b, n_groups, groups and links of every document.

    ``a`` and ``b`` are its ids on both sides, which must stand for the same bytes; the
    sizes are the bytes of each id.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``.
    """
    # the ends of both sides cut a document into stretches, and each stretch is a link: that of
    # the two tokens which end there or next
    ends = (_token_ends(a, a_sizes, "a").join(_token_ends(b, b_sizes, "b"), "at", join_type="full outer", use_threads=False)
            .sort_by("at").combine_chunks())
    in_a, in_b = [pc.is_valid(ends[c]).to_numpy() for c in "ab"]
    closes = np.flatnonzero(in_a & in_b)
    doc = ends["at"].to_numpy() >> 40
    links = pa.table({"doc": doc, "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])})
    counts = (links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")])
              .sort_by("doc").combine_chunks())
    documents = np.arange(len(a) + 1)

    sides = [_join_lists(np.concatenate([[0], np.cumsum(there)[closes]]), pc.list_flatten(ids).cast(pa.string()), ",")
             for there, ids in ((in_a, a), (in_b, b))]
    group_starts = np.searchsorted(doc[closes], documents)
    groups = _join_lists(group_starts, pc.binary_join_element_wise(*sides, "|"), ";")
    pairs = pa.StructArray.from_arrays([counts[c].cast(pa.int32()).combine_chunks() for c in ("a", "b", "count_all")],
                                       names=["a", "b", "n"])
    link_starts = np.searchsorted(counts["doc"].to_numpy(), documents).astype(np.int32)
    return pa.table({"n_a": pc.list_value_length(a).cast(pa.int64()), "n_b": pc.list_value_length(b).cast(pa.int64()),
                     "n_groups": np.diff(group_starts), "groups": groups,
                     "links": pa.ListArray.from_arrays(pa.array(link_starts), pairs)})


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the ids of two tokenizers in every text.

    ``docs`` has doc_id and text; other columns are ignored.  ``a_path`` is a byte-level BPE
    of the tokenizers library, which reads a space before each text, ``b_path`` a
    SentencePiece model.  Returns for each row doc_id, the numbers of ids and groups, the
    groups as text, and ``links``: each linked pair of ids with how often it is linked there.
    Null and empty texts have no ids, nor have texts that the ids of either side don't give
    back, such as those with the character U+2581.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(a_path, b_path)
        for batch in batches:
            for first, texts in text_blocks(batch.column("text"), 1_000_000):
                aligned = align_ids(*encoder.encode(texts), *encoder.sizes)
                ids = batch.column("doc_id").slice(first, len(texts))
                yield from aligned.add_column(0, "doc_id", ids).combine_chunks().to_batches()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus, and whether no other id is linked more to its ``b``."""
    totals = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    return totals.join(best, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("is_best"))


def rate_alignments(aligned: DataFrame, row_column: str) -> DataFrame:
    """Add to each row n_links, n_best (those that are the best for their ``b``) and count_sum (of their totals).

    ``row_column`` must tell all rows apart, and ``aligned`` must be stored: it is read three times.
    """
    rated = (aligned.select(row_column, F.inline("links")).join(count_links(aligned), ["a", "b"]).groupBy(row_column)
             .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("n") * F.col("total")).alias("count_sum")))
    added = ["n_links", "n_best", "count_sum"]
    return (aligned.drop("links", *added).join(rated, row_column, "left")
            .withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in added}))
