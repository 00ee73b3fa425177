"""SentencePiece BPE encoding by backtracking, and decoding.

An encoding is right exactly if merging the text of any two neighbouring pieces
again gives those two pieces.  So the encoder takes the longest piece at each
position, found by an Aho-Corasick automaton over the vocabulary, checks it against
the piece before it, tries shorter ones, and steps back where none fits; a bitfield
remembers positions from which no piece fits, so no position is left twice.  Time is
linear in the text, also for long texts without a space.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
ROWS_AT_ONCE = 512
_SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")

# every byte that is no part of a character becomes one replacement character
codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceBpe:
    """A BPE model with byte fallback and without text normalisation.

    Each distinct word is encoded once and remembered, up to ``remember`` words; a full
    memory is emptied.
    """

    def __init__(self, model_path: str, remember: int = 400_000):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        kinds, rules = sentencepiece_model_pb2.ModelProto.SentencePiece, model.normalizer_spec
        if (model.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE
                or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError("only plain BPE models with byte fallback and no normalisation are supported")
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.ids = normal
        self.scores = {p: model.pieces[i].score for p, i in normal.items()}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.byte_values = set(self.byte_ids.values())
        self.automaton = ahocorasick.Automaton()
        for piece in normal:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in normal), p[:1])
                        for p in normal if len(p) > 1}
        # text can be cut before spaces unless some piece goes on across them
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in normal)
        self.surface = [b""] * len(model.pieces)
        for piece, i in normal.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.surface[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        self.fits = lru_cache(maxsize=100_000)(self._fits)
        self.remember, self.words = remember, {}

    def merge(self, text: str) -> list[str]:
        """Merge characters by the model's rule: the best-scored pair first, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while True:
            found = [(-scores[p], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are marked already; unknown characters stay alone."""
        longest = [1] * len(text)
        for end, n in self.automaton.iter(text):
            longest[end - n + 1] = n  # the matches of one start come in ascending length
        out: list[str] = []
        at, failed, shorter, fits = 0, 0, self.shorter, self.fits
        piece = text[:longest[0]]
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (not out or fits(out[-1], piece)):
                out.append(piece)
                if end == len(text):
                    return out
                at, piece = end, text[end:end + longest[end]]
                continue
            while len(piece) == 1:  # nothing fits here: go back and shorten the piece before
                failed |= 1 << at
                if not out:
                    raise ValueError("the vocabulary gives this text no encoding")
                piece = out.pop()
                at -= len(piece)
            piece = shorter[piece]

    def _encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed as little-endian 32-bit integers."""
        if not text:
            return b""
        # a space goes before the text, so each word below stands for a space and the word
        if not self.cuts:
            words = [text.replace(" ", SPACE)]
        elif text[0] == " " or "  " in text or SPACE in text:
            marked = SPACE + text.replace(" ", SPACE)
            words = [word[1:] for word in _SPACED_WORD.findall(marked)]
        else:
            words = text.split(" ")
        known = self.words
        new = [w for w in set(words) if w not in known]
        if len(known) + len(new) > self.remember:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self._encode_word(SPACE + word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; the space that encoding puts first is taken off."""
        data = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        if first not in self.byte_values:
            data = data.removeprefix(b" ")
        return data.decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def _model(model_path: str) -> PieceBpe:
    return PieceBpe(model_path)


def _with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    names = {name.lower() for name in added}
    kept = [i for i, c in enumerate(batch.schema.names) if c.lower() not in names]
    return pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *added.values()],
                                      [*[batch.schema.names[i] for i in kept], *added])


def _map_column(df: DataFrame, source: str, added: dict[str, DataType], convert) -> DataFrame:
    """Add columns made from ``source`` some rows at a time; existing ones of these names are replaced."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                yield _with_columns(part, dict(zip(added, convert(part.column(part.schema.names.index(source))))))

    names = {name.lower() for name in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    return df.mapInArrow(run, StructType([*kept, *[StructField(name, kind) for name, kind in added.items()]]))


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids",
                  decoded_column: str | None = None) -> DataFrame:
    """Add the ids of every whole text as an array of ints; null and empty texts have none.

    With ``decoded_column``, the text that these ids stand for is added in the same pass.
    Other columns stay; those named like an added one are replaced.
    """
    def convert(texts: pa.Array) -> list[pa.Array]:
        model = _model(model_path)
        ids = [model.encode(t or "") for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        arrays = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))]
        if decoded_column:
            arrays.append(pa.array([model.decode(np.frombuffer(x, "<i4").tolist()) for x in ids], pa.string()))
        return arrays

    added = {ids_column: ArrayType(IntegerType())} | ({decoded_column: StringType()} if decoded_column else {})
    return _map_column(docs, text_column, added, convert)


def decode_pieces(encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that the ids of every row stand for; null ids give an empty text."""
    def convert(ids: pa.Array) -> list[pa.Array]:
        model = _model(model_path)
        return [pa.array([model.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [])
                          for x in ids], pa.string())]

    return _map_column(encoded, ids_column, {text_column: StringType()}, convert)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, number of ids, and SHA-256 of the ids (decimal, comma-separated) and of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
