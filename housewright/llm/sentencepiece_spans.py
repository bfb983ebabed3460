"""SentencePiece encoding that maps every piece back to the bytes it came from."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
# Texts encoded at once, and their characters: bounds the token lists held in Python.
_TEXTS, _CHARS = 256, 1 << 20


class CharacterMap:
    """The compiled character map of a model: which source strings become which others.

    It is a double-array trie, a list of 32-bit units, followed by zero-ended
    replacements; the value at the end of a source string is the place of its
    replacement.  An empty map changes nothing.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        heads = bytes(b for b in range(256) if self.units and self._step(self._children(0), b) is not None)
        self.heads = re.compile(b"[" + re.escape(heads) + b"]") if heads else None

    def _children(self, place: int) -> int:
        unit = self.units[place]
        return place ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, place: int, byte: int) -> int | None:
        place ^= byte
        return place if place < len(self.units) and self.units[place] & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest source string at ``start``."""
        found, place = None, self._children(0)
        for i in range(start, len(data)):
            if (node := self._step(place, data[i])) is None:
                break
            place = self._children(node)
            if self.units[node] >> 8 & 1:
                at = self.units[place] & 0x7FFFFFFF
                found = i + 1 - start, self.replacements[at : self.replacements.index(0, at)]
        return found

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """``data`` with longest source strings replaced, and the source byte of each byte of the result."""
        if not self.heads:
            return data, np.arange(len(data))
        out, source, at = [], [], 0
        while head := self.heads.search(data, at):
            start = head.start()
            match = self.longest(data, start)
            length, text = match or (1, data[start : start + 1])
            out += data[at:start], text
            source += np.arange(at, start), np.full(len(text), start)
            at = start + length
        out.append(data[at:])
        source.append(np.arange(at, len(data)))
        return b"".join(out), np.concatenate(source)


class SpanEncoder:
    """A SentencePiece model with byte fallback, and the normalisation it starts with."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.pieces = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.pieces.serialized_model_proto())
        rules = model.normalizer_spec
        if rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces) or not self.pieces.is_byte(
            self.pieces.piece_to_id("<0x00>")
        ):
            raise ValueError("needs a model with byte fallback and a leading space that keeps white space")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.lengths = np.array(
            [1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode()) for p in model.pieces]
        )

    def source_bytes(self, text: str) -> np.ndarray:
        """For each byte of the normalised text, the byte of ``text`` it comes from, then the end."""
        data = text.encode()
        if not data:
            return np.zeros(1, np.int64)
        normal, source = self.map.apply(data)
        # A space becomes the three bytes of the visible space; one more stands before the text.
        repeats = np.where(np.frombuffer(normal, np.uint8) == 0x20, 3, 1)
        return np.concatenate([np.zeros(3, np.int64), np.repeat(source, repeats), [len(data)]])

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where in the bytes of ``text`` the part that each piece stands for ends, and the next one's starts."""
        source, ends = self.source_bytes(text), np.cumsum(self.lengths[ids])
        if ends[-1] != len(source) - 1:
            raise ValueError("the pieces don't cover the normalised text")
        return source[ends]


@cache
def _encoder(path: str) -> SpanEncoder:
    return SpanEncoder(path)


def _encode(model: str):
    kinds = {"n_tokens": pa.int64(), "ids": pa.binary(), "ends": pa.binary(), "decoded": pa.string()}

    @F.arrow_udf("n_tokens bigint, ids binary, ends binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for group in _groups(batches):
            tokens, rows = encoder.pieces.encode(group, add_bos=True, add_eos=True, num_threads=1), []
            for text, ids, decoded in zip(group, tokens, encoder.pieces.decode(tokens), strict=True):
                ids = np.array(ids, "<u4")
                rows.append((len(ids), ids.tobytes(), encoder.ends(text, ids).astype("<u4").tobytes(), decoded))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
            yield pa.StructArray.from_arrays(columns, list(kinds))

    return encode


def _groups(batches: Iterable[pa.Array]) -> Iterator[list[str]]:
    for texts in batches:
        group, chars = [], 0
        for text in texts:
            text = text.as_py() or ""
            if group and (len(group) == _TEXTS or chars + len(text) > _CHARS):
                yield group
                group, chars = [], 0
            group.append(text)
            chars += len(text)
        if group:
            yield group


def encode_with_spans(text: str | Column, model: str | None = None) -> Column:
    """Encode whole texts (null: empty) with begin and end markers, and decode them again.

    A struct of ``n_tokens``, ``decoded`` and two packed arrays of little-endian
    unsigned 32-bit integers: the piece ``ids``, and where in the text's UTF-8
    bytes each piece's part ``ends``.  The next piece's part starts there, and the
    first one's at 0, so together they cover the text.  ``model`` is a file that
    every executor can open, by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    return _encode(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))(text)


def token_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded text."""
    rows = docs.select("doc_id", encode_with_spans("text", model).alias("t"))
    return rows.select(
        "doc_id", "t.n_tokens", F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
