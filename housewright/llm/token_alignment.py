"""Which tokens of one tokenizer stand for which of another, counted over a whole corpus.

Two tokenizers cut a text at different places.  Where both cut, groups of tokens
with equal bytes begin and end.  Most groups are one token on either side, and a
table of tokens with equal bytes, made once from the vocabularies, already says
which: they are only counted, in one vector as long as the vocabulary.  Just the
other groups' last tokens are counted as pairs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from housewright.llm.tables import store

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Splits a text into the parts that byte-level merges stay within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary.  ``bytes[i]`` is what token ``i`` stands for."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        byte, special = _byte_of_character(), {token["content"] for token in model["added_tokens"]}
        words = {word: i for word, i in model["model"]["vocab"].items() if word not in special}
        ranks = {bytes(byte[c] for c in word): i for word, i in words.items()}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        order = [words[word] for word in merged]
        if order != sorted(order):
            raise ValueError("needs a vocabulary in the order of its merges")
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.bytes[i] = word
        self._encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        return self._encode(" " + text)


class PieceTokens:
    """A SentencePiece vocabulary that puts a space before every text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._pieces = SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self._pieces.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        if self._pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self._pieces.is_control(i) or self._pieces.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._pieces.encode(text)


@dataclass
class Groups:
    """Where the groups of one text end: positions of their last tokens on either side."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


class Aligner:
    """Two vocabularies, with ``same[a]``, the second one's token of the same bytes as ``a`` (or -1)."""

    def __init__(self, byte_model: str, piece_model: str):
        self.a, self.b = ByteTokens(byte_model), PieceTokens(piece_model)
        self.lengths_a, self.lengths_b = (np.array([len(word) for word in side.bytes]) for side in (self.a, self.b))
        # Of pieces with equal bytes the last counts, as bytes written out precede the pieces themselves.
        piece = {word: i for i, word in enumerate(self.b.bytes) if word}
        self.same = np.array([piece.get(word, -1) for word in self.a.bytes])
        self.kind = np.dtype("<u2" if max(len(self.a.bytes), len(self.b.bytes)) <= 1 << 16 else "<u4")
        self._labels = [
            np.array([f"{i}{sign}" for i in range(len(side.bytes))], "S")
            for side, sign in ((self.a, ","), (self.a, "|"), (self.b, ","), (self.b, ";"))
        ]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed tokens of both sides, or none if either doesn't give back the text."""
        if not text:
            return b"", b""
        a, b, data = self.a.encode(text), self.b.encode(text), b" " + text.encode()
        if b"".join([self.a.bytes[i] for i in a]) != data or b"".join([self.b.bytes[i] for i in b]) != data:
            return b"", b""
        return np.array(a, self.kind).tobytes(), np.array(b, self.kind).tobytes()

    def groups(self, a: bytes, b: bytes) -> Groups:
        a, b = (np.frombuffer(side, self.kind).astype(np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a) if len(a) else at
        return Groups(a, b, last_a, at[last_a])

    def links(self, groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens that end together, and whether both are a whole group and ``same`` tells them."""
        a, b = groups.a[groups.last_a], groups.b[groups.last_b]
        alone = (np.diff(groups.last_a, prepend=-1) == 1) & (np.diff(groups.last_b, prepend=-1) == 1)
        return a, b, alone & (self.same[a] == b)

    def text(self, groups: Groups) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        inner_a, last_a, inner_b, last_b = self._labels
        own = [np.arange(len(side)) for side in (groups.a, groups.b)]
        group_a, group_b = (np.searchsorted(last, i) for last, i in zip((groups.last_a, groups.last_b), own, strict=True))
        out = np.empty(len(groups.a) + len(groups.b), max(table.dtype for table in self._labels))
        before = np.concatenate([[0], groups.last_b + 1])
        out[own[0] + before[group_a]] = np.where(groups.last_a[group_a] == own[0], last_a[groups.a], inner_a[groups.a])
        out[own[1] + groups.last_a[group_b] + 1] = np.where(groups.last_b[group_b] == own[1], last_b[groups.b], inner_b[groups.b])
        return out.tobytes().replace(b"\0", b"")[:-1].decode()


@cache
def _aligner(models: tuple[str, str]) -> Aligner:
    return Aligner(*models)


def _models(byte_model: str | None, piece_model: str | None) -> tuple[str, str]:
    given = (byte_model, BYTE_MODEL), (piece_model, PIECE_MODEL)
    return tuple(path or os.path.join(os.environ["TOKENIZER_DIR"], name) for path, name in given)


def _encode(models: tuple[str, str]):
    @F.arrow_udf(StructType([StructField("a", BinaryType()), StructField("b", BinaryType())]))
    def encode(texts: pa.Array) -> pa.Array:
        a, b = zip(*(_aligner(models).encode(text.as_py()) for text in texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    return encode


def _pack(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a << 32 | b


def _count(models: tuple[str, str]):
    names = ["a", "b", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(models)
        alone = np.zeros(len(aligner.same), np.int64)
        for batch in batches:
            pairs = [np.zeros(0, np.int64)]
            for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                a, b, same = aligner.links(aligner.groups(a, b))
                alone += np.bincount(a[same], minlength=len(alone))
                pairs.append(_pack(a[~same], b[~same]))
            pairs, n = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], names)
        a = np.flatnonzero(alone)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()), pa.array(alone[a])], names)

    return count


def count_links(tokens: DataFrame, models: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """How often tokens end together: ``a``, ``n`` for whole groups of equal bytes, and ``a``, ``b``, ``n`` for all others.

    Both tables are bounded by the vocabularies, whatever the corpus: of two
    tokens that end together one ends with the other, so there are no more
    pairs than the vocabularies have bytes.
    """
    tallies = store(tokens.select("tokens.a", "tokens.b").mapInArrow(_count(models), "a bigint, b bigint, n bigint"), "link_tallies")
    total = F.sum("n").alias("n")
    return tallies.where("b is null").groupBy("a").agg(total), tallies.where("b is not null").groupBy("a", "b").agg(total)


@dataclass
class LinkCounts:
    """Counts of all links, and the highest of each second-side token."""

    alone: np.ndarray
    pairs: np.ndarray
    n: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, alone: pa.Table, pairs: pa.Table, aligner: Aligner) -> LinkCounts:
        counts = np.zeros(len(aligner.same), np.int64)
        counts[alone["a"].to_numpy()] = alone["n"].to_numpy()
        codes, n = _pack(pairs["a"].to_numpy(), pairs["b"].to_numpy()), pairs["n"].to_numpy()
        best, known = np.zeros(len(aligner.b.bytes), np.int64), aligner.same >= 0
        np.maximum.at(best, aligner.same[known], counts[known])
        np.maximum.at(best, codes & 0xFFFFFFFF, n)
        order = np.argsort(codes)
        return cls(counts, codes[order], n[order], best)

    def of_links(self, a: np.ndarray, b: np.ndarray, same: np.ndarray) -> np.ndarray:
        counts = self.alone[a]
        counts[~same] = self.n[np.searchsorted(self.pairs, _pack(a[~same], b[~same]))]
        return counts


ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _align(models: tuple[str, str], counts) -> Column:
    @F.arrow_udf(StructType([*(StructField(name, LongType()) for name in ALIGNED), StructField("groups", StringType())]))
    def align(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
        aligner, rows, texts = _aligner(models), [], []
        for a, b in zip(a_tokens, b_tokens, strict=True):
            groups = aligner.groups(a.as_py(), b.as_py())
            links = aligner.links(groups)
            n = counts.value.of_links(*links)
            best = np.count_nonzero(n == counts.value.best[links[1]])
            rows.append((len(groups.a), len(groups.b), len(groups.last_a), len(n), best, n.sum()))
            texts.append(aligner.text(groups))
        columns = np.array(rows, np.int64).reshape(-1, len(ALIGNED)).T
        return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(texts, pa.string())], [*ALIGNED, "groups"])

    return align("tokens.a", "tokens.b")


def align_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_model: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """Align the tokens of a byte-level (A) and a SentencePiece model (B) in every whole text.

    Returns ``id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and of
    ``n_links`` (tokens that end together), and the ``groups`` as
    ``a1,a2|b1;a3|b2,b3``.  ``count_sum`` adds up how often the corpus has each
    link, and ``n_best`` counts links that are their B token's most frequent,
    ties included.

    Both models see the text after one space, and strings of special tokens as
    plain text.  A null or empty text, or one that either model doesn't give back
    byte for byte, has no tokens.  Repeated rows count each.  Models are files that
    every executor can open, by default those in the folder that TOKENIZER_DIR names.
    """
    models = _models(byte_model, piece_model)
    tokens = store(docs.select(F.col(id_col).alias("id"), _encode(models)(text_col).alias("tokens")), "tokens")
    alone, pairs = (table.toArrow() for table in count_links(tokens, models))
    counts = docs.sparkSession.sparkContext.broadcast(LinkCounts.of(alone, pairs, _aligner(models)))
    return tokens.select("id", _align(models, counts).alias("found")).select("id", "found.*")


def alignment_digests(docs: DataFrame) -> DataFrame:
    """Per document, what ``align_tokens`` counts and a digest of its groups (empty without tokens)."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return align_tokens(docs).select(F.col("id").alias("doc_id"), *ALIGNED, digest.alias("groups_sha256"))
