"""Language-model scores with stupid backoff, from the counts of all documents.

A word scores the frequency of its pair with the word before it, given that
word; if no other document has the pair, the word's own frequency, discounted.
Pairs are partitioned by a hash of their first word, where their counts and
those of the word meet; pairs that begin with a very common word are spread by
the whole pair, and that word's count, of which there are few, goes everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housewright.llm.tables import store
from housewright.llm.words import Words, find_words, mixed

_COMMON = 1000  # a word with one in so many of all words is common, so there are at most so many


def _codes(words: Words) -> np.ndarray:
    """32-bit codes of the words, above zero, which stands for a text's start."""
    return np.maximum(words.hashes() >> np.uint64(32), np.uint64(1))


def _word_tables(work):
    """Apply ``work`` to the words of each Arrow batch and their texts' ids."""

    def apply(batches):
        for batch in batches:
            for words in find_words(batch.column("text")):
                yield pa.RecordBatch.from_pydict(work(batch.column("id")[words.rows.start : words.rows.stop], words))

    return apply


def _word_counts(ids: pa.Array, words: Words) -> dict:
    """How often each word stands, and how often before another."""
    new = np.diff(words.doc, prepend=-1) != 0
    codes = np.concatenate([_codes(words), np.zeros(np.count_nonzero(new), np.uint64)])
    last = np.concatenate([np.append(new[1:], True)[: len(new)], np.zeros(np.count_nonzero(new), bool)])
    code, row, n = np.unique(codes, return_inverse=True, return_counts=True)
    return {"word": code.astype(np.int64), "n": n, "before": n - np.bincount(row, last, len(code)).astype(np.int64)}


def _pairs(common: np.ndarray, parts: int):
    """Lists of each text's different pairs, with the text's id and how often it has them, by part."""

    def pairs(ids: pa.Array, words: Words) -> dict:
        second = _codes(words)
        first = np.zeros_like(second)
        first[1:] = np.where(words.doc[1:] == words.doc[:-1], second[:-1], 0)
        pair = (first << np.uint64(32)) | second
        order = np.lexsort((pair, words.doc))
        pair, doc = pair[order], words.doc[order]
        new = np.flatnonzero((np.diff(pair, prepend=~pair[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
        n = np.diff(new, append=len(pair))
        pair, doc = pair[new], doc[new]
        first = pair >> np.uint64(32)
        part = mixed(np.where(np.isin(first, common), pair, first)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        bounds = pa.array(np.searchsorted(part[order], np.arange(parts + 1)), pa.int32())
        columns = {"pair": pa.array(pair[order].view(np.int64)), "id": ids.take(pa.array(doc[order])), "n": pa.array(n[order], pa.int32())}
        lists = {name: pa.ListArray.from_arrays(bounds, column) for name, column in columns.items()}
        return {"part": pa.array(np.arange(parts), pa.int32())} | lists

    return pairs


def _score(common: np.ndarray, counts: np.ndarray):
    """Scores of a whole part's pairs, summed by document as far as they need no other count."""

    def score(batches):
        lists = list(batches)
        if not lists:
            return
        pair, ids, n = (pa.chunked_array([b.column(c).flatten() for b in lists]).combine_chunks() for c in ("pair", "id", "n"))
        pair, n, ids = pair.to_numpy(), n.to_numpy(), ids.dictionary_encode("encode")
        _, row, total = _sums(pair, n)
        # Rows that share an id are one document.
        _, own, in_document = _sums(row * len(ids.dictionary) + ids.indices.to_numpy(), n)
        others = total[row] - in_document[own]
        first, second = pair.view(np.uint64) >> np.uint64(32), pair.view(np.uint64) & np.uint64(0xFFFFFFFF)
        _, row, of_first = _sums(first, n)
        place = np.minimum(np.searchsorted(common, first), len(common) - 1)
        given = np.where(common[place] == first, counts[place], of_first[row])
        found = others > 0
        logs = np.where(found, n * np.log(np.maximum(others, 1) / given), 0.0)
        missing = np.flatnonzero(~found)
        # A document's sum comes with any word, none of which is missing.
        n_ids = len(ids.dictionary)
        yield pa.RecordBatch.from_pydict(
            {
                "word": np.concatenate([np.arange(n_ids), second[missing].astype(np.int64)]),
                "id": pa.concat_arrays([ids.dictionary, ids.dictionary.take(ids.indices.take(pa.array(missing)))]),
                "missing": np.concatenate([np.zeros(n_ids, np.int32), n[missing]]),
                "log": np.concatenate([np.bincount(ids.indices.to_numpy(), logs, n_ids), np.zeros(len(missing))]),
            }
        )

    return score


def _sums(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different values, each row's place among them, and their sums of weights."""
    different, row = np.unique(values, return_inverse=True)
    return different, row, np.bincount(row, weights, len(different))


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", discount: float = 0.4) -> DataFrame:
    """``id``, ``n_words``, ``log_score`` (sum over the words) and ``mean_log_score`` of each document.

    Counts cover all documents; a document's own pairs don't count for itself,
    so copies score high and text found nowhere else backs off.  Words are what
    ASCII white space separates, told apart by 32 bits of a hash.  Rows that share
    an id, or have none, are one document.  Documents without words have a sum of
    0 and a null mean.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    words = rows.mapInArrow(_word_tables(_word_counts), "word bigint, n bigint, before bigint")
    words = store(words.groupBy("word").agg(F.sum("n").alias("count"), F.sum("before").alias("before")), "word_counts")
    total = words.where("word != 0").agg(F.sum("count")).first()[0] or 0
    often = words.where(F.col("count") * _COMMON >= total).orderBy("word").collect() if total else []
    common = np.array([row["word"] for row in often] or [1], np.uint64)
    counts = np.array([row["before"] for row in often] or [1])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = f"part int, pair array<bigint>, id array<{kind}>, n array<int>"
    pairs = rows.mapInArrow(_word_tables(_pairs(common, parts)), lists).repartitionById(parts, "part")
    scored = pairs.mapInArrow(_score(common, counts), f"word bigint, id {kind}, missing int, log double")
    backed = F.when(F.col("missing") > 0, F.col("missing") * F.log(discount * F.col("count") / float(max(total, 1)))).otherwise(0.0)
    sums = scored.join(words.select("word", "count"), "word", "left").groupBy("id").agg(F.sum(F.col("log") + backed).alias("log_score"))
    sums = store(sums, "document_scores")
    n_words = F.size(F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+", -1), "")).cast("long")
    sizes = rows.groupBy("id").agg(F.sum(n_words).alias("n_words"))
    return sizes.join(sums, sizes["id"].eqNullSafe(sums["id"]), "left").select(
        sizes["id"], "n_words", F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        F.try_divide("log_score", "n_words").alias("mean_log_score"),
    )


def document_scores(docs: DataFrame) -> DataFrame:
    """Per document, its words, its summed log score and its mean per word."""
    return backoff_scores(docs).withColumnRenamed("id", "doc_id")
