"""Substring de-duplication: removes passages that an earlier document already has.

Texts are walks through a de Bruijn graph whose edges are windows of words and
whose nodes are what two consecutive windows share.  An edge that several
documents walk is a repeat; a join tells each where its first document has it.
Edges that follow one another in both documents are a path without branches and
compact into one passage.  Hashes find all this, so the words that the first
document has at the passage's place have the last say.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housewright.llm.tables import store
from housewright.llm.words import Words, find_words, mixed, span_hashes

_GRAM = 4  # words to the k-gram that stands for the windows around it
_PLACE_BITS = 40


def _edges(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each full window: its first word, its hash, and the lowest k-gram hash in it."""
    hashes = words.hashes()
    last = len(hashes) - window + 1
    starts = np.arange(max(last, 0))
    starts = starts[words.doc[starts] == words.doc[starts + window - 1]]
    if not len(starts):
        return starts, np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = min(_GRAM, window)
    places = np.arange(len(hashes) - gram + 1)
    lowest, done, wanted = span_hashes(hashes, places, places + gram), 1, window - gram + 1
    while done < wanted:
        step = min(done, wanted - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    return starts, mixed(span_hashes(hashes, starts, starts + window)).view(np.int64), lowest[starts].view(np.int64)


def _different(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values of each row, and their rows."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], rows[new]


def _marks(window: int):
    """Emit each text's id with the different k-gram hashes that stand for its windows."""

    def marks(batches):
        for batch in batches:
            for words in find_words(batch.column("text")):
                starts, _, lowest = _edges(words, window)
                mark, row = _different(lowest, words.doc[starts])
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row + words.rows.start)), pa.array(mark)], ["id", "mark"])

    return marks


def _shared_edges(window: int):
    """Emit each text's id with the windows that one of its ``marks`` stands for, and their places."""

    def shared_edges(batches):
        for batch in batches:
            batch = batch.filter(batch.column("marks").is_valid())
            for words in find_words(batch.column("text")):
                starts, edges, lowest = _edges(words, window)
                rows, own = words.doc[starts], slice(words.rows.start, words.rows.stop)
                shared = _is_listed(lowest, rows, batch.column("marks")[own])
                row = rows[shared]
                place = batch.column("base")[own].to_numpy()[row] + starts[shared] - words.first[row]
                columns = [batch.column("id").take(pa.array(row + own.start)), pa.array(edges[shared]), pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "edge", "place"])

    return shared_edges


def _is_listed(values: np.ndarray, rows: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in its row's list (null: empty)."""
    bounds = np.searchsorted(rows, np.arange(len(lists) + 1))
    found = np.zeros(len(values), bool)
    for i in np.flatnonzero(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)):
        part = slice(bounds[i], bounds[i + 1])
        found[part] = np.isin(values[part], lists[int(i)].values.to_numpy())
    return found


def _digest(words: list[bytes], start: int, n: int) -> bytes:
    return blake2b(b" ".join(words[start : start + n]), digest_size=16).digest()


def _source_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a digest of each of a text's ``wanted`` passages."""
    for batch in batches:
        for i, (text, base, wanted) in enumerate(zip(*(batch.column(c) for c in ("text", "base", "wanted")), strict=True)):
            words, base = text.as_py().encode().split(), base.as_py()
            # Rows that share an id get each other's passages; the base tells them apart.
            own = [(p["at"], p["n"]) for p in wanted.as_py() if p["at"] >> _PLACE_BITS == base >> _PLACE_BITS]
            columns = [
                pa.repeat(batch.column("id")[i], len(own)), pa.array([at for at, _ in own], pa.int64()), pa.array([n for _, n in own], pa.int64()),
                pa.array([_digest(words, at - base, n) for at, n in own], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["source", "at", "n", "digest"])


def _without_passages():
    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def without(texts: pa.Array, bases: pa.Array, passages: pa.Array) -> pa.Array:
        rows = []
        for text, base, own in zip(texts, bases, passages, strict=True):
            words, base = text.as_py().encode().split(), base.as_py()
            n = len(words)
            if own.is_valid:
                stay = np.ones(n, bool)
                for passage in own.as_py():
                    start = passage["start"] - base
                    if 0 <= start < n and _digest(words, start, passage["n"]) == passage["digest"]:
                        stay[start : start + passage["n"]] = False
                words = [words[i] for i in np.flatnonzero(stay)]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_removed", "kept"])

    return without


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the ``kept`` words of each whole text, joined by spaces.

    Removes every word in a window of ``window`` words that also stands in a
    document with a smaller id.  Words are what ASCII white space separates,
    unchanged; a null text has none.  Rows that share an id never repeat one
    another; a row without an id neither loses words nor costs others theirs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A place is a word's number in its text, above which some bits of the text's hash tell rows apart that share an id.
    base = F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << 16)), _PLACE_BITS)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), base.alias("base"))
    kind = rows.schema["id"].dataType.simpleString()

    # A window's lowest k-gram stands for it: only windows whose k-gram other documents have too can repeat.
    marks = rows.where("id is not null").mapInArrow(_marks(window), f"id {kind}, mark bigint")
    marks = marks.where("id is not null and mark is not null").repartition("mark")
    known = marks.groupBy("mark").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("mark")
    shared = store(marks.join(known, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks")), "shared_marks")

    # Windows are both counted and looked up; with the same filters on both ways Spark makes and deals them out once.
    # All joins deal the texts out by id in the same way.
    edges = rows.join(shared, "id", "left").select("id", "text", "base", "marks")
    edges = edges.mapInArrow(_shared_edges(window), f"id {kind}, edge bigint, place bigint")
    edges = edges.where("id is not null and edge is not null").repartition("edge")
    first = edges.groupBy("edge").agg(F.min(F.struct("id", "place")).alias("first"))
    repeats = edges.join(first, "edge").where("first.id < id").select(
        "id", "place", F.col("first.id").alias("source"), (F.col("place") - F.col("first.place")).alias("shift")
    )

    # Places that grow by one while their source's do are one path.
    path = Window.partitionBy("id", "source", "shift").orderBy("place")
    paths = repeats.repartition("id").withColumn("path", F.col("place") - F.dense_rank().over(path)).groupBy("id", "source", "shift", "path")
    passages = paths.agg(F.min("place").alias("start"), (F.max("place") - F.min("place") + window).alias("n"))
    passages = store(passages.select("id", "source", "start", (F.col("start") - F.col("shift")).alias("at"), "n"), "passages")

    wanted = passages.select("source", "at", "n").distinct().groupBy(F.col("source").alias("id")).agg(F.collect_list(F.struct("at", "n")).alias("wanted"))
    sources = rows.join(wanted, "id").select("id", "text", "base", "wanted")
    sources = store(sources.mapInArrow(_source_passages, f"source {kind}, at bigint, n bigint, digest binary"), "source_passages")
    known = passages.join(sources, ["source", "at", "n"]).groupBy("id").agg(F.collect_list(F.struct("start", "n", "digest")).alias("passages"))
    return rows.join(known, "id", "left").select("id", _without_passages()("text", "base", "passages").alias("r")).select("id", "r.*")


def remaining_word_digests(docs: DataFrame) -> DataFrame:
    """Per document, its words, those removed as repeats of earlier documents, and a digest of the rest."""
    return remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
