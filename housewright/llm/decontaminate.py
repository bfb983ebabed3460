"""Benchmark decontamination: finds passages that documents share with benchmark items.

Texts are winnowed: of the word k-grams in every sliding window only the one
with the lowest hash is kept as a fingerprint.  The same passage gives the same
fingerprints wherever it stands, and one of window length always has one, so
documents without a common fingerprint share no such passage.  The others'
windows are then compared in full, which extends a hit to all words it covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.llm.line_dedup import lower_ascii
from housewright.llm.tables import keyed, same_row, store

_GRAM = 4  # words to a k-gram
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Runs of lower-case letters, digits and characters beyond ASCII, as hashes."""
    words = F.array_remove(F.split(lower_ascii(F.col(text)), _BETWEEN_WORDS, -1), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _over_runs(values: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """For each place, ``join`` over the ``length`` values from there on; runs past the end are cut short.

    Joins runs of doubling length.  The last two overlap, which changes neither
    a minimum nor what a hash depends on.
    """
    done = 1
    while done < length:
        step = min(done, length - done)
        # The array around the values makes them a variable, so they are computed once and not for each place.
        values = F.transform(
            F.array(values), lambda run: F.transform(run, lambda x, i: join(x, F.get(run, i + step)))
        )[0]
        done += step
    return values


def _whole(values: Column, words: Column, length: int) -> Column:
    """Only the places where a full run of ``length`` words starts."""
    return F.slice(values, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def _windows(words: str, length: int) -> Column:
    """A hash of each run of ``length`` words."""
    return _whole(_over_runs(F.col(words), length, F.xxhash64), F.col(words), length)


def _fingerprints(words: str, length: int) -> Column:
    """The fingerprints of winnowing that guarantees one to every run of ``length`` words."""
    gram = min(_GRAM, length)
    lowest = _over_runs(_over_runs(F.col(words), gram, F.xxhash64), length - gram + 1, F.least)
    return F.array_distinct(_whole(lowest, F.col(words), length))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
) -> DataFrame:
    """``id``, ``tag``, ``n_words``, ``n_hit`` and ``items`` for each document.

    A benchmark item is found by any ``window`` consecutive words of it, an item
    of fewer words by all of them.  ``n_hit`` counts the document's words in such
    places, ``items`` lists the ids of items found there, each once.  Null texts
    have no words, items without words are never found, and items with a null id
    count as hits but aren't listed.  Rows that repeat an id are judged each by
    its own text, and repeated rows each get the same result.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    items = items.select("item", _words("text").alias("words")).where("size(words) > 0")
    items = store(items.withColumn("length", F.least(F.size("words"), F.lit(window))), "benchmark_words")
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect())  # at most ``window``

    none = F.array().cast("array<bigint>")
    words = keyed(docs, id_col, text_col).select("id", "tag", _words("text").alias("words"))
    found = F.concat(none, *(_fingerprints("words", n) for n in lengths))
    marked = store(words.select("id", "tag", F.size("words").cast("long").alias("n_words"), found.alias("marks")), "winnowed")

    def of_items(values: Callable[[str, int], Column], name: str) -> DataFrame:
        own = F.lit(None).cast("array<bigint>")
        for n in lengths:
            own = F.when(F.col("length") == n, values("words", n)).otherwise(own)
        return items.select("item", F.explode(own).alias(name))

    marks = store(of_items(_fingerprints, "mark").select("mark").distinct(), "benchmark_marks")
    near = marked.select("id", "tag", F.explode("marks").alias("mark")).join(marks, "mark", "left_semi")
    near = store(near.select("id", "tag").distinct(), "near_benchmark")

    windows = of_items(_windows, "hash").groupBy("hash").agg(F.collect_set("item").alias("items"))
    windows = store(windows, "benchmark_windows")
    close = keyed(docs, id_col, text_col)
    close = close.join(near, same_row(close, near), "left_semi").dropDuplicates(["id", "tag"])
    close = close.select("id", "tag", _words("text").alias("words"))
    runs = [F.transform(_windows("words", n), lambda h, i: F.struct(i.alias("start"), (i + n).alias("end"), h.alias("hash"))) for n in lengths]
    empty = F.array().cast("array<struct<start: int, end: int, hash: bigint>>")
    hits = close.select("id", "tag", F.explode(F.concat(empty, *runs)).alias("run")).select("id", "tag", "run.*").join(windows, "hash")
    hits = hits.groupBy("id", "tag").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.expr(
        "aggregate(runs, struct(0 as words, 0 as end), (sum, run) -> struct("
        "sum.words + greatest(run.end - greatest(run.start, sum.end), 0) as words, greatest(run.end, sum.end) as end)).words"
    )
    hits = store(hits.select("id", "tag", covered.cast("long").alias("n_hit"), "items"), "benchmark_hits")
    return marked.join(hits, same_row(marked, hits), "left").select(
        marked["id"], marked["tag"], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )


def contaminated(share: int = 20) -> Column:
    """Whether hits cover at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, its words, those in benchmark passages, and the items they come from as a number and a digest."""
    names = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return benchmark_hits(docs, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
