"""From raw documents to training tokens: five stages, each stored before the next begins.

Stages take the documents that the one before kept and return them with the same
columns; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.llm import decontaminate, jobs, line_dedup, quality_rules, sentencepiece_spans, simhash
from housewright.llm.tables import same_row, store
from housewright.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject."""
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_rules.score_quality(docs, model)
    return scored.where(F.col("score") >= jobs.GOOD_QUALITY).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; a null text stays null."""
    kept = line_dedup.keep_lines(docs, line_dedup.line_bitmaps(docs))
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    new = {"text": text, "n_chars": F.length(text)}
    types = dict(docs.dtypes)
    return kept.select(*(new.get(c, F.col(f"row.{c}")).cast(types[c]).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has an id.

    Of rows that repeat its id, the one with the lowest text hash stays, and any one of those that also repeat its text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"))
    groups = simhash.near_groups(docs.select(key.alias("doc_id"), "text"))
    found = groups.groupBy("id").agg(F.count("*").alias("rows"), F.bool_or(F.col("id") != F.col("component")).alias("copy"))
    found = store(found.where("rows > 1 or copy"), "near_copies")
    rows = docs.select(F.struct("*").alias("row"), key.alias("id")).join(found, "id", "left")
    repeated = rows.where("not copy").groupBy("id").agg(F.first("row").alias("row"))
    return rows.where("rows is null").select("row.*").union(repeated.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages by a twentieth or more."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    bad = store(hits.where(decontaminate.contaminated()).select("id", "tag").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"))
    return rows.join(bad, same_row(rows, bad), "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens and where in its text each one's bytes end, as packed 32-bit integers."""
    tokens = sentencepiece_spans.encode_with_spans("text")
    return docs.select("doc_id", "lang", "source", tokens.alias("t")).select("doc_id", "lang", "source", "t.n_tokens", "t.ids", "t.ends")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
