"""Jobs over the stored tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.llm import (
    backoff, decontaminate, language_id, line_dedup, quality_rules, repeated_spans, sentencepiece_spans, simhash, text_rules,
    token_alignment, vector_links,
)
from housewright.llm.tables import in_fold
from housewright.sources.tables import read_table

QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
GOOD_QUALITY = 0.3  # least score of a document worth keeping


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_rules.RuleModel:
    """The quality rules, learned without the labels of held-out documents."""
    return quality_rules.fit_rules(docs, labels.where(~in_fold("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT)))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; held-out documents show how good the scores are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.score_quality(docs, model).select(
        "row.doc_id", in_fold("row.doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def predict_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; held-out documents were not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    model = language_id.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how usual every document's word pairs are in the other documents."""
    return backoff.document_scores(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share."""
    return line_dedup.kept_line_digests(read_table(spark, data_dir, "documents"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints nearly agree."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label that point nearly the same way."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece tokens and decode them again."""
    return sentencepiece_spans.token_digests(read_table(spark, data_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages that an earlier document already has."""
    return repeated_spans.remaining_word_digests(read_table(spark, data_dir, "documents"))


def apply_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by quality rules that lose few good texts of any language."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return text_rules.apply_rules(docs, labels).withColumnRenamed("id", "doc_id")


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens that two tokenizers cut every document into."""
    return token_alignment.alignment_digests(read_table(spark, data_dir, "documents"))
