"""The corpus pipeline over small tables made up here, with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, id string"


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("sta", "lo", "mer", "ti", "gor") for b in ("ne", "ran", "s", "vel", "dor")]
    clean = [" ".join(draw.choices(words, k=120)) + ".\nOwn words " + " ".join(draw.choices(words, k=9)) for _ in range(80)]
    bad = [" ".join([draw.choice(words)] * 80) for _ in range(20)]
    exam = " ".join(draw.choices(words, k=40))
    shared = [text + "\nAll rights reserved" for text in clean[:12]]
    rows = [(i, text) for i, text in enumerate(shared + clean[12:] + bad)]
    rows += [(200, clean[20]), (201, exam + " " + clean[30][:80]), (202, None), (203, ""), (None, clean[40] + " more")]
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0.5, "x") for i, t in rows], DOCUMENTS)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 80)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns, name
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert set(range(80)) <= set(kept)
    assert not set(kept) & {*range(80, 100), 200, 201}
    assert kept[0] == clean[0]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept)


def test_one_row_of_each_group_of_copies_stays(spark):
    text = "one two three four five six"
    rows = [(1, text), (1, text), (None, text), (None, text), (5, text), (7, "quite another text here"), (7, "and one more with its id"), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, id string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, text), (7, rows[6][1]), (7, rows[5][1]), (9, "")]


def test_empty_tables_and_missing_columns(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    own = spark.createDataFrame([(1, "a line", None, "s")], docs.schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, own, str(tmp_path)).collect() == own.collect(), name
