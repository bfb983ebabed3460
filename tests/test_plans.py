"""Physical-plan checks: feature builders read one scan with pushed filters and
pruned columns, and need neither a shuffle nor a Python worker."""

from __future__ import annotations

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_per_house_joins_preaggregated_speakers(spark, sf001):
    from housewright.plans import dialogue

    plan = _plan(dialogue.lines_per_house(spark, sf001))
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan


def test_word_counts_shuffle_once(spark, sf001):
    from housewright.plans import profiling

    plan = _plan(profiling.profile_word_counts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_payloads_are_parsed_once_per_row(spark, sf001):
    from housewright.sources.payloads import explode_records

    df = spark.read.parquet(f"{sf001}/score_requests.parquet")
    plan = explode_records(df, ["request_id"])._jdf.queryExecution().executedPlan()
    text = plan.toString()
    import re

    assert not re.search(r"(?<![A-Za-z])Filter\b", text)
    assert text.count("try_parse_json") + text.count("parse_json(") <= 1


def test_rows_of_a_common_value_are_dealt_out_in_joins(spark, sf001):
    from housewright.plans import scoring, training
    from housewright.sources.delimited import judge_lines

    lines = spark.read.parquet(f"{sf001}/roster_file_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded, judged = training.one_hot_encode(spark, sf001), judge_lines(lines, scoring.ROSTER_FILE_COLUMNS)
        for df, key in ((encoded, "value"), (judged, "file_name")):
            joins = [line for line in _plan(df).splitlines() if "Join" in line and f"{key}#" in line]
            assert joins and all("_part#" in line or "_prefix#" in line for line in joins), joins
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fields_of_a_line_are_found_in_one_pass(spark):
    from housewright.sources.delimited import parse_delimited_lines

    lines = [("f", 1, "a;b;c;d"), ("f", 2, ";;;"), ("f", 3, '"x;""y";;"";z'), ("f", 4, ';"";"";'), ("f", 5, "1;2;3;4")]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, _ = parse_delimited_lines(lines, list("abcd"))
    assert "regexp_extract(" not in _plan(rows)
    assert {tuple(row)[1:] for row in rows.collect()} == {
        (2, None, None, None, None), (3, 'x;"y', None, "", "z"), (4, None, "", "", None), (5, "1", "2", "3", "4")
    }


def test_vocabulary_counts_terms_without_sorting_them_in_each_row(spark):
    from housewright.operators.encode import fit_vocabulary

    rows = spark.createDataFrame([(1, "red fox red"), (2, "red"), (3, None)], "row_id long, t string")
    found = fit_vocabulary(rows, "row_id", "t")
    assert "sort_array" not in _plan(found)
    assert {r["term"]: (r["index"], r["total_count"], r["doc_freq"]) for r in found.collect()} == {
        "fox": (0, 1, 1), "fox red": (1, 1, 1), "red": (2, 3, 2), "red fox": (3, 1, 1)
    }


def test_explaining_reads_no_names_of_positions(spark, sf0001, monkeypatch):
    from housewright.plans import training

    training.ensure_model(spark, sf0001)
    frame, read = type(spark.range(1)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: read.append(df.schema) or collect(df))
    training.explain_house_predictions(spark, sf0001)
    assert any("_dense" in schema.names for schema in read)
    assert not any(field.metadata for schema in read for field in schema)


def test_a_saved_model_is_recorded_as_one_file(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from housewright.operators import model as M

    fitted = M.FittedModel(PipelineModel(stages=[]), ["A", "B"], 5, 7)
    path = M.save_model(spark, fitted, str(tmp_path), "first")
    entry = M.latest_model_entry(spark, str(tmp_path))
    assert (entry.run_id, entry.model_path, entry.labels) == ("first", path, ["A", "B"])
    assert (entry.feature_size, entry.train_rows) == (5, 7)
    assert len(list((tmp_path / "registry").glob("*.parquet"))) == 1
