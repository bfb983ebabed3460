"""Operator behaviour on small rows built here, including odd ones.

All names and values below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from housewright.operators import encode as E
from housewright.operators.sampling import stratified_split
from housewright.sources.delimited import parse_delimited_lines
from housewright.sources.payloads import check_payloads, explode_records, object_count, to_json_records

ROSTER_SCHEMA = (
    "name string, house string, skills string, job string, loyalty string, blood_status string, "
    "wand string, eye_colour string, hair_colour string"
)

# Made-up roster rows covering short, long, spaced, gapped, blank, unlabelled and repeated names.
EDGE_ROWS = [
    ("full", "North", "a|b|c", "j1|j2|j3", "l1|l2|l3|l4", "pure", "oak", "green", "black"),
    ("short", "South", "a", "j1", "l1|l2", "mixed", "Unknown", None, "red"),
    ("long", "North", "a|b|c|d", "j1", "l1|l2|l3|l4|l5", "pure", "elm", "blue", None),
    ("spaces", "East", "a | b", "j1", "l1", "mixed", "ash", "grey", "brown"),
    ("gap", "West", "a||c", "j1|", "l1", "pure", "yew", "brown", "black"),
    ("blank", "South", None, None, None, None, None, None, None),
    ("unlabelled", None, "a", "j1", "l1", "pure", "oak", "blue", "red"),
    (None, "North", "a", "j1", "l1", "pure", "oak", "blue", "red"),
    ("twin", "East", "a", "j1", "l1", "pure", "oak", "blue", "red"),
    ("twin", "West", "b", "j2", "l2", "mixed", "elm", "grey", "black"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, ROSTER_SCHEMA)


def test_one_hot_unseen_values_get_no_index(spark):
    train = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b")], "row_id long, c string")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "row_id long, c string")
    cats = E.one_hot_categories(train, ["c"])
    got = {r["row_id"]: r["index"] for r in E.one_hot_long(rows, "row_id", ["c"], cats).collect()}
    assert got == {1: 0, 2: 1}


def test_word_ngrams_example(spark):
    df = spark.createDataFrame([(1, "Éclair's a red-hot hex")], "row_id long, t string")
    got = {r["ngram"]: r["count"] for r in E.ngram_counts(df, "row_id", "t").collect()}
    assert got == {"éclair": 1, "red": 1, "hot": 1, "hex": 1, "éclair red": 1, "red hot": 1, "hot hex": 1}


def test_tfidf_example(spark):
    train = spark.createDataFrame([(1, "red fox"), (2, "red")], "row_id long, t string")
    vocab = E.fit_vocabulary(train, "row_id", "t").orderBy("index").collect()
    got = {r["term"]: round(r["weight"], 6) for r in E.tfidf_long(train.where("row_id = 1"), "row_id", "t", vocab).collect()}
    assert got == {"fox": 0.631667, "red": 0.449436, "red fox": 0.631667}


def test_standardize_example(spark):
    vectors = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0)], "row_id long, position int, value double")
    stats = E.standardize_stats(vectors, "row_id", 3, 2).orderBy("position").collect()
    assert round(stats[0]["mean"], 6) == 2.0 and round(stats[0]["scale"], 6) == 0.816497
    assert stats[1]["mean"] == 0.0 and stats[1]["scale"] == 1.0
    z = [(x - stats[0]["mean"]) / stats[0]["scale"] for x in (1, 2, 3)]
    assert [round(v, 6) for v in z] == [-1.224745, 0.0, 1.224745]


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, "A" if i % 3 else "B") for i in range(1, 301)]
    df = spark.createDataFrame(rows, "row_id long, house string")
    one = {r["row_id"]: r["split"] for r in stratified_split(df.coalesce(1), "house", "row_id").collect()}
    many = {r["row_id"]: r["split"] for r in stratified_split(df.repartition(7), "house", "row_id").collect()}
    assert one == many and len(one) == 300
    for digits in (1, 3, 4):
        other = {r["row_id"]: r["split"] for r in stratified_split(df, "house", "row_id", prefix_len=digits).collect()}
        assert other == one
    for house, n in (("A", 200), ("B", 100)):
        ids = [i for i, h in rows if h == house]
        train = sum(1 for i in ids if one[i] == "train")
        val = sum(1 for i in ids if one[i] == "validation")
        assert train == math.floor(3 * n / 5) and val == math.floor(4 * n / 5) - math.floor(3 * n / 5)


# Made-up raw lines of two roster files: a good one with quoting and a dirty one.
LINES = [
    ("f1", 1, "\ufeffName;Skills;Job;Loyalty;Blood status;Wand"),
    ("f1", 2, 'Ann;a|b;;"x;y";pure;"12"" oak"\r'),
    ("f1", 3, ""),
    ("f1", 4, "Bob;a;j;l;mixed"),
    ("f1", 5, 'Cy;a;j;l;mixed;o"ak'),
    ("f1", 6, 'Di;"";j;l;;'),
    ("f2", 1, "Wand;Name;Skills;Job;Loyalty;Blood status"),
    ("f2", 2, "elm;Eve;s;j;l;b"),
    ("f3", 1, "Name;Skills"),
    ("f3", 2, "Fay;s"),
    ("f4", 1, '\ufeff"Name";"Skills";Job;"Loyalty";"Blood status";Wand'),
    ("f4", 2, "Gil;s;j;l;b;w\r\r"),
    ("f4", 3, "Hal;s;j;l;b;w\n"),
]


def test_roster_lines_parse_by_header_and_quarantine_bad_lines(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    cols = ["Name", "Skills", "Job", "Loyalty", "Blood status", "Wand"]
    rows, bad = parse_delimited_lines(lines, cols, ";", {"Blood status": "Blood_status"})
    got = {(r["file_name"], r["line_no"]): r for r in rows.collect()}
    assert set(got) == {("f1", 2), ("f1", 6), ("f2", 2), ("f4", 2), ("f4", 3)}
    assert got[("f4", 2)]["Wand"] == "w\r" and got[("f4", 3)]["Wand"] == "w\n"
    ann = got[("f1", 2)]
    assert (ann["Skills"], ann["Job"], ann["Loyalty"], ann["Wand"]) == ("a|b", None, "x;y", '12" oak')
    di = got[("f1", 6)]
    assert (di["Skills"], di["Blood_status"], di["Wand"]) == ("", None, None)
    assert got[("f2", 2)]["Name"] == "Eve" and got[("f2", 2)]["Wand"] == "elm"
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert reasons == {("f1", 4): "field_count", ("f1", 5): "bad_quoting", ("f3", 2): "bad_header"}


def _record(**over):
    rec = {f: "x" for f in ["Skills_0", "Skills_1", "Skills_2", "Job_0", "Job_1", "Job_2", "Loyalty_0",
                            "Loyalty_1", "Loyalty_2", "Loyalty_3", "Blood_status", "Wand"]}
    rec.update(over)
    return rec


def test_payload_reasons_and_records(spark):
    import json

    good = json.dumps([_record(Skills_0=" a "), _record()])
    payloads = [
        (1, good),
        (2, "[]"),
        (3, None),
        (4, '[{"Skills_0": '),
        (5, json.dumps({"records": [_record()]})),
        (6, json.dumps([_record(Wand=5)])),
        (7, json.dumps([{k.lower(): v for k, v in _record().items()}])),
        (8, json.dumps([_record(extra="y")])),
        (9, '[{"Skills_0": "se\\u00f1or", ' + json.dumps(_record())[1:-1].split(", ", 1)[1] + "}]"),
        (10, good.replace("{", '{"note": 1, "note": {"a": 2, "a": 3}, ')),
        (11, json.dumps([_record()]).replace("{", '{"Wand": 5, ')),
        (12, json.dumps([_record()]).replace("}", ', "Wand": 5}')),
    ]
    df = spark.createDataFrame(payloads, "request_id long, payload string")
    reasons = {r["request_id"]: r["reason"] for r in check_payloads(df).collect()}
    assert reasons == {1: None, 2: None, 3: "null", 4: "not_json", 5: "not_array", 6: "bad_record",
                       7: "bad_record", 8: None, 9: None, 10: None, 11: None, 12: "bad_record"}
    recs = {(r["request_id"], r["record_index"]): r for r in explode_records(df, ["request_id"]).collect()}
    assert sorted(recs) == [(1, 0), (1, 1), (8, 0), (9, 0), (10, 0), (10, 1), (11, 0)]
    assert recs[(1, 0)]["Skills_0"] == " a " and recs[(9, 0)]["Skills_0"] == "señor"
    judged = explode_records(check_payloads(df), ["request_id"], judged=True)
    assert {(r["request_id"], r["record_index"]): r for r in judged.collect()} == recs
    # Stored rows carry their reason, and their records are not checked again.
    stored = df.withColumn("reason", F.lit(None).cast("string"))
    assert "schema_of_variant" not in explode_records(stored, ["request_id"], judged=True)._jdf.queryExecution().toString()
    counts = {r["request_id"]: r["n"] for r in df.select("request_id", object_count("payload").alias("n")).collect()}
    assert counts[1] == 2 and counts[2] == 0 and counts[6] == 1 and counts[5] == 0


def test_json_records_round_trip(spark):
    import json

    rows = spark.createDataFrame([("f", 3, "b ", None), ("f", 2, "a ", "y")], "f string, n int, Skills_0 string, Wand string")
    out = to_json_records(rows, ["f"], "n", ["Skills_0", "Wand"]).collect()[0]["payload"]
    assert json.loads(out) == [{"Skills_0": "a ", "Wand": "y"}, {"Skills_0": "b ", "Wand": None}]


def test_delimited_reader_and_writer(spark, tmp_path):
    import duckdb

    from housewright.sources.delimited import read_delimited, write_csv

    # A made-up semicolon file: quoted separator, doubled quote, spaces, an empty field.
    src = tmp_path / "in.csv"
    src.write_text('Name;Skills;Wand\n"Ann ;x";a | b;"12"" oak"\n Bo;;elm \n', encoding="utf-8")
    got = sorted(tuple(r) for r in read_delimited(spark, str(src), sep=";").collect())
    assert got == [(" Bo", None, "elm "), ("Ann ;x", "a | b", '12" oak')]

    rows = [("a ", ' b"q', "x;y,z", ""), (" c", None, "u v", "w")]
    df = spark.createDataFrame(rows, "n string, s string, t string, e string")
    out = tmp_path / "out"
    write_csv(df, str(out), single_file=True)
    files = [p for p in out.iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    back = duckdb.sql(f"SELECT * FROM read_csv('{files[0]}', header=true, all_varchar=true, quote='\"', escape='\"', allow_quoted_nulls=false)").fetchall()
    assert sorted(back, key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("size", [700, 1 << 20])
def test_one_quoted_file_is_read_by_several_tasks(spark, tmp_path, size):
    from housewright.sources.delimited import read_delimited, split_records

    # Made-up values with line breaks, separators and quotes where they are hardest to tell apart.
    draw = random.Random(3)
    parts = ["a", ";", '"', "\n", '""', ";;", '";', "\n\n", " ", "é", "long " * 30]
    rows = [tuple("".join(draw.choices(parts, k=draw.randint(0, 5))) or None for _ in range(3)) for _ in range(400)]
    rows += [("x\n" * 900, '"\n' * 300, "y"), ("", None, ""), ("z", "z", "z")]
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or set(v) & set(';"\n') else v
    text = "".join(";".join(map(quote, row)) + "\n" for row in [("N 1", "b`", "c"), *rows])
    (tmp_path / "in.csv").write_bytes(text.encode())
    (tmp_path / "stray.csv").write_bytes('N 1;b`;c\r\n12" oak;"q";\r\n\r\n5";x";"a\nb"\r\n'.encode())
    options = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": 0, "spark.sql.files.minPartitionNum": 1}
    before = {option: spark.conf.get(option, None) for option in options}
    for option, value in options.items():
        spark.conf.set(option, value)
    try:
        got = read_delimited(spark, str(tmp_path / "in.csv"))
        assert got.columns == ["N 1", "b`", "c"]
        key = lambda row: [(v is not None, v or "") for v in row]
        assert sorted(map(tuple, got.collect()), key=key) == sorted(rows, key=key)
        assert (spark.read.text(str(tmp_path / "in.csv")).rdd.getNumPartitions() > 20) == (size == 700)
        assert split_records(spark, str(tmp_path / "in.csv")).count() == len(rows) + 1
        both = read_delimited(spark, str(tmp_path)).where("c is null or c = 'a\nb'").where(F.col("`b```").isin("q", 'x"'))
        assert sorted(map(tuple, both.collect()), key=key) == [('12" oak', "q", None), ('5"', 'x"', "a\nb")]
    finally:
        for option, value in before.items():
            spark.conf.unset(option) if value is None else spark.conf.set(option, value)


def test_column_kinds(spark):
    from housewright.operators.profile import profile_columns

    # Made-up values: numbers in several forms, a number with a trailing newline, text and nulls.
    rows = [("1", "-2.5", "3e5", "7\n", None), ("10", "0.0", "1.5E-3", "8", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    kinds = {r["column"]: r["kind"] for r in profile_columns(df).collect()}
    assert kinds == {"a": "numeric", "b": "numeric", "c": "numeric", "d": "categorical", "e": "empty"}


def test_feature_store_rejects_repeated_keys_and_keeps_the_old_version(spark, tmp_path):
    from housewright.sources.feature_store import (
        KeyViolation, create_feature_table, describe_feature_table, overwrite_feature_table, read_feature_table,
    )

    root = str(tmp_path / "table")
    name = "store_check.items"
    good = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    create_feature_table(spark, name, "k string, v string", ["k"], "Items by key.", root, str(tmp_path / "db"))
    overwrite_feature_table(spark, good, name, root)
    bad = spark.createDataFrame([("a", "1"), ("a", "3")], "k string, v string")
    with pytest.raises(KeyViolation):
        overwrite_feature_table(spark, bad, name, root)
    assert sorted(tuple(r) for r in read_feature_table(spark, name).collect()) == [("a", "1"), ("b", "2")]
    info = describe_feature_table(spark, name)
    assert info.primary_keys == ["k"] and info.description == "Items by key."
    overwrite_feature_table(spark, spark.createDataFrame([("c", "9")], "k string, v string"), name, root)
    assert [tuple(r) for r in read_feature_table(spark, name).collect()] == [("c", "9")]
    assert describe_feature_table(spark, name).description == "Items by key."


def test_count_before_matches_brute_force(spark):
    import random

    from pyspark.sql import functions as F

    from housewright.operators.ranking import count_before, rank_desc

    rng = random.Random(7)
    rows = [(g, round(rng.random(), 2), rng.randint(1, 5)) for g in ("x", "y") for _ in range(300)]
    distinct = {}
    for g, v, c in rows:
        distinct[(g, v)] = distinct.get((g, v), 0) + c
    df = spark.createDataFrame([(g, v, c) for (g, v), c in distinct.items()], "g string, v double, c long")

    def brute(g, v, desc):
        return sum(c for (h, w), c in distinct.items() if h == g and ((w > v) if desc else (w < v)))

    for desc in (False, True):
        got = {(r["g"], r["v"]): r["_before"] for r in count_before(df, ["g"], "v", "c", descending=desc, buckets=8).collect()}
        assert got == {(g, v): brute(g, v, desc) for g, v in distinct}
    binned = count_before(df, ["g"], "v", "c", bucket=F.floor(F.col("v") * 16))
    assert {(r["g"], r["v"]): r["_before"] for r in binned.collect()} == {(g, v): brute(g, v, False) for g, v in distinct}
    ungrouped = count_before(df.where("g = 'x'").drop("g"), [], "v", "c", buckets=5)
    assert {r["v"]: r["_before"] for r in ungrouped.collect()} == {v: brute("x", v, False) for g, v in distinct if g == "x"}
    ranks = {r["v"]: r["rank"] for r in rank_desc(df.where("g = 'y'"), "v").collect()}
    ys = sorted({v for g, v in distinct if g == "y"}, reverse=True)
    assert ranks == {v: 1 + sum(1 for w in ys if w > v) for v in ys}


def test_long_quoted_fields_parse(spark):
    from housewright.sources.delimited import _line_pattern

    # Made up: a field far longer than any stack of single characters.
    line = '"' + 'a""b' * 50_000 + '";x'
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(F.col("line").rlike(_line_pattern(";", 2))).first()[0]


def test_correlations_of_constant_and_large_columns(spark):
    from housewright.operators.profile import profile_numeric_correlations

    df = spark.createDataFrame([(0.1, 1e9 + i, 2e9 + 2 * i) for i in range(1000)], "a double, b double, c double")
    rows = {(r.column_a, r.column_b): r.pearson for r in profile_numeric_correlations(spark, df, ["a", "b", "c"]).collect()}
    assert rows["a", "b"] is None and abs(rows["b", "c"] - 1) < 1e-9


def test_equal_values_have_scale_one(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"), F.lit(0).alias("position"), F.lit(0.1).alias("value"))
    assert E.standardize_stats(df, "row_id", 1000, 1).first()["scale"] == 1.0


def test_text_after_a_json_array_is_not_json(spark):
    from housewright.sources.payloads import PAYLOAD_FIELDS, check_payloads

    # Made-up requests.
    good = "[{" + ", ".join(f'"{name}": "x"' for name in PAYLOAD_FIELDS) + "}]"
    df = spark.createDataFrame([(0, good), (1, good + " junk"), (2, good + good), (3, good + "," + good), (4, " " + good + "\n"), (5, "null"), (6, "")], "i int, payload string")
    assert [r.reason for r in check_payloads(df).orderBy("i").collect()] == [None, "not_json", "not_json", "not_json", None, "not_array", "not_json"]


def test_spread_join_equals_a_plain_join(spark):
    from housewright.operators.joins import join_spread

    rows = spark.createDataFrame([(i, "common" if i % 3 else None) for i in range(50)] + [(99, "rare"), (None, "common")], "id int, k string")
    lookup = spark.createDataFrame([("common", 1), ("common", 2), ("other", 3)], "k string, v int")
    for how in ("inner", "left"):
        got = join_spread(rows, lookup, ["k"], "id", how)
        assert got.columns == ["k", "id", "v"]
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(lookup, "k", how).collect()))


def test_exact_quantiles_equal_sorted_interpolation(spark):
    import numpy as np

    from housewright.operators.profile import profile_numeric

    data = [(float(i % 7), 5.0 if i else None, None) for i in range(40)] + [(1e9, None, None)]
    out = {r["column"]: r for r in profile_numeric(spark.createDataFrame(data, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    for i, c in enumerate("ab"):
        values = [row[i] for row in data if row[i] is not None]
        for p in (5, 25, 50, 75, 95):
            assert out[c][f"p{p:02d}"] == pytest.approx(np.percentile(values, p))
    assert out["c"]["p50"] is None and out["c"]["count"] == 0


def test_terms_of_long_and_odd_rows(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randint(0, 9000)}" for _ in range(50_000)), "bb aa bb bb", "x", "", None]
    rows = E.ngram_counts(spark.createDataFrame(list(enumerate(texts)), "k int, t string"), "k", "t").collect()
    got = {k: {r["ngram"]: r["count"] for r in rows if r["k"] == k} for k in range(len(texts))}
    for k, text in enumerate(texts):
        words = [w for w in (text or "").split() if len(w) > 1]
        assert got[k] == Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def test_metrics_of_counted_rows_equal_those_of_single_rows(spark):
    from housewright.operators.evaluate import classification_metrics, roc_auc_ovo

    rows = [("test", a, p, {"x": x, "y": 1 - x}, n) for a, p, x, n in [("x", "x", 0.8, 5), ("x", "y", 0.3, 2), ("y", "y", 0.3, 4), ("y", "x", 0.8, 1)]]
    counted = spark.createDataFrame(rows, "split string, actual string, predicted string, probs map<string,double>, rows long")
    single = counted.withColumn("_", F.explode(F.sequence(F.lit(1), "rows"))).drop("_", "rows")
    for metric in (classification_metrics, roc_auc_ovo):
        want, got = ([[round(v, 9) if isinstance(v, float) else v for v in r] for r in df.collect()] for df in (metric(single), metric(counted, rows="rows")))
        assert got == want and got


def test_weights_read_only_the_terms_that_a_row_has(spark):
    rows = spark.createDataFrame([(1, "red blue red"), (2, "grey"), (3, None)], "row_id long, t string")
    vocabulary = [{"term": "blue", "idf": 1.0}, {"term": "green", "idf": 1.0}, {"term": "red", "idf": 1.0}]
    found = E.tfidf_long(rows, "row_id", "t", vocabulary)
    assert "vector_to_array" not in (plan := found._jdf.queryExecution().toString()) and "unwrap" in plan.lower()
    assert [(r["row_id"], r["term"], r["index"], round(r["weight"], 6)) for r in found.orderBy("index").collect()] == [(1, "blue", 0, 0.447214), (1, "red", 2, 0.894427)]
