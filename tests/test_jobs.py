"""Laws of the jobs whose answers SQL cannot state exactly: sketches, the model,
explanations, streams and published tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from housewright.operators import model as M
from housewright.plans import dialogue, profiling, retraining, roster, scoring, training
from housewright.streaming import requests as streams
from housewright.workspace import dataset_tag, work_path


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/script_lines.parquet").toPandas()


def test_approx_distinct_speakers_within_five_percent(spark, sf001, lines):
    got = {r["film"]: r for r in dialogue.approx_distinct_speakers(spark, sf001).collect()}
    for film, grp in lines.groupby("film"):
        exact = grp["speaker"].dropna().nunique()
        assert abs(got[film]["speakers_approx"] - exact) <= 0.05 * exact
        assert got[film]["lines"] == len(grp)


def test_approx_quantiles_within_rank_error(spark, sf001, lines):
    got = {r["film"]: r for r in dialogue.approx_sentence_length_quantiles(spark, sf001).collect()}
    for film, grp in lines.groupby("film"):
        lengths = sorted(len(s) for s in grp["sentence"].dropna())
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[film][col]
            assert v in lengths
            assert sum(1 for x in lengths if x < v) <= (q + 0.01) * n
            assert sum(1 for x in lengths if x <= v) >= (q - 0.01) * n


def test_approx_top_speakers_bounds(spark, sf001, lines):
    got = {r["speaker"]: r["lines_approx"] for r in dialogue.approx_top_speakers(spark, sf001).collect()}
    n = len(lines)
    exact = Counter(lines["speaker"].dropna())
    for speaker, c in exact.items():
        if c >= 0.01 * n:
            assert speaker in got
    for speaker, c in got.items():
        assert exact[speaker] >= 0.005 * n and abs(c - exact[speaker]) <= 0.001 * n


def test_approx_column_profile(spark, sf001, lines):
    got = {r["column"]: r for r in profiling.profile_columns_approx(spark, sf001).collect()}
    for c in lines.columns:
        exact = lines[c].dropna().nunique()
        assert abs(got[c]["distinct_approx"] - exact) <= 0.05 * exact
        assert got[c]["missing"] == lines[c].isna().sum()
    assert got["line_id"]["kind"] == "numeric" and got["film"]["kind"] == "categorical"


@pytest.fixture(scope="module")
def trained(spark, sf001):
    metrics = training.train_house_classifier(spark, sf001).collect()
    return {(r["split"], r["metric"]): r["value"] for r in metrics}


def test_training_metrics_in_range_and_better_than_majority(spark, sf001, trained):
    for (split, metric), value in trained.items():
        assert split in ("validation", "test")
        assert value >= 0 and (metric == "log_loss" or value <= 1)
    split = training.stratified_split_rows(spark, sf001).where("split = 'test'").toPandas()
    majority = split["house"].value_counts().max() / len(split)
    assert trained[("test", "accuracy")] > majority


def test_probabilities_sum_to_one_and_match_predictions(spark, sf001, trained):
    probs = training.predict_probabilities(spark, sf001).toPandas()
    sums = probs.groupby("row_id")["probability"].sum()
    assert ((sums - 1).abs() < 1e-9).all()
    assert probs["probability"].between(0, 1).all()
    saved = training.score_saved_model(spark, sf001).toPandas()
    best = probs.loc[probs.groupby("row_id")["probability"].idxmax()].set_index("row_id")["house"]
    for r in saved.itertuples():
        top = probs[probs.row_id == r.row_id]
        assert top["probability"].max() == top[top.house == r.house_predicted]["probability"].iloc[0]
    assert len(saved) > 0 and set(saved["house_predicted"]) <= set(best)


def test_reloaded_model_predicts_as_before(spark, sf001, trained):
    model, labels, path = training.ensure_model(spark, sf001)
    test = training.snapshot_split(spark, sf001).where("split = 'test'")
    before = {r["row_id"]: r["house_predicted"] for r in model.transform(test).select("row_id", "house_predicted").collect()}
    after = {r["row_id"]: r["house_predicted"] for r in training.score_saved_model(spark, sf001).collect()}
    assert before == after and set(after.values()) <= set(labels)


def test_tree_node_laws(spark, sf001, trained):
    nodes = {r["node_id"]: r for r in training.fit_house_tree(spark, sf001).collect()}
    m = training.snapshot_split(spark, sf001).where("split = 'train'").count()
    children = defaultdict(list)
    for n in nodes.values():
        if n["parent_id"] is not None:
            children[n["parent_id"]].append(n)
    assert nodes[0]["train_rows"] == m and nodes[0]["parent_id"] is None
    for nid, n in nodes.items():
        if n["leaf"]:
            assert n["train_rows"] >= math.ceil(0.06071843034223398 * m) and n["threshold"] is None
        else:
            assert sum(c["train_rows"] for c in children[nid]) == n["train_rows"]
        assert n["depth"] <= 9


def test_tree_learner_gets_only_positions_that_can_split(spark, tmp_path):
    rows = [(i, "AB"[i % 2], f"word{i}", f"own {i}", "x", "x", "x", *["AB"[i % 2]] * 2) for i in range(200)]
    spec = M.ModelSpec()
    train = spark.createDataFrame(rows, ["row_id", "house", *spec.inputs])
    fitted = M.fit_house_model(train, spec)
    # 200 values of loyalty_0 and 200 words are too rare for a leaf; three slots have one value and two have two.
    assert M.tree_stage(fitted.model).numFeatures == 7
    assert M.feature_size(fitted.model) == fitted.feature_size == 407
    assert fitted.model.transform(train).where("house_predicted != house").count() == 0
    fitted.model.write().save(f"{tmp_path}/model")
    root = M.tree_nodes(spark, f"{tmp_path}/model", fitted.labels).where("parent_id is null").first()
    assert 203 <= root["position"] <= 206  # as numbered in the whole vector


def test_batch_scores_are_training_houses(spark, sf001, trained):
    _, labels, _ = training.ensure_model(spark, sf001)
    out = scoring.batch_score_roster(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/characters.parquet").where("name IS NOT NULL").count()
    assert {r[0] for r in out.select("house_predicted").distinct().collect()} <= set(labels)


def test_shapley_values_add_up(spark, sf0001):
    contrib = training.explain_house_predictions(spark, sf0001).toPandas()
    model, labels, _ = training.ensure_model(spark, sf0001)
    split = training.snapshot_split(spark, sf0001)
    from housewright.operators.sampling import sample_n

    background = sample_n(split.where("split = 'train'"), 100, "row_id")
    bg = training.M.class_probabilities(model, background, ["row_id"], labels).toPandas()
    ex = training.M.class_probabilities(model, split.where("split = 'validation'"), ["row_id"], labels).toPandas()

    def logit(p):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return math.log(p / (1 - p))

    v_none = {h: logit(g["probability"].mean()) for h, g in bg.groupby("house")}
    sums = contrib.groupby(["row_id", "house"])["contribution"].sum()
    for r in ex.itertuples():
        assert abs(sums[(r.row_id, r.house)] - (logit(r.probability) - v_none[r.house])) < 1e-6
    ranks = training.feature_importance(spark, sf0001).toPandas()
    assert sorted(ranks.groupby("house")["rank"].apply(sorted).iloc[0]) == list(range(1, 8))


def _score_rows(df):
    return sorted((r["request_id"], r["record_index"], r["house_predicted"]) for r in df.collect())


def test_stream_scores_once_and_survives_restart(spark, sf001, trained):
    first = _score_rows(streams.stream_score_requests(spark, sf001))
    again = _score_rows(streams.stream_score_requests(spark, sf001))
    batch = _score_rows(scoring.score_request_payloads(spark, sf001))
    assert first == again == batch
    assert len({(a, b) for a, b, _ in first}) == len(first)


def test_stream_quarantine_matches_batch_reasons(spark, sf001):
    got = {r["request_id"]: (r["reason"], r["first_received_at"]) for r in streams.stream_request_quarantine(spark, sf001).collect()}
    from housewright.sources.payloads import check_payloads

    first = scoring.dedupe_request_retries(spark, sf001)
    want = {r["request_id"]: (r["reason"], r["received_at"]) for r in check_payloads(first).where("reason IS NOT NULL").collect()}
    assert got == want


def _direct_hourly(rows) -> dict:
    """Hourly counts by each request's earliest delivery, computed directly in pandas."""
    import pandas as pd

    first = rows.sort_values("received_at").groupby("request_id").head(1)
    want = defaultdict(lambda: [0, 0])
    for r in first.itertuples():
        start = r.sent_at.floor("h")
        if r.received_at <= start + pd.Timedelta(hours=25):
            key = (start.tz_localize(None).to_pydatetime() if start.tzinfo else start.to_pydatetime(), r.model_name)
            want[key][0] += 1
            try:
                payload = json.loads(r.payload) if r.payload is not None else None
            except ValueError:
                payload = None
            if isinstance(payload, list) and all(isinstance(x, dict) for x in payload):
                want[key][1] += len(payload)
    return {k: tuple(v) for k, v in want.items()}


def _hourly(df) -> dict:
    return {(r["window_start"], r["model_name"]): (r["requests"], r["records"]) for r in df.collect()}


def test_hourly_counts_match_a_direct_count(spark, sf001):
    got = _hourly(streams.request_counts_per_hour(spark, sf001))
    rows = spark.read.parquet(f"{sf001}/score_requests.parquet").toPandas()
    assert got == _direct_hourly(rows)
    assert streams.request_counts_per_hour(spark, sf001).count() == len(got)


def test_streams_resume_when_more_requests_arrive(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    spark.read.parquet(f"{sf001}/training_snapshot.parquet").write.parquet(f"{data}/training_snapshot.parquet")
    times = sorted(r[0] for r in requests.select("received_at").collect())
    cut = times[len(times) // 2]
    requests.where(F.col("received_at") <= F.lit(cut)).write.parquet(f"{data}/score_requests.parquet")
    early_scores = _score_rows(streams.stream_score_requests(spark, data))
    early_hours = _hourly(streams.request_counts_per_hour(spark, data))
    requests.where(F.col("received_at") > F.lit(cut)).write.mode("append").parquet(f"{data}/score_requests.parquet")
    scores = _score_rows(streams.stream_score_requests(spark, data))
    hours = _hourly(streams.request_counts_per_hour(spark, data))
    assert set(early_scores) <= set(scores)
    assert scores == _score_rows(scoring.score_request_payloads(spark, data))
    assert hours == _direct_hourly(requests.toPandas())
    assert early_hours != hours
    quarantine = {r["request_id"]: r["reason"] for r in streams.stream_request_quarantine(spark, data).collect()}
    from housewright.sources.payloads import check_payloads

    first = scoring.dedupe_request_retries(spark, data)
    assert quarantine == {r["request_id"]: r["reason"] for r in check_payloads(first).where("reason IS NOT NULL").collect()}


def test_a_batch_written_twice_counts_once_and_hours_close_once(spark, tmp_path):
    # Made-up requests: one an hour, each delivered again much later with another payload.
    def requests(first: int, last: int, delay: int, payload: str):
        rows = spark.range(first, last).selectExpr(
            "id AS request_id", "timestamp_seconds(1767225600 + id * 3600) AS sent_at",
            f"timestamp_seconds(1767225601 + id * 3600 + {delay}) AS received_at", "'c' AS client_id", "'m' AS model_name", f"'{payload}' AS payload",
        )
        rows.write.mode("append").parquet(f"{tmp_path}/score_requests.parquet")

    data = str(tmp_path)
    root = work_path(spark, "streams", f"request_counts_per_hour_v{streams.STREAM_FORMAT}", dataset_tag(data))
    for first in (0, 20, 40):
        requests(first, first + 20, 0, "[{}]")
        requests(first, first + 20, 50, "[{}, {}]")
        requests(0, first, 400_000, "[{}, {}, {}]")
        hours = streams.request_counts_per_hour(spark, data)
        assert hours.agg(F.sum("requests"), F.sum("records"), F.count("*")).first() == (first + 20,) * 3
    closed = [row.window_start for row in streams.committed(spark, f"{root}/closed").collect()]
    # The last request arrives a second after hour 59 begins, so 25 hours are still open.
    assert len(closed) == len(set(closed)) == 35
    # An attempt that ended half-way, before the one that lasts.
    spark.read.parquet(f"{root}/hours/batch=0").drop("attempt").write.parquet(f"{root}/hours/batch=0/attempt=1")
    assert _hourly(streams.request_counts_per_hour(spark, data)) == _hourly(hours)


def test_feature_tables_keep_keys_and_description(spark, sf001):
    first = roster.describe_feature_tables(spark, sf001).collect()
    roster.publish_full_feature_table(spark, sf001)
    again = {r["feature_set"]: r for r in roster.describe_feature_tables(spark, sf001).collect()}
    assert {r["feature_set"] for r in first} == {"full", "appearance", "lists"}
    assert again["full"]["primary_keys"] == ["Name_r"] and again["lists"]["primary_keys"] == ["Name"]
    for r in first:
        assert again[r["feature_set"]]["description"] == r["description"]
        assert again[r["feature_set"]]["row_count"] == r["row_count"]


def test_validation_payloads_hold_valid_named_lines(spark, sf001):
    payloads = {r["file_name"]: json.loads(r["payload"]) for r in scoring.export_validation_payload(spark, sf001).collect()}
    lines = scoring.read_roster_file(spark, sf001).where(F.col("Name").isNotNull())
    per_file = Counter(r["file_name"] for r in lines.collect())
    assert {f: len(p) for f, p in payloads.items()} == dict(per_file)
    for recs in payloads.values():
        for rec in recs:
            assert len(rec) == 12 and all(isinstance(v, str) for v in rec.values())


def test_validation_roster_scores_every_valid_named_line(spark, sf001, trained):
    out = scoring.score_validation_roster(spark, sf001)
    lines = scoring.read_roster_file(spark, sf001).where("Name IS NOT NULL")
    keys = ["file_name", "line_no", "Name"]
    assert sorted(map(tuple, out.select(*keys).collect())) == sorted(map(tuple, lines.select(*keys).collect()))
    # A line's class is what the model gives its record in the exported payload.
    model, _, _ = training.ensure_model(spark, sf001)
    exported = {r["file_name"]: json.loads(r["payload"]) for r in scoring.export_validation_payload(spark, sf001).collect()}
    records = [{**{k.lower(): v for k, v in x.items()}, "file": f, "i": i} for f, xs in exported.items() for i, x in enumerate(xs)]
    again = {(r["file"], r["i"]): r["house_predicted"] for r in model.transform(spark.createDataFrame(records)).collect()}
    place = Counter()
    for r in sorted(out.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        assert r["house_predicted"] == again[r["file_name"], place[r["file_name"]]]
        place[r["file_name"]] += 1


def test_best_trial_is_saved_and_predicts_as_logged(spark, sf0001):
    trials = retraining.tune_tree_trials(spark, sf0001, trials=3).collect()
    before = M.latest_model_entry(spark, training.model_root(spark, sf0001))
    ranked = retraining.save_best_trial_model(spark, sf0001).collect()
    assert {r["trial_id"] for r in ranked} == {r["trial_id"] for r in trials} and len(ranked) == 3
    rows = training.snapshot_split(spark, sf0001)
    m = rows.where("split = 'train'").count()
    for r in ranked:
        assert r["smallest_leaf"] >= math.ceil(r["min_samples_leaf"] * m)
        assert r["smallest_split"] is None or r["smallest_split"] >= math.ceil(r["min_samples_split"] * m)
        assert r["rank"] == 1 + sum(o["val_accuracy"] > r["val_accuracy"] for o in ranked)
    [best] = [r for r in ranked if r["best"]]
    assert best["rank"] == 1
    entry = M.latest_model_entry(spark, retraining.best_trial_root(spark, sf0001))
    right = M.load_model(entry["model_path"]).transform(rows).groupBy("split").agg(F.avg((F.col("house") == F.col("house_predicted")).cast("int")))
    right = dict(right.collect())
    assert right["validation"] == pytest.approx(best["val_accuracy"]) and right["test"] == pytest.approx(best["test_accuracy"])
    assert M.latest_model_entry(spark, training.model_root(spark, sf0001)) == before


def test_retraining_keeps_the_saved_model_and_beats_the_commonest_house(spark, sf001, trained):
    before = M.latest_model_entry(spark, training.model_root(spark, sf001))
    out = retraining.retrain_from_roster(spark, sf001).toPandas()
    assert M.latest_model_entry(spark, training.model_root(spark, sf001)) == before
    table = roster.published_feature_table(spark, sf001, "full").toPandas()
    sizes = table.groupby("House").size()
    assert out.groupby("House").size().to_dict() == {h: n - 4 * n // 5 for h, n in sizes.items() if n - 4 * n // 5}
    assert out["Name_r"].is_unique and set(out["house_saved"]) <= set(before["labels"])
    assert (out["House"] == out["house_retrained"]).sum() > out["House"].value_counts().max()


def test_publishing_from_other_data_keeps_the_table_until_its_rows_are_written(spark, sf001, sf0001, monkeypatch):
    before = roster.publish_full_feature_table(spark, sf001).count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(roster, "overwrite_feature_table", stop)
        with pytest.raises(RuntimeError):
            roster.publish_full_feature_table(spark, sf0001)
    assert spark.table(roster.feature_table_name("full")).count() == before
    assert roster.publish_full_feature_table(spark, sf0001).count() != before


def test_list_feature_export_reads_back_exactly(spark, sf001):
    import glob

    import duckdb

    from housewright.sources.feature_store import describe_feature_table

    name = roster.feature_table_name("lists") + "_export"
    before = roster.publish_list_feature_table(spark, sf001) and describe_feature_table(spark, name).location
    table = roster.publish_list_feature_table(spark, sf001)
    latest = describe_feature_table(spark, name).location.replace("file:", "")
    assert latest not in before
    assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, table.collect()))
    files = glob.glob(f"{latest}/*.csv")
    assert len(files) == 1
    back = duckdb.sql(
        f"SELECT * FROM read_csv('{files[0]}', header=true, all_varchar=true, quote='\"', escape='\"', "
        "allow_quoted_nulls=false, hive_partitioning=false)"
    )
    assert back.columns == table.columns
    assert sorted(back.fetchall()) == sorted(tuple(r) for r in table.collect())


def test_feature_table_scores_keep_one_row_per_name(spark, sf001, trained):
    _, labels, _ = training.ensure_model(spark, sf001)
    out = scoring.score_feature_table(spark, sf001)
    table = roster.publish_full_feature_table(spark, sf001)
    assert out.count() == table.count() == out.select("Name_r").distinct().count()
    assert {r[0] for r in out.select("house_predicted").distinct().collect()} <= set(labels)


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_stream_times_do_not_depend_on_the_session_zone(spark, tmp_path, zone):
    # Made-up requests: 06:30 UTC lies in the hour that New York's clocks repeat on 2026-11-01.
    sent = "timestamp_seconds(1793514600)"
    late = f"{sent} + INTERVAL 24 HOURS 20 MINUTES"
    rows = spark.sql(f"SELECT 1L AS request_id, {sent} AS sent_at, {late} AS received_at, 'c' AS client_id, 'm' AS model_name, '[]' AS payload")
    rows.write.parquet(f"{tmp_path}/score_requests.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = streams.request_counts_per_hour(spark, str(tmp_path))
        assert hours.selectExpr("unix_seconds(window_start)", "requests").collect() == [(1793512800, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
