"""Speaker standing, attribute rules, drift, importance, imports and unseen classes against direct counts."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from housewright.operators.drift import daily_drift
from housewright.operators.evaluate import roc_auc_ovo
from housewright.operators.network import reply_counts, standing
from housewright.operators.rules import attribute_rules
from housewright.plans import training
from housewright.sources.delimited import import_exports


def test_standing_solves_the_equations(spark):
    # Made-up dialogue: a scene with a gap, one speaker who never replies and one who speaks alone.
    scenes = {1: ["a", "b", "a", None, "c", "b", "b", "a"], 2: ["d", "c", "a", "c"], 3: ["e"], 4: [None]}
    rows = [("f", scene, i, who) for scene, lines in scenes.items() for i, who in enumerate(lines)]
    lines = spark.createDataFrame(rows, "film string, scene int, line_id int, speaker string")
    speakers = lines.where("speaker is not null").select("speaker").distinct()
    got = {r["speaker"]: r for r in standing(speakers, reply_counts(lines)).collect()}

    pairs = Counter((b, a) for lines in scenes.values() for a, b in zip(lines, lines[1:]) if a and b and a != b)
    names = sorted(got)
    assert names == list("abcde")
    w = np.array([[pairs[t, s] for s in names] for t in names], float)
    given = w.sum(1)
    step = np.where(given[:, None] > 0, w / np.maximum(given, 1)[:, None], 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / len(names)))
    assert [got[s]["replies_given"] for s in names] == given.tolist()
    assert [got[s]["replies_received"] for s in names] == w.sum(0).tolist()
    np.testing.assert_allclose([got[s]["score"] for s in names], want, rtol=1e-4)


def test_standing_without_speakers(spark):
    lines = spark.createDataFrame([], "film string, scene int, line_id int, speaker string")
    assert standing(lines.select("speaker"), reply_counts(lines)).count() == 0


def test_attribute_rules_match_all_subsets(spark):
    rng = np.random.default_rng(3)
    rows = [
        (*("|".join(rng.choice(["x", "y", "", "X "], 2)) if rng.random() < 0.9 else None for _ in range(2)), str(rng.choice(["p", "q"])))
        for _ in range(40)
    ]
    got = attribute_rules(spark.createDataFrame(rows, "s string, t string, house string"), ["s", "t"], "house", one_in=5).collect()

    held = [({f"{n}:{v}" for n, x in zip("st", row) if x is not None for v in x.split("|")}, row[2]) for row in rows]
    sets, both = Counter(), Counter()
    for items, house in held:
        for size in range(1, len(items) + 1):
            for chosen in combinations(sorted(items), size):
                sets["|".join(chosen)] += 1
                both["|".join(chosen), house] += 1
    houses = Counter(house for _, house in held)
    want = {k: (sets[k[0]], n, n / sets[k[0]], n / sets[k[0]] * 40 / houses[k[1]]) for k, n in both.items() if sets[k[0]] >= 8}
    assert {(r["items"], r["house"]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r["items"], r["house"]])


def test_daily_drift(spark):
    def at(day, hour):
        return datetime.datetime(2026, 1, day, hour, tzinfo=datetime.timezone.utc)

    records = spark.createDataFrame([(at(1, 0), "a"), (at(1, 23), "b"), (at(2, 5), "A"), (None, "a")], "sent timestamp, x string")
    train = spark.createDataFrame([("a",), ("a",), ("a",), ("c",)], "x string")
    day1, day2 = sorted(daily_drift(records, "sent", train, ["x"]).collect())
    assert tuple(day1) == (datetime.date(2026, 1, 1), "x", 2, 1, 0.5)
    assert tuple(day2) == (datetime.date(2026, 1, 2), "x", 1, 1, 1.0)
    assert {r["distance"] for r in daily_drift(records, "sent", train.limit(0), ["x"]).collect()} == {None}


def test_batch_importance_ranks_every_input(spark, sf0001):
    rows = training.explain_batch_importance(spark, sf0001).collect()
    for house in {r["house"] for r in rows}:
        own = sorted((r for r in rows if r["house"] == house), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 8))
        assert own == sorted(own, key=lambda r: (-r["mean_abs_contribution"], r["feature"]))


def test_import_keeps_every_value(spark, tmp_path):
    # Odd values made up for the test.
    values = ["", None, ' a;"b"\n;c ', " x", "é" * 50_000, "", '"', "null", "#"]
    table = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "Id string, `Blood status` string")
    files, folder = str(tmp_path / "files"), str(tmp_path / "tables")
    table.write.csv(files, sep=";", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    report = import_exports(spark, {"a/b": files}, folder).collect()
    assert [tuple(r) for r in report] == [
        ("a/b", "Id", 9, 0, 9), ("a/b", "Blood status", 9, 1, sum(len(v.encode()) for v in values if v)),
    ]
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/*").collect())) == [(str(i), v) for i, v in enumerate(values)]


def test_class_without_probabilities_counts_as_zero(spark):
    rows = [("test", "a", {"a": 0.9, "b": 0.1}), ("test", "b", {"a": 0.2, "b": 0.8}), ("test", "z", {"a": 0.5, "b": 0.5})]
    scored = spark.createDataFrame(rows, "split string, actual string, probs map<string, double>")
    # z's own probability is 0 everywhere, a tie; a and b are told from z and from one another.
    assert roc_auc_ovo(scored).first()["roc_auc"] == pytest.approx((1 + 0.75 + 0.75) / 3)
