"""Rules with proven cutoffs against plain Python versions, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from housewright.llm import text_rules


def plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["é", "the", "a#", "|", "ÀB", "x<y", "日本語", "of"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " \n\t", "\n\n", "a", "a a", "a \na\na ", "\na\n\na", "b\x00c\x1f b\x00c", "é é é"]
    for _ in range(80):
        part = " ".join(draw.choices(words, k=draw.choice([5, 8, 12])))
        text = "".join(w + draw.choice("  \n\t") for w in draw.choices(words, k=draw.choice([3, 15, 90])))
        texts.append(draw.choice([text, text + part + "\n" + part, "\n".join([part] * 4) + text, part + text + part]))
    return [*texts, " ".join(draw.choices(words, k=100_000)), "long" * 100_000]


def test_counts(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    found = df.select("id", text_rules.text_counts("text").alias("c")).select("id", "c.*").collect()
    assert {r.id: {k: r[k] for k in text_rules.COUNTS} for r in found} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_binomial_tail():
    for n, p in ((1, 0.5), (30, 0.1), (200, 0.02), (1000, 0.3)):
        for k in range(math.ceil(n * p)):
            exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
            assert text_rules.binomial_tail(k, n, p) == pytest.approx(exact)
    assert text_rules.binomial_tail(0, 0, 0.02) == 1.0


def test_cutoffs_stop_before_too_many_good_texts_are_lost():
    # 1,000 good texts, 5 of which fail from the eleventh step on and 45 from the thirty-first.
    passed = {10: 5, 30: 45, text_rules.STEPS: 950}
    assert text_rules.strictest_step(passed, 0.02, 0.05) == 30
    assert text_rules.strictest_step(passed, 0.02, 1e-5) == 10
    assert text_rules.strictest_step(passed, 0.1, 0.05) == text_rules.STEPS
    assert text_rules.strictest_step({text_rules.STEPS: 20}, 0.02, 0.05) == 0


def test_few_good_texts_are_lost_in_any_stratum(spark):
    draw = random.Random(8)
    rows = []
    for i in range(1800):
        # In the made-up language "code" symbols are usual, in the others a sign of bad texts.
        lang = ["aa", None, "code"][i % 3]
        bad = i % 10 == 9
        words = draw.choices([f"w{k}" for k in range(500)], k=60)
        if bad or lang == "code":
            words = [w + "##" for w in words]
        rows.append((i, " ".join(words), lang, None if i % 4 == 0 else int(not bad), "x", 1))
    rows += [(5000, None, "aa", 1, "x", 1), (5000, None, "aa", 1, "x", 1), (None, " ".join(f"w{k}" for k in range(60)), "few", 1, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int, passed string, step int")
    labels = docs.select("doc_id", "quality")
    found = text_rules.apply_rules(docs, labels).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.id in (None, 5000):
            assert row.base_failed == (row.id == 5000) and row.kept == (row.id is None)
        else:
            assert row.kept == (row.stratum == "code" or row.id % 10 != 9)
    unlabelled = text_rules.apply_rules(docs, labels.limit(0))
    assert unlabelled.where(F.col("kept") == F.col("base_failed")).isEmpty()
    assert text_rules.apply_rules(docs.limit(0), labels).collect() == []
