"""Quality classifier: a sparse ensemble of rules over text statistics, compiled into Spark columns.

Shallow trees split labelled texts by their statistics.  Every path in a tree is
a rule, a conjunction of thresholds; a logistic model with a lasso penalty keeps
the few rules that matter.  Scoring evaluates those as plain column expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from housewright.llm.tables import store

STATISTICS = [
    "characters", "words", "word_length", "distinct_words", "top_word", "repeats", "distinct_lines",
    "letters", "capitals", "digits", "marks", "symbols", "breaks",
]

_KIND = np.full(256, 1)  # letters, and bytes of characters beyond ASCII
_KIND[0:128] = 5  # symbols
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[[ord(c) for c in ".,;:'\"()-"]] = 4
_KIND[[0x20, *range(0x09, 0x0E)]] = 0


def _statistics(text: str) -> list[float]:
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, counts, 6)
    solid = max(len(data) - kinds[0], 1)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    often = Counter(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        math.log1p(len(data)), math.log1p(len(words)), solid / n, len(often) / n, max(often.values(), default=0) / n,
        repeats / n, len(set(lines)) / len(lines),
        (kinds[1] + kinds[2]) / solid, kinds[2] / solid, kinds[3] / solid, kinds[4] / solid, kinds[5] / solid,
        counts[0x0A] / n,
    ]


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """``STATISTICS`` of each whole text as a struct; null counts as empty.

    Logarithms of the numbers of bytes and words, then means and shares: bytes of
    a word, different words among all, the most frequent word, words equal to the
    one before, different lines, and kinds of characters.
    """
    rows = np.array([_statistics(text.as_py() or "") for text in texts]).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATISTICS)


@dataclass
class RuleModel:
    """Rules as lists of (statistic, above, threshold) with a weight each."""

    intercept: float
    rules: list[tuple[list[tuple[str, bool, float]], float]] = field(default_factory=list)

    def score(self, statistics: str) -> Column:
        """Probability of good quality from a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(_holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: list[tuple[str, bool, float]], statistics: str) -> Column:
    column = F.lit(True)
    for name, above, threshold in rule:
        value = F.col(f"{statistics}.{name}")
        column &= (value > threshold) if above else (value <= threshold)
    return column


def _paths(node, path: tuple = ()) -> list[tuple]:
    """Every path from the root of a Spark tree to any node below it."""
    found = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            found += _paths(child, (*path, (name, above, threshold)))
    return found


def fit_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 11,
) -> RuleModel:
    """Fit on at most ``max_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``id_col`` and ``label_col`` (1: good, 0: bad); null labels
    are left out.  With one label or none, every text gets that label's score (or 0.5).
    """
    drawn = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(drawn), "id").select("label", text_statistics("text").alias("s")).select("label", "s.*")
    rows = store(rows, "quality_rows").coalesce(4)
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(math.log((good + 0.5) / (n - good + 0.5)) if n else 0.0)

    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).cache()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, maxBins=64, featureSubsetStrategy="0.5", seed=seed
    ).fit(vectors)
    vectors.unpersist()
    rules = sorted({tuple(path) for tree in forest.trees for path in _paths(tree._call_java("rootNode"))})
    held = rows.select("label", F.struct(*STATISTICS).alias("s"))
    held = held.select("label", *(_holds(rule, "s").cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    held = held.select("label", "features").cache()
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False).fit(held)
    held.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), [(list(rules[i]), float(weights[i])) for i in np.flatnonzero(weights)])


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``row``, a struct of all input columns, and ``score`` from 0 to 1 of each whole text (null: empty)."""
    rows = docs.select(F.struct("*").alias("row"), text_statistics(text_col).alias("statistics"))
    return rows.select("row", model.score("statistics").alias("score"))
