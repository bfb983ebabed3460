"""Evaluation of scored rows: metrics, one-against-one ROC AUC and confusion matrices.

Inputs are row-level scored frames with a split column, the actual class,
the predicted class and a map of class probabilities.  ``rows`` names a column
with the number of equally scored rows that a row stands for.  Every metric is a
small number of aggregations grouped by split; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housewright.operators.ranking import count_before

EPS_LOG_LOSS = 1e-15
# Fixed-width bins of [0, 1] that order probability scores for running counts.
SCORE_BINS = 1024


def _metrics_long(df: DataFrame, by: str, names: list[str]) -> DataFrame:
    return df.select(
        by,
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])),
    )


def classification_metrics(
    scored: DataFrame,
    by: str = "split",
    actual: str = "actual",
    predicted: str = "predicted",
    probs: str = "probs",
    rows: str | None = None,
) -> DataFrame:
    """``(split, metric, value)``: accuracy, weighted precision, recall and F1, log loss.

    Per class c with s_c actual rows: precision is correct over predicted (0 if
    none), recall correct over s_c, F1 their harmonic mean (0 if both are 0);
    weighted averages use s_c / n.  Log loss averages ``-ln p(actual)`` with p
    clipped to [1e-15, 1 - 1e-15].
    """
    n = (F.col(rows) if rows else F.lit(1)).cast("long")
    none = F.lit(0).cast("long")
    hit = (F.col(actual) == F.col(predicted)).cast("long") * n
    events = scored.select(
        by,
        F.inline(
            F.array(
                F.struct(F.col(actual).alias("cls"), n.alias("a"), none.alias("p"), hit.alias("t")),
                F.struct(F.col(predicted).alias("cls"), none.alias("a"), n.alias("p"), none.alias("t")),
            )
        ),
    )
    per_class = events.groupBy(by, "cls").agg(
        F.sum("a").alias("s"), F.sum("p").alias("pc"), F.sum("t").alias("tp")
    )
    s, pc, tp = F.col("s").cast("double"), F.col("pc").cast("double"), F.col("tp").cast("double")
    prec = F.when(pc > 0, tp / pc).otherwise(0.0)
    rec = F.when(s > 0, tp / s).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    per_split = per_class.groupBy(by).agg(
        F.sum("s").alias("n"),
        F.sum(s * prec).alias("_p"),
        F.sum(s * rec).alias("_r"),
        F.sum(s * f1).alias("_f"),
        F.sum("tp").alias("_tp"),
    ).select(
        by,
        (F.col("_tp") / F.col("n")).alias("accuracy"),
        (F.col("_p") / F.col("n")).alias("precision_weighted"),
        (F.col("_r") / F.col("n")).alias("recall_weighted"),
        (F.col("_f") / F.col("n")).alias("f1_weighted"),
    )
    p_actual = F.coalesce(F.element_at(F.col(probs), F.col(actual)), F.lit(0.0))
    clipped = F.least(F.greatest(p_actual, F.lit(EPS_LOG_LOSS)), F.lit(1 - EPS_LOG_LOSS))
    loss = scored.groupBy(by).agg((F.sum(-F.log(clipped) * n) / F.sum(n)).alias("log_loss"))
    wide = per_split.join(loss, by)
    return _metrics_long(wide, by, ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted", "log_loss"])


def roc_auc_ovo(
    scored: DataFrame, by: str = "split", actual: str = "actual", probs: str = "probs", rows: str | None = None
) -> DataFrame:
    """``(split, roc_auc)``: prevalence-weighted one-against-one ROC AUC.

    For classes a and b present as actual, A(a, b) is the chance that a row of
    class a scores higher for a than a row of class b, ties counting half; the
    pair's score (A(a, b) + A(b, a)) / 2 is weighted by its row count.  A(a, b)
    is a Mann-Whitney count over the distinct score values of the two classes,
    with running counts taken in bucketed ranges of scores.  Null with fewer
    than two classes.
    """
    n = (F.col(rows) if rows else F.lit(1)).cast("long").alias("n")
    points = scored.select(by, F.col(actual).alias("c"), n, F.explode(F.col(probs)).alias("h", "v"))
    counts = points.groupBy(by, "h", "c", "v").agg(F.sum("n").alias("cnt"))
    sizes = scored.select(by, F.col(actual).alias("c"), n).groupBy(by, "c").agg(F.sum("n").alias("n"))
    classes = sizes.select(by, F.col("c").alias("b"))
    # A class that a model has never seen has no probability there: 0.
    given = counts.groupBy(by, "h", "c").agg(F.sum("cnt").alias("given"))
    unseen = sizes.join(classes.withColumnRenamed("b", "h"), by).join(given, [by, "h", "c"], "left").select(
        by, "h", "c", F.lit(0.0).alias("v"), (F.col("n") - F.coalesce("given", F.lit(0))).alias("cnt")
    )
    counts = counts.unionByName(unseen.where("cnt > 0"))
    pos = counts.where(F.col("h") == F.col("c")).select(by, "h", "v", F.col("cnt").alias("pos"))
    pos = pos.join(classes, by).where(F.col("b") != F.col("h")).withColumn("neg", F.lit(0).cast("long"))
    neg = counts.where(F.col("h") != F.col("c")).select(
        by, "h", F.col("c").alias("b"), "v", F.lit(0).cast("long").alias("pos"), F.col("cnt").alias("neg")
    )
    merged = pos.select(by, "h", "b", "v", "pos", "neg").unionByName(neg).groupBy(by, "h", "b", "v").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    score_bin = F.least(F.floor(F.col("v") * SCORE_BINS), F.lit(SCORE_BINS - 1))
    merged = count_before(merged, [by, "h", "b"], "v", "neg", out_col="neg_below", bucket=score_bin)
    u = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    pair_dir = merged.groupBy(by, "h", "b").agg(
        F.sum(u).alias("u"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    ).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    pairs = pair_dir.groupBy(by, F.least("h", "b").alias("lo"), F.greatest("h", "b").alias("hi")).agg(
        F.avg(F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("score"),
        F.first(F.col("n_pos") + F.col("n_neg")).alias("w"),
        F.count(F.lit(1)).alias("_dirs"),
    ).where(F.col("_dirs") == 2)
    per_split = pairs.groupBy(by).agg((F.sum(F.col("score") * F.col("w")) / F.sum("w")).alias("roc_auc"))
    splits = scored.select(by).distinct()
    return splits.join(per_split, by, "left").select(by, F.col("roc_auc").cast("double"))


def confusion_matrix(
    scored: DataFrame, classes: list[str], by: str = "split", actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """``(split, actual, predicted, count, row_share)`` for every pair of classes, zeros included."""
    counts = scored.groupBy(by, actual, predicted).agg(F.count(F.lit(1)).alias("count"))
    names = F.array(*[F.lit(c) for c in classes])
    grid = (
        scored.select(by).distinct()
        .select(by, F.explode(names).alias(actual))
        .select(by, actual, F.explode(names).alias(predicted))
    )
    full = grid.join(counts, [by, actual, predicted], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    row_total = F.sum("count").over(Window.partitionBy(by, actual))
    return full.withColumn("row_share", F.when(row_total > 0, F.col("count") / row_total))


def probs_map(labels: list[str], probability: Column) -> Column:
    """A ``map<class, probability>`` from a probability array in label order."""
    return F.map_from_arrays(F.array(*[F.lit(h) for h in labels]), probability)
