"""Ordered heads, seeded samples and stratified splits that do not depend on partitioning."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housewright.functions.draws import DEFAULT_SEED, draw_key

TRAIN, VALIDATION, TEST = "train", "validation", "test"

def head_rows(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n sort: each task keeps n rows)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_n(df: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the smallest draw keys, ties by key."""
    return df.orderBy(draw_key(key, seed), F.col(key)).limit(n)


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    weights: tuple[int, int, int] = (3, 1, 1),
    seed: int = DEFAULT_SEED,
    prefix_len: int = 4,
) -> DataFrame:
    """Add ``split``: train, validation or test within each label, in exact proportions.

    Rows are ranked within their label by draw key, then key.  With n rows in
    the label, rank r is train if ``total * r <= w_train * n``, validation if
    ``total * r <= (w_train + w_val) * n``, otherwise test.

    A window over a whole label would put each class in one task, so rows are
    ranked within buckets of the draw key's first ``prefix_len`` hex digits and
    shifted by the running size of the earlier buckets, which preserves the
    global order.
    """
    total = sum(weights)
    keyed = df.withColumn("_draw", draw_key(key, seed)).withColumn(
        "_bucket", F.substring("_draw", 1, prefix_len)
    )
    local = Window.partitionBy(label, "_bucket").orderBy("_draw", key)
    ranked = keyed.withColumn("_local", F.row_number().over(local))
    sizes = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label)
    offsets = sizes.select(
        label,
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(whole).alias("_n"),
    )
    r = F.col("_offset") + F.col("_local")
    n = F.col("_n")
    split = (
        F.when(total * r <= weights[0] * n, F.lit(TRAIN))
        .when(total * r <= (weights[0] + weights[1]) * n, F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )
    return (
        ranked.join(offsets, [label, "_bucket"])
        .withColumn("split", split)
        .drop("_draw", "_bucket", "_local", "_offset", "_n")
    )


def rank_trials(trials: DataFrame, metric: str = "val_accuracy", status: str | None = "FINISHED") -> DataFrame:
    """Finished runs with a metric, ranked best first; ties share a rank (1, 2, 2, 4)."""
    from housewright.operators.ranking import rank_desc

    kept = trials.where(F.col(metric).isNotNull())
    if status is not None:
        kept = kept.where(F.col("status") == status)
    return rank_desc(kept, metric)
