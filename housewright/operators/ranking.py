"""Ranking helpers that keep every window partition small.

A window partitioned only by a low-cardinality group (a column name, a class
label) puts the whole group in one task.  These helpers split each group into
buckets first and combine bounded partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housewright.operators.joins import join_spread


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, with ``rank`` from 1.

    Rows are first ranked within ``(group, hash bucket)`` and cut to ``k``; the
    survivors (at most ``k * buckets`` per group) are ranked again per group.
    ``order_cols`` must break all ties for the result to be deterministic.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_local", "_bucket")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )


def ordered_index(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    prefix_len: int = 2,
    index_col: str = "index",
) -> DataFrame:
    """Number distinct ``value_col`` values per group from 0 in code-point order.

    ``df`` must hold each (group, value) once.  Values are bucketed by their
    first ``prefix_len`` characters, which preserves order, so each window
    holds one bucket; bucket offsets come from a running sum over the small
    table of bucket sizes.
    """
    with_bucket = df.withColumn("_prefix", F.substring(F.col(value_col), 1, prefix_len))
    local = Window.partitionBy(*group_cols, "_prefix").orderBy(F.col(value_col))
    ranked = with_bucket.withColumn("_local", F.row_number().over(local) - 1)
    sizes = with_bucket.groupBy(*group_cols, "_prefix").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*group_cols).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0)))
    return (
        ranked.join(offsets.drop("_size"), [*group_cols, "_prefix"])
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_prefix", "_local", "_offset")
    )


def rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank (1, 2, 2, 4) by ``value_col`` descending.

    Ranks come from the distinct values with their counts (see
    :func:`count_before`), then are joined back.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranks = count_before(counts, [], value_col, "_n", descending=True).select(
        value_col, (F.col("_before") + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, value_col)


def count_before(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    count_col: str,
    descending: bool = False,
    buckets: int = 64,
    out_col: str = "_before",
    bucket: Column | None = None,
) -> DataFrame:
    """Add the total ``count_col`` of rows in the same group with a smaller value
    (larger, when ``descending``).

    ``df`` holds each (group, value) once.  Values are cut into ``buckets`` ranges
    at approximate quantiles of the group (or by ``bucket``, any expression that
    does not decrease as the value grows, e.g. fixed-width bins of a bounded
    score); running sums are taken within each range and shifted by the totals
    of the earlier ranges.  The ranges only balance the work: the counts are
    exact whatever they are, and no window ever holds a whole group.
    """
    if bucket is not None:
        order_key = -bucket if descending else bucket
        return _count_before_in(df.withColumn("_bucket", order_key), group_cols, value_col, count_col, descending, out_col)
    if not group_cols:
        whole = df.withColumn("_whole", F.lit(0))
        out = count_before(whole, ["_whole"], value_col, count_col, descending, buckets, out_col)
        return out.drop("_whole")
    probs = [i / buckets for i in range(1, buckets)]
    v = F.col(value_col)
    cut_points = F.percentile_approx(v, probs, 10000).alias("_bounds")
    keyed = join_spread(df, df.groupBy(*group_cols).agg(cut_points), group_cols, value_col)
    if descending:
        bucket = F.size(F.filter("_bounds", lambda b: b > v))
    else:
        bucket = F.size(F.filter("_bounds", lambda b: b < v))
    keyed = keyed.withColumn("_bucket", bucket).drop("_bounds")
    return _count_before_in(keyed, group_cols, value_col, count_col, descending, out_col)


def _count_before_in(
    keyed: DataFrame, group_cols: list[str], value_col: str, count_col: str, descending: bool, out_col: str
) -> DataFrame:
    order = F.desc(value_col) if descending else F.asc(value_col)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.withColumn("_local", F.coalesce(F.sum(count_col).over(local), F.lit(0)))
    totals = keyed.groupBy(*group_cols, "_bucket").agg(F.sum(count_col).alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return (
        ranked.join(offsets, [*group_cols, "_bucket"])
        .withColumn(out_col, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )
