"""Equi-joins on an entity key with ordinary inner-join semantics.

Null keys match nothing and a key held by k rows on each side gives k times k
rows.  The physical strategy (broadcast, shuffled hash or sort-merge) is left
to Spark; adaptive execution splits skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join of two frames; both key columns are kept."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def join_feature_groups(groups: list[DataFrame], key: str) -> DataFrame:
    """Chain inner joins of feature groups on one key, keeping a single key column."""
    return reduce(lambda acc, g: acc.join(g, key, "inner"), groups[1:], groups[0])


def join_spread(
    rows: DataFrame, lookup: DataFrame, on: list[str], spread_by: str, how: str = "inner", parts: int = 16
) -> DataFrame:
    """Join many ``rows`` to a much smaller ``lookup`` on columns of which few values are common.

    Each value's rows are dealt into ``parts`` by a hash of ``spread_by``, and
    ``lookup`` goes to every part, so no task gets all rows of one value.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*on, "_part"], how).drop("_part")
