"""Association rules: which combinations of list values point to a label."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.operators.joins import join_spread
from housewright.workspace import checkpoint_root


def _items(name: str) -> Column:
    prefix = F.lit(f"{name}:")
    items = F.transform(F.split(name, r"\|", -1), lambda token: F.concat(prefix, token))
    return F.coalesce(items, F.array().cast("array<string>"))


def attribute_rules(rows: DataFrame, lists: list[str], label: str, one_in: int = 50) -> DataFrame:
    """Each frequent set with each label it occurs with: their rows, ``confidence`` and ``lift``.

    Items are the different values of the ``|``-separated ``lists``, written as
    ``column:value``; a null list has none.  A set is frequent if at least one
    row in ``one_in`` holds all of it.
    """
    items = F.array_distinct(F.concat(*map(_items, lists)))
    checkpoint_root(rows.sparkSession)
    baskets = rows.select(F.col(label).alias("label"), items.alias("held")).groupBy("label", "held").agg(F.count("*").alias("n"))
    baskets = baskets.checkpoint()
    n = baskets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    # Half a row below the least count, so that rounding can't move the limit.
    support = (max(-(-n // one_in), 1) - 0.5) / max(n, 1)
    each = baskets.select(F.explode(F.array_repeat("held", F.col("n").cast("int"))).alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(each).freqItemsets
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("set_rows")).checkpoint()

    # A set is looked for only in baskets that hold its rarest item, so common items lead to few sets.
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("set_rows").alias("item_rows"))
    rarest = sets.select("items", "set_rows", F.explode("items").alias("item")).join(single, "item")
    rarest = rarest.groupBy("items", "set_rows").agg(F.min_by("item", F.struct("item_rows", "item")).alias("item"))
    held = baskets.select("label", "n", "held", F.explode("held").alias("item"))
    found = join_spread(held, rarest, ["item"], "held").where(F.size(F.array_except("items", "held")) == 0)
    found = found.groupBy("items", "set_rows", "label").agg(F.sum("n").alias("label_rows"))
    shares = baskets.groupBy("label").agg((F.sum("n") / F.lit(n)).alias("share"))
    confidence = F.col("label_rows") / F.col("set_rows")
    return found.join(shares, "label").select(
        F.array_join("items", "|").alias("items"), F.col("label").alias(label), "set_rows",
        F.col("label_rows").alias(f"{label}_rows"), confidence.alias("confidence"), (confidence / F.col("share")).alias("lift"),
    )
