"""Drift: how the values of incoming records differ from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY = 86_400_000_000  # microseconds


def _values(rows: DataFrame, features: list[str], *keys: str) -> DataFrame:
    """How many rows hold each value of each feature."""
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in features))
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def daily_drift(records: DataFrame, time_col: str, train: DataFrame, features: list[str]) -> DataFrame:
    """``day`` (UTC), ``feature``, ``records``, ``unseen`` and ``distance``, for each day with records.

    ``unseen`` counts records whose value no training row has.  ``distance`` is
    half the summed difference between the values' shares of the day's records
    and of the training rows: 0 for equal distributions, 1 for disjoint ones, null
    without training rows.  Records without a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(time_col) / _DAY).cast("int"))
    daily = _values(records.where(F.col(time_col).isNotNull()).withColumn("day", day), features, "day")
    known = _values(train, features).withColumnRenamed("n", "trained")
    totals = daily.groupBy("day", "feature").agg(F.sum("n").alias("records"))
    rows = known.groupBy("feature").agg(F.sum("trained").alias("rows"))
    shares = known.join(rows, "feature").select("feature", "value", (F.col("trained") / F.col("rows")).alias("share"))
    found = daily.join(shares, ["feature", "value"], "left").join(totals, ["day", "feature"])
    # Values that a day lacks differ by their whole share: all shares, 1 in sum, less those of the day's values.
    share = F.coalesce("share", F.lit(0.0))
    beyond = F.sum(F.abs(F.col("n") / F.col("records") - share) - share)
    drift = found.groupBy("day", "feature", "records").agg(
        F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)).alias("unseen"), beyond.alias("beyond")
    )
    distance = F.when(F.col("rows").isNotNull(), F.greatest((1 + F.col("beyond")) / 2, F.lit(0.0)))
    return drift.join(rows, "feature", "left").select("day", "feature", "records", "unseen", distance.alias("distance"))
