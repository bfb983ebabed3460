"""Jobs over the dialogue table: SQL counts, houses of speakers, approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housewright.functions.text import words
from housewright.operators.clean import drop_null_rows
from housewright.operators.network import reply_counts, standing
from housewright.operators.profile import distinct_values
from housewright.sources.tables import ROSTER, SCRIPT_LINES, read_table, sql_over_views

# Lines per film and speaker; a null speaker is a group of its own.
LINES_PER_SPEAKER_SQL = """
SELECT film, speaker, count(*) AS lines
FROM script_lines
GROUP BY film, speaker
"""

AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"


def sql_lines_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dialogue table as a view and count lines per film and speaker in SQL."""
    return sql_over_views(spark, {"script_lines": read_table(spark, data_dir, SCRIPT_LINES)}, LINES_PER_SPEAKER_SQL)


def speaker_houses(roster: DataFrame) -> DataFrame:
    """``(name, house)`` per labelled name: its one house, or 'ambiguous' when several."""
    return (
        roster.where(F.col("house").isNotNull() & F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("house").alias("_houses"), F.min("house").alias("_house"))
        .select("name", F.when(F.col("_houses") == 1, F.col("_house")).otherwise(F.lit(AMBIGUOUS)).alias("house"))
    )


def lines_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialogue lines and distinct speakers per house of the speaking character.

    Lines are counted per speaker before the join, so a speaker holding a large
    share of all lines arrives at the join as one row: the join sees one row
    per distinct speaker and one per roster name, never the hot key's lines.
    """
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    per_speaker = lines.groupBy("speaker").agg(F.count(F.lit(1)).alias("lines"))
    houses = speaker_houses(read_table(spark, data_dir, ROSTER))
    matched = per_speaker.join(houses, per_speaker["speaker"] == houses["name"], "left")
    return (
        matched.select(F.coalesce(F.col("house"), F.lit(UNMATCHED)).alias("house"), "speaker", "lines")
        .groupBy("house")
        .agg(F.sum("lines").cast("long").alias("lines"), F.count("speaker").cast("long").alias("speakers"))
    )


def approx_distinct_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct speakers per film (1% relative deviation)."""
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    return lines.groupBy("film").agg(
        F.approx_count_distinct("speaker", 0.01).cast("long").alias("speakers_approx"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def approx_sentence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile sentence length per film from a quantile sketch.

    ``percentile_approx`` returns values that occur in the data, with rank error
    at most 1/accuracy of the film's sentences.
    """
    lines = read_table(spark, data_dir, SCRIPT_LINES).where(F.col("sentence").isNotNull())
    q = F.percentile_approx(F.char_length("sentence"), [0.5, 0.9, 0.99], 10000)
    return lines.groupBy("film").agg(q.alias("_q")).select(
        "film",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_speakers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Speakers holding at least ``share`` of all lines, with their line counts.

    Counts are combined map-side before the shuffle, and the total arrives as a
    scalar subquery, so no task sees more than one row per distinct speaker.
    """
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.where(F.col("speaker").isNotNull()).groupBy("speaker").agg(
        F.count(F.lit(1)).cast("long").alias("lines_approx")
    )
    return counts.where(F.col("lines_approx") >= F.lit(share) * total)


def rank_speakers_by_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every speaker's replies given and received, and standing in the network of replies."""
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    speakers = distinct_values(drop_null_rows(lines, ["speaker"]), ["speaker"])
    return standing(speakers, reply_counts(lines))


def house_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a house's speakers use more, in relation, than those of all other houses.

    ``in_house`` and ``elsewhere`` count their occurrences and ``score`` is the
    chi-square statistic of the word's and all other words' counts.  Words are
    counted per speaker before the join, as lines are in ``lines_per_house``.
    """
    lines = read_table(spark, data_dir, SCRIPT_LINES).select("speaker", F.explode(words("sentence")).alias("word"))
    said = lines.groupBy("speaker", "word").agg(F.count("*").alias("n"))
    houses = speaker_houses(read_table(spark, data_dir, ROSTER)).where(F.col("house") != AMBIGUOUS)
    cells = said.join(houses, said["speaker"] == houses["name"]).groupBy("house", "word").agg(F.sum("n").alias("a"))
    totals = cells.groupBy("house").agg(F.sum("a").alias("in_all")).withColumn("all", F.sum("in_all").over(Window.partitionBy(F.lit(1))))  # a row a house
    cells = cells.withColumn("of_word", F.sum("a").over(Window.partitionBy("word"))).join(totals, "house")
    # Products of counts don't fit a bigint.
    exact = lambda n: n.cast("decimal(18, 0)")
    b, c = F.col("of_word") - F.col("a"), F.col("in_all") - F.col("a")
    d = F.col("all") - F.col("of_word") - c
    more = exact(F.col("a")) * exact(d) - exact(b) * exact(c)
    real = lambda n: n.cast("double")
    others = F.col("all") - F.col("of_word"), F.col("all") - F.col("in_all")
    whole = real(F.col("of_word")) * real(others[0]) * real(F.col("in_all")) * real(others[1])
    score = F.try_divide(real(F.col("all")) * F.pow(real(more), 2), whole)
    return cells.where(more > 0).select("house", "word", F.col("a").alias("in_house"), b.alias("elsewhere"), score.alias("score"))
