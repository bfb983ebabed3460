"""Who replies to whom in a dialogue, and how speakers stand in that network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housewright.workspace import checkpoint_root

DAMPING = 0.85
_STEPS = 8  # between checkpoints


def reply_counts(lines: DataFrame) -> DataFrame:
    """``speaker``, ``to``, ``replies``: how often a speaker's line directly follows another one's.

    Lines follow each other by ``line_id`` within a scene of a film.  A line
    without a speaker is no reply and gets none.
    """
    before = F.lag("speaker").over(Window.partitionBy("film", "scene").orderBy("line_id", "speaker"))
    pairs = lines.select("speaker", before.alias("to")).where("speaker != to")
    return pairs.groupBy("speaker", "to").agg(F.count("*").alias("replies"))


def standing(speakers: DataFrame, replies: DataFrame, tolerance: float = 9e-5) -> DataFrame:
    """``speaker``, ``replies_given``, ``replies_received`` and ``score`` (PageRank; 1 in sum).

    A speaker passes on ``DAMPING`` of their score to those they reply to, by
    number of replies; what those who never reply would pass on, all share alike.
    No score is further than ``tolerance`` of itself from the solution.
    """
    checkpoint_root(speakers.sparkSession)
    given = replies.groupBy("speaker").agg(F.sum("replies").alias("replies_given"))
    received = replies.groupBy(F.col("to").alias("speaker")).agg(F.sum("replies").alias("replies_received"))
    none = F.lit(0).cast("long")
    known = speakers.join(given, "speaker", "left").join(received, "speaker", "left").select(
        "speaker", F.coalesce("replies_given", none).alias("replies_given"), F.coalesce("replies_received", none).alias("replies_received"),
    ).checkpoint()
    n = max(known.count(), 1)

    # An equal share for all scales every score alike, so it is left out here and made up for at the end.
    share = (DAMPING * F.col("replies") / F.col("replies_given")).alias("share")
    links = replies.join(known, "speaker").select("speaker", "to", share).repartition("speaker").checkpoint()  # each step joins them where they lie
    base = known.select("speaker", F.lit((1 - DAMPING) / n).alias("score"))
    scores = base

    ahead = DAMPING**_STEPS / (1 - DAMPING**_STEPS)  # what is still to come, as a share of the last change
    change = 1.0
    while change * ahead > tolerance / 2 * (1 - DAMPING) / n:
        before = scores
        for _ in range(_STEPS):
            gains = links.join(scores, "speaker").select(F.col("to").alias("speaker"), (F.col("score") * F.col("share")).alias("score"))
            scores = gains.union(base).groupBy("speaker").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        moved = scores.union(before.select("speaker", -F.col("score"))).groupBy("speaker").agg(F.abs(F.sum("score")).alias("by"))
        change = moved.agg(F.coalesce(F.sum("by"), F.lit(0.0))).first()[0]
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return known.join(scores, "speaker").select("speaker", "replies_given", "replies_received", (F.col("score") / total).alias("score"))
