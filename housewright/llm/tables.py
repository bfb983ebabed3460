"""Shared pieces: stored intermediate tables and the key of a document row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.workspace import run_id, work_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result has no lineage to recompute when an executor is lost, and its
    size is known to the planner, which broadcasts it in joins only while it is
    below the session's limit and shuffles it beyond that.
    """
    path = work_path(df.sparkSession, "llm", name, run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` (null: empty) and ``tag``, a hash of the text.

    ``id`` and ``tag`` together tell rows apart even where an id is null or
    repeated; rows equal in both are copies and get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("tag"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the row key; null ids match each other."""
    return left["id"].eqNullSafe(right["id"]) & (left["tag"] == right["tag"])


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the row falls in ``fold`` of ``folds``, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == fold
