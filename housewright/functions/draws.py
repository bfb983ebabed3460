"""Seeded, partition-independent draw keys.

A row's draw key is the lower-case hex md5 of ``"<seed>:<key>"``.  It depends
only on the seed and the row's key, so samples and splits come out the same on
any partitioning and in any engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 247681768


def draw_key(key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
