"""Where jobs keep what they write: models, feature tables, quarantines, streams.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and every later job sees it.  The
setting is read from the session; only a local session without one gets a
fresh temporary folder (as in tests).  Artefacts are keyed by a tag of the
input folder so that runs over different data never mix.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_ROOT_NAME = "housewright"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set only if missing locally.

    Also makes sure the SparkContext checkpoints there, so ``DataFrame.checkpoint``
    works in every job that calls this first.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not current.isDefined():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current.isDefined():
        # Spark adds a folder of its own for each application; what lies beside it outlives them.
        return str(current.get()).rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="housewright-")
    sc.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder of this library."""
    return "/".join([checkpoint_root(spark), _ROOT_NAME, *[p.strip("/") for p in parts]])


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table that earlier jobs wrote to ``path``, or None if none has."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder without files is what a first write leaves until it ends.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def dataset_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, used to key artefacts built from it."""
    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def run_id() -> str:
    """A sortable id for one run: UTC time, then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]

