"""Reading the input tables and the training snapshot.

Each table is one Parquet file or folder, ``<data_dir>/<name>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROSTER = "characters"
ROSTER_FILE_LINES = "roster_file_lines"
SPELLS = "spells"
POTIONS = "potions"
SCRIPT_LINES = "script_lines"
SCORE_REQUESTS = "score_requests"
TRAINING_SNAPSHOT = "training_snapshot"
TRIAL_RUNS = "trial_runs"

SCORE_REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp, received_at timestamp, "
    "client_id string, model_name string, payload string"
)

# Roster columns in table order.
ROSTER_COLUMNS = [
    "id", "name", "gender", "job", "house", "wand", "patronus", "species",
    "blood_status", "hair_colour", "eye_colour", "loyalty", "skills", "birth", "death",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the input folder as a DataFrame."""
    return read_snapshot(spark, table_path(data_dir, name))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table stored at ``path``."""
    return spark.read.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """A table of the input folder as a file stream; new files are picked up as they land.

    A table stored as a folder streams its files; a table stored as a single
    file streams that file by name from the input folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each frame as a temporary view under its name, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
