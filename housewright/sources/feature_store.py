"""Keyed, described feature tables in the Spark catalogue.

A feature table is a Parquet catalogue table whose comment holds its
description and whose ``primary_keys`` property lists its key columns.
Every overwrite writes the new rows to a fresh version folder, checks the
keys on what was written, and only then points the table at that folder.  A
job stopped half-way therefore leaves the previous version in place, a rerun
produces the same table, and the description and keys survive every
overwrite because the table definition itself never changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.sources.delimited import write_csv
from housewright.workspace import run_id

KEYS_PROPERTY = "primary_keys"


class KeyViolation(ValueError):
    """Raised when rows to publish have null or repeated keys."""


@dataclass(frozen=True)
class FeatureTableInfo:
    table_name: str
    primary_keys: list[str]
    description: str | None
    location: str


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null or held by more than one row (an aggregate, no collect)."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(null_key).alias("null_key"))
        .where((F.col("rows") > 1) | F.col("null_key"))
    )


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_feature_table(
    spark: SparkSession,
    name: str,
    schema: str,
    keys: list[str],
    description: str,
    root: str,
    database_location: str | None = None,
) -> None:
    """Create the database if absent, then the keyed, described table if absent.

    ``schema`` is a DDL column list; ``root`` is the folder that holds the
    table's versions; ``database_location`` places a new database (otherwise
    the session's warehouse folder is used).
    """
    database = name.split(".")[0] if "." in name else None
    if database:
        where = f" LOCATION {_sql_string(database_location)}" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    if table_exists(spark, name):
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema}) USING parquet "
        f"COMMENT {_sql_string(description)} "
        f"LOCATION {_sql_string(root.rstrip('/') + '/empty')} "
        f"TBLPROPERTIES ({_sql_string(KEYS_PROPERTY)} = {_sql_string(','.join(keys))})"
    )


def overwrite_feature_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Replace all rows of a feature table; returns the new version folder.

    Columns are matched by name to the table's columns.  Keys are checked on the
    written version before the table is switched to it.
    """
    info = describe_feature_table(spark, name)
    columns = [f.name for f in spark.table(name).schema.fields]
    version = f"{root.rstrip('/')}/version={run_id()}"
    df.select(*columns).write.mode("errorifexists").parquet(version)
    written = spark.read.parquet(version)
    if info.primary_keys and not key_violations(written, info.primary_keys).isEmpty():
        raise KeyViolation(f"{name}: rows to publish have null or repeated keys {info.primary_keys}")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_sql_string(version)}")
    spark.catalog.refreshTable(name)
    return version


def publish_export(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Export rows as one comma-separated file and point the catalogue's table ``name`` at it.

    Each export has a folder of its own under ``root``, so readers of the one
    before aren't disturbed; whoever reads the table gets the current rows, and
    its location leads other programs to the file.  Returns that folder.
    """
    folder = f"{root.rstrip('/')}/run={run_id()}"
    write_csv(df, folder, single_file=True)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_sql_string(folder)}")
        spark.catalog.refreshTable(name)
        return folder
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    # With a word of its own for null, a quoted empty value stays an empty string.
    options = "header 'true', escape '\"', emptyValue '', nullValue '\\u0000'"
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING csv OPTIONS ({options}) LOCATION {_sql_string(folder)}")
    return folder


def read_feature_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def describe_feature_table(spark: SparkSession, name: str) -> FeatureTableInfo:
    """Keys, description and location as stored in the catalogue."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}
    keys = [k for k in props.get(KEYS_PROPERTY, "").split(",") if k]
    table = spark.catalog.getTable(name)
    detail = {
        r["col_name"]: r["data_type"]
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    }
    return FeatureTableInfo(
        table_name=name,
        primary_keys=keys,
        description=table.description,
        location=detail.get("Location", ""),
    )
