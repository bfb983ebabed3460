"""Jobs over the character roster: heads, feature rows, feature tables, joins, fills.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
publish write under the shared work folder before returning what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.operators import features as feat
from housewright.operators.clean import fill_mode as fill_mode_op
from housewright.operators.features import resolve_key_conflicts
from housewright.operators.sampling import head_rows as head_op
from housewright.operators.rules import attribute_rules
from housewright.sources.feature_store import (
    create_feature_table,
    describe_feature_table,
    overwrite_feature_table,
    publish_export,
    read_feature_table,
)
from housewright.sources.tables import ROSTER, read_table
from housewright.workspace import checkpoint_root, dataset_tag, run_id, work_path

FEATURE_DATABASE = "roster_features"

# Feature set -> (table, key, description, builder).
FEATURE_SETS = {
    "full": (
        "full",
        "Name_r",
        "Positional skills, job and loyalty slots with house, blood status and wand of labelled "
        "characters, one row per character name.",
        feat.features_full,
    ),
    "appearance": (
        "appearance",
        "Name_e",
        "Eye and hair colour of labelled characters, one row per character name.",
        feat.features_appearance,
    ),
    "lists": (
        "lists",
        "Name",
        "Skills, job and loyalty slots with the house of labelled characters, one row per character name.",
        feat.features_lists,
    ),
}


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROSTER)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty roster rows in export order (id read as a whole number)."""
    df = roster(spark, data_dir)
    return head_op(df, 20, [F.expr("try_cast(id AS DECIMAL(38, 0))").asc_nulls_last(), F.col("id")])


def features_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named roster row, labelled or not, as the 13-column scoring feature row."""
    return feat.features_for_scoring(roster(spark, data_dir))


def roster_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that cannot key labelled rows: null names and names held by different rows."""
    labelled = roster(spark, data_dir).where(F.col("house").isNotNull())
    stats = (
        labelled.groupBy(*labelled.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("name")
        .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    )
    return stats.where(F.col("name").isNull() | (F.col("distinct_rows") > 1))


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster with nulls of six categorical columns filled by each column's mode."""
    cols = ["gender", "species", "blood_status", "wand", "hair_colour", "eye_colour"]
    return fill_mode_op(roster(spark, data_dir), cols)


def join_appearance_on_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eye-colour and hair-colour projections of labelled rows joined on name."""
    return feat.join_appearance(roster(spark, data_dir))


def join_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills, job, loyalty and remaining-column groups of labelled rows glued by name."""
    return feat.glue_feature_groups(roster(spark, data_dir))


def feature_table_name(feature_set: str) -> str:
    return f"{FEATURE_DATABASE}.{FEATURE_SETS[feature_set][0]}"


def _columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def publish_feature_set(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    """Build a feature set, quarantine key conflicts, and publish it as a keyed table.

    The table is created (with its database) if absent, then overwritten with
    the new rows; conflicting rows are written to a quarantine folder.  The
    distinct feature rows are checkpointed once and feed the table, the
    quarantine and the key check.  Returns the rows as stored.
    """
    table, key, description, builder = FEATURE_SETS[feature_set]
    name = f"{FEATURE_DATABASE}.{table}"
    tag = dataset_tag(data_dir)
    root = work_path(spark, "feature_tables", tag, table)
    checkpoint_root(spark)
    rows = builder(roster(spark, data_dir)).distinct().checkpoint(eager=True)
    keyed = resolve_key_conflicts(rows, [key], distinct=True)
    run = run_id()
    keyed.conflicts.write.parquet(work_path(spark, "quarantine", "feature_tables", tag, table, f"run={run}"))
    create_feature_table(
        spark, name, _columns_ddl(keyed.rows), [key], description, root,
        database_location=work_path(spark, "feature_tables", "_databases", FEATURE_DATABASE),
    )
    overwrite_feature_table(spark, keyed.rows, name, root)
    if feature_set == "lists":
        publish_export(spark, read_feature_table(spark, name), f"{name}_export", work_path(spark, "exports", tag, "list_features"))
    return read_feature_table(spark, name)


def publish_full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_feature_set(spark, data_dir, "full")


def publish_appearance_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_feature_set(spark, data_dir, "appearance")


def publish_list_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_feature_set(spark, data_dir, "lists")


def published_feature_table(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    """The stored feature table built from ``data_dir``, published first if this
    session's catalogue lacks it or holds one built from other data."""
    name = feature_table_name(feature_set)
    root = work_path(spark, "feature_tables", dataset_tag(data_dir))
    if spark.catalog.tableExists(name) and _in_root(describe_feature_table(spark, name).location, root):
        return read_feature_table(spark, name)
    return publish_feature_set(spark, data_dir, feature_set)


def describe_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, description and stored row count of each published feature table.

    Tables missing from this session's catalogue (or built from other data) are
    published first.
    """
    rows = []
    for feature_set in FEATURE_SETS:
        published_feature_table(spark, data_dir, feature_set)
        info = describe_feature_table(spark, feature_table_name(feature_set))
        rows.append((feature_set, info.table_name, info.primary_keys, info.description))
    meta = spark.createDataFrame(
        rows, "feature_set string, table_name string, primary_keys array<string>, description string"
    )
    counts = None
    for feature_set in FEATURE_SETS:
        c = read_feature_table(spark, feature_table_name(feature_set)).agg(
            F.count(F.lit(1)).cast("long").alias("row_count")
        ).select(F.lit(feature_set).alias("feature_set"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return meta.join(counts, "feature_set")


def _in_root(location: str, root: str) -> bool:
    """Whether a table location lies under ``root`` (ignoring a ``file:`` scheme)."""
    def strip(p: str) -> str:
        return p[len("file:"):] if p.startswith("file:") else p

    return strip(location).startswith(strip(root))


def house_attribute_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of skills, jobs and loyalties that a fiftieth of the sorted characters share, and their houses."""
    rows = read_table(spark, data_dir, ROSTER).where(F.col("house").isNotNull()).distinct()
    return attribute_rules(rows, ["skills", "job", "loyalty"], "house")
