"""Catalogue cleaning and the exploration job over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.functions.slots import first_token
from housewright.plans.profiling import roster_profile_tables
from housewright.sources.tables import POTIONS, ROSTER, SCRIPT_LINES, SPELLS, read_table, sql_over_views
from housewright.workspace import dataset_tag, run_id, work_path

# Every raw job value once, the whole unsplit string; null forms its own group.
DISTINCT_JOBS_SQL = "SELECT job FROM characters GROUP BY job"


def clean_spell_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells with their comma-separated type and light lists cut to the first entry."""
    spells = read_table(spark, data_dir, SPELLS)
    return spells.select(
        "id", "name", "incantation", first_token("type", ",").alias("type"), "effect",
        first_token("light", ",").alias("light"),
    )


def explore_roster_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables as views, write the roster profile, list distinct jobs in SQL."""
    names = {"characters": ROSTER, "spells": SPELLS, "potions": POTIONS, "script_lines": SCRIPT_LINES}
    views = {view: read_table(spark, data_dir, table) for view, table in names.items()}
    jobs = sql_over_views(spark, views, DISTINCT_JOBS_SQL)
    out = work_path(spark, "profiles", dataset_tag(data_dir), "characters", f"run={run_id()}")
    for name, table in roster_profile_tables(spark.table("characters")).items():
        table.write.parquet(f"{out}/{name}")
    return jobs.select(F.col("job"))
