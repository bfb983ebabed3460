"""Profiles of the roster, the dialogue table and the training-trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.functions.text import words
from housewright.operators import profile as P
from housewright.sources.tables import ROSTER, SCRIPT_LINES, TRIAL_RUNS, read_table

# Numeric columns of the trial log, in report order.
TRIAL_NUMERIC = [
    "max_depth", "max_features", "min_samples_leaf", "min_samples_split",
    "val_accuracy", "val_f1", "val_log_loss", "val_roc_auc", "test_accuracy",
]

# Categorical roster columns compared pairwise.
ROSTER_CATEGORICAL = ["gender", "house", "species", "blood_status", "hair_colour", "eye_colour"]


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_overview(read_table(spark, data_dir, ROSTER))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_columns(read_table(spark, data_dir, ROSTER)).drop("rows")


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_column_profile(read_table(spark, data_dir, SCRIPT_LINES), rsd=0.01)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_top_values(read_table(spark, data_dir, ROSTER), k=10)


def profile_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_text_lengths(read_table(spark, data_dir, SCRIPT_LINES), "sentence", ["film"])


def profile_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    return P.profile_word_counts(lines, "sentence", words("sentence"))


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and word statistics of every roster column's non-null values."""
    df = read_table(spark, data_dir, ROSTER)
    return P.profile_text(df, df.columns).select(
        "column",
        F.col("position").cast("int").alias("position"),
        F.col("values").cast("long").alias("values"),
        "min_length",
        "max_length",
        "mean_length",
        "mean_words",
        F.col("empty").cast("long").alias("empty"),
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_numeric(read_table(spark, data_dir, TRIAL_RUNS), TRIAL_NUMERIC).drop("position")


def profile_numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_numeric_histogram(read_table(spark, data_dir, TRIAL_RUNS), TRIAL_NUMERIC).drop("position")


def profile_missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_missing(read_table(spark, data_dir, ROSTER))


def profile_categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, ROSTER)
    return P.profile_categorical_associations(spark, df, ROSTER_CATEGORICAL).drop("pair")


def profile_numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, TRIAL_RUNS)
    return P.profile_numeric_correlations(spark, df, TRIAL_NUMERIC).drop("pair")


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_duplicates(read_table(spark, data_dir, ROSTER))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = P.profile_columns(read_table(spark, data_dir, ROSTER))
    return P.profile_alerts(columns).drop("position")


def roster_profile_tables(df: DataFrame) -> dict[str, DataFrame]:
    """The roster profile as named tables: overview, columns, top values, text,
    missing, duplicates and alerts."""
    columns = P.profile_columns(df)
    return {
        "overview": P.profile_overview(df),
        "columns": columns,
        "top_values": P.profile_top_values(df, k=10),
        "text": P.profile_text(df, df.columns),
        "missing": P.profile_missing(df),
        "duplicates": P.profile_duplicates(df),
        "alerts": P.profile_alerts(columns),
    }

