"""Scoring jobs: the roster, validation roster files and JSON scoring requests.

All of them load the classifier saved by the training job.  Malformed input
(unparseable lines, invalid payloads) is written whole to a quarantine folder
with its reason before the valid rows are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.functions.slots import slot_columns
from housewright.operators import features as feat
from housewright.operators.clean import drop_null_rows
from housewright.operators.model import PREDICTION_COL
from housewright.operators.drift import daily_drift
from housewright.plans.training import MODEL_INPUTS, ensure_model, train_rows
from housewright.sources.delimited import parse_delimited_lines
from housewright.sources.payloads import PAYLOAD_FIELDS, check_payloads, explode_records, to_json_records
from housewright.sources.tables import ROSTER, ROSTER_FILE_LINES, SCORE_REQUESTS, read_table
from housewright.workspace import checkpoint_root, dataset_tag, run_id, work_path

# Header names of a validation roster file, and the column names they become.
ROSTER_FILE_COLUMNS = ["Name", "Skills", "Job", "Loyalty", "Blood status", "Wand"]
ROSTER_FILE_NAMES = {"Blood status": "Blood_status"}


def _quarantine(spark: SparkSession, data_dir: str, job: str) -> str:
    return work_path(spark, "quarantine", job, dataset_tag(data_dir), f"run={run_id()}")


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request: its earliest delivery, with the number of deliveries.

    A partial aggregate per request_id keeps the earliest row by received_at,
    so retries collapse map-side.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    return requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), "received_at").alias("_first"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    ).select("request_id", "_first.*", "deliveries")


def dedupe_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request once, as first delivered, with its delivery count."""
    return first_deliveries(read_table(spark, data_dir, SCORE_REQUESTS))


def read_roster_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation roster files parsed by their header; bad lines go to a quarantine."""
    rows, bad = parse_delimited_lines(
        read_table(spark, data_dir, ROSTER_FILE_LINES), ROSTER_FILE_COLUMNS, ";", ROSTER_FILE_NAMES
    )
    bad.write.parquet(_quarantine(spark, data_dir, "roster_files"))
    return rows


def _valid_named_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(read_roster_file(spark, data_dir), ["Name"])


def _payload_columns() -> list:
    cols = []
    cols += slot_columns("Skills", "Skills", 3)
    cols += slot_columns("Job", "Job", 3)
    cols += slot_columns("Loyalty", "Loyalty", 4)
    cols += [
        F.coalesce(F.col("Blood_status"), F.lit("unknown")).alias("Blood_status"),
        F.coalesce(F.col("Wand"), F.lit("unknown")).alias("Wand"),
    ]
    return cols


def export_validation_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON payload per validation file: its valid named lines as feature records, in order."""
    lines = _valid_named_lines(spark, data_dir).select("file_name", "line_no", *_payload_columns())
    return to_json_records(lines, ["file_name"], "line_no", PAYLOAD_FIELDS)


def score_validation_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted house of every valid named line of the validation files, traceable by file and line."""
    model, _, _ = ensure_model(spark, data_dir)
    lines = _valid_named_lines(spark, data_dir).select("file_name", "line_no", "Name", *_payload_columns())
    return model.transform(lines).select("file_name", "line_no", "Name", PREDICTION_COL)


def batch_score_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named roster row as a scoring feature row, with the predicted house beside the actual one."""
    model, _, _ = ensure_model(spark, data_dir)
    rows = feat.features_for_scoring(read_table(spark, data_dir, ROSTER))
    return model.transform(rows).select(*feat.SCORING.columns(), PREDICTION_COL)


AUDITED = ["house", "gender", "species", "blood_status"]


def audit_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the saved classifier names a character's actual house, overall and for each value of some columns.

    ``commonest_share`` is what always naming a group's commonest house would
    reach.  Characters without a name or house are left out; rows exported twice count once.
    """
    model, _, _ = ensure_model(spark, data_dir)
    rows = read_table(spark, data_dir, ROSTER).where("name is not null and house is not null").distinct()
    scored = model.transform(rows.select(F.struct(*AUDITED).alias("character"), *_payload_columns()))
    groups = [F.struct(F.lit(c).alias("attribute"), F.col(f"character.{c}").alias("value")) for c in AUDITED]
    groups.append(F.struct(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("value")))
    found = scored.select(
        F.col("character.house").alias("house"), (F.col(PREDICTION_COL) == F.col("character.house")).alias("right"), F.inline(F.array(*groups))
    )
    houses = found.groupBy("attribute", "value", "house").agg(F.count("*").alias("rows"), F.count_if("right").alias("correct"))
    total = F.sum("rows")
    return houses.groupBy("attribute", "value").agg(
        total.alias("rows"), F.sum("correct").alias("correct"), (F.sum("correct") / total).alias("accuracy"), (F.max("rows") / total).alias("commonest_share")
    )


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published full feature table back from the catalogue and score it by name.

    The table is published first when this session's catalogue lacks it; the
    result keeps the key so every prediction traces to one character.
    """
    from housewright.plans import roster

    table = roster.published_feature_table(spark, data_dir, "full")
    model, _, _ = ensure_model(spark, data_dir)
    return model.transform(table).select("Name_r", "House", PREDICTION_COL)


def parse_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per record of each request whose first delivery is valid.

    Requests are deduplicated and judged once, and stored for the quarantine and the rows.
    """
    checkpoint_root(spark)
    judged = check_payloads(first_deliveries(read_table(spark, data_dir, SCORE_REQUESTS))).checkpoint(eager=True)
    judged.where(F.col("reason").isNotNull()).select(
        "request_id", "client_id", "reason"
    ).write.parquet(_quarantine(spark, data_dir, "payloads"))
    return explode_records(judged.where(F.col("reason").isNull()), ["request_id"], judged=True)


def score_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted house of every record of every request, each request scored once."""
    model, _, _ = ensure_model(spark, data_dir)
    records = parse_json_payloads(spark, data_dir)
    return model.transform(records).select("request_id", "record_index", PREDICTION_COL)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's requested feature values are from those the classifier was trained on."""
    first = first_deliveries(read_table(spark, data_dir, SCORE_REQUESTS))
    records = explode_records(first, ["sent_at"])
    return daily_drift(records, "sent_at", train_rows(spark, data_dir), MODEL_INPUTS)
