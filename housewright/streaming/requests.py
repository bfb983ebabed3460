"""Structured Streaming jobs over scoring requests.

Each job is one query over the request table, read as a file stream.  Spark keeps
the first delivery of every request in its own state store, so a retry is
recognised however late it arrives.  What a micro-batch adds to the job's tables
goes into a folder of its own for every attempt to write it, and readers take each
batch's last attempt: a job that was stopped anywhere resumes from its checkpoint
without losing or repeating rows.  Each function runs its query over everything
available (``availableNow``) and returns the job's table.

The delivery that counts is the earliest one of the first micro-batch in which the
request appears; with requests arriving in ``received_at`` order that is the
earliest of all, as in the batch jobs.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.operators.model import PREDICTION_COL
from housewright.sources.payloads import accept_repeated_fields, check_payloads, explode_records, object_count
from housewright.sources.tables import SCORE_REQUEST_SCHEMA, SCORE_REQUESTS, read_table_stream
from housewright.workspace import dataset_tag, read_written, work_path

# Layout version of stream checkpoints; bumped when a query's plan changes.
STREAM_FORMAT = "6"
LATENESS_HOURS = 24
# Keeps state on the executors' disks instead of in their memory.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table as a file stream."""
    return read_table_stream(spark, data_dir, SCORE_REQUESTS, SCORE_REQUEST_SCHEMA)


def new_deliveries(requests: DataFrame) -> DataFrame:
    """Each request in the micro-batch where it first appears, as its earliest delivery there.

    To be written in update mode: a later delivery updates the request's state,
    but the batch it first came with no longer is the latest one.
    """
    columns = [c for c in requests.columns if c != "request_id"]
    # A batch has one time, which Spark logs and uses again if the batch is repeated.
    seen = requests.withColumn("_batch_time", F.current_timestamp()).groupBy("request_id").agg(
        F.min_by(F.struct(*columns), "received_at").alias("_first"),
        F.min("_batch_time").alias("_since"),
        F.max("_batch_time").alias("_latest"),
    )
    return seen.where("_since = _latest").select("request_id", "_first.*")


def committed(spark: SparkSession, table: str) -> DataFrame | None:
    """A job's table: of every batch what the last attempt wrote, or None before the first batch."""
    rows = read_written(spark, table)
    if rows is None:
        return None
    attempts = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(attempts, ["batch", "attempt"], "left_semi").drop("attempt")


def run_requests(
    spark: SparkSession, data_dir: str, job: str, outputs: dict[str, Callable[[DataFrame], DataFrame]],
    follow_ups: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda first: first,
) -> dict[str, DataFrame]:
    """Bring a job's tables up to date with all requests that have arrived, and return them.

    Each of ``outputs`` makes one table's new rows from a batch of first deliveries,
    which are stored before, in the table ``first``, as ``prepare`` returns them.
    ``follow_ups`` make theirs from another table, with all batches up to this one
    and their number in ``batch``.
    """
    root = work_path(spark, "streams", f"{job}_v{STREAM_FORMAT}", dataset_tag(data_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        place = f"batch={batch_id}/attempt={time.time_ns()}"
        batch = prepare(batch)
        batch.write.parquet(f"{root}/first/{place}")
        first = batch.sparkSession.read.schema(batch.schema).parquet(f"{root}/first/{place}")
        for name, output in outputs.items():
            output(first).write.parquet(f"{root}/{name}/{place}")
        for name, (source, output) in (follow_ups or {}).items():
            output(committed(batch.sparkSession, f"{root}/{source}")).write.parquet(f"{root}/{name}/{place}")

    accept_repeated_fields(spark)
    option, store = _STATE_STORE
    before = spark.conf.get(option, None)
    spark.conf.set(option, store)
    try:  # a query keeps the settings that it starts with
        query = (
            new_deliveries(request_stream(spark, data_dir))
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{root}/checkpoint")
            .outputMode("update")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.unset(option) if before is None else spark.conf.set(option, before)
    query.awaitTermination()
    nothing = prepare(spark.createDataFrame([], SCORE_REQUEST_SCHEMA))
    tables = {name: committed(spark, f"{root}/{name}") for name in outputs}
    return {name: output(nothing) if tables[name] is None else tables[name].drop("batch") for name, output in outputs.items()}


def malformed(judged: DataFrame) -> DataFrame:
    """Malformed payloads of judged first deliveries, with the reason."""
    return judged.where(F.col("reason").isNotNull()).select(
        "request_id", "client_id", "reason", F.col("received_at").alias("first_received_at")
    )


def stream_request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests as a stream; append malformed payloads to a quarantine table."""
    return run_requests(spark, data_dir, "request_quarantine", {"quarantine": malformed}, prepare=check_payloads)["quarantine"]


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive, each request once; malformed ones are quarantined."""
    from housewright.plans.training import ensure_model

    model, _, _ = ensure_model(spark, data_dir)

    def scores(judged: DataFrame) -> DataFrame:
        records = explode_records(judged, ["request_id"], judged=True)
        return model.transform(records).select("request_id", "record_index", PREDICTION_COL)

    outputs = {"quarantine": malformed, "scores": scores}
    return run_requests(spark, data_dir, "score_requests", outputs, prepare=check_payloads)["scores"]


def hourly_counts(first: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Requests and records per sending hour and model, from first deliveries.

    A request counts in the hour of its first delivery's sent_at if that arrived
    at most ``lateness_hours`` after the hour ended.  ``latest`` is when the last
    of them arrived.
    """
    # A UTC hour, whatever the session's time zone.
    window_start = F.timestamp_seconds(F.expr("unix_seconds(sent_at) div 3600 * 3600"))
    counted = first.where(F.col("received_at") <= window_start + F.expr(f"INTERVAL {lateness_hours + 1} HOURS"))
    return counted.groupBy(window_start.alias("window_start"), "model_name").agg(
        F.count(F.lit(1)).cast("long").alias("requests"), F.sum(object_count("payload")).cast("long").alias("records"),
        F.max("received_at").alias("latest"),
    )


def _add_up(hours: DataFrame) -> DataFrame:
    return hours.groupBy("window_start", "model_name").agg(F.sum("requests").alias("requests"), F.sum("records").alias("records"))


def closed_hours(hours: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Windows that the latest batch closes: the first arrival too late for them is in it."""
    arrived = F.max(F.unix_micros("latest"))
    now, batch = hours.agg(arrived, F.max("batch")).first()
    before = hours.where(F.col("batch") < batch).agg(arrived).first()[0] if now else None
    closes = F.unix_micros("window_start") + (lateness_hours + 1) * 3_600_000_000
    return _add_up(hours).where((closes < (now or 0)) & (closes >= (before or 0)))


def request_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request and record counts of all windows, open ones as of now.

    A request is in one batch only, so every batch stores its own counts and no
    earlier requests are read again.  Windows that can no longer change are
    appended once to the table ``closed``.
    """
    return _add_up(run_requests(spark, data_dir, "request_counts_per_hour", {"hours": hourly_counts}, {"closed": ("hours", closed_hours)})["hours"])
