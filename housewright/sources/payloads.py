"""JSON scoring payloads: serialise feature rows, check and parse received payloads.

A payload is a JSON array of flat records with twelve string fields.  Checks
use Spark's VARIANT type: ``try_parse_json`` rejects text that is not JSON,
and ``schema_of_variant`` tells a string from a number, so a record with
``"Wand": 5`` is caught even though a string-typed ``from_json`` would quietly
turn the number into ``"5"``.  Everything stays in the JVM.

A record may name a field twice, and the last value counts.  Spark accepts that only
by a setting of the session, which every function here that takes a DataFrame makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The twelve string fields of one scoring record, in payload order.
PAYLOAD_FIELDS = [
    "Skills_0", "Skills_1", "Skills_2",
    "Job_0", "Job_1", "Job_2",
    "Loyalty_0", "Loyalty_1", "Loyalty_2", "Loyalty_3",
    "Blood_status", "Wand",
]

# Quarantine reasons, from the outermost failure inwards.
REASON_NULL = "null"
REASON_NOT_JSON = "not_json"
REASON_NOT_ARRAY = "not_array"
REASON_BAD_RECORD = "bad_record"


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let the session parse JSON objects that name a field more than once."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_object(e: Column) -> Column:
    return F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False))


def _has_string_field(e: Column, name: str) -> Column:
    value = F.variant_get(e, f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def _is_record(e: Column, fields: list[str]) -> Column:
    check = _is_object(e)
    for name in fields:
        check = check & _has_string_field(e, name)
    return check


def _parse(payload: Column) -> Column:
    """The payload as a variant, or null unless all of it is one JSON value.

    The parser ignores text after a value.  Within an array, before a closing
    element that no payload can hold, it can't.
    """
    last = F.md5(payload)
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), last, F.lit('"]')))
    whole = (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == last)
    return F.when(whole, F.try_parse_json(payload))


def payload_elements(payload: str | Column) -> Column:
    """The payload as ``array<variant>``; null unless it is JSON text holding an array."""
    return F.try_variant_get(_parse(_col(payload)), "$", "array<variant>")


def _reason(p: Column, parsed: Column, elements: Column, fields: list[str]) -> Column:
    return (
        F.when(p.isNull(), F.lit(REASON_NULL))
        .when(parsed.isNull(), F.lit(REASON_NOT_JSON))
        .when(elements.isNull(), F.lit(REASON_NOT_ARRAY))
        .when(~F.forall(elements, lambda e: _is_record(e, fields)), F.lit(REASON_BAD_RECORD))
    )


def payload_reason(payload: str | Column, fields: list[str] = PAYLOAD_FIELDS) -> Column:
    """Why a payload cannot be scored, or null for a valid one (``[]`` is valid)."""
    p = _col(payload)
    parsed = _parse(p)
    return _reason(p, parsed, F.try_variant_get(parsed, "$", "array<variant>"), fields)


def object_count(payload: str | Column) -> Column:
    """Number of elements of a payload that is a JSON array of objects, else 0."""
    elements = payload_elements(payload)
    return F.when(
        elements.isNotNull() & F.forall(elements, _is_object), F.size(elements)
    ).otherwise(F.lit(0))


def _parsed(df: DataFrame, column: str, fields: list[str]) -> DataFrame:
    """Parse each payload once: the parsed value, its elements and its reason side by side."""
    accept_repeated_fields(df.sparkSession)
    with_value = df.withColumn("_parsed", _parse(F.col(column)))
    with_elements = with_value.withColumn("_elements", F.try_variant_get("_parsed", "$", "array<variant>"))
    return with_elements.withColumn(
        "reason", _reason(F.col(column), F.col("_parsed"), F.col("_elements"), fields)
    )


def check_payloads(df: DataFrame, column: str = "payload", fields: list[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Add ``reason`` (null when valid) to every row."""
    return _parsed(df, column, fields).drop("_parsed", "_elements")


def explode_records(
    df: DataFrame, keys: list[str], column: str = "payload", fields: list[str] = PAYLOAD_FIELDS, judged: bool = False
) -> DataFrame:
    """One row per record of a valid payload: keys, ``record_index`` and the string fields.

    Rows whose payload is invalid give nothing; use :func:`check_payloads` to
    route them to a quarantine.  Values are exactly as decoded: untrimmed, with
    escapes resolved.  Each payload is parsed once: invalid payloads explode an
    empty array instead of being filtered, so no filter re-parses them.

    ``judged`` rows are stored rows that :func:`check_payloads` has given their
    ``reason``; no record of theirs is checked again.
    """
    if judged:
        accept_repeated_fields(df.sparkSession)
        checked = df.withColumn("_elements", F.try_variant_get(F.try_parse_json(F.col(column)), "$", "array<variant>"))
    else:
        checked = _parsed(df, column, fields)
    records = F.when(F.col("reason").isNull(), F.col("_elements")).otherwise(F.array().cast("array<variant>"))
    exploded = checked.select(*keys, F.posexplode(records).alias("record_index", "_record"))
    return exploded.select(
        *keys,
        F.col("record_index").cast("int").alias("record_index"),
        *[F.variant_get("_record", f"$.{name}", "string").alias(name) for name in fields],
    )


def to_json_records(
    df: DataFrame, group_by: list[str], order_by: str, fields: list[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """One JSON array per group, its records in ``order_by`` order.

    Null fields are written as JSON null, never dropped.
    """
    record = F.struct(*[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("_order"), record.alias("_record"))))
    return df.groupBy(*group_by).agg(
        F.to_json(F.transform(ordered, lambda x: x["_record"]), {"ignoreNullFields": "false"}).alias("payload")
    )
