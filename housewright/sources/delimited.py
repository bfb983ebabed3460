"""Delimited text: headered files read as strings, exports, and raw-line parsing.

``parse_delimited_lines`` parses files that arrive as a table of raw lines
``(file_name, line_no, line)``.  Each file's first line is its header and maps
fields to columns by name.  One regular expression with a capture group per
field both validates a line and extracts its fields, so parsing is a single
projection; the only shuffle is the join of each line to its file's header.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housewright.operators.joins import join_spread
from housewright.workspace import checkpoint_root
# One field: a quoted field ("" stands for a quote) or an unquoted run without quotes or separators.
# Possessive, so a long field needs no stack to go back.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r'[^";]*'

REASON_BAD_HEADER = "bad_header"
REASON_FIELD_COUNT = "field_count"
REASON_QUOTING = "bad_quoting"


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A headered delimited file, or a folder of them, read as strings exactly as they were written.

    Doubled quotes escape a quote, and quoted fields may hold line breaks.  An
    empty field is null, a quoted empty one the empty string.  Large files are
    split among tasks.
    """
    # Without a word of its own for null, the reader takes quoted empty fields for null too.
    options = {"sep": sep, "escape": '"', "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    schema = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, **options).schema
    records = split_records(spark, path, sep).where("record > 1 and text != ''")
    quoted = ", ".join(f"`{field.name.replace('`', '``')}` string" for field in schema)
    return records.select(F.from_csv("text", quoted, options).alias("fields")).select("fields.*")


def _states(df: DataFrame, part: list[str], order: str, closed: str, opened: str) -> DataFrame:
    """Add whether a quoted field is open (1) before each row, if none (``if_closed``) or one (``if_open``) is before the first.

    Columns ``closed`` and ``opened`` say what a row makes of either state.  Rows
    that make the same of both settle it; between those only turns count.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((F.col(closed) > F.col(opened)).cast("int")).over(before), F.lit(0))
    df = df.withColumn("_turns", turns)
    settled = F.last(F.when(F.col(closed) == F.col(opened), F.col(closed) + F.col("_turns")), ignorenulls=True).over(before)
    df = df.withColumn("_settled", settled)
    state = lambda first: ((F.coalesce("_settled", F.lit(first)) + F.col("_turns")) % 2).cast("int")
    return df.withColumns({"if_closed": state(0), "if_open": state(1)}).drop("_turns", "_settled")


def split_records(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """``file``, ``record`` (from 1) and ``text`` of every record of delimited files, whose quoted fields may span lines.

    Tasks read lines of byte ranges, not knowing whether theirs begins inside a
    quoted field.  They prepare both answers; a table with one row for each range
    then tells which is right, and how many records came before.
    """
    s = re.escape(sep)
    # A quote opens a field only where the field starts.
    ends_open = rf'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^{s}]*+|[^"{s}][^{s}]*+|){s})*+"[^"]*+(?:""[^"]*+)*+\z'
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("nth"), "value",
    )
    lines = lines.withColumns(
        {"closed": F.col("value").rlike(ends_open).cast("int"), "opened": F.concat(F.lit('"'), "value").rlike(ends_open).cast("int")}
    )
    lines = _states(lines, ["file", "range"], "nth", "closed", "opened")
    so_far = Window.partitionBy("file", "range").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumns({f"records_{state}": F.sum(1 - F.col(state)).over(so_far) for state in ("if_closed", "if_open")})

    after = lambda state: F.max_by(F.when(F.col(state) == 1, F.col("opened")).otherwise(F.col("closed")), "nth")
    ranges = lines.groupBy("file", "range").agg(
        after("if_closed").alias("closed"), after("if_open").alias("opened"),
        F.max("records_if_closed").alias("n_closed"), F.max("records_if_open").alias("n_open"),
    )
    # The first range of a file begins outside quotes.
    ranges = _states(ranges, ["file"], "range", "closed", "opened").withColumnRenamed("if_closed", "inside")
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(F.when(F.col("inside") == 1, F.col("n_open")).otherwise(F.col("n_closed"))).over(before), F.lit(0))
    ranges = ranges.select("file", "range", "inside", earlier.alias("earlier"))

    own = F.when(F.col("inside") == 1, F.col("records_if_open")).otherwise(F.col("records_if_closed"))
    numbered = lines.join(ranges, ["file", "range"]).select("file", (F.col("earlier") + own).alias("record"), "range", "nth", "value")
    parts = F.sort_array(F.collect_list(F.struct("range", "nth", "value")))
    text = F.array_join(F.transform(parts, lambda part: part["value"]), "\n")
    return numbered.groupBy("file", "record").agg(F.regexp_replace(text, r"\r\z", "").alias("text"))


def import_exports(spark: SparkSession, exports: dict[str, str], folder: str, sep: str = ";") -> DataFrame:
    """Store each delimited export (name: path) as a table in ``folder`` and report what arrived.

    One row per export and column, counted on the stored table: ``rows``,
    ``missing`` (nulls) and ``bytes`` (UTF-8 length of all values together).
    """
    reports = []
    for name, path in exports.items():
        table = f"{folder}/{quote(name, safe='')}"
        read_delimited(spark, path, sep).write.parquet(table)
        stored = spark.read.parquet(table)
        counts = [
            F.struct(
                F.lit(column).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(f"`{column}`").isNull()).alias("missing"),
                F.coalesce(F.sum(F.octet_length(f"`{column}`")), F.lit(0)).cast("long").alias("bytes"),
            )
            for column in stored.columns
        ]
        reports.append(stored.agg(F.array(*counts).alias("columns")).select(F.lit(name).alias("export"), F.inline("columns")))
    return reduce(DataFrame.union, reports)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a headered comma-separated export; values keep their spaces.

    ``single_file`` routes all rows through one task to get one part file; use it
    only for bounded outputs.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _field_pattern(sep: str) -> str:
    return f'({_QUOTED.replace(";", sep)}|{_UNQUOTED.replace(";", sep)})'


def _line_pattern(sep: str, n_fields: int) -> str:
    return "^" + re.escape(sep).join([_field_pattern(sep)] * n_fields) + r"\z"


def _any_fields_pattern(sep: str) -> str:
    s = re.escape(sep)
    field = f'(?:{_QUOTED.replace(";", sep)}|{_UNQUOTED.replace(";", sep)})'
    return f"^{field}(?:{s}{field})*" + r"\z"


def _unquote(raw: Column) -> Column:
    """A quoted field loses its quotes and un-doubles inner ones; an unquoted empty field is null."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw == F.lit(""), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def judge_lines(lines: DataFrame, columns: list[str], sep: str = ";") -> DataFrame:
    """Data lines with their header's column order and ``reason``, null for lines that parse.

    ``lines`` has ``file_name``, ``line_no`` (1-based) and ``line``.  Line 1 of a
    file is its header; a leading U+FEFF is ignored and it must name exactly
    ``columns`` (in any order, quoted or not).  One trailing carriage return is removed from
    every line and empty lines are skipped.  A data line is valid when it has
    exactly ``len(columns)`` fields and uses quotes only to open, close or
    double inside a field.
    """
    n = len(columns)
    clean = (
        lines.dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    )
    pattern = _line_pattern(sep, n)
    header_text = F.regexp_replace(F.col("line"), r"^\x{FEFF}", "")
    header_fields = F.array(*[_unquote(F.regexp_extract(header_text, pattern, i + 1)) for i in range(n)])
    headers = clean.where(F.col("line_no") == 1).select(
        "file_name",
        F.when(
            header_text.rlike(pattern)
            & (F.size(F.array_distinct(header_fields)) == n)
            & F.forall(header_fields, lambda h: h.isin(*columns)),
            F.array(*[F.array_position(header_fields, F.lit(c)).cast("int") for c in columns]),
        ).alias("_positions"),
    )
    data = clean.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = join_spread(data, headers, ["file_name"], "line_no", "left")

    matches = F.col("line").rlike(pattern)
    well_formed = F.col("line").rlike(_any_fields_pattern(sep))
    reason = (
        F.when(F.col("_positions").isNull(), F.lit(REASON_BAD_HEADER))
        .when(matches, F.lit(None).cast("string"))
        .when(well_formed, F.lit(REASON_FIELD_COUNT))
        .otherwise(F.lit(REASON_QUOTING))
    )
    return joined.withColumn("reason", reason)


def parse_delimited_lines(
    lines: DataFrame,
    columns: list[str],
    sep: str = ";",
    output_names: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines into string columns by each file's header (see :func:`judge_lines`).

    Returns ``(rows, quarantine)``: rows keyed by ``file_name, line_no`` with one
    column per header name (renamed by ``output_names``), and quarantined lines
    with ``file_name, line_no, line, reason``.  Lines are judged once and stored
    for both.
    """
    names = output_names or {}
    n = len(columns)
    checkpoint_root(lines.sparkSession)
    judged = judge_lines(lines, columns, sep).checkpoint(eager=True)

    # With a separator before the first field too, one pass finds all fields, empty ones included.
    raw_fields = F.regexp_extract_all(F.concat(F.lit(sep), "line"), F.lit(re.escape(sep) + _field_pattern(sep)), 1)
    rows = judged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", raw_fields.alias("_raw"), "_positions"
    )
    rows = rows.select(
        "file_name",
        "line_no",
        *[
            _unquote(F.element_at("_raw", F.element_at("_positions", i + 1))).alias(names.get(c, c))
            for i, c in enumerate(columns)
        ],
    )
    quarantine = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, quarantine
