"""Table profiling as DataFrames: overview, columns, top values, text, numbers,
missing-value patterns, associations, duplicates and alerts.

Every profile is one or two aggregations over the data whatever the number of
columns: columns are unpivoted into ``(column, value)`` rows and aggregated
together, so the job count does not grow with the column count.  Aggregates
combine map-side before the shuffle; no profile collects data to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housewright.functions.text import word_count
from housewright.operators.joins import join_spread
from housewright.operators.ranking import count_before

NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
CATEGORICAL_MAX_DISTINCT = 50


def _column_meta(df: DataFrame, cols: list[str] | None) -> list[tuple[int, str]]:
    cols = cols or df.columns
    order = {c: i + 1 for i, c in enumerate(df.columns)}
    return [(order[c], c) for c in cols]


def unpivot_values(df: DataFrame, cols: list[str] | None = None, value_type: str = "string") -> DataFrame:
    """``(column, position, value)`` rows, one per row and column, nulls kept."""
    meta = _column_meta(df, cols)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(pos).alias("position"),
            F.col(f"`{c}`").cast(value_type).alias("value"),
        )
        for pos, c in meta
    ]
    return df.select(F.inline(F.array(*entries)))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of whole values; null forms a group of its own."""
    return df.select(*cols).distinct()


def _row_signature(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def profile_overview(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and share, repeated rows.

    Rows are grouped by all columns once (null equals null in grouping); the
    group sizes give both the row count and the distinct-row count.
    """
    n_cols = len(df.columns)
    nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    groups = df.groupBy(*_row_signature(df)).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(nulls).alias("_nulls")
    )
    return groups.agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.lit(n_cols).cast("int").alias("columns"),
        F.sum(F.col("_copies") * F.col("_nulls")).cast("long").alias("missing_cells"),
        F.count(F.lit(1)).alias("_distinct"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "columns",
        F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
        F.try_divide(F.col("missing_cells").cast("double"), F.col("rows") * F.lit(n_cols)).alias("missing_share"),
        (F.coalesce("rows", F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"),
    )


def value_frequencies(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column, position, value, count)`` for every distinct value, null included."""
    return (
        unpivot_values(df, cols)
        .groupBy("column", "position", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def profile_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: position, missing, distinct (non-null, exact) and kind.

    kind is 'empty' when all values are null, 'numeric' when every value looks
    like a number, else 'categorical' up to 50 distinct values, else 'text'.
    """
    freq = value_frequencies(df, cols)
    is_num = F.col("value").rlike(NUMERIC_PATTERN)
    stats = freq.groupBy("column", "position").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).cast("long").alias("missing"),
        F.count("value").cast("long").alias("distinct"),
        F.sum(F.when(F.col("value").isNotNull() & ~is_num, 1).otherwise(0)).alias("_non_numeric"),
        F.sum(F.col("count")).cast("long").alias("rows"),
    )
    return stats.select(
        "column",
        F.col("position").cast("int").alias("position"),
        "missing",
        "distinct",
        F.when(F.col("distinct") == 0, "empty")
        .when(F.col("_non_numeric") == 0, "numeric")
        .when(F.col("distinct") <= CATEGORICAL_MAX_DISTINCT, "categorical")
        .otherwise("text")
        .alias("kind"),
        "rows",
    )


def profile_top_values(df: DataFrame, k: int = 10, cols: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values per column with count and share of all rows."""
    from housewright.operators.ranking import top_k_per_group

    freq = (
        unpivot_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    rows = df.select(F.count(F.lit(1))).scalar()
    top = top_k_per_group(freq, ["column"], [F.desc("count"), F.asc("value")], k)
    return top.select(
        "column",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("long").alias("count"),
        (F.col("count") / rows).alias("share"),
    )


def profile_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: values, min, max and mean length, mean words, empty values."""
    values = unpivot_values(df, cols).where(F.col("value").isNotNull())
    length = F.char_length("value")
    return values.groupBy("column", "position").agg(
        F.count(F.lit(1)).alias("values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        F.avg(length).alias("mean_length"),
        F.avg(word_count("value")).alias("mean_words"),
        F.count_if(length == 0).alias("empty"),
    )


def profile_text_lengths(df: DataFrame, text_col: str, by: list[str]) -> DataFrame:
    """Length of a text column per group: count, min, max, mean, median, mean words, empty.

    The median is exact: ``percentile`` keeps one counter per distinct length,
    and lengths take few distinct values.
    """
    length = F.char_length(text_col)
    return (
        df.where(F.col(text_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("sentences"),
            F.min(length).cast("int").alias("min_length"),
            F.max(length).cast("int").alias("max_length"),
            F.avg(length).alias("mean_length"),
            F.percentile(length, 0.5).alias("median_length"),
            F.avg(word_count(text_col)).alias("mean_words"),
            F.count_if(length == 0).alias("empty"),
        )
    )


def profile_word_counts(df: DataFrame, text_col: str, words_expr: Column) -> DataFrame:
    """Every word with its occurrences and the number of rows using it.

    Each row emits one event per occurrence and one per distinct word, and a
    single aggregation sums both, so a very common word is pre-aggregated
    map-side instead of landing whole in one task.
    """
    w = df.where(F.col(text_col).isNotNull()).select(words_expr.alias("_w"))
    events = F.concat(
        F.transform("_w", lambda x: F.struct(x.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("l"))),
        F.transform(F.array_distinct("_w"), lambda x: F.struct(x.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("l"))),
    )
    return (
        w.select(F.inline(events))
        .groupBy("word")
        .agg(F.sum("o").cast("long").alias("occurrences"), F.sum("l").cast("long").alias("lines"))
    )


def exact_quantiles(values: DataFrame, probs: list[float]) -> DataFrame:
    """``(column, _q)``: each column's quantiles of ``x``, interpolated between closest ranks.

    Different values are counted and placed by running counts over ranges of
    values, so no task holds a whole column.  Columns without values have no row.
    """
    counts = values.where(F.col("x").isNotNull()).groupBy("column", "x").agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy("column").agg((F.sum("_c") - 1).alias("_last"))  # one row per listed column
    placed = count_before(counts, ["column"], "x", "_c").join(F.broadcast(sizes), "column")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_c")), F.col("x")))

    places = [F.col("_last") * F.lit(p) for p in probs]
    ends = placed.groupBy("column", "_last").agg(
        F.array(*[at(F.floor(place)) for place in places]).alias("low"),
        F.array(*[at(F.ceil(place)) for place in places]).alias("high"),
    )
    share = [place - F.floor(place) for place in places]
    between = [
        F.when(s == 0, F.get("low", i)).otherwise((1 - s) * F.get("low", i) + s * F.get("high", i)) for i, s in enumerate(share)
    ]
    return ends.select("column", F.array(*between).alias("_q"))


def profile_numeric(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """Range, moments, quantiles and zeros per numeric column.

    stddev is the sample deviation; skewness and kurtosis use population
    moments (kurtosis in excess of 3) and are null for a constant column.
    Quantiles interpolate between closest ranks when ``exact``; otherwise they
    come from ``percentile_approx``.
    """
    values = unpivot_values(df, cols, "double").select("column", "position", F.col("value").alias("x"))
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    stats = values.groupBy("column", "position").agg(
        F.count("x").alias("count"),
        F.count_if(F.col("x").isNull()).alias("missing"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("_sd"),
        F.stddev_pop("x").alias("_sd_pop"),
        F.skewness("x").alias("_skew"),
        F.kurtosis("x").alias("_kurt"),
        F.count_if(F.col("x") == 0).alias("zeros"),
        *([] if exact else [F.percentile_approx("x", probs, 10000).alias("_q")]),
    )
    if exact:
        stats = stats.join(exact_quantiles(values, probs), "column", "left")
    varying = F.col("_sd_pop") > 0
    return stats.select(
        "column",
        "position",
        F.col("count").cast("long").alias("count"),
        F.col("missing").cast("long").alias("missing"),
        "min",
        "max",
        "mean",
        F.when(F.col("count") >= 2, F.col("_sd")).alias("stddev"),
        F.when(varying, F.col("_skew")).alias("skewness"),
        F.when(varying, F.col("_kurt")).alias("kurtosis"),
        *[F.get("_q", i).cast("double").alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probs)],
        F.col("zeros").cast("long").alias("zeros"),
    )


def profile_numeric_histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram per column over [min, max]; the last bin holds max.

    Every bin is output, empty ones with count 0; a column with a single value
    puts everything in bin 1.
    """
    values = unpivot_values(df, cols, "double").select("column", "position", F.col("value").alias("x")).where(F.col("x").isNotNull())
    ranges = values.groupBy("column", "position").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = (
        values.join(F.broadcast(ranges), ["column", "position"])  # one row per listed column
        .withColumn("bin", b)
        .groupBy("column", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select(
        "column", "position", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["column", "bin"], "left").select(
        "column",
        "position",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def _pairs(cols: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def profile_missing(df: DataFrame) -> DataFrame:
    """Pearson correlation of null indicators for every pair of columns.

    One pass sums each indicator and each pairwise product; correlations come
    from those sums and are null when an indicator is constant.
    """
    cols = df.columns
    ind = {c: F.col(f"`{c}`").isNull().cast("double") for c in cols}
    pairs = _pairs(cols)
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.sum(ind[c]).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(ind[a] * ind[b]).alias(f"p{k}") for k, (a, b) in enumerate(pairs)]
    sums = df.agg(*aggs)
    idx = {c: i for i, c in enumerate(cols)}
    n = F.col("n")
    rows = []
    for k, (a, b) in enumerate(pairs):
        sa, sb, sab = F.col(f"s{idx[a]}"), F.col(f"s{idx[b]}"), F.col(f"p{k}")
        va, vb = n * sa - sa * sa, n * sb - sb * sb
        corr = F.when((va > 0) & (vb > 0), (n * sab - sa * sb) / F.sqrt(va * vb))
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("correlation")))
    return sums.select(F.inline(F.array(*rows)))


def profile_categorical_associations(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    """Uncorrected Cramér's V for every pair of categorical columns.

    Cells of all pairs' contingency tables are counted in one aggregation; the
    chi-square statistic uses chi2 = n * (sum O^2 / (R * C) - 1), which needs
    only the non-empty cells.
    """
    pairs = _pairs(cols)
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("pair"),
                        F.col(f"`{a}`").cast("string").alias("a"),
                        F.col(f"`{b}`").cast("string").alias("b"),
                    )
                    for k, (a, b) in enumerate(pairs)
                ]
            )
        )
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    counts = cells.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("o"))
    by_a = Window.partitionBy("pair", "a")
    by_b = Window.partitionBy("pair", "b")
    marg = counts.withColumn("r_tot", F.sum("o").over(by_a)).withColumn("c_tot", F.sum("o").over(by_b))
    per_pair = marg.groupBy("pair").agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("r_tot") * F.col("c_tot"))).alias("ratio"),
        F.count_distinct("a").alias("r"),
        F.count_distinct("b").alias("c"),
    )
    names = spark.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    k = F.least("r", "c")
    chi2 = F.col("n") * (F.col("ratio") - 1)
    return names.join(per_pair, "pair", "left").select(
        "pair",
        "column_a",
        "column_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when((F.col("n") > 0) & (k > 1), F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("n") * (k - 1)))).alias(
            "cramers_v"
        ),
    )


def profile_numeric_correlations(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson and Spearman correlation for every pair of numeric columns.

    Each pair uses the rows where both values are present.  Equal pairs of values
    are counted first and weigh as much as their rows, so what is joined to the
    ranks has each of them once.  Ranks are average ranks from running sums over
    bucketed values, so no window holds a whole pair of columns.
    """
    pairs = _pairs(cols)
    both = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("pair"),
                        F.col(f"`{a}`").cast("double").alias("x"),
                        F.col(f"`{b}`").cast("double").alias("y"),
                    )
                    for k, (a, b) in enumerate(pairs)
                ]
            )
        ),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = both.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("w"))

    def avg_rank(value: str) -> DataFrame:
        counts = cells.groupBy("pair", value).agg(F.sum("w").alias("_c"))
        return count_before(counts, ["pair"], value, "_c").select(
            "pair", value, (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(f"r{value}")
        )

    mean = lambda value: F.sum(F.col("w") * F.col(value)) / F.sum("w")
    centres = cells.groupBy("pair").agg(
        F.sum("w").alias("n"), mean("x").alias("mx"), mean("y").alias("my"),
        ((F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))).alias("constant"),
    )
    ranked = join_spread(join_spread(cells, avg_rank("x"), ["pair", "x"], "y"), avg_rank("y"), ["pair", "y"], "x")
    # One row a pair of columns.
    ranked = ranked.join(F.broadcast(centres), "pair").withColumns(
        {"x": F.col("x") - F.col("mx"), "y": F.col("y") - F.col("my"), **{r: F.col(r) - (F.col("n") + 1) / 2 for r in ("rx", "ry")}}
    )

    def pearson(x: str, y: str) -> Column:
        """From weighted deviations, so large values stay exact."""
        total = lambda a, b: F.sum(F.col("w") * F.col(a) * F.col(b))
        return F.when(~F.first("constant"), F.try_divide(total(x, y), F.sqrt(total(x, x)) * F.sqrt(total(y, y))))

    stats = ranked.groupBy("pair").agg(
        F.sum("w").alias("n"),
        pearson("x", "y").alias("pearson"),
        pearson("rx", "ry").alias("spearman"),
    )
    names = spark.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    return names.join(stats, "pair", "left").select(
        "pair",
        "column_a",
        "column_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "pearson",
        "spearman",
    )


def profile_duplicates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows (or key values, with ``cols``) that occur more than once, with copies."""
    keys = cols or df.columns
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in keys])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def profile_alerts(
    columns_profile: DataFrame,
    high_cardinality: int = 50,
    missing_share: float = 0.2,
) -> DataFrame:
    """Alerts from a :func:`profile_columns` table: empty, constant, unique,
    high_cardinality and missing, each with the measure behind it."""
    n, m, d = F.col("rows"), F.col("missing"), F.col("distinct")
    share = F.try_divide(m.cast("double"), n)
    unique = (d == n - m) & (d > 1)
    alerts = [
        ("empty", m == n, share),
        ("constant", d == 1, d.cast("double")),
        ("unique", unique, d.cast("double")),
        ("high_cardinality", (d > high_cardinality) & ~unique, d.cast("double")),
        ("missing", share >= missing_share, share),
    ]
    entries = [
        F.struct(F.lit(name).alias("alert"), cond.alias("_on"), value.alias("value")) for name, cond, value in alerts
    ]
    return (
        columns_profile.select("column", "position", F.inline(F.array(*entries)))
        .where(F.col("_on"))
        .drop("_on")
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact missing count, HyperLogLog++ distinct estimate and kind.

    Columns are unpivoted and aggregated per column, so each group carries one
    sketch (a sketch at 1% error is about 1,600 words; many of them side by side
    in one aggregation row are slow).  kind is 'numeric' for numeric types;
    string columns are 'empty', 'categorical' (estimate at most 50) or 'text'.
    """
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    types = dict(df.dtypes)
    is_numeric = F.create_map(
        *[x for c in df.columns for x in (F.lit(c), F.lit(types[c] in numeric or types[c].startswith("decimal")))]
    )
    stats = unpivot_values(df).groupBy("column", "position").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("missing"),
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_approx"),
    )
    d = F.col("distinct_approx")
    kind = (
        F.when(is_numeric[F.col("column")], F.lit("numeric"))
        .when(d == 0, "empty")
        .when(d <= CATEGORICAL_MAX_DISTINCT, "categorical")
        .otherwise("text")
    )
    return stats.select("column", F.col("position").cast("int").alias("position"), "missing", "distinct_approx", kind.alias("kind"))


def rsd_for_tolerance(tolerance: float) -> float:
    """A relative standard deviation whose 3-sigma error fits ``tolerance``."""
    return max(0.005, math.floor(tolerance / 3 * 1000) / 1000)
