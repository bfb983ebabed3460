"""Encoders in long form: indicators, n-grams, vocabulary, TF-IDF, assembly, scaling.

These are the encodings the classifier uses, written as DataFrame jobs so
their values can be inspected and checked: one row per (row, position) with a
non-zero value.  Encoders learn only from the rows they are given to fit on
(the training split); applying them to other rows never changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housewright.functions.text import model_tokens, term_counts, with_bigrams
from housewright.operators.joins import join_spread
from housewright.operators.profile import unpivot_values
from housewright.operators.ranking import ordered_index

MAX_TERMS = 1024


def one_hot_categories(train: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, value, index)``: each column's distinct training values in code-point
    order, numbered across columns in the given order (offset by earlier columns)."""
    order = {c: i for i, c in enumerate(cols)}
    values = (
        unpivot_values(train, cols)
        .where(F.col("value").isNotNull())
        .select("column", "value")
        .distinct()
    )
    local = ordered_index(values, ["column"], "value", index_col="_place")
    sizes = values.groupBy("column").agg(F.count(F.lit(1)).alias("_size"))
    col_order = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    before = Window.orderBy(col_order[F.col("column")]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, "column").select(
        "column", "value", (F.col("_offset") + F.col("_place")).cast("int").alias("index")
    )


def one_hot_long(df: DataFrame, key: str, cols: list[str], categories: DataFrame) -> DataFrame:
    """``(key, column, value, index)`` for each row and column whose value is a category."""
    cells = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])))
    return join_spread(cells, categories, ["column", "value"], key)


def ngram_counts(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """``(key, ngram, count)``: lower-cased word unigrams and bigrams counted per row.

    Counting happens inside each row, so the job is a single narrow projection.
    """
    terms = with_bigrams(model_tokens(text_col))
    return df.select(key, F.inline(term_counts(terms)).alias("ngram", "count"))


def fit_vocabulary(train: DataFrame, key: str, text_col: str, max_terms: int = MAX_TERMS) -> DataFrame:
    """``(term, index, total_count, doc_freq, idf)`` of the capped training vocabulary.

    Keeps the ``max_terms`` terms with the highest total count, ties by term;
    index is the term's place among kept terms in code-point order; idf is
    ``ln((1 + m) / (1 + doc_freq)) + 1`` for m training rows.  The cut is a
    top-n sort and the result holds at most ``max_terms`` rows.
    """
    m = train.select(F.count(F.lit(1))).scalar()
    # A row's terms once with repeats and once without, which needs no counting within the row.
    terms = train.select(with_bigrams(model_tokens(text_col)).alias("_terms"))
    both = F.array(*[
        F.struct(terms.alias("ngram"), F.lit(distinct).alias("_distinct"))
        for terms, distinct in ((F.col("_terms"), False), (F.array_distinct("_terms"), True))
    ])
    stats = terms.select(F.inline(both)).select(F.explode("ngram").alias("ngram"), "_distinct").groupBy("ngram").agg(
        F.count_if(~F.col("_distinct")).alias("total_count"), F.count_if("_distinct").alias("doc_freq")
    )
    kept = stats.orderBy(F.desc("total_count"), F.asc("ngram")).limit(max_terms)
    by_term = Window.orderBy("ngram")
    return kept.select(
        F.col("ngram").alias("term"),
        (F.row_number().over(by_term) - 1).cast("int").alias("index"),
        "total_count",
        "doc_freq",
        (F.log((1 + m) / (1 + F.col("doc_freq"))) + 1).alias("idf"),
    )


def tfidf_long(df: DataFrame, key: str, text_col: str, vocabulary_rows: list) -> DataFrame:
    """``(key, term, index, weight)``: count times idf, scaled to unit length per row.

    Uses the classifier's own stages (``CountVectorizerModel`` with a fixed
    vocabulary, ``ElementwiseProduct`` by idf, ``Normalizer``), which look terms
    up in a hash map; the vocabulary is at most the cap.  Everything is per row:
    no join and no shuffle.
    """
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    terms = [r["term"] for r in vocabulary_rows]
    if not terms:
        return df.select(key, F.lit(None).cast("string").alias("term"), F.lit(None).cast("int").alias("index"),
                         F.lit(None).cast("double").alias("weight")).where(F.lit(False))
    idf = Vectors.dense([float(r["idf"]) for r in vocabulary_rows])
    prepared = df.select(key, with_bigrams(model_tokens(text_col)).alias("_terms"))
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf").transform(prepared)
    weighted = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_raw").transform(counted)
    normed = Normalizer(p=2.0, inputCol="_raw", outputCol="_w").transform(weighted)
    names = F.array(*[F.lit(t) for t in terms])
    # Counts give sparse vectors, so a row costs what it has and not the size of the vocabulary.
    vector = F.unwrap_udt("_w")
    entries = F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("weight"))
    found = normed.select(key, F.inline(entries)).where("weight != 0")
    return found.select(key, F.element_at(names, F.col("index") + 1).alias("term"), F.col("index").cast("int"), "weight")


def assemble_long(
    one_hot: DataFrame, tfidf: DataFrame, key: str, width_one_hot: int, vocabulary_size: int
) -> DataFrame:
    """``(key, position, value, size)``: indicators first, then TF-IDF at ``W + index``."""
    size = width_one_hot + vocabulary_size
    a = one_hot.select(key, F.col("index").alias("position"), F.lit(1.0).alias("value"))
    b = tfidf.select(key, (F.col("index") + width_one_hot).alias("position"), F.col("weight").alias("value"))
    return a.unionByName(b).select(
        key, F.col("position").cast("int"), "value", F.lit(size).cast("int").alias("size")
    ).where(F.col("value") != 0)


def standardize_stats(assembled_train: DataFrame, key: str, m: int, size: int) -> DataFrame:
    """``(position, mean, scale)`` over ``m`` training rows, absent positions being 0.

    scale is the population deviation, or 1 where it is 0.  The count, mean and
    variance of a position's own values give both, zeros included, in one
    aggregation; equal values in every row have a deviation of exactly 0.
    """
    own = assembled_train.groupBy("position").agg(
        F.count(F.lit(1)).alias("k"), F.avg("value").alias("avg"), F.var_pop("value").alias("var")
    )
    positions = assembled_train.sparkSession.range(size).select(F.col("id").cast("int").alias("position"))
    mean = F.coalesce(F.col("k") * F.col("avg") / m, F.lit(0.0))
    variance = F.col("k") / m * (F.col("var") + (m - F.col("k")) / m * F.col("avg") ** 2)
    sd = F.sqrt(variance)
    return positions.join(own, "position", "left").select(
        "position", mean.alias("mean"), F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias("scale")
    )
