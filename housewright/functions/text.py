"""Text expressions: word tokens, n-grams, lengths and word counts.

All of them are built-in Spark expressions (Java regular expressions and
higher-order array functions), so they run inside whole-stage code generation
without a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model tokens: runs of two or more Unicode letters, digits or underscores.
MODEL_TOKEN = r"[\p{L}\p{N}_]{2,}"

# Dictionary words: maximal runs of Unicode letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"

# Characters that separate words when splitting on white space: ASCII white space,
# the C1 next-line, no-break space, Unicode space separators, line and paragraph
# separators, and the four ASCII information separators.
_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
NON_SPACE_RUN = "[^" + _SPACE_CLASS + "]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_tokens(c: str | Column) -> Column:
    """Lower-cased model tokens; a null text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(MODEL_TOKEN), 0)


def with_bigrams(tokens: Column) -> Column:
    """Unigrams followed by bigrams of consecutive tokens joined by one space."""
    n = F.size(tokens)
    bigrams = F.when(
        n > 1,
        F.zip_with(
            F.slice(tokens, 1, n - 1),
            F.slice(tokens, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(tokens, bigrams)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it from within lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def term_counts(terms: Column) -> Column:
    """Per-row ``array<struct<term, count>>`` of distinct terms, counted in place.

    Counting inside the row avoids a shuffle of every (row, term) pair.  Sorted
    terms make runs, so long texts take little more than their sorting.
    """
    ends = lambda terms: F.filter(
        F.transform(terms, lambda t, i: F.when(~t.eqNullSafe(F.get(terms, i + 1)), F.struct(t.alias("term"), (i + 1).alias("end")))),
        lambda end: end.isNotNull(),
    )
    before = lambda runs, i: F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))
    counts = lambda runs: F.transform(
        runs, lambda run, i: F.struct(run["term"].alias("term"), (run["end"] - before(runs, i)).cast("int").alias("count"))
    )
    return bind(bind(F.sort_array(terms), ends), counts)


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-space characters."""
    return F.regexp_count(_col(c), F.lit(NON_SPACE_RUN))


def words(c: str | Column) -> Column:
    """Lower-cased dictionary words of a text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD), 0)
