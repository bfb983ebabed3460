"""Quality rules whose cutoffs are chosen so that few good texts are lost, with a proven bound.

Fixed rules reject texts that are too short or repeat themselves.  The others have
cutoffs that tighten together in steps.  Each stratum (a language, say) gets the
last step up to which exact binomial tests on labelled texts show that these rules
reject at most a given share of its good texts.  The steps don't depend on the
labels and are tested in order, loosest first, up to the first failure, so only
the number of strata needs a correction for multiple tests (Bonferroni's).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from housewright.llm.tables import store
from housewright.llm.words import BYTE_VALUES, WHITE_SPACE, Words, find_words, mixed, span_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]
WINDOW = 8  # words in a row that make a repeat
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STEPS = 50
# What each rule looks at, and its cutoffs at the first and the last step; a text must not be above them.
RULES = {
    "symbols to a character": ("n_symbols", "word_chars", 0.5, 0.02),
    "share of lines seen before": ("n_dup_lines", "n_lines", 0.9, 0.3),
    "share of words in repeats": ("n_repeat_words", "n_words", 0.3, 0.2),
    "share of words equal to the one before": ("n_echoes", "n_words", 0.6, 0.05),
    "characters to a word": ("word_chars", "n_words", 30.0, 10.0),
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are true between every two bounds."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _counts(words: Words) -> np.ndarray:
    """``COUNTS`` of each text, a row each."""
    data, rows = words.data, len(words.bounds) - 1
    # A character's first byte is any but 0b10xxxxxx.
    chars = _per_row(~WHITE_SPACE[data] & (data & 0xC0 != 0x80), words.bounds)
    symbols = _per_row(_SYMBOLS[data], words.bounds)
    # Hashes of lines and windows are mixed with their row's, so equal ones lie in one text.
    rows_apart = mixed(np.arange(1, rows + 1, dtype=np.uint64))

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(words.bounds[:-1], breaks + 1)
    lines = starts[np.unique(np.searchsorted(starts, words.starts, "right") - 1)] if len(words.starts) else starts[:0]
    row = np.searchsorted(words.bounds, lines, "right") - 1
    ends = np.append(breaks, len(data))[np.searchsorted(breaks, lines)]
    hashes = span_hashes(BYTE_VALUES[data], lines, np.minimum(ends, words.bounds[row + 1]))
    first = np.unique(hashes ^ rows_apart[row], return_index=True)[1]
    n_lines = np.bincount(row, minlength=rows)

    n, own = len(words.doc), words.hashes()
    at = np.flatnonzero(words.doc[: max(n - WINDOW + 1, 0)] == words.doc[WINDOW - 1 :])
    hashes = span_hashes(own, at, at + WINDOW) ^ rows_apart[words.doc[at]]
    _, same, times = np.unique(hashes, return_inverse=True, return_counts=True)
    at = at[times[same] > 1]
    inside = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
    repeated = np.cumsum(inside)[:n] > 0
    echoes = np.flatnonzero((own[1:] == own[:-1]) & (words.doc[1:] == words.doc[:-1])) + 1

    counts = [
        np.bincount(words.doc, minlength=rows), chars, symbols, n_lines,
        n_lines - np.bincount(row[first], minlength=rows), np.bincount(words.doc[repeated], minlength=rows),
        np.bincount(words.doc[echoes], minlength=rows),
    ]
    return np.stack(counts, 1)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """``COUNTS`` of each whole text as a struct; null counts as empty.

    Words are runs of characters other than white space (space and 0x09 to 0x0D).
    ``word_chars`` counts their characters, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier
    one, ``n_repeat_words`` the words in any eight consecutive words that the text
    has twice or more, and ``n_echoes`` the words equal to the one before.
    """
    found = [np.zeros((0, len(COUNTS)), np.int64), *(_counts(words) for words in find_words(texts.fill_null("")))]
    return pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(found).T.astype(np.int64)], COUNTS)


def fails_fixed_rules() -> Column:
    """Whether a text with these ``COUNTS`` has under 20 words, or over 30 % of them in repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def steps_passed() -> Column:
    """Up to which step, from 0 to ``STEPS``, a text with these ``COUNTS`` passes all rules with cutoffs."""
    passed = []
    for part, whole, first, last in RULES.values():
        value = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        passed.append(F.floor((first - value) / (first - last) * (STEPS - 1)) + 1)
    return F.greatest(F.least(*passed, F.lit(STEPS)), F.lit(0)).cast("int")


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` trials of chance ``p``; from the median on, just 1."""
    if k >= n * p:
        return 1.0
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total = term = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return math.exp(log) * total


def strictest_step(passed: dict[int, int], max_loss: float, risk: float) -> int:
    """The last step that is shown to reject at most ``max_loss`` of the good texts, wrongly so with chance ``risk``.

    ``passed`` says how many labelled good texts pass up to each step.
    """
    n, lost = sum(passed.values()), 0
    for step in range(STEPS):
        lost += passed.get(step, 0)
        if binomial_tail(lost, n, max_loss) > risk:
            return step
    return STEPS


def stratum_steps(good: DataFrame, max_loss: float = 0.02, risk: float = 0.05) -> DataFrame:
    """``stratum``, ``n_good`` and the ``step`` of its cutoffs, from good texts' ``stratum`` and ``passed`` steps.

    With chance 1 - ``risk``, no stratum loses more than ``max_loss`` of its good
    texts to the rules with cutoffs.  Strata with too few labels to show that get
    step 0, at which those rules reject nothing.
    """
    levels = good.groupBy("stratum", "passed").count()
    strata = levels.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("passed", "count"))).alias("levels"))
    strata = store(strata, "strata")
    each = risk / max(strata.count(), 1)
    step = F.udf(lambda levels: strictest_step(levels, max_loss, each), "int")
    n_good = F.aggregate(F.map_values("levels"), F.lit(0).cast("long"), lambda a, b: a + b)
    return strata.select("stratum", n_good.alias("n_good"), step("levels").alias("step"))


def apply_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
    label_col: str = "quality", max_loss: float = 0.02, risk: float = 0.05,
) -> DataFrame:
    """``id``, ``stratum``, ``COUNTS``, ``base_failed`` and ``kept`` of every document.

    ``base_failed`` tells that a fixed rule rejects the text, ``kept`` that no rule
    does.  Cutoffs come from documents that pass the fixed rules and whose labels
    (``id_col``, ``label_col``) all say 1; ``max_loss`` and ``risk`` are as in
    ``stratum_steps``.  Null counts as a stratum, and null texts as empty ones.
    Repeated rows are judged each, and alike; without labels only the fixed rules apply.
    """
    counted = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text_counts(text_col).alias("c"))
    counted = counted.select("id", "stratum", "c.*")
    counted = store(counted.withColumns({"base_failed": fails_fixed_rules(), "passed": steps_passed()}), "text_counts")
    good = labels.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label")).where("label = 1")
    steps = stratum_steps(counted.where("not base_failed").join(good, "id", "left_semi"), max_loss, risk)
    steps = store(steps, "stratum_steps").withColumnRenamed("stratum", "of")
    judged = counted.join(steps, counted["stratum"].eqNullSafe(steps["of"]), "left")
    kept = ~F.col("base_failed") & (F.col("passed") >= F.coalesce("step", F.lit(0)))
    return judged.select("id", "stratum", *COUNTS, "base_failed", kept.alias("kept"))
