"""Line de-duplication: finds lines that many documents share and says which lines each keeps.

Line hashes are range-partitioned by hash, document and position, so the
occurrences of one line lie together in order, over several partitions if it is
frequent.  What comes back per document is a bitmap of its lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.llm.tables import keyed, same_row, store

WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK = 64  # lines to a number of the bitmap


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
) -> DataFrame:
    """``id``, ``tag``, ``dropped``: which lines to drop from each document that loses any.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z.  Those of at least ``min_chars`` characters in at least
    ``min_docs`` documents are dropped everywhere, or kept where they first occur
    if ``keep_first``.  Bit ``i % 64`` of ``dropped[i div 64]`` stands for line
    ``i``; the array ends with the last block that has a dropped line.

    Texts are split at line feeds; a null or empty text is one empty line.  Rows
    equal in id and text count as one document.
    """
    lines = F.transform(F.split(lower_ascii(F.col("text")), "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    hashes = F.transform(lines, lambda line: F.when(F.length(line) >= min_chars, F.xxhash64(line)))
    found = keyed(docs, id_col, text_col).select("id", "tag", F.posexplode(hashes).alias("line", "hash"))
    found = found.where("hash is not null")
    # Ordered by (hash, id, tag) over partitions: a frequent line's documents spread over several.
    sizes = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = found.repartitionByRange(sizes, "hash", "id", "tag").sortWithinPartitions("hash", "id", "tag", "line")
    in_docs = store(ordered.groupBy("hash", "id", "tag").agg(F.sort_array(F.collect_set("line")).alias("lines")), "lines")

    shared = in_docs.groupBy("hash").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "tag")).alias("first")
    ).where(F.col("n") >= min_docs)
    hits = in_docs.join(store(shared, "shared_lines"), "hash")
    if keep_first:
        own = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("tag") == F.col("first.tag"))
        hits = hits.withColumn("lines", F.when(own, F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines")))
    bits = hits.select("id", "tag", F.explode("lines").alias("line"))
    blocks = bits.groupBy("id", "tag", F.expr(f"line div {_BLOCK}").alias("block")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, line % {_BLOCK})")).alias("bits")
    )
    whole = blocks.groupBy("id", "tag").agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("blocks"))
    gaps = F.transform(
        "blocks",
        lambda b, i: F.concat(
            F.array_repeat(F.lit(0).cast("long"), (b["block"] - F.coalesce(F.get("blocks", i - 1)["block"], F.lit(-1)) - 1).cast("int")),
            F.array(b["bits"]),
        ),
    )
    return whole.select("id", "tag", F.flatten(gaps).alias("dropped"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, a struct of all input columns, with ``n_lines``, ``n_dropped`` and the ``kept`` text.

    ``kept`` is what stays of the text's lines, as they were, joined by line feeds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("tag"))
    rows = rows.join(bitmaps, same_row(rows, bitmaps), "left").select("row", F.split("text", "\n", -1).alias("lines"), "dropped")
    # Moved to the front of its number, a line's bit is the number's sign.
    kept = F.expr(f"filter(lines, (line, i) -> coalesce(shiftleft(get(dropped, int(i div {_BLOCK})), {_BLOCK - 1} - i % {_BLOCK}) >= 0, true))")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept)
    rows = rows.select("row", F.size("lines").alias("n_lines"), kept.alias("kept"))
    return rows.select(
        "row", F.col("n_lines").cast("long").alias("n_lines"), (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept"),
    )


def kept_line_digests(docs: DataFrame) -> DataFrame:
    """Per document, its lines, those dropped because ten or more documents share them, and a digest of the rest."""
    kept = keep_lines(docs, line_bitmaps(docs))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
