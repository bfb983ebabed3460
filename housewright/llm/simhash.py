"""SimHash near-duplicates: fingerprints of word shingles, compared exactly in tiles.

A tile holds fingerprints with the same population counts of their four 16-bit
quarters.  Each differing bit changes one count by one, so two fingerprints
within a radius lie in tiles whose counts differ by no more in sum; all other
pairs of tiles are skipped.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from housewright.llm.components import components
from housewright.llm.tables import store

HASH_SEED = 42
_SIDE = 1024  # fingerprints in a part of a tile, about


def _fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()  # of bytes: only A-Z, only ASCII white space
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (64 bits as bigint) of each whole text.

    Words are split at ASCII white space and A-Z lower-cased; a bit is set if it
    is in over half of the hashes of all ``shingle``-word shingles.  A text of
    fewer words is one shingle; a null text or one without words gives 0.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text.as_py() or "", shingle) for text in texts], pa.int64())

    return docs.select(F.col(id_col).alias("id"), of(text_col).alias("fingerprint"))


def near_fingerprints(fingerprint: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that connect all different fingerprints within ``radius`` bits.

    Compares every pair of tiles that can hold such a pair.  Of a comparison's
    matches it returns enough to connect them, not all pairs of a group.
    """
    different = fingerprint.select("fingerprint").distinct()
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    tile = sum(count.cast("long") * 64**i for i, count in enumerate(quarter))
    different = store(different.select("fingerprint", tile.alias("tile")), "fingerprints")
    # A tile takes as many parts as it needs; there are at most 17**4 tiles.
    sizes = different.groupBy("tile").agg(F.expr(f"count(*) div {_SIDE}").alias("more"))
    parted = different.join(F.broadcast(sizes), "tile").withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("more") + 1))
    tiles = store(parted.groupBy("tile", "part").agg(F.collect_list("fingerprint").alias("own")), "tiles")

    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    # One of each pair of opposite steps.
    shifts = [sum(x * 64**i for i, x in enumerate(s)) for s in steps if s >= (0, 0, 0, 0)]
    reach = tiles.select(
        F.col("tile").alias("from_tile"), F.col("part").alias("from_part"), F.col("own").alias("others"),
        F.explode(F.array(*(F.lit(x) for x in shifts))).alias("shift"),
    ).withColumn("tile", F.col("from_tile") + F.col("shift"))
    pairs = tiles.join(reach, "tile").where("shift != 0 or part <= from_part").select("own", "others")

    def compare(batches):
        for batch in batches:
            links = [_links(own, others, radius) for own, others in zip(batch["own"], batch["others"], strict=True)]
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return pairs.mapInPandas(compare, "a bigint, b bigint").where("a != b").distinct()


def _links(own: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Pairs that connect all fingerprints of the two sides within ``radius`` of one another."""
    nodes = np.concatenate([own, others]).astype(np.int64)
    left, right = nodes[: len(own)].view(np.uint64), nodes[len(own) :].view(np.uint64)
    found = []
    for start in range(0, len(left), 256):
        rows, columns = np.nonzero(np.bitwise_count(left[start : start + 256, None] ^ right) <= radius)
        if len(rows):
            found.append(_forest(rows + start, columns + len(left), len(nodes)))
    if len(found) > 1:
        found = [_forest(*np.concatenate(found).T, len(nodes))]
    return nodes[found[0]] if found else np.zeros((0, 2), np.int64)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Edges from each node to the smallest node of its component in the graph of ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(n))
            return np.stack([label[moved], moved], 1)


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` and ``component``, the smallest id that links reach, for each row.

    Documents link if their fingerprints differ in at most ``radius`` bits.  Null
    ids take part but are never the smallest unless a component has no other.
    """
    own = store(fingerprints(docs, id_col, text_col, shingle), "document_fingerprints")
    group = components(near_fingerprints(own, radius))
    lowest = own.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    lowest = store(
        lowest.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("group"), "lowest"),
        "lowest",
    )
    smallest = store(lowest.groupBy("group").agg(F.min("lowest").alias("component")), "smallest")
    found = store(lowest.join(smallest, "group").select("fingerprint", "component"), "groups")
    return own.join(found, "fingerprint").select("id", "fingerprint", "component")


def near_copies(docs: DataFrame) -> DataFrame:
    """Per document, its fingerprint in hexadecimal and the smallest ``doc_id`` its links reach."""
    found = near_groups(docs)
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
