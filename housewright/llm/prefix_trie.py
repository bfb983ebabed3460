"""Prefix trie of conversations: one node for every way that conversations begin.

Conversations become paths, one fixed-width entry a turn, whose byte order puts
everything below a trie node side by side.  Sampled splitters cut that order into
shards.  Only nodes on the splitters' own paths can reach over several shards:
every task knows this small skeleton and returns just its part of such nodes,
which are added up afterwards.  All other nodes a shard finishes by itself, in one
sorted pass that remembers no more than the path it is on.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.llm.tables import store

ENTRY = 20  # bytes of a path to each turn: a digest of role and text, then the text's length in bytes
# Splitters keep this many turns at most, which bounds the skeleton but not the depth of the trie.
SPLITTER_TURNS = 256
_SAMPLE = 20  # sampled paths to a shard
_BATCH_ROWS = 10_000

_COUNTS = "conversation bigint, n_conversations bigint, n_children bigint, n_leaves bigint, saved bigint, ending string"


def turns_path(turns: str | Column) -> Column:
    """The path of a conversation from its array of (``role``, ``text``); null counts as empty everywhere."""
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    # The role's length keeps role and text apart.
    digest = lambda turn: F.md5(F.concat(F.length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn)).cast("binary"))
    entry = lambda turn: F.concat(digest(turn), F.lpad(F.hex(F.octet_length(text(turn))), 8, "0"))
    return F.coalesce(F.unhex(F.array_join(F.transform(turns, entry), "")), F.lit(b""))


def _key(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


@dataclass
class Skeleton:
    """Splitters in order, and every node on their paths: depth, bytes of its last text, key of its parent."""

    splitters: list[bytes]
    nodes: dict[bytes, tuple[int, int, bytes | None]]

    @classmethod
    def of(cls, paths: list[bytes], shards: int) -> Skeleton:
        """Cut sampled paths into about ``shards`` equal parts."""
        paths = sorted(paths)
        splitters = sorted({paths[i * len(paths) // shards] for i in range(1, shards)}) if paths else []
        nodes = {_key(b""): (0, 0, None)}
        for path in splitters:
            above = _key(b"")
            for end in range(ENTRY, len(path) + 1, ENTRY):
                key = _key(path[:end])
                nodes[key] = end // ENTRY, int.from_bytes(path[end - 4 : end]), above
                above = key
        return cls(splitters, nodes)

    def shard(self):
        splitters = self.splitters

        @F.arrow_udf("int")
        def shard(paths: pa.Array) -> pa.Array:
            return pa.array([bisect_right(splitters, path.as_py()) for path in paths], pa.int32())

        return shard


@dataclass(slots=True)
class _Node:
    """An open node: what the shard has seen of it so far."""

    skeleton: bytes | None = None
    conversation: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ending: str | None = None


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n, turn = min(len(a), len(b)), 0
    if a[:n] == b[:n]:
        return n // ENTRY
    while a[turn : turn + ENTRY] == b[turn : turn + ENTRY]:
        turn += ENTRY
    return turn // ENTRY


_PASS = f"nth bigint, depth int, skeleton binary, under binary, {_COUNTS}"
_PASS_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 5, pa.string()]
_PASS_NAMES = [column.split()[0] for column in _PASS.split(", ")]


def _batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH_ROWS:
            yield _batch(held, types, names)
            held = []
    if held:
        yield _batch(held, types, names)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _close(stack: list[_Node], path: bytes) -> tuple:
    """Take the deepest node off and pass on what its parent needs."""
    node, depth = stack.pop(), len(stack)
    above = stack[-1] if stack else None
    if node.skeleton is None:
        node.leaves = node.leaves or 1
        node.saved += (node.n - 1) * int.from_bytes(path[depth * ENTRY - 4 : depth * ENTRY])
        above.children += 1
        above.leaves += node.leaves
        above.saved += node.saved
    if above:
        above.n += node.n
        above.conversation = node.conversation if above.conversation is None else min(above.conversation, node.conversation)
    under = above.skeleton if above and node.skeleton is None else None
    return depth, node.skeleton, under, node.conversation, node.n, node.children, node.leaves, node.saved, node.ending


def _nodes(rows: Iterator[tuple], skeleton: frozenset[bytes]) -> Iterator[tuple]:
    """Nodes of sorted (shard, path, conversation, n, ending) rows, each after those below it.

    Nodes of the skeleton come with their key, once for every shard and without
    what lies in other nodes of the skeleton.
    """
    stack, last, last_shard = [], b"", None
    for shard, path, conversation, n, ending in rows:
        common = _shared(last, path) if shard == last_shard else -1
        while len(stack) > common + 1:
            yield _close(stack, last)
        for depth in range(len(stack), len(path) // ENTRY + 1):
            key = _key(path[: depth * ENTRY]) if not stack or stack[-1].skeleton else None
            stack.append(_Node(key if key in skeleton else None))
        node = stack[-1]
        node.n, node.conversation, node.ending = n, conversation, ending
        last, last_shard = path, shard
    while stack:
        yield _close(stack, last)


def _local_pass(skeleton: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        return _batches(((i, *node) for i, node in enumerate(_nodes(rows, skeleton))), _PASS_TYPES, _PASS_NAMES)

    return run


def _name_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``parent``, the parent's conversation, to nodes in backward order, in which parents come first."""
    path = []
    for batch in batches:
        parents = []
        for depth, skeleton, under, conversation in zip(*(batch[c].to_pylist() for c in ("depth", "skeleton", "under", "conversation")), strict=True):
            if skeleton is not None:
                parents.append(None)
                continue
            if under is not None:
                path = [None] * depth
            parents.append(path[depth - 1])
            path[depth:] = [conversation]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parents, pa.int64())], [*batch.schema.names, "parent"])


def _join_skeleton(parts: list, skeleton: Skeleton) -> list[tuple]:
    """Finish the skeleton's nodes from the sums of their parts: deepest first, each adds to its parent."""
    found = {row.skeleton: _Node(None, *row[1:]) for row in parts}
    deepest_first = sorted(found, key=lambda key: -skeleton.nodes[key][0])
    for key in deepest_first:
        node, (_, size, above) = found[key], skeleton.nodes[key]
        node.leaves = node.leaves or 1
        node.saved += (node.n - 1) * size
        if above:
            found[above].children += 1
            found[above].leaves += node.leaves
            found[above].saved += node.saved
    return [
        (key, skeleton.nodes[key][0], n.conversation, n.n, n.children, n.leaves, n.saved, n.ending, found[above].conversation if above else None)
        for key, n in found.items()
        for above in [skeleton.nodes[key][2]]
    ]


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for every trie node, from different ``path``s with ``conversation``, ``n_conversations`` and ``ending``.

    ``conversation`` is the smallest that begins with the node's turns, so with
    ``depth`` it names the node and leads to its text; ``parent`` is its parent's
    (the root has none).  ``n_leaves`` counts childless nodes in the node's subtree,
    itself included, and ``saved`` the bytes that storing every turn there once
    saves.  ``ending`` is the path's own, at the node where it ends.

    No paths give no nodes.  The driver holds up to ``SPLITTER_TURNS`` nodes for
    every shuffle partition, whatever the number of conversations.
    """
    spark = paths.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = paths.orderBy(F.xxhash64("path"), "path").limit(_SAMPLE * shards).select(F.substring("path", 1, SPLITTER_TURNS * ENTRY))
    skeleton = Skeleton.of([bytes(row[0]) for row in drawn.collect()], shards)

    ordered = (
        paths.select(skeleton.shard()("path").alias("shard"), "path", "conversation", "n_conversations", "ending")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "path")
    )
    nodes = ordered.mapInArrow(_local_pass(frozenset(skeleton.nodes)), _PASS).sortWithinPartitions(F.desc("nth"))
    nodes = store(nodes.mapInArrow(_name_parents, f"{_PASS}, parent bigint").drop("nth"), "trie")

    sums = [F.sum(c) for c in ("n_conversations", "n_children", "n_leaves", "saved")]
    parts = nodes.where("skeleton is not null").groupBy("skeleton").agg(F.min("conversation"), *sums, F.max("ending"))
    shared = spark.createDataFrame(_join_skeleton(parts.collect(), skeleton), f"skeleton binary, depth int, {_COUNTS}, parent bigint").coalesce(1)
    above = F.broadcast(shared.select(F.col("skeleton").alias("under"), F.col("conversation").alias("above")))
    local = nodes.where("skeleton is null").join(above, "under", "left").withColumn("parent", F.coalesce("above", "parent"))
    return local.select(shared.columns).union(shared).drop("skeleton")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        last = digest = None
        for batch in batches:
            for key, conversation in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key == last:
                    digest.update(b",%d" % conversation)
                    continue
                if last is not None:
                    yield last, digest.hexdigest()
                last, digest = key, hashlib.sha256(b"%d" % conversation)
        if last is not None:
            yield last, digest.hexdigest()

    return _batches(digests(), [pa.string(), pa.string()], ["key", "ending"])


def trie_digests(talks: DataFrame, conversation: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The trie of conversations, each a row with an array of (``role``, ``text``), in plain numbers and a digest.

    ``ends_sha256`` covers the conversations that end at a node: their ids in
    order, joined by commas.  Null or empty turns end at the root; rows without an
    id are left out; rows that repeat an id count each.
    """
    talks = talks.where(F.col(conversation).isNotNull())
    paths = store(talks.select(F.col(conversation).cast("long").alias("conversation"), turns_path(turns).alias("path")), "paths")
    # Only keys and ids are sorted, and a task hashes them as they pass by, so a conversation may have any number of copies.
    ids = paths.select(F.md5("path").alias("key"), "conversation").repartition("key").sortWithinPartitions("key", "conversation")
    endings = ids.mapInArrow(_list_digests, "key string, ending string")
    unique = paths.groupBy("path").agg(F.min("conversation").alias("conversation"), F.count("*").alias("n_conversations"))
    nodes = prefix_trie(store(unique.withColumn("key", F.md5("path")).join(endings, "key").drop("key"), "endings"))
    return nodes.select(
        F.col("conversation").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("n_conversations").alias("n_convs"), "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ending", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
