"""The trie of conversations against one built from dictionaries, on conversations made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from housewright.llm import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, path string, depth int"


def plain_trie(talks: list[tuple]) -> dict[tuple, tuple]:
    paths = [(c, [(role or "", text or "") for role, text in turns or []]) for c, turns, *_ in talks if c is not None]
    members, children, below = defaultdict(list), defaultdict(set), {}
    for c, turns in paths:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    found = {}
    for node in sorted(members, key=len, reverse=True):
        n, own = len(members[node]), len(node[-1][1].encode()) if node else 0
        leaves = sum(below[child][0] for child in children[node]) or 1
        saved = sum(below[child][1] for child in children[node]) + (n - 1) * own
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(c for c, turns in paths if tuple(turns) == node))
        parent = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node)] = parent, n, len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()
    return found


def made_up_talks() -> list[tuple]:
    draw = random.Random(4)
    say = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "ja", "né", "so " * 50, "日本"]))
    long = [say() for _ in range(prefix_trie.SPLITTER_TURNS + 40)]
    talks = [[say() for _ in range(draw.randint(0, 6))] for _ in range(300)]
    # Half begin with the same turns, some go on beyond what splitters keep, and many are equal.
    talks = [[("user", "hi"), *t] if i % 2 else t for i, t in enumerate(talks)]
    talks += [long[: draw.randint(200, len(long))] + [say()] for _ in range(40)] + [talks[5]] * 200
    talks += [None, [], [(None, None)], [("", "")], [("1:", "a")], [("1", ":a")], [("user", None)]]
    draw.shuffle(talks)
    return [(i * 7 - 100, turns, "p", 1) for i, turns in enumerate(talks)] + [(None, [("user", "hi")], "p", 1)]


@pytest.mark.parametrize("shards", [1, 8, 40])
def test_trie(spark, shards):
    talks = made_up_talks()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        rows = prefix_trie.trie_digests(spark.createDataFrame(talks, SCHEMA).repartition(4)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len({row[:2] for row in rows})
    assert {tuple(row[:2]): tuple(row[2:]) for row in rows} == plain_trie(talks)


def test_no_conversations(spark):
    assert prefix_trie.trie_digests(spark.createDataFrame([], SCHEMA)).collect() == []
