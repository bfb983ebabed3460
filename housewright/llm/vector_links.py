"""Near-duplicate embeddings by NN-descent, a neighbour graph that improves itself.

Random hyperplanes sort the vectors so that close ones tend to lie together,
which gives each a first list of neighbours.  Then neighbours of neighbours are
compared, again and again: who is near a vector is often near its neighbours.
Links connect vectors into components.  Vectors whose lists are full of links may
have more, so they are searched again for neighbours in other components, until
no list is full.  Links within components are then counted exactly, so no list
length limits what is found: tight groups as a whole, other vectors in blocks.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.llm.components import components
from housewright.llm.tables import store

_BLOCK = 256  # vectors compared with one another at once
_SHARED = 32  # neighbours of one vector compared at once
_BITS = 24
_AUDITED = 1000
_CELLS = 16  # cells of one component at most
_DRAWN = 512  # members of a large component, about, whose dense groups become its cells
_ROUNDING = 1e-6  # angles that differ by less may compare either way
_AT_ONCE = 8  # orders made at once, so that disk use doesn't grow with their number
_MEETING = 0.995  # chance that two vectors that just link are compared in one of the orders


def _orders(n: int, link: float) -> int:
    """How many orders of ``n`` vectors it takes for that chance, even if no other vector is near the two.

    A hyperplane parts two vectors with a chance of their angle by half a turn,
    and as many must not part them as it takes to get down to half a block.
    """
    together = (1 - np.arccos(link) / np.pi) ** max(np.log2(max(n, 1) / (_BLOCK / 2)), 1)
    return int(np.ceil(np.log(1 - _MEETING) / np.log1p(-min(together, _MEETING))))


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(batches):
    """Vectors at length 1.  The largest component is taken out first, so squares neither overflow nor vanish."""
    for batch in batches:
        batch["unit"] = [v / np.linalg.norm(v) for v in (x / np.abs(x).max() for x in batch["vector"])]
        yield batch.drop(columns="vector")


def _pairs(nodes: np.ndarray, groups: np.ndarray, near: np.ndarray, wanted: int, least: float) -> np.ndarray:
    """Rows (a, b, cosine, apart) of each node's ``wanted`` nearest, and as many of other groups, that reach ``least``."""
    near = near.copy()
    np.fill_diagonal(near, -2)
    wanted = min(wanted, len(nodes) - 1)
    if wanted < 1:
        return np.zeros(0, _EDGE)
    apart = groups[:, None] != groups
    chosen = np.zeros(near.shape, bool)
    for cosines in (near, np.where(apart, near, -2)):
        best = np.argpartition(-cosines, wanted - 1, axis=1)[:, :wanted]
        rows, columns = np.nonzero(np.take_along_axis(cosines, best, 1) >= least)
        chosen[rows, best[rows, columns]] = True
    rows, columns = np.nonzero(chosen)
    out = np.empty(len(rows), _EDGE)
    out["a"], out["b"], out["cosine"], out["apart"] = nodes[rows], nodes[columns], near[rows, columns], apart[rows, columns]
    return out


_EDGE = np.dtype([("a", np.int64), ("b", np.int64), ("cosine", float), ("apart", bool)])
_EDGES = "a bigint, b bigint, cosine double, apart boolean"


def _frame(parts: list[np.ndarray], kind: np.dtype = _EDGE) -> pd.DataFrame:
    return pd.DataFrame(np.concatenate(parts) if parts else np.zeros(0, kind))


def _sorted_neighbours(vectors: DataFrame, trees: int, wanted: int, least: float, seed: list[int]) -> DataFrame:
    """Edges between vectors that lie close in one of several orders by random hyperplanes."""

    def codes(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["unit"].map(len)):
                planes = np.random.default_rng([*seed, size]).normal(size=(size, trees * _BITS))
                above = (np.stack(part["unit"]) @ planes > 0).reshape(len(part), trees, _BITS)
                code = above @ (1 << np.arange(_BITS - 1, -1, -1))
                yield pd.concat([part.assign(tree=tree, code=code[:, tree]) for tree in range(trees)])

    def blocks(batches):
        for batch in batches:
            found = []
            for _, part in batch.groupby(["space", "tree"], sort=False):
                nodes, groups, units = part["node"].to_numpy(), part["group"].to_numpy(), np.stack(part["unit"])
                for i in range(0, len(nodes), _BLOCK):
                    near = units[i : i + _BLOCK] @ units[i : i + _BLOCK].T
                    found.append(_pairs(nodes[i : i + _BLOCK], groups[i : i + _BLOCK], near, wanted, least))
            yield _frame(found)

    kinds = "space string, node bigint, group bigint, unit array<double>, tree int, code int"
    coded = vectors.select("space", "node", "group", "unit").mapInPandas(codes, kinds)
    order = ["space", "tree", "code", "node"]
    return coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(blocks, _EDGES)


def _nearest(edges: DataFrame, wanted: int, link: float) -> DataFrame:
    """The ``wanted`` nearest neighbours of each vector, and as many of other groups, or four times as many where all those are links."""
    listed = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.first("apart").alias("apart"))
    listed = listed.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("cosine", "b", "apart")), asc=False).alias("near"))
    listed = listed.withColumn("others", F.filter("near", lambda n: n["apart"]))
    full = F.coalesce(F.get("others", F.lit(wanted - 1))["cosine"] >= link, F.lit(False))
    kept = F.array_union(F.slice("near", 1, wanted), F.slice("others", 1, F.when(full, 4 * wanted).otherwise(wanted)))
    return listed.select("a", F.explode(kept).alias("n")).select("a", "n.b", "n.cosine", "n.apart")


def _through_neighbours(edges: DataFrame, vectors: DataFrame, wanted: int, least: float) -> DataFrame:
    """Edges between vectors that share a neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    sizes = both.groupBy("a").agg(F.expr(f"count(*) div {_SHARED}").alias("more"))
    # A vector near very many others gets several lists.
    parted = both.join(store(sizes, "neighbour_counts"), "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("more") + 1))
    lists = parted.join(vectors.select(F.col("node").alias("b"), "group", "unit"), "b").groupBy("a", "part").agg(
        F.collect_list("b").alias("nodes"), F.collect_list("group").alias("groups"), F.flatten(F.collect_list("unit")).alias("units")
    )

    def compare(batches):
        for batch in batches:
            found = []
            for nodes, groups, units in batch.itertuples(index=False):
                units = units.reshape(len(nodes), -1)
                found.append(_pairs(nodes, groups, units @ units.T, wanted, least))
            yield _frame(found)

    return lists.select("nodes", "groups", "units").mapInPandas(compare, _EDGES)


def _neighbours(vectors: DataFrame, trees: int, wanted: int, link: float, rounds: int, seed: list[int]) -> DataFrame:
    """Edges from each vector to its nearest neighbours, in its own ``group`` and in others."""
    # Two links of one vector are at most twice the link's angle apart.
    least = 2 * link**2 - 1
    largest = vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    edges = vectors.sparkSession.createDataFrame([], _EDGES)
    orders = max(trees, _orders(largest, link))
    for done in range(0, orders, _AT_ONCE):
        more = _sorted_neighbours(vectors, min(_AT_ONCE, orders - done), wanted, least, [*seed, done])
        edges = store(_nearest(edges.union(more), wanted, link), "neighbours")
    n = edges.count()
    for _ in range(rounds):
        improved = edges.union(_through_neighbours(edges, vectors, wanted, least))
        edges, before = store(_nearest(improved, wanted, link), "neighbours"), n
        n = edges.count()
        if n <= 1.01 * before:
            break
    return edges


def _connected(vectors: DataFrame, group: DataFrame | None, trees: int, wanted: int, link: float, rounds: int, seed: list[int]) -> DataFrame:
    """``node``, ``component`` of linked vectors, from those known (``group``) and a search for links between them.

    If two vectors meet in the search but neither lists the other, both lists are
    full of nearer links.  So only vectors with full lists are searched again, now
    for links that leave their component.  Each search joins components, so it ends.
    """
    searched = vectors
    for again in count():
        if group is None:
            grouped = searched.withColumn("group", F.col("node"))
        else:
            grouped = store(searched.join(group, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"), "grouped")
        edges = _neighbours(grouped, trees, wanted, link, rounds, [*seed, again])
        links = edges.where(F.col("apart") & (F.col("cosine") >= link))
        full = store(links.groupBy("a").count().where(F.col("count") >= wanted).select(F.col("a").alias("node")), "full_lists")
        known = [] if group is None else [group.select(F.col("node").alias("a"), F.col("component").alias("b"))]
        group = components(reduce(DataFrame.union, known, links.select("a", "b")))
        if full.isEmpty():
            return group
        searched = vectors.join(full, "node", "left_semi")


def _middles(units: np.ndarray, link: float) -> np.ndarray:
    """Mean directions of the dense groups among some of a component's vectors, largest first."""
    # In many dimensions a group's members are that much nearer to its middle than to one another.
    close = units @ units.T >= np.cos(np.arccos(link) / 2**0.5)
    left, middles = np.ones(len(units), bool), []
    while len(middles) < _CELLS:
        sizes = (close & left).sum(1)
        group = close[sizes.argmax()] & left
        if group.sum() * 2 * _CELLS < len(units):
            break
        middle = units[group].sum(0)
        middles.append(middle / np.linalg.norm(middle))
        left &= ~group & (units @ middles[-1] < np.cos(np.arccos(link) / 2))
    return np.array(middles).reshape(-1, units.shape[1])


def _placed(members: DataFrame, centres: DataFrame, link: float) -> DataFrame:
    """``members`` with the ``cell`` of the nearest centre and the angle to it; -1 beyond half the link's angle."""
    half = np.arccos(link) / 2 - _ROUNDING

    def place(batches):
        for batch in batches:
            for _, part in batch.groupby("component", sort=False):
                units = np.stack(part["unit"])
                near = units @ part["centres"].iloc[0].reshape(-1, units.shape[1]).T
                cell, away = near.argmax(1), np.arccos(np.clip(near.max(1), -1, 1))
                yield part.drop(columns="centres").assign(cell=np.where(away <= half, cell, -1), away=away)

    kinds = "component bigint, node bigint, copies bigint, unit array<double>, cell int, away double"
    alone = members.join(centres, "component", "left_anti").withColumns({"cell": F.lit(-1), "away": F.lit(0.0)})
    return store(alone.union(members.join(centres, "component").mapInPandas(place, kinds)), "placed")


def _cell_pairs(placed: DataFrame, centres: DataFrame, link: float) -> DataFrame:
    """Pairs of a component's cells, of which ``all`` members link, or some may (``all`` is false)."""
    cells = placed.groupBy("component", "cell").agg(
        F.expr(f"count(*) div {_BLOCK}").alias("more"), F.sum("copies").alias("weight"), F.max("away").alias("radius"), F.size(F.first("unit")).alias("size")
    )
    centre = F.when(F.col("cell") >= 0, F.slice("centres", F.col("cell") * F.col("size") + 1, F.col("size")))
    cells = store(cells.join(centres, "component", "left").withColumn("centre", centre).drop("centres", "size"), "cells")
    others = cells.select("component", *(F.col(c).alias(f"other_{c}") for c in ("cell", "weight", "radius", "centre")))
    cosine = F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)
    angle, radii = F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))), F.col("radius") + F.col("other_radius")
    both = (F.col("cell") >= 0) & (F.col("other_cell") >= 0)
    inside = (F.col("cell") == F.col("other_cell")) | (angle + radii <= float(np.arccos(link)) - _ROUNDING)
    outside = angle - radii > float(np.arccos(link)) + _ROUNDING
    pairs = cells.join(others, "component").withColumns({"all": both & inside, "none": both & outside})
    return store(pairs.where("not none").select("component", "cell", "more", "other_cell", "other_weight", "all"), "cell_pairs")


def _count_links(members: DataFrame, link: float) -> DataFrame:
    """``node``, ``n``: how many rows link to each member of a component, its own copies included.

    Members of large components are put in cells around the middles of dense
    groups.  A cell is so small that all its members link, and two cells' angle
    often tells whether all or none of their members do.  Only where it doesn't,
    and for members outside all cells, vectors are compared, in blocks.
    """
    members = members.select("component", "node", "copies", "unit")
    large = store(members.groupBy("component").count().where(F.col("count") > _BLOCK), "large_components")
    draw = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30) * F.col("count") < _DRAWN
    drawn = members.join(large, "component").where(draw).groupBy("component").agg(F.count("*").alias("n"), F.flatten(F.collect_list("unit")).alias("units"))

    def middles(batches):
        for batch in batches:
            found = [_middles(units.reshape(n, -1), link).ravel() for n, units in zip(batch["n"], batch["units"])]
            yield pd.DataFrame({"component": batch["component"], "centres": found})

    centres = store(drawn.mapInPandas(middles, "component bigint, centres array<double>").where("size(centres) > 0"), "cell_centres")
    placed = _placed(members, centres, link)
    pairs = _cell_pairs(placed, centres, link)

    unsure = pairs.where("not all")
    parted = placed.join(unsure.select("component", "cell", "more").distinct(), ["component", "cell"])
    parted = parted.withColumn("block", F.pmod(F.xxhash64("node"), F.col("more") + 1))
    blocks = store(
        parted.groupBy("component", "cell", "block").agg(
            F.collect_list("node").alias("nodes"), F.collect_list("copies").alias("copies"), F.flatten(F.collect_list("unit")).alias("units")
        ),
        "component_blocks",
    )
    others = blocks.select("component", *(F.col(c).alias(f"other_{c}") for c in ("cell", "copies", "units")))
    compared = blocks.select("component", "cell", "nodes", "units").join(unsure.select("component", "cell", "other_cell"), ["component", "cell"])
    compared = compared.join(others, ["component", "other_cell"]).select("nodes", "units", "other_copies", "other_units")

    def compare(batches):
        for batch in batches:
            found = []
            for nodes, units, copies, other in batch.itertuples(index=False):
                near = units.reshape(len(nodes), -1) @ other.reshape(len(copies), -1).T >= link
                found.append(pd.DataFrame({"node": nodes, "n": near @ copies}))
            if found:
                yield pd.concat(found).groupby("node", as_index=False).sum()

    compared = compared.mapInPandas(compare, "node bigint, n bigint")
    sure = pairs.where("all").groupBy("component", "cell").agg(F.sum("other_weight").alias("n"))
    counted = placed.select("component", "cell", "node").join(sure, ["component", "cell"]).select("node", "n")
    return counted.union(compared).groupBy("node").agg(F.sum("n").alias("n"))


def _recall(vectors: DataFrame, links: DataFrame, link: float, few: int) -> float:
    """Mean share found of a drawn vector's links to others, by comparing it with every vector.

    Vectors with at most ``few`` links and those with more are judged apart, and
    the lower mean counts, so that large groups can't hide what small ones miss.
    """
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(_AUDITED).select("space", "node", "unit").toPandas()
    spaces = {space: (part["node"].to_numpy(), np.stack(part["unit"])) for space, part in sample.groupby("space")}

    def compare(batches):
        for batch in batches:
            for space, part in batch.groupby("space"):
                if space in spaces:
                    nodes, units = spaces[space]
                    yield pd.DataFrame({"node": nodes, "there": (units @ np.stack(part["unit"]).T >= link) @ part["copies"].to_numpy()})

    there = vectors.select("space", "unit", "copies").mapInPandas(compare, "node bigint, there bigint").groupBy("node").agg(F.sum("there").alias("there"))
    drawn = vectors.select("node", "copies").join(F.broadcast(there), "node").join(links, "node", "left")
    drawn = drawn.select((F.col("there") - F.col("copies")).alias("there"), (F.coalesce("n", "copies") - F.col("copies")).alias("found"))
    shares = drawn.where("there > 0").groupBy(F.col("there") > few).agg(F.avg(F.col("found") / F.col("there")).alias("share"))
    return min((row["share"] for row in shares.collect()), default=1.0)


def vector_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    link: float = 0.93, neighbours: int = 8, trees: int = 8, rounds: int = 3, recall: float = 0.99, attempts: int = 4, seed: int = 3,
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` for each row.

    Vectors of equal label and dimension link if their cosine is at least
    ``link``.  ``component`` is the smallest id that links reach.  At least
    ``trees`` orders are searched, more for more vectors.  A sample is
    compared with all vectors; while fewer than ``recall`` of its links are
    found, further orders are searched, and after ``attempts`` an error is raised.

    Rows whose label or vector is null, and vectors that are zero or hold null
    or non-finite components, link with nothing.  Copies of a vector link to one
    another and are searched once.  Rows that repeat an id, or have none, are
    vectors of their own; a group's smallest id is also the component of those
    without an id, and a group without any id has none.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    space = F.when(_usable("vector") & F.col("label").isNotNull(), F.concat_ws(":", F.size("vector"), F.col("label").cast("string")))
    rows = rows.select("id", "vector", space.alias("space"), F.xxhash64("vector").alias("h"), F.hash("vector").alias("g"))
    found = rows.where("space is not null").groupBy("space", "h", "g").agg(
        F.first("vector").alias("vector"), F.min("id").alias("lowest"), F.count("*").alias("copies")
    )
    found = found.withColumn("node", F.monotonically_increasing_id())
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "vector")
    found = store(found.mapInPandas(_unit_rows, kinds + ", unit array<double>"), "vectors")

    group = None
    for attempt in range(attempts):
        group = _connected(found, group, trees, neighbours, link, rounds, [seed, attempt])
        members = found.join(group, "node").select("component", "node", "copies", "unit")
        links = store(_count_links(members, link), "links")
        reached = _recall(found, links, link, neighbours)
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"{attempts} searches found {reached:.1%} of a sample's links; {recall:.1%} are wanted")

    whole = found.select("space", "h", "g", "node", "lowest", "copies").join(group, "node", "left").join(links, "node", "left")
    whole = store(whole.withColumn("component", F.coalesce("component", "node")), "linked")
    lowest = store(whole.groupBy("component").agg(F.min("lowest").alias("smallest")), "smallest")
    whole = store(whole.join(lowest, "component").select("space", "h", "g", (F.coalesce("n", "copies") - 1).alias("n_links"), "smallest"), "linked")
    return rows.select("id", "space", "h", "g").join(whole, ["space", "h", "g"], "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("smallest", "id").alias("component")
    )


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector, how many others it links to, the smallest id it reaches, and whether it is that one."""
    return vector_links(vectors).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
