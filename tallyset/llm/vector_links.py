"""Vectors of nearly the same direction, by a dual traversal of cover trees.

Unit vectors with a cosine of at least ``t`` lie at most ``sqrt(2 - 2 t)`` apart.  Each block of vectors
gets a tree whose nodes cover their members within radii that halve from level to level.  Two trees are
walked together: a pair of nodes too far apart for any of their members to link is dropped, a pair so
close that all members link is counted as a whole, and only the rest is taken apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import connected_components, stored
from tallyset.sources.tables import read_table

COSINE = 0.9
#: Covering radii of the levels. Nodes much wider than the distance of linked vectors would rule out no partner.
RADII = [0.5, 0.25, 0.125, 0.0625]
#: Vectors in a block, and cells that the blocks are cut from at most.
BLOCK = 4096
CELLS = 1024
#: Node pairs worked on at a time, and pairs of top nodes that are only multiplied.
PAIRS = 200_000
PRODUCTS = 1_000_000


def unit(vectors: list) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cover_levels(x: np.ndarray) -> np.ndarray:
    """For each unit vector its node on every level, named by the position of the node's centre.

    Centres of one level stay centres on the next, and the centre that covers a centre is its parent.
    """
    n, owners, first = len(x), [], np.zeros(0, np.int64)
    for radius in RADII:
        owner = np.full(n, -1)
        order = np.concatenate([first, np.setdiff1d(np.arange(n), first)])
        for k in range(0, n, 512):
            chunk = order[k : k + 512]
            chunk = chunk[owner[chunk] < 0]
            near = np.flatnonzero(x[chunk] @ x.T >= 1 - radius**2 / 2)
            covered = np.split(near % n, np.searchsorted(near, n * np.arange(1, len(chunk)))) if len(chunk) else []
            for centre, members in zip(chunk.tolist(), covered, strict=True):
                if owner[centre] < 0:
                    owner[members[owner[members] < 0]] = centre
                    owner[centre] = centre
        owners.append(owner)
        first = np.unique(owner)
    nodes = [owners[-1]]
    for owner in reversed(owners[:-1]):
        nodes.append(owner[nodes[-1]])
    return np.stack(nodes[::-1], 1)


class CoverTree:
    """Nodes of all levels; the last level holds the vectors themselves."""

    def __init__(self, x: np.ndarray, levels: np.ndarray, weight: np.ndarray):
        self.x, n = x, len(x)
        self.centre, self.node, self.radius, self.weight = [], [], [], []
        for column in [*levels.T, np.arange(n)]:
            centre, node = np.unique(column, return_inverse=True)
            apart = np.linalg.norm(x - x[centre[node]], axis=1)
            radius = np.zeros(len(centre))
            np.maximum.at(radius, node, apart)
            self.centre.append(centre)
            self.node.append(node)
            self.radius.append(radius)
            self.weight.append(np.bincount(node, weight, minlength=len(centre)))
        # Children of each node on the next level: a slice of ``child``.
        self.child, self.first = [], []
        for upper, lower in zip(range(len(self.centre) - 1), range(1, len(self.centre)), strict=True):
            parent = self.node[upper][self.centre[lower]]
            self.child.append(np.argsort(parent, kind="stable"))
            self.first.append(np.searchsorted(np.sort(parent), np.arange(len(self.centre[upper]) + 1)))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest label."""
    while len(a):
        one, two = label[a], label[b]
        open_ = one != two
        a, b, one, two = a[open_], b[open_], one[open_], two[open_]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label != label[label]).any():
            label[:] = label[label]


def tree_links(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight that each vector of ``a`` and of ``b`` links to in the other tree, and group labels over both."""
    reach = np.sqrt(2 - 2 * cosine)
    last, shift = len(a.centre) - 1, len(a.x)
    label = np.arange(shift + len(b.x))
    counts = [[np.zeros(len(c)) for c in t.centre] for t in (a, b)]
    whole = [[np.full(len(c), -1) for c in t.centre] for t in (a, b)]
    stack = []
    top_a, top_b = a.x[a.centre[0]].astype(np.float32), b.x[b.centre[0]].astype(np.float32)
    # Nodes of ``b`` of about the same radius share one bound, so each product is compared just once.
    # Single precision is enough to drop pairs, with some room for rounding; the others are tested again.
    sizes = np.ceil(b.radius[0] * 8)
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        bound = a.radius[0] + size / 8 + reach + 1e-4
        least, others = (1 - bound * bound / 2).astype(np.float32)[:, None], top_b[alike].T
        strip = max(1, PRODUCTS // len(alike))
        for k in range(0, len(top_a), strip):
            near = np.flatnonzero(top_a[k : k + strip] @ others >= least[k : k + strip])
            stack.append((0, near // len(alike) + k, alike[near % len(alike)]))
    while stack:
        level, i, j = stack.pop()
        if len(i) > PAIRS:
            stack += [(level, i[PAIRS:], j[PAIRS:])]
            i, j = i[:PAIRS], j[:PAIRS]
        dot = np.einsum("ij,ij->i", a.x[a.centre[level][i]], b.x[b.centre[level][j]])
        if level == last:
            near = dot >= cosine
            inside = near
        else:
            apart = np.sqrt(np.maximum(2 - 2 * dot, 0))
            spread = a.radius[level][i] + b.radius[level][j]
            # Distances near zero lose half their digits, hence the wider margin here.
            inside = apart + spread <= reach - 1e-7
            near = (apart <= spread + reach + 1e-7) & ~inside
        p, q = i[inside], j[inside]
        np.add.at(counts[0][level], p, b.weight[level][q])
        np.add.at(counts[1][level], q, a.weight[level][p])
        _merge(label, a.centre[level][p], shift + b.centre[level][q])
        whole[0][level][p] = shift + b.centre[level][q]
        whole[1][level][q] = a.centre[level][p]
        if level == last:
            continue
        i, j = i[near], j[near]
        wide_a = a.first[level][i + 1] - a.first[level][i]
        wide_b = b.first[level][j + 1] - b.first[level][j]
        size = wide_a * wide_b
        # A slice of the pairs whose children are few enough to hold at once; a single pair may have more.
        for part in np.split(np.arange(len(i)), np.flatnonzero(np.diff(np.cumsum(size) // (4 * PAIRS))) + 1):
            if len(part):
                pair = np.repeat(part, size[part])
                place = np.arange(len(pair)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
                down_a = a.child[level][a.first[level][i[pair]] + place // wide_b[pair]]
                down_b = b.child[level][b.first[level][j[pair]] + place % wide_b[pair]]
                stack.append((level + 1, down_a, down_b))
    found = []
    for side, (tree, start) in enumerate(((a, 0), (b, shift))):
        found.append(sum(c[node] for c, node in zip(counts[side], tree.node, strict=True)))
        for partner, node in zip(whole[side], tree.node, strict=True):
            joined = np.flatnonzero(partner[node] >= 0)
            _merge(label, start + joined, partner[node[joined]])
    return found[0], found[1], label


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> tuple[DataFrame, DataFrame]:
    """How many rows each vector links to, and links that connect what all links connect.

    ``vectors`` has a unique ``node``, ``embedding`` and ``weight``, the number of rows it stands for.
    Returns (``node``, ``links``), where ``links`` counts the vector's own rows as well, and (``a``, ``b``).

    The nearest of at most ``CELLS`` sampled vectors gives each vector its cell; cells are cut into
    blocks, so a crowded cell is shared out.  Blocks meet only if their cells' covering radii allow a link.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    wanted = max(1, min(CELLS, total // BLOCK))
    sampled = vectors.orderBy(F.xxhash64("node")).limit(wanted).select("embedding").collect()
    if not sampled:
        return spark.createDataFrame([], "node long, links long"), spark.createDataFrame([], "a long, b long")
    pivots = unit([r.embedding for r in sampled])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = unit(batch.embedding.tolist()) @ pivots.T if len(batch) else np.zeros((0, 1))
            cell = near.argmax(1)
            apart = np.sqrt(np.maximum(2 - 2 * near.max(1, initial=-1), 0))
            yield batch.assign(cell=cell.astype(np.int32), apart=apart)

    placed = stored(vectors.mapInPandas(place, "node long, embedding array<double>, weight long, cell int, apart double"), "placed")
    # One row for each cell.
    cells = {r.cell: (r.n, r.radius) for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect()}
    blocks = {c: -(-n // BLOCK) for c, (n, _) in cells.items()}
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    partners = [
        (c, d, blocks[d])
        for c, (_, r) in cells.items()
        for d, (_, s) in cells.items()
        if np.linalg.norm(pivots[c] - pivots[d]) <= r + s + reach
    ]
    deal = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    blocked = placed.withColumn("block", F.pmod(F.xxhash64("node"), deal[F.col("cell")]).cast("int"))

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["node", "embedding", "weight", "cell", "block"]].assign(levels=cover_levels(unit(rows.embedding.tolist())).tolist(), place=np.arange(len(rows)))

    schema = "node long, embedding array<double>, weight long, cell int, block int, levels array<int>, place int"
    trees = stored(blocked.groupBy("cell", "block").applyInPandas(grow, schema), "trees")
    met = trees.join(F.broadcast(spark.createDataFrame(partners, "cell int, other_cell int, blocks int")), "cell")
    met = met.withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    mine, other = F.struct("cell", "block"), F.struct(F.col("other_cell").alias("cell"), F.col("other_block").alias("block"))
    met = met.select(
        F.least(mine, other).alias("one"), F.greatest(mine, other).alias("two"), (mine > other).alias("second"), "node", "embedding", "weight", "levels", "place"
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [part.sort_values("place") for _, part in rows.groupby("second")]
        trees = [CoverTree(unit(s.embedding.tolist()), np.array(s.levels.tolist()), s.weight.to_numpy()) for s in sides]
        one, two, label = tree_links(trees[0], trees[-1], cosine)
        if len(sides) == 1:
            # A block against itself: both halves of the labels are the same vectors.
            n = len(one)
            _merge(label, np.arange(n), np.arange(n) + n)
            nodes, links, label = sides[0].node.to_numpy(), one, label[:n]
        else:
            nodes, links = np.concatenate([s.node.to_numpy() for s in sides]), np.concatenate([one, two])
        kept = links > 0
        return pd.DataFrame({"node": nodes[kept], "links": links[kept].astype(np.int64), "to": nodes[label[kept]]})

    found = met.groupBy("one", "two")
    found = stored(found.applyInPandas(compare, "node long, links long, to long"), "vector-links")
    return found.groupBy("node").agg(F.sum("links").alias("links")), found.select(F.col("node").alias("a"), F.col("to").alias("b"))


def near_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    A vector that is null, zero, or holds null or non-finite parts links with nothing.  Equal vectors
    are compared once, whatever their number.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = rows.select("vec_id", F.when(sound, F.col("embedding").cast("array<double>")).alias("embedding"))
    equal = rows.where("embedding is not null").groupBy("embedding").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("vec_id"))
    equal = stored(equal.select(F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    links, edges = link_vectors(equal.select("node", "embedding", "weight"), cosine)
    groups = equal.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = groups.join(smallest, "component").join(links, "node").select("embedding", "component_id", (F.col("links") - 1).alias("n_links"))
    alone = rows.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("embedding is not null").join(known, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, folder, "embeddings"))
