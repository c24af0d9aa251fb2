"""Link all pairs of embeddings whose cosine reaches a threshold, exactly.

On unit vectors a cosine is a distance, so a cover tree applies: nested levels of centres, each
level with half the radius of the one above, every vector below its nearest leaf. A dual
traversal walks pairs of nodes from the root down and drops a pair when the distance of the
centres exceeds both covering radii and the threshold distance together. What it can't drop is
compared vector by vector in double precision.

The tree is built from a sample that grows with the square root of the input; covering radii
are measured on all vectors, so the bounds hold for all. It ends at the level that leaves the
fewest comparisons. Where vectors lie in clusters, that is about one leaf for each cluster. Where
all of them lie about equally far apart, no bound can tell pairs apart, and that is the root.

Nodes are cut into blocks of bounded size and each pair of blocks is one group of work: a crowded
node becomes many groups, never a large one. Equal vectors are compared once. A group returns link
counts and a spanning forest of its links, not the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.components import components
from tickstream.llm.frames import written
from tickstream.sources.tables import read_table

COSINE = 0.9
LEAST_SAMPLE, MOST_SAMPLE = 4_096, 16_384
FINEST_RADIUS = 0.05
BLOCK = 8_192
# Sending a vector to another task costs about as much as this many comparisons.
SENDING = 500
ROWS_AT_ONCE = 512
# The radius of a leaf without vectors, far below any distance.
EMPTY = -9.0


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, one row each and padded with zeros to the longest, and their lengths."""
    sizes = np.array([len(v) for v in column], np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), int(sizes.max(initial=1))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    # Scaling by the largest component first keeps the squares within range.
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), sizes


def fit_width(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], y.shape[1])
    return np.sqrt(np.maximum(2 - 2 * fit_width(x, width) @ fit_width(y, width).T, 0))


class CoverTree:
    """Levels of centres; ``parents[k]`` holds, for each centre of level k + 1, its centre in
    level k."""

    def __init__(self, levels: list[np.ndarray], parents: list[np.ndarray]):
        self.levels, self.parents = levels, parents

    @classmethod
    def over(cls, sample: np.ndarray) -> CoverTree:
        """All levels from the root down to the finest radius, or to the last one in which a
        centre still stands for two vectors or more on average."""
        levels, parents, radius = [sample[:1]], [], 1.0
        while radius >= FINEST_RADIUS:
            points = np.concatenate([levels[-1], sample])
            centres = list(range(len(levels[-1])))
            free = distances(points, levels[-1]).min(1) > radius
            while free.any() and len(centres) <= len(sample) // 2:
                centres.append(int(free.argmax()))
                free &= distances(points, points[centres[-1:]])[:, 0] > radius
            if free.any():
                break
            parents.append(distances(points[centres], levels[-1]).argmin(1))
            levels.append(points[centres])
            radius /= 2
        return cls(levels, parents)

    def work(self, rows: np.ndarray, reach: float, total: int) -> float:
        """About how many comparisons it costs to find all pairs within ``reach`` among ``total``
        vectors like ``rows``: with the leaves, within the pairs of leaves that may hold such a
        pair, and for sending every vector to each of those."""
        leaf, apart = self.leaves(rows)
        count, scale = len(self.levels[-1]), total / len(rows)
        sizes, radii = np.bincount(leaf, minlength=count) * scale, np.full(count, EMPTY)
        np.maximum.at(radii, leaf, apart)
        i, j = np.array(self.close_leaves(radii, reach), np.int64).reshape(-1, 2).T
        blocks = np.ceil(sizes / BLOCK)
        sent = sizes[i] * blocks[j] + np.where(i == j, 0, sizes[j] * blocks[i])
        return total * count + float((sizes[i] * sizes[j]).sum()) + SENDING * float(sent.sum())

    def cut(self, rows: np.ndarray, reach: float, total: int) -> CoverTree:
        """The tree down to the level that takes the least work."""
        trees = [CoverTree(self.levels[: k + 1], self.parents[:k]) for k in range(len(self.levels))]
        return min(trees, key=lambda tree: tree.work(rows, reach, total))

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest leaf of each row and the distance to it."""
        apart = distances(rows, self.levels[-1])
        nearest = apart.argmin(1)
        return nearest, apart[np.arange(len(rows)), nearest]

    def close_leaves(self, radii: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Dual traversal: pairs (i <= j) of leaves that may hold vectors within ``reach``."""
        covering = [radii]
        for level in range(len(self.parents) - 1, -1, -1):
            lower, parent = self.levels[level + 1], self.parents[level]
            apart = np.sqrt(((fit_width(lower, 1) - self.levels[level][parent]) ** 2).sum(1)) + covering[0]
            upper = np.zeros(len(self.levels[level]))
            np.maximum.at(upper, parent, apart)
            covering.insert(0, upper)
        pairs = np.array([[0, 0]])
        for level, centres in enumerate(self.levels):
            if level:
                children = [np.flatnonzero(self.parents[level - 1] == k) for k in range(len(self.levels[level - 1]))]
                found = [np.stack(np.meshgrid(children[i], children[j]), -1).reshape(-1, 2) for i, j in pairs]
                pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            i, j = pairs.T
            gap = np.linalg.norm(centres[i] - centres[j], axis=1)
            pairs = pairs[gap <= covering[level][i] + covering[level][j] + reach + 1e-9]
        return [(int(i), int(j)) for i, j in pairs]


def link_blocks(cosine: float):
    """For one pair of blocks: for each vector with links, how many others it is linked with
    (counting copies), and one link that ties it into a spanning forest."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, side = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
        rows, sizes = unit_rows(table.column("embedding").chunk(0))
        one = np.flatnonzero(side == 0)
        two = np.flatnonzero(side == 1) if (side == 1).any() else one
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        tied: list[tuple[int, int]] = []

        def root(k: int) -> int:
            while roots[k] != k:
                roots[k] = k = roots[roots[k]]
            return k

        for start in range(0, len(one), ROWS_AT_ONCE):
            part = one[start : start + ROWS_AT_ONCE]
            near = (rows[part] @ rows[two].T >= cosine) & (sizes[part][:, None] == sizes[two])
            near &= part[:, None] != two
            links[part] += near @ copies[two]
            if two is not one:
                links[two] += near.T @ copies[part]
            for k in np.flatnonzero(near.any(1)):
                others = two[near[k]]
                # Links within what is already tied together add nothing.
                for other in others[roots[others] != root(part[k])].tolist():
                    a, b = root(part[k]), root(other)
                    if a != b:
                        roots[max(a, b)] = min(a, b)
                        tied.append((part[k], other))
        some = np.flatnonzero(links)
        a, b = np.array(tied, np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "a": np.concatenate([ids[some], ids[a]]),
                "b": np.concatenate([ids[some], ids[b]]),
                "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
            }
        )

    return run


def link_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for each row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``, ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks the vector with that id. Vectors that
    are null, empty or all zero, or hold null or non-finite numbers, link with nothing, nor do
    vectors of different lengths.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.coalesce(F.isnan(x), F.lit(True)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = written(
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    total = distinct.count()
    size = min(MOST_SAMPLE, max(LEAST_SAMPLE, 8 * math.isqrt(total)))
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(size).select("embedding").toArrow().combine_chunks()
    if not sample.num_rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    points, reach = unit_rows(sample.column(0).chunk(0))[0], math.sqrt(2 - 2 * cosine)
    # Only vectors that the tree was not built from show how far others lie from its leaves.
    tree = CoverTree.over(points[::2]).cut(points[1::2], reach, total) if len(points) > 1 else CoverTree.over(points)

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, apart = tree.leaves(unit_rows(batch.column("embedding"))[0])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(apart)], names=[*batch.schema.names, "leaf", "apart"])

    placed = distinct.mapInArrow(to_leaves, "embedding array<double>, vec_id long, copies long, leaf long, apart double")
    nodes = {r["leaf"]: r for r in placed.groupBy("leaf").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect()}
    radii = np.array([nodes[k]["radius"] if k in nodes else EMPTY for k in range(len(tree.levels[-1]))])
    blocks = {k: -(-r["n"] // BLOCK) for k, r in nodes.items()}
    pairs = [(i, j) for i, j in tree.close_leaves(radii, reach) if i in blocks and j in blocks]
    # For each leaf its pairs, with the blocks of both; the sample bounds the number of leaves.
    work = [(i, i, j, blocks[i], blocks[j], 0) for i, j in pairs] + [(j, i, j, blocks[j], blocks[i], 1) for i, j in pairs if i != j]
    work = spark.createDataFrame(work, "leaf long, i long, j long, own_blocks int, other_blocks int, of_pair int")

    near = placed.drop("apart").join(work, "leaf").withColumn("own", F.pmod(F.xxhash64("vec_id"), "own_blocks").cast("int"))
    # Within a leaf, a block meets itself and the others once; between leaves, every block of the other.
    near = near.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    first = F.when(F.col("i") == F.col("j"), F.col("own") <= F.col("other")).otherwise(F.col("of_pair") == 0)
    near = near.select(
        "i", "j",
        F.when(first, F.col("own")).otherwise(F.col("other")).alias("p"),
        F.when(first, F.col("other")).otherwise(F.col("own")).alias("q"),
        F.when(first, 0).otherwise(1).alias("side"),
        "vec_id", "copies", "embedding",
    )
    linked = written(near.groupBy("i", "j", "p", "q").applyInArrow(link_blocks(cosine), "a long, b long, links long"), "links")

    counts = linked.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(linked.where("links = 0").select("a", "b"))
    heads = (
        distinct.withColumnRenamed("vec_id", "head")
        .join(counts, F.col("head") == F.col("id"), "left")
        .join(groups, F.col("head") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "head").alias("component"))
    )
    members = rows.where(usable).join(heads, "embedding").select("vec_id", F.col("n").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and representative of every embedding at a cosine of 0.9."""
    return link_vectors(read_table(spark, tables, "embeddings").select("vec_id", "embedding"))
