"""Connected components of a graph whose edges are a DataFrame.

Alternating large-star and small-star steps: each node's neighbours are re-hung below the
smallest node it knows, until every component is one star around its smallest node. A step
sends one row for each edge, whatever the degree of a node, and keeps its result in the shared
folder, so nothing gathers at the driver and a lost executor repeats only its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.frames import written


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end ``a`` to its smaller end ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge in ``edges`` (a, b): component is the
    smallest node it is connected with. Repeated edges and loops do no harm."""
    edges, before = written(_down(edges), "edges"), None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38)")).alias("h")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _down(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = large.join(lowest, F.col("a") == F.col("u")).select("b", "m").union(lowest.select("u", "m"))
        edges = written(_down(small.toDF("a", "b")), "edges")
