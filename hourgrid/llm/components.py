"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them and the node itself."""
    if larger_only:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if larger_only:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and the smallest id of its component as ``component``, for every id that has an edge.

    ``edges`` has the columns a and b. Alternates between linking each node's
    larger and smaller neighbours to the smallest one until nothing changes;
    the number of rounds grows with the logarithm of the graph's size. Every
    round is written to the shared folder.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = fingerprint(edges)
    while before[0]:
        edges = stored(_star(_star(edges, larger_only=True), larger_only=False), "components")
        now = fingerprint(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("id")))
