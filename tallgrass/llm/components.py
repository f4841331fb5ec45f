"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm.storage import stored


#: A node with more than this share of all edges is joined by broadcast; there are at most twice as many as its inverse.
HUB_SHARE = 1 / 1000


def _with_least(edges: DataFrame, n_edges: int) -> DataFrame:
    """``edges`` (a, b) with ``least``, the least ``b`` of each ``a``; the edges of a hub stay spread over tasks."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("degree"))
    is_hub = F.col("degree") > n_edges * HUB_SHARE
    hubs = F.broadcast(least.where(is_hub).select("a", "least"))
    others = edges.join(hubs, "a", "left_anti").join(least.where(~is_hub).select("a", "least"), "a")
    return edges.join(hubs, "a").unionByName(others)


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link every neighbour above a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both, n_edges).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link a node and its neighbours below it to the least of them."""
    linked = _with_least(edges, n_edges).select(
        F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))
    return linked.distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root): the least node of the component of every node that has an edge, roots included.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; edges to
    oneself and repeated edges are ignored. Alternating star contractions (Kiveris
    et al., 2014) keep at most as many edges as before and end after a few rounds. A
    node with many edges never gathers them in one task.
    """
    edges = stored(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        edges = stored(spark, _large_star(edges, state[0]), "edges")
        edges = stored(spark, _small_star(edges, edges.count()), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
