"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns node and root.

    ``links`` has columns a and b. Each round ties every node's neighbours to the smallest of
    them, first the larger neighbours and then the smaller ones, until each component is a
    star around its smallest node; the number of rounds grows with the logarithm of the
    component's size. Every round is a written table of at most as many links as before.
    """
    edges = save(_down(links.select("a", "b")), "links")
    state = _state(edges)
    while True:
        edges = save(_tie_smaller(_tie_larger(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(edges: DataFrame) -> DataFrame:
    """Links from the larger node to the smaller, each once, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    # Written, so that the join can split a node with very many neighbours over tasks.
    least = save(nearest.select("node", F.least("node", "least").alias("least")), "least-neighbours")
    return _down(edges.join(least, edges["b"] == least["node"]).select("a", F.col("least").alias("b")))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of those."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    tied = edges.join(least, edges["a"] == least["node"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _down(tied.union(least))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
