"""Connected components of large graphs in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.sources.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, loops and nulls do not matter. Returns
    ``node`` and ``component``, one row per node with an edge to another node.

    Alternates two steps until every edge points at its component's smallest node. First each node ties its
    larger neighbours to the smallest node next to it, then its smaller ones. A chain of n nodes takes about
    log n passes. Each pass is a staged table, so plans stay short.
    """
    links = staged(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _tie(both, both.filter("b > a"))
        links = staged(_tie(links, links), "components")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _tie(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Tie the ``b`` of each moved (a, b), and ``a`` itself, to the smallest of ``a`` and its neighbours."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash of the edges, to see whether a pass changed anything."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)
