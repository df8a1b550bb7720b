"""Connected components of a large graph, by rounds of star contraction.

Every round points the larger neighbours of each node at the smallest one
(large star), then the smaller neighbours (small star), until no edge changes.
The number of rounds grows with the logarithm of the longest path.  Edges stay
in Spark tables; only their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import store


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of every node ``a`` at the smallest of ``a`` and its neighbours."""
    if large:
        sides = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = sides.join(low, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = low.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(own).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the edges ``(a, b)``; the component is its smallest node.

    Nodes are longs.  Loops and repeated edges are allowed; a node that only
    has loops is absent, as are nodes without an edge.
    """
    now = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        new = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == mark or not new[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select(F.col("b"), F.col("b")).distinct()
            )
        mark = new
        now = store(_star(_star(now, large=True), large=False), "edges")
