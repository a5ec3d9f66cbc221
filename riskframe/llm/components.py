"""Connected components of a large link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import staged


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one among them and the node.

    The minimum per node is a partial aggregate and is joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    lowest = staged(lowest.select("a", F.least("a", "low").alias("low")), "lowest-neighbours")
    moved = edges.join(lowest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``root``, with the roots themselves left out.  Nulls and self-links are
    ignored.  Each round is written to the shared checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = staged(edges, "links")
    before = None
    for _ in range(max_rounds):
        edges = staged(_star(_star(edges, True), False), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
