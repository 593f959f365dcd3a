"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.columns import written


def _contract(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them.

    ``upward`` moves the larger neighbours, otherwise the smaller ones and the node itself.
    The least neighbour comes from an aggregate that is joined back, so a node with very
    many links is never gathered in one place.
    """
    if upward:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select("a", "b")  # a is always the larger end
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    joined = sides.join(least, "a")
    if upward:
        moved = joined.filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (columns ``a``, ``b``) to the least node it can reach.

    Returns ``node`` and ``component``; a component's least node is included.  Links in
    either direction, repeated links and loops are fine; rows with a null end are ignored.
    Each round writes its few columns to the shared work folder.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter(F.col("a") > F.col("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = written(_contract(written(_contract(edges, True), "links"), False), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
