"""Connected components of an undirected graph held as an edge DataFrame.

Label propagation with the large-star / small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every node ends up pointing
at the smallest node of its component in O(log n) rounds. Each round is a pair of
aggregations and joins over the edge list; the edge table is checkpointed every round
to the shared checkpoint folder so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.session import shared_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's
    neighbourhood (u included)."""
    both = _symmetric(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(smallest, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every neighbour not larger than u to the smallest of them."""
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).filter(F.col("u") != F.col("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    kept = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(kept).filter(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has columns ``u`` and ``v`` (both ids).
    Returns ``id, component``; an isolated node is its own component.
    """
    shared_dir(nodes.sparkSession)
    current = edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).filter(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    ).distinct().checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        changed = (
            nxt.join(current, ["u", "v"], "left_anti").limit(1).count()
            + current.join(nxt, ["u", "v"], "left_anti").limit(1).count()
        )
        current = nxt
        if changed == 0:
            break
    # At convergence every edge points a node at its component's smallest id.
    parent = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.select(F.col("id").cast("bigint").alias("id")).distinct().join(
        parent.withColumnRenamed("u", "id"), "id", "left"
    ).select("id", F.coalesce(F.least(F.col("component"), F.col("id")), F.col("id")).alias("component"))
