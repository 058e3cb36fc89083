"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    ``links`` has the columns ``src`` and ``dst`` of one sortable type; their
    direction, repeats and loops do not matter. Returns ``node`` and
    ``component`` for every node with a link to another one; nodes without
    links are their own component and have no row.

    Each round hangs every node's neighbours under the smallest of them, first
    the larger neighbours, then the smaller ones, so a chain of n links closes
    in about log(n) rounds and no node's links ever have to meet in one task.
    The loop ends only when a round changes nothing.
    """
    shared_dir(links.sparkSession)
    edges = (links.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
             .distinct().checkpoint(eager=True))
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        edges = _hang_smaller(_hang_larger(edges)).checkpoint(eager=True)
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                           F.bit_xor(F.hash("node", "component"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (both.join(least, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (edges.join(least, "node").where(F.col("component") != F.col("least"))
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.unionByName(least.withColumnRenamed("least", "component")).distinct()
