"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from effortlens.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the least node of its component.

    Each round merges every node into the neighbour that comes first in a
    random order drawn anew, and keeps the edges between merged nodes; the
    graph shrinks by a constant share per round on average, whatever its
    shape.  Neighbours are only aggregated and joined, never gathered, so a
    node may have any number of them.  Loops, repeated edges and edges with a
    null end add nothing; an empty table gives no rows.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    merges = []
    while not links.isEmpty():
        seed = F.lit(len(merges))

        def drawn(name: str):
            return F.struct(F.xxhash64(seed, name), F.col(name).alias("node"))

        both = links.select("a", "b").union(links.select("b", "a"))
        first = stored(both.groupBy("a").agg(F.min(drawn("b")).alias("next"))
                       .select(F.col("a").alias("node"), F.least(drawn("a"), "next")["node"].alias("into")), "merges")
        merges.append(first)
        moved = (links.join(first.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
                 .join(first.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b"))
        links = stored(moved.where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not merges:
        return nodes.select("node", F.col("node").alias("component"))
    labels = merges[-1].select("node", F.col("into").alias("root"))
    for step in reversed(merges[:-1]):
        later = labels.select(F.col("node").alias("into"), "root")
        labels = stored(step.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root")), "labels")
    least = stored(labels.groupBy("root").agg(F.min("node").alias("component")), "components")
    return labels.join(least, "root").select("node", "component")
