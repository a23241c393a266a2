"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import saved


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """One star step: link neighbours of each node to its smallest neighbour.

    ``upward`` moves the larger neighbours, else the smaller ones and the node
    itself. Only an aggregate per node is joined back, so a hub's neighbours
    are never gathered in one place.
    """
    both = edges.select("node", "root")
    if upward:
        both = both.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("near")).select(
        F.col("node").alias("hub"), F.least("node", "near").alias("least"))
    joined = both.join(least, both["node"] == least["hub"])
    if upward:
        linked = joined.filter(F.col("root") > F.col("hub")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        linked = joined.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select(F.col("hub").alias("node"), F.col("least").alias("root")))
    return linked.filter(F.col("node") != F.col("root")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` that isn't the smallest of its component.

    ``edges`` has two long columns, ``node`` and ``root``, in any order and
    with repeats. ``root`` of the result is the component's smallest node.
    Alternating star steps halve the distance to it each time; every step's
    table is written to the shared folder, and the loop ends when a step
    changes nothing.
    """
    edges = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    edges = saved(edges.filter(F.col("node") != F.col("root")).distinct(), "components")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return edges
        mark = now
        edges = saved(_hook(_hook(edges, upward=True), upward=False), "components")
