"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebase.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _larger_to_lowest(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to the lowest of its neighbours and itself."""
    both = _both_ways(edges)
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_to_lowest(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the lowest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(lowest.withColumnRenamed("low", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that the edges (a, b) link to another one.

    Two steps take turns: larger neighbours move to the lowest known node of a
    neighbourhood, then smaller ones do.  Neither changes what is connected,
    and long chains fold up within a few turns until only stars are left.
    Every step aggregates before it joins, so a node with very many edges is
    no task of its own.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.distinct())
    while True:
        links = cut_lineage(_smaller_to_lowest(_larger_to_lowest(links)).distinct())
        centres = links.select(F.col("b").alias("a")).distinct()
        several = links.groupBy("a").count().where("count > 1").select("a")
        if links.join(centres, "a", "left_semi").isEmpty() and several.isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                centres.select(F.col("a").alias("id"), F.col("a").alias("component")))
