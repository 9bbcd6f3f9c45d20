"""Connected components of a link table, computed in the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.settle import settled

#: Links that one task works on.  So few take longer to deal out than to work on.
TASK_LINKS = 100_000


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one edge only, to a ``v`` that is no other edge's ``u``."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("edges"))
    return nodes.where("up = 1 and edges > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates the large-star and small-star steps: every node hands its
    neighbours on to the smallest one it knows, until each component is a star
    around its smallest node.  Links that are stars already need no step.  Only
    sums reach the driver.  Nodes without a link to another node do not appear.
    """
    edges = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    tasks = edges.count() // TASK_LINKS + 1  # no step makes more links than there were
    edges = edges.coalesce(tasks)
    while not _are_stars(edges):
        ends = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
        both = edges.select(F.inline(ends))
        centre = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        handed_on = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        handed = large.join(low, "u").select(handed_on.alias("u"), F.col("m").alias("v")).distinct()
        edges = settled(handed.coalesce(tasks))
    roots = edges.select(F.col("v").alias("node")).distinct().coalesce(tasks)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
