"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.common import cut


def _oriented(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("near")]


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)`` that is not itself a root; the
    root is the smallest node reachable.

    Alternates two steps until nothing changes: link every larger neighbour of a
    node to the node's smallest neighbour, then every smaller one. Each round at
    least halves the depth of the trees, and each step is one grouping with a
    partial minimum and one join that Spark may split, so a hub stays in no single
    task. Rounds are cut with a checkpoint. Edges with a null end and loops are ignored.
    """
    links = cut(edges.where(F.col("a") != F.col("b")).select(*_oriented("a", "b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("near").alias("root"))
        seen = state
        both = links.union(links.select("near", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(least, "node").where(F.col("near") > F.col("node"))
                  .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        least = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(least, "node").select(F.when(F.col("near") == F.col("low"), F.col("node")).otherwise(F.col("near")).alias("node"), F.col("low").alias("near"))
        links = cut(smaller.distinct())
