"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plumeline.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (long columns a, b) the smallest node it can reach: columns node, root.

    Large-star and small-star steps alternate until the links form stars. Each step is a minimum per node and
    a join, so a node with very many links is pre-aggregated and split, never gathered. Self-links keep a node
    without other links in the result; links with a null end are dropped.
    """
    links = written(links.select("a", "b").distinct(), "links")
    selves = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a != b").distinct()
        edges = written(small, "links")
    return selves.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
