"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst`` (either direction). Each round links
    every node's neighbours to its smallest neighbour, first the larger ones, then the smaller ones.
    Components keep their nodes and turn into stars around their smallest one, long chains in a number
    of rounds that grows with the logarithm of their length. The loop ends when a round changes nothing.
    Each round's links are checkpointed to shared storage, so a lost executor never costs all rounds.
    """
    ensure_checkpoint_dir(spark)
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("label"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        both = links.union(links.select("label", "id"))
        lowest = both.groupBy("id").agg(F.least("id", F.min("label")).alias("lowest"))
        larger = both.where("label > id").join(lowest, "id").select(F.col("label").alias("id"), F.col("lowest").alias("label")).distinct()
        lowest = larger.groupBy("id").agg(F.min("label").alias("lowest"))
        near = larger.join(lowest, "id")
        ends = F.explode(F.array("id", "label")).alias("id")
        links = near.select(ends, F.col("lowest").alias("label")).where("id <> label").distinct().checkpoint()
    return nodes.select("id").distinct().join(links, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
