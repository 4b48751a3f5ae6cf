"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest node reachable from it, for every linked node.

    ``links`` has two columns of ids in any direction, repeats allowed. Each round
    hangs a node's larger neighbours, then its smaller ones, on the smallest node
    around it, until every node hangs on the smallest of its component. That takes
    few rounds even for long chains.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smallest")).where("node <> smallest")
    pairs, before = staged(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "smallest").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs
        before = state
        both = pairs.unionByName(pairs.select(F.col("smallest").alias("node"), F.col("node").alias("smallest")))
        least = both.groupBy("node").agg(F.least("node", F.min("smallest")).alias("low"))
        larger = (both.where("smallest > node").join(least, "node")
                  .select(F.col("smallest").alias("node"), F.col("low").alias("smallest")).distinct())
        larger = staged(larger, "links-large")
        least = larger.groupBy("node").agg(F.min("smallest").alias("low"))
        smaller = (larger.join(least, "node").where("smallest <> low")
                   .select(F.col("smallest").alias("node"), F.col("low").alias("smallest")))
        pairs = staged(least.withColumnRenamed("low", "smallest").unionByName(smaller).distinct(), "links")
