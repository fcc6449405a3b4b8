"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    Each round ranks the nodes in a new random order and merges every node into the lowest one
    among its neighbours and itself, which removes a constant share of the nodes, so long chains
    end after a number of rounds that grows with the logarithm of their length. Hubs cost no more
    than other nodes, as the lowest neighbour is found by partial aggregation. Each round's state
    is checkpointed in the shared folder. Null ends and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    members = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))
        steps = (
            links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a").agg(F.min(rank("b")).alias("lowest"))
            .select("a", F.least(F.col("lowest"), rank("a"))["node"].alias("to"))
            .checkpoint()
        )
        members = (
            members.join(steps.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        )
        links = (
            links.join(steps, "a").select(F.col("to").alias("from"), "b")
            .join(steps.withColumnRenamed("a", "b"), "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        turn += 1
    return members
