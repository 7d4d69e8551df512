"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller ones.  The distance
to a component's smallest node roughly halves each time, so a chain of n nodes
takes about log n rounds, and the edge list never grows.  Each round is
checkpointed to the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxroll.session import shared_dir


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``) except components' smallest.

    ``component`` is the smallest node that can be reached.  Edges with a NULL
    end or from a node to itself link nothing.
    """
    shared_dir(edges.sparkSession)
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        up = (links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
              .join(least.withColumnRenamed("hi", "node"), "node")
              .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo"))
              .distinct())
        least = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = (up.join(least, "hi")
                .select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")),
                                          F.struct(F.col("lo").alias("hi"),
                                                   F.col("least").alias("lo")))).alias("link"))
                .select("link.*").where("hi <> lo").distinct())
        links = down.checkpoint()
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
                              ).first()
        if new_state == state:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = new_state


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node id in the node's component.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``key``: nodes that
    share a key are linked.  Each node links to the smallest node of its key, never
    to all others, so a key shared by many nodes stays linear.
    """
    links = links.select("node", "key").dropna()
    first = links.groupBy("key").agg(F.min("node").alias("b"))
    found = edge_components(links.join(first, "key").select(F.col("node").alias("a"), "b"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
