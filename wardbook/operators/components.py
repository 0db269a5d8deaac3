"""Connected components by alternating star contractions.

Each pass hangs every node's neighbours on the smallest one, first those
larger than the node, then those smaller. Chains halve in length with every
pass, so a chain of a thousand records needs about ten passes, not a
thousand. A node's smallest neighbour is a map-side-combined aggregation that
is joined back to the links, so a node with a third of all links can be split
by adaptive execution. Links are cut from their lineage in every pass with a
reliable checkpoint in the session's checkpoint folder, so a lost executor
recomputes one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import checkpoint_dir


def graph_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, group_id) for every node that ``links`` joins to another; group_id is the component's smallest node.

    Links are undirected; repeated links and links of a node to itself are harmless.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = small.select("e.u", "e.v").where("u > v").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("group_id")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("group_id")).union(roots)


def connected_components(links: DataFrame, node: str, key: str) -> DataFrame:
    """(node, group_id) for every node in ``links``, where nodes with a common key belong together.

    Records link to shared keys (an identifier value, a name-and-birthdate)
    and each key's records to the smallest of them, never record to record,
    so a key held by a million records adds a million links. A null key links
    nothing.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    hubs = pairs.where("key is not null").groupBy("key").agg(F.min("node").alias("hub"))
    groups = graph_components(pairs.join(hubs, "key"), "node", "hub")
    return (
        pairs.select("node")
        .distinct()
        .join(groups, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("group_id", "node").alias("group_id"))
    )
