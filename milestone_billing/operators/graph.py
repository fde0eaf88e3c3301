"""Connected components over an edge list, as iterated DataFrame joins.

Each node starts labelled with itself.  Every round a node takes the least
label among itself and its neighbours (label propagation) and then the
label of its label (pointer jumping), which roughly halves the distance to
the component's least node per round, so long chains converge in a
logarithmic number of rounds.  Labels only ever fall, so the loop ends when
none changes.

Both steps of a round are checkpointed.  The edge list is joined once per
round, plans stay short, and a lost executor costs no earlier round.  The
session needs a checkpoint folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` where ``component`` is the least node id of its component.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``nodes`` (column
    ``node``) adds isolated nodes.
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct()).checkpoint()
    all_nodes = both.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = all_nodes.distinct().withColumn("component", F.col("node")).checkpoint()
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .select(F.col("dst").alias("node"), "component",
                          F.lit(None).cast(labels.schema["component"].dataType).alias("__old")))
        # Every node has a label, so the old label rides along in the same
        # aggregation and the change test needs no extra join.
        spread = (labels.withColumn("__old", F.col("component")).unionByName(offers)
                  .groupBy("node")
                  .agg(F.min("component").alias("component"), F.max("__old").alias("__old"))
                  .checkpoint())
        if spread.where(F.col("component") != F.col("__old")).isEmpty():
            return labels
        parent = spread.select(F.col("node").alias("__p"), F.col("component").alias("__pc"))
        labels = (spread.join(parent, spread["component"] == parent["__p"], "left")
                  .select("node", F.least("component", F.coalesce("__pc", "component"))
                          .alias("component")).checkpoint())


def star_edges(lists: DataFrame, col: str) -> DataFrame:
    """Edges linking every element of each list to the list's first element.

    A list of n elements yields n - 1 edges instead of all n(n-1)/2 pairs,
    with the same connected components.
    """
    return (lists.select(F.col(col).getItem(0).alias("src"), F.explode(col).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                   & (F.col("src") != F.col("dst"))))
