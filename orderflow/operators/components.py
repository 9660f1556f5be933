"""Connected components of orders linked by payments that name another order.

Components are found by iterated minimum-label propagation with pointer
jumping, entirely as DataFrame joins and aggregations:

1. every vertex starts with the smallest id among itself and its neighbours;
2. in each round it takes the smallest label among itself, its neighbours and
   the vertex that its label names; the last halves the remaining distance on
   long chains.  Labels are followed like edges, so a round is one join with
   the labels and one grouped minimum, pre-aggregated map-side;
3. rounds go on until no label changes.

The labels of each round are checkpointed (reliable checkpoint in
``spark.checkpoint.dir``), so lineage stays short and a lost executor costs
at most one round.  It also means that both sides of every join are plain
tables, not aggregates: a hub order that many payments name, or the label of
a giant component, is a skewed join key that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payment_link_edges(docs: DataFrame) -> DataFrame:
    """Undirected, de-duplicated edges ``(a, b)`` with ``a < b`` between a
    document's id and every other order its payments name."""
    refs = docs.where(F.col("id").isNotNull()).select(
        "id", F.explode(F.transform("payments", lambda p: p["orderId"])).alias("ref")
    )
    linked = refs.where(F.col("ref").isNotNull() & (F.col("ref") != F.col("id")))
    return linked.select(
        F.least("id", "ref").alias("a"), F.greatest("id", "ref").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` where component is the smallest id of its component.

    ``edges`` has the ends ``a`` and ``b``; rounds go on until no label
    changes.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    both = both.checkpoint()
    nearest = both.groupBy("src").agg(F.min("dst").alias("dst"))
    labels = nearest.select(F.col("src").alias("id"), F.least("src", "dst").alias("label")).checkpoint()
    while True:
        named = labels.where("label != id").select(F.col("id").alias("src"), F.col("label").alias("dst"))
        offers = both.unionByName(named).join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label")
        own = labels.withColumn("old", F.col("label"))
        spread = offers.unionByName(own, allowMissingColumns=True).groupBy("id")
        spread = spread.agg(F.min("label").alias("label"), F.max("old").alias("old")).checkpoint()
        labels = spread.select("id", "label")
        if spread.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def payment_link_components(docs: DataFrame) -> DataFrame:
    """Every linked order id with its component and the component's size."""
    labels = connected_components(payment_link_edges(docs))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
