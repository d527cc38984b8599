"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.session import checkpoint_base


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``.  Each round, every node
    points at the smallest node among itself and its neighbours; pointers
    are followed to their ends, and the links are redrawn between these
    ends.  A round at least halves the nodes that still have links, and the
    loop runs until none has.  Returns ``node`` and ``component``.
    """
    checkpoint_base(links.sparkSession)
    links = links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    both = links.select("a").unionByName(links.select(F.col("b").alias("a"))).distinct()
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("component"))
    while not links.isEmpty():
        point = (
            links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a").agg(F.min("b").alias("b"))
            .select("a", F.least("a", "b").alias("b")).checkpoint()
        )
        while True:
            onward = point.select(F.col("a").alias("b"), F.col("b").alias("c"))
            jumped = point.join(onward, "b").select(
                "a", F.col("c").alias("b"), (F.col("b") != F.col("c")).alias("moved")).checkpoint()
            point = jumped.select("a", "b")
            if jumped.filter("moved").isEmpty():
                break
        labels = labels.join(point.withColumnRenamed("a", "component"), "component", "left").select(
            "node", F.coalesce("b", "component").alias("component")).checkpoint()
        ends = (
            links.join(point.select("a", F.col("b").alias("x")), "a")
            .join(point.select(F.col("a").alias("b"), F.col("b").alias("y")), "b")
        )
        links = ends.filter("x <> y").select(
            F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    return labels
