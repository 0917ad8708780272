"""Connected components of a graph that only executors hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import save


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round gives a node the smallest label among itself and its neighbours, then the label of
    that label, so long chains halve. It ends when no label changes.
    """
    both = save(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                  .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("m"))
        lower = labels.join(near, labels["node"] == near["a"]) \
            .select("node", F.col("component").alias("old"), F.least("component", "m").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = save(lower.join(above, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("above", "component")).alias("component")), "labels")
        changed = new.filter(F.col("old") != F.col("component")).limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
