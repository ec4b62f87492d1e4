"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns ``a`` and ``b``; direction does not matter. Returns ``node`` and
    ``component``, one row per node with a link. Each pass gives a node the smallest label among
    its neighbours and then the label of that label, so a chain of n nodes needs about log n
    passes. A node with very many links only meets aggregates with partial sums.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lowered = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        after = stored(
            lowered.join(jump, "via", "left").select("node", F.least("via", "far").alias("component"), "old"), "labels"
        )
        labels = after.select("node", "component")
        if after.where("component < old").isEmpty():
            return labels
