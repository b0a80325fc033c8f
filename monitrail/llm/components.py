"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached. In each round a node takes the
    smallest label among its neighbours and then that label's own label, which shortens long
    chains quickly. Rounds run until no label changes; each is written as a table, so a lost
    executor costs one round at most. A link with a null end is ignored.
    """
    real = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = materialize(real.select("a", "b").unionByName(real.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_least")).select("node", F.least("node", "_least").alias("component")),
        "labels",
    )
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("_near"))
        stepped = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("_was"), F.least("component", "_near").alias("_to")
        )
        further = labels.select(F.col("node").alias("_to"), F.col("component").alias("_further"))
        moved = materialize(stepped.join(further, "_to").select("node", "_was", F.least("_to", "_further").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component < _was").isEmpty():
            return labels
