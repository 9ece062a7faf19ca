"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    links: columns a and b. Returns (node, component), without the nodes that
    are their component's smallest. Each pass turns every node's neighbours
    towards the smallest of them, first the larger neighbours, then the
    smaller, until all links point at their component's smallest node. Passes
    grow with the logarithm of a component's width, and no pass gathers a
    node's neighbours: it only takes their minimum.
    """
    tree = settled(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    before = _summary(tree)
    while before[0]:
        both = tree.union(tree.select("component", "node")).toDF("node", "near")
        low = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (
            both.join(low, "node").where("near > node")
            .select(F.col("near").alias("node"), F.least("low", "node").alias("component")).distinct()
        )
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        turned = large.join(low, "node")
        tree = settled(
            turned.select("component", "low").where("component > low")
            .union(turned.select("node", "low")).toDF("node", "component").distinct()
        )
        after = _summary(tree)
        if after == before:
            break
        before = after
    return tree


def _summary(tree: DataFrame) -> tuple:
    """Row count and a checksum of the rows in any order."""
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
