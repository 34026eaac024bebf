"""Connected components of a graph whose links are rows.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours likewise. Each path
shrinks by a constant factor, so the number of rounds grows with the logarithm of
the longest path. Links stay distributed, and the smallest neighbour is a map-side
combined minimum. It meets the node's links in a sort-merge join by node, so nothing is
broadcast; only adaptive execution splits a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import materialize


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b) with a > b; returns links of the same form."""
    around = links if not larger else links.union(links.select(F.col("b"), F.col("a")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    moved = around.join(least.hint("merge"), "a").select("a", "b", "least")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` has two columns of ordered ids; repeated links, both directions and
    links of a node with itself are fine, links with a null end are ignored.
    Nodes without links do not appear.
    """
    first, second = links.columns
    now = materialize(links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct())
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        now = materialize(_relink(_relink(now, larger=True), larger=False))
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(now.select("b", "b").distinct()))
