"""Connected components of a graph of links, as joins and aggregates.

Two steps alternate until nothing changes: every node's larger neighbours are
linked to the smallest node it knows, then its smaller ones are. Chains become
stars in a number of rounds that grows with the logarithm of their length, and
no task needs all the links of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored


def _linked_to_least(edges: DataFrame, take_larger: bool) -> DataFrame:
    """Each node's neighbours on one side, linked to the least node among it and those it sees."""
    if take_larger:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = seen.join(least, F.col("a") == F.col("node"))
    if take_larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b: bigint) that has a link to another."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003))
    before, now = None, edges.agg(mark).first()[0]
    while now != before and now[0]:
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False), "links")
        before, now = now, edges.agg(mark).first()[0]
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
