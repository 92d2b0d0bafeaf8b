"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telpulse.session import checkpointed


def shared_key_links(rows: DataFrame, member: str, key: str) -> DataFrame:
    """(a, b): each member that shares a key linked to the key's lowest member.

    One link per member holds the group of a key together, however many share it."""
    pairs = rows.select(F.col(member).alias("a"), F.col(key).alias("_key")).dropna().distinct()
    lowest = pairs.groupBy("_key").agg(F.min("a").alias("b"))
    return pairs.join(lowest, "_key").select("a", "b").where(F.col("a") != F.col("b"))


def _to_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the lowest of them: those above the node
    if ``larger``, else those below it and the node itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = both.join(low, "a")
    if larger:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b): the lowest node it is connected to.

    In turns, nodes hand their higher neighbours and then their lower ones to
    the lowest neighbour they know.  Links keep their number at most, and long
    chains fold up in a few turns, until every node is linked to its group's
    lowest one and nothing changes.  Each turn is checkpointed; the driver sees
    a count and a checksum."""
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).dropna().where(F.col("a") != F.col("b")).distinct()
    now, before = checkpointed(now), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = checkpointed(_to_lowest(_to_lowest(now, larger=True), larger=False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
