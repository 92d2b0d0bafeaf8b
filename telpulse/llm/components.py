"""Connected components of an edge table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telpulse.llm.common import stored


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and on none that hangs itself."""
    ends = links.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("on")),
                                         F.struct(F.col("v").alias("node"), F.lit(None).cast("long").alias("on")))))
    nodes = ends.groupBy("node").agg(F.min("on").alias("low"), F.max("on").alias("high"), F.max(F.col("on").isNull()).alias("carries"))
    return nodes.filter("low <> high or (low is not null and carries)").isEmpty()


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (long columns a, b) that are
    not the smallest of their component; the component is that smallest node.

    Each step hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it can see, until only stars are left.  The number of
    steps grows with the logarithm of the longest chain; edges that form stars
    from the start need none."""
    links = stored(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _all_stars(links):
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("v"), F.least("u", "low").alias("low"))
        up = links.join(low, "v").select("u", F.col("low").alias("v"))
        down = up.join(up.groupBy("u").agg(F.min("v").alias("low")), "u")
        links = stored(down.select(F.inline(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))))
                       .filter("u <> v").distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
