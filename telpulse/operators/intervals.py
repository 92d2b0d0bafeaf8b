"""Joins of dated events with the stretches of days during which something held."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """(keys, start, end) with overlapping and adjoining stretches of days made one.

    Both days belong to a stretch.  Rows that end before they start are dropped."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    earlier = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(start) <= F.date_add(earlier, 1), 0).otherwise(1)
    return (df.where(F.col(start) <= F.col(end)).select(*keys, start, end).withColumn("_opens", opens)
            .withColumn("_stretch", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_stretch").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_stretch"))


def join_holders(events: DataFrame, holders: DataFrame, key: str, owner: str, day: str, start: str, end: str,
                 first: dt.date, last: dt.date, bucket_days: int = 16) -> DataFrame:
    """Give each event to every ``owner`` that held its ``key`` on its ``day``.

    Events from ``first`` to ``last`` count.  Holders' days are inclusive and a
    null end is open.  An owner gets an event once, however many of its holder
    rows fit; events that nobody held are left out.  Stretches are cut into
    buckets of days, so the join has an equality on (key, bucket): open ends
    match only the days near an event, and a key with very many events is
    spread over tasks."""
    def bucket(c) -> Column:
        return F.floor(F.datediff(c, F.lit(first)) / bucket_days)
    held = holders.select(F.col(key).alias("_key"), owner, F.greatest(start, F.lit(first)).alias("_from"),
                          F.least(F.coalesce(end, F.lit(last)), F.lit(last)).alias("_to")).dropna()
    held = merged_intervals(held, ["_key", owner], "_from", "_to")
    held = held.withColumn("_bucket", F.explode(F.sequence(bucket("_from"), bucket("_to"))))
    dated = events.where(F.col(day).between(F.lit(first), F.lit(last)))
    match = ((F.col(key) == F.col("_key")) & (bucket(day) == F.col("_bucket")) & F.col(day).between(F.col("_from"), F.col("_to")))
    return dated.join(held, match).drop("_key", "_bucket", "_from", "_to")
