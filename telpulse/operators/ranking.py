"""Global row numbers, tiles and ranks without a single-partition window.

A window with no ``partitionBy`` moves every row to one task.  Here the rows
are range-partitioned on the full sort key (which must be a total order, so
heavy ties are split by the tiebreaker), sorted within partitions and
checkpointed.  Spark samples the data to choose the ranges, and may choose
others if the plan runs again; the stored copy keeps rows and counts in step.
Rows are then numbered locally with ``monotonically_increasing_id`` and
shifted by the row counts of the earlier partitions.  The offsets table has one row per partition, so
broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telpulse.operators.joins import sized
from telpulse.session import checkpointed


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rn",
                      partitions: int | None = None, total_as: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order).

    ``total_as`` also adds the total row count.
    """
    n = _partitions(df, partitions)
    s = (checkpointed(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_tot"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = s.join(F.broadcast(offsets), "_pid").withColumn(name, local + F.col("_off") + 1)
    if total_as:
        out = out.withColumnRenamed("_tot", total_as)
    return out.drop("_pid", "_mid", "_off", "_tot")


def tile_of(rn: Column, n: Column, q: int) -> Column:
    """Tile (1..q) of 1-based position ``rn`` among ``n`` rows, as SQL NTILE:
    sizes differ by at most one and the larger tiles come first."""
    i = rn - 1
    s = F.floor(n / q)
    r = n - s * q
    big = r * (s + 1)
    return F.when(i < big, F.floor(i / (s + 1)) + 1).otherwise(r + F.floor(F.try_divide(i - big, s)) + 1).cast("int")


def global_tiles(df: DataFrame, order: Sequence[Column], q: int, name: str,
                 keep_rn: str | None = None) -> DataFrame:
    """Cut ``df`` into ``q`` equal-count tiles along ``order`` (1 = first rows)."""
    ranked = global_row_number(df, order, name="_rn", total_as="_n")
    out = ranked.withColumn(name, tile_of(F.col("_rn"), F.col("_n"), q))
    if keep_rn:
        out = out.withColumnRenamed("_rn", keep_rn)
        return out.drop("_n")
    return out.drop("_rn", "_n")


def grouped_tiles(df: DataFrame, group: str, order: Sequence[Column], q: int, name: str) -> DataFrame:
    """Tiles within each value of ``group`` (few, large groups such as segments).

    One global ordering on (group, order) gives positions; each group's first
    position and size come from a small per-group table joined back.
    """
    ranked = global_row_number(df, [F.col(group).asc_nulls_first(), *order], name="_rn")
    bounds = ranked.groupBy(group).agg(F.min("_rn").alias("_first"), F.count(F.lit(1)).alias("_gn"))
    out = ranked.join(sized(bounds), group).withColumn(
        name, tile_of(F.col("_rn") - F.col("_first") + 1, F.col("_gn"), q))
    return out.drop("_rn", "_first", "_gn")


def average_rank(df: DataFrame, value: str, tiebreak: str, name: str = "avg_rank",
                 total_as: str | None = None) -> DataFrame:
    """Add the average ascending rank of ``value`` (tied values share the mean
    of their positions), as pandas ``rank(method='average')``."""
    ranked = global_row_number(df, [F.col(value).asc(), F.col(tiebreak).asc()], name="_rn", total_as="_n")
    spans = ranked.groupBy(value).agg(((F.min("_rn") + F.max("_rn")) / 2.0).alias(name))
    out = ranked.join(spans, value)
    if total_as:
        out = out.withColumnRenamed("_n", total_as)
    return out.drop("_rn", "_n") if not total_as else out.drop("_rn")


def grouped_row_number(df: DataFrame, group: str, order: Sequence[Column], name: str = "rn",
                       size_as: str | None = None) -> DataFrame:
    """1-based position within each value of ``group`` along ``order``.

    One global ordering on (group, order); each group's first position and
    size come from a per-group aggregate joined back.  Suited to few large
    groups (labels, segments, models), where a window per group would put
    each whole group in one task."""
    ranked = global_row_number(df, [F.col(group).asc_nulls_first(), *order], name="_grn")
    bounds = ranked.groupBy(group).agg(F.min("_grn").alias("_first"), F.count(F.lit(1)).alias("_gsize"))
    out = ranked.join(sized(bounds), group, "left").withColumn(name, F.col("_grn") - F.col("_first") + 1)
    if size_as:
        out = out.withColumnRenamed("_gsize", size_as)
    return out.drop("_grn", "_first", "_gsize")


def global_cumsum(df: DataFrame, order: Sequence[Column], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Running total of ``value`` along a total ``order``, distributed.

    Range partitions are summed locally (a window per partition id, so each
    range stays in one task) and shifted by the totals of earlier ranges."""
    n = _partitions(df, partitions)
    s = checkpointed(df.repartitionByRange(n, *order)).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = s.withColumn("_loc", F.sum(value).over(w))
    totals = s.groupBy("_pid").agg(F.sum(value).alias("_tot"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_tot").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_loc") + F.col("_off"))
            .drop("_pid", "_loc", "_off"))
