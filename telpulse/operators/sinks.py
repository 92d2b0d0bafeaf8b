"""Writers: partition replacement, keyed merge, guarded publish, CSV export.

Plain Parquet has no transactions, so every writer stages its output first
and only then replaces what readers see.  Paths come from the caller; the
writers delete only staging folders they created themselves.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.operators.dedup import latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partition(df: DataFrame, path: str, col: str, value) -> None:
    """Delete-then-insert of one partition ``col=value`` of a partitioned table.

    The batch goes to the partition folder itself, so an empty batch leaves
    an empty partition (the old rows are gone) and a rerun gives the same
    result.
    """
    part = f"{path.rstrip('/')}/{col}={value}"
    df.drop(col).write.mode("overwrite").parquet(part)


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str], partition_col: str) -> None:
    """Upsert ``updates`` into the table at ``path``: per key the row with the
    greatest ``order`` tuple survives.

    Only the partitions the batch touches are read and rewritten: the merged
    rows are staged, then written over those partitions with dynamic
    partition overwrite.  Applying the same batch again changes nothing.
    """
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    touched = updates.select(partition_col).distinct()
    if path_exists(spark, path):
        current = spark.read.parquet(path).join(F.broadcast(touched), partition_col, "left_semi")
        merged = current.unionByName(updates.select(*current.columns))
    else:
        merged = updates
    cols = list(updates.columns)
    best = latest_per_key(merged.select(*cols), list(keys), list(order))
    best.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    (spark.read.parquet(staging).select(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    _delete_own(spark, staging)


def guarded_publish(spark: SparkSession, df: DataFrame, target: str, min_rows: int) -> int:
    """Publish ``df`` as ``target`` only when it has more than ``min_rows`` rows.

    The rows are written once, to a folder of their own beside ``target``, and
    counted from the Parquet footers.  ``target`` lists the publications; a line
    added there makes the new one current for ``read_published``.  Too small an
    output is removed again.  Earlier publications stay, so whoever reads one
    is not disturbed.  Returns the row count."""
    version = uuid.uuid4().hex
    path = f"{target.rstrip('/')}-{version}"
    df.write.mode("errorifexists").parquet(path)
    n = spark.read.parquet(path).count()
    if n > min_rows:
        line = spark.createDataFrame([(version, n, time.time_ns())], "version string, n_rows long, published_ns long")
        line.coalesce(1).write.mode("append").parquet(target)
    else:
        _delete_own(spark, path)
    return n


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The current publication of ``target``."""
    newest = spark.read.parquet(target).agg(F.max_by("version", "published_ns")).first()[0]
    return spark.read.parquet(f"{target.rstrip('/')}-{newest}")


def write_csv_gzip(df: DataFrame, path: str) -> None:
    """Compressed CSV with a header line."""
    df.write.mode("overwrite").option("header", True).option("compression", "gzip").csv(path)
