"""Exact order statistics computed with a distributed sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telpulse.operators.joins import sized
from telpulse.operators.ranking import global_cumsum
from telpulse.session import checkpointed


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``group``.

    The value at probability p sits at 0-based position p × (n − 1) of the
    ascending values; between two order statistics it is interpolated.
    Rows are counted per distinct value first, so a value that very many rows
    share is one row of the running total that finds the positions.
    Returns (group, prob, value, n).
    """
    # ``group`` may have any name, so it gets one of its own until the end.
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = checkpointed(global_cumsum(counts, [F.col("_g").asc_nulls_first(), F.col("_v").asc()], "_c", "_cum"))
    bounds = ranked.groupBy(F.col("_g").alias("_of")).agg(F.min(F.col("_cum") - F.col("_c")).alias("_before"), F.sum("_c").alias("n"))
    targets = (bounds.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
               .withColumn("_pos", F.col("prob") * (F.col("n") - 1)))
    at = F.col("_cum") - F.col("_before")
    got = (ranked.join(sized(targets), F.col("_g").eqNullSafe(F.col("_of"))).groupBy("_of", "prob", "n", "_pos")
           .agg(F.min(F.when(at > F.floor("_pos"), F.col("_v"))).alias("_lo"),
                F.min(F.when(at > F.ceil("_pos"), F.col("_v"))).alias("_hi")))
    part = F.col("_pos") - F.floor("_pos")
    return got.select(F.col("_of").alias(group), "prob", (F.col("_lo") + part * (F.col("_hi") - F.col("_lo"))).alias("value"), "n")
