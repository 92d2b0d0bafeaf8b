"""Survivor selection per key without windows over hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_as: str | None = None, smallest: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``order`` tuple
    (the smallest with ``smallest=True``).

    This is a grouped ``max``/``min`` of a struct, so Spark combines it map-side
    and a key with millions of rows costs one partial aggregate per task
    instead of a sort of the whole group.  ``order`` must end in a column that
    makes the tuple unique within a key for the result to be deterministic.
    Nulls in ``order`` compare lowest.  ``count_as`` adds the number of rows
    that shared the key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    pick = F.min(packed) if smallest else F.max(packed)
    aggs = [pick.alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{c}").alias(c) for c in list(order) + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*[c for c in df.columns] + ([count_as] if count_as else []))
