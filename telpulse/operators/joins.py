"""Point-in-time joins: the version valid on a date, and facts in a lookback window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_valid_at(spine: DataFrame, versions: DataFrame, key: str, ref_col: str,
                  start: str, end: str, prefer: Sequence[str], smallest: bool = False) -> DataFrame:
    """Left-join to each spine row the version of ``key`` valid on ``ref_col``.

    Valid means ``start <= ref <= end`` (both inclusive, the reference date
    taken at 00:00).  Where several versions are valid the one with the
    greatest ``prefer`` tuple wins (the smallest with ``smallest=True``).
    Versions per key are a short history, so each key's are gathered in one
    array; every spine row then picks its own from that array, and the spine is
    neither multiplied nor grouped.
    """
    rest = [c for c in versions.columns if c != key and c not in prefer]
    gathered = versions.groupBy(key).agg(F.collect_list(F.struct(*prefer, *rest)).alias("_versions"))
    ref_ts = F.col(ref_col).cast("timestamp_ntz")
    valid = F.filter("_versions", lambda v: (v[start] <= ref_ts) & (ref_ts <= v[end]))
    best = (F.array_min(valid) if smallest else F.array_max(valid)).alias("_best")
    kept = [key, ref_col, *[c for c in spine.columns if c not in (key, ref_col)]]
    return (spine.join(gathered, key, "left").select(*kept, best)
            .select(*kept, *[F.col(f"_best.{c}").alias(c) for c in versions.columns if c != key]))


def lookback_filter(ref_col: str, fact_col: str, days: int, include_ref: bool = False) -> Column:
    """Predicate: ``fact_col`` lies in the ``days`` days before ``ref_col``
    (the reference day excluded unless ``include_ref``)."""
    ref = F.col(ref_col)
    lo = F.date_sub(ref, days)
    if include_ref:
        return (F.col(fact_col) >= lo) & (F.col(fact_col) <= ref)
    return (F.col(fact_col) >= lo) & (F.col(fact_col) < ref)


def sized(df: DataFrame, most: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows.

    Larger tables are left to a shuffled join.  ``df`` is counted, so pass a
    checkpointed or cheap frame of a few narrow columns."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def match_any_key(rows: DataFrame, known: DataFrame, owner: str, keys: Mapping[str, Column]) -> DataFrame:
    """(owner, then 0 or 1 per key): by which of several keys an owner's rows
    agree with a row of ``known``.

    ``keys`` gives each key's expression over both tables; nulls match nothing.
    Each key has a join of its own, over distinct values: a join on "this or
    that key" would compare every row with every other."""
    found = None
    for name, key in keys.items():
        values = known.select(key.alias("_key")).where(F.col("_key").isNotNull()).distinct()
        hit = rows.select(owner, key.alias("_key")).distinct().join(values, "_key", "left_semi").select(owner, F.lit(name).alias("_by"))
        found = hit if found is None else found.unionByName(hit)
    flags = found.groupBy(owner).agg(*[F.max((F.col("_by") == name).cast("int")).alias(name) for name in keys])
    return (rows.select(owner).distinct().join(flags, owner, "left")
            .select(owner, *[F.coalesce(name, F.lit(0)).alias(name) for name in keys]))
