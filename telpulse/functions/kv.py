"""Lookups in key/value entry arrays such as call duration entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kv_value(entries, key: str) -> Column:
    """Value of the first entry whose key equals ``key`` exactly; null when missing."""
    return F.get(F.filter(_col(entries), lambda e: e["key"] == F.lit(key)), 0)["value"]


def _whole_number(v: Column) -> Column:
    return F.when(F.trim(v).rlike(r"^[+-]?[0-9]+$"), F.trim(v).try_cast("long"))


def kv_long_or_zero(entries, key: str) -> Column:
    """Whole-number value under ``key``; 0 when missing, empty or not a number."""
    return F.coalesce(_whole_number(kv_value(entries, key)), F.lit(0).cast("long"))


def kv_double(entries, key: str) -> Column:
    """Numeric value under ``key``; null when missing or unparsable."""
    return F.trim(kv_value(entries, key)).try_cast("double")


def kv_bad_entries(entries) -> Column:
    """Number of entries whose value is not a whole number."""
    return F.size(F.filter(_col(entries), lambda e: _whole_number(e["value"]).isNull())).cast("int")
