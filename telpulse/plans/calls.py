"""Call-centre features: duration parsing, lookback statistics, reason
frequencies, recency/frequency and the recent-caller exclusion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import kv_bad_entries, kv_double, kv_long_or_zero, normalize_text
from telpulse.operators.joins import lookback_filter
from telpulse.plans.common import active_bans, active_spine, d
from telpulse.sources.tables import Tables


SESSION_COLUMNS = ("sess_id", "ban", "part_dt", "start_ts", "durtn_kv", "emp_id_cnt", "escaln_cnt", "call_rsn_txt")


def unique_sessions(calls: DataFrame) -> DataFrame:
    """Distinct session rows over every column but the free-text agent note.

    Redelivered sessions are copies; projecting before the distinct keeps
    notes of up to thousands of characters out of the shuffle."""
    return calls.select(*SESSION_COLUMNS).distinct()


def parse_durations(calls: DataFrame) -> DataFrame:
    """Talk, hold and wrap seconds of each distinct session row."""
    c = unique_sessions(calls)
    return c.select("sess_id", "ban", "part_dt",
                    kv_long_or_zero("durtn_kv", "talk_sec").alias("talk_sec"),
                    kv_long_or_zero("durtn_kv", "hold_sec").alias("hold_sec"),
                    kv_long_or_zero("durtn_kv", "wrap_sec").alias("wrap_sec"),
                    kv_bad_entries("durtn_kv").alias("bad_entries"))


def call_duration_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed duration entries of every call session."""
    return parse_durations(Tables(spark, root).call_sessions)


def call_stats(spine: DataFrame, calls: DataFrame, days: int = 180) -> DataFrame:
    """Sessions, talk and hold statistics, agents and escalations in the
    ``days`` days before each ref_dt (the reference day excluded)."""
    c = (unique_sessions(calls.where(F.col("ban").isNotNull()))
         .select(F.col("ban").alias("_b"), "part_dt", "sess_id", "emp_id_cnt", "escaln_cnt",
                 kv_double("durtn_kv", "talk_sec").alias("_talk"), kv_double("durtn_kv", "hold_sec").alias("_hold")))
    s = spine.select("ban", "ref_dt")
    j = s.join(c, (F.col("ban") == F.col("_b")) & lookback_filter("ref_dt", "part_dt", days))
    agg = j.groupBy("ban", "ref_dt").agg(
        F.countDistinct("sess_id").alias("n_sessions"), F.avg("_talk").alias("talk_mean"),
        F.stddev_samp("_talk").alias("talk_std"), F.sum("_talk").alias("talk_sum"), F.max("_talk").alias("talk_max"),
        F.avg("_hold").alias("hold_mean"), F.sum("_hold").alias("hold_sum"),
        F.max("emp_id_cnt").alias("agents_max"), F.sum("escaln_cnt").cast("long").alias("escalations"),
        F.lit(True).alias("_any"))
    out = s.join(agg, ["ban", "ref_dt"], "left")
    none = F.col("_any").isNull()

    def zero_if_none(c, zero):
        return F.when(none, F.lit(zero)).otherwise(F.col(c))
    return out.select(
        "ban", "ref_dt", zero_if_none("n_sessions", 0).cast("long").alias("n_sessions"),
        "talk_mean", "talk_std", zero_if_none("talk_sum", 0.0).cast("double").alias("talk_sum"), "talk_max",
        "hold_mean", zero_if_none("hold_sum", 0.0).cast("double").alias("hold_sum"),
        F.col("agents_max").cast("int").alias("agents_max"),
        zero_if_none("escalations", 0).cast("long").alias("escalations"))


def call_lookback_features(spark: SparkSession, root: str) -> DataFrame:
    """180-day call features for every active account-month."""
    t = Tables(spark, root)
    return call_stats(active_spine(t.product_instances), t.call_sessions)


def reason_counts(calls: DataFrame) -> DataFrame:
    """Frequency and share of each normalised call reason."""
    c = unique_sessions(calls).select(F.coalesce(normalize_text("call_rsn_txt"), F.lit("unknown")).alias("reason"))
    per = c.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    total = c.agg(F.count(F.lit(1)).alias("_t"))
    return per.select("reason", "n", (F.col("n") / total.scalar()).alias("share"))


def call_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised call reason frequencies."""
    return reason_counts(Tables(spark, root).call_sessions)


def recency_frequency(accounts: DataFrame, calls: DataFrame, as_of: dt.date, years: int = 3) -> DataFrame:
    """Distinct call days in the ``years`` years before ``as_of``, days since
    the last call and a has-called flag, per account."""
    start = dt.date(as_of.year - years, as_of.month, as_of.day)
    c = calls.where((F.col("part_dt") >= F.lit(start)) & (F.col("part_dt") < F.lit(as_of)) & F.col("ban").isNotNull())
    per = c.groupBy("ban").agg(F.countDistinct("part_dt").alias("call_days"), F.max("part_dt").alias("_last"))
    out = accounts.join(per, "ban", "left")
    return out.select("ban", F.coalesce("call_days", F.lit(0)).cast("long").alias("call_days"),
                      F.datediff(F.lit(as_of), F.col("_last")).alias("days_since_last"),
                      F.when(F.col("_last").isNotNull(), 1).otherwise(0).alias("has_called"))


def call_recency_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Call recency and frequency of every account as of 2024-07-01."""
    t = Tables(spark, root)
    accounts = t.billing_accounts.where(F.col("ban").isNotNull()).select("ban").distinct()
    return recency_frequency(accounts, t.call_sessions, d("2024-07-01"))


def exclude_callers(audience: DataFrame, calls: DataFrame, start: dt.date, end: dt.date,
                    words=("cancel", "move")) -> DataFrame:
    """Audience minus accounts that called about any of ``words`` in [start, end].

    An anti join, so calls without an account exclude no one."""
    reason = normalize_text("call_rsn_txt")
    hit = None
    for w in words:
        cond = reason.contains(w)
        hit = cond if hit is None else (hit | cond)
    excl = calls.where(F.col("part_dt").between(F.lit(start), F.lit(end)) & hit).select("ban")
    return audience.join(excl, "ban", "left_anti")


def exclude_recent_callers(spark: SparkSession, root: str) -> DataFrame:
    """May 2024 renewal audience without recent cancel/move callers."""
    t = Tables(spark, root)
    audience = active_bans(t.product_instances, d("2024-05-01"))
    return exclude_callers(audience, t.call_sessions, d("2024-05-01"), d("2024-05-30"))
