"""Which consumer accounts will call the retention desk next month.

The model learns from one month's calls and is judged on the next month's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import trim_upper
from telpulse.operators.joins import join_valid_at, lookback_filter
from telpulse.operators.ranking import global_tiles
from telpulse.operators.sinks import write_table
from telpulse.plans.billing import billing_stats
from telpulse.plans.calls import call_stats
from telpulse.plans.common import active_instances, d
from telpulse.plans.features import (CATEGORICAL, browsing_family, call_recency_family, charge_family, holding_family,
                                     profile_family, web_family)
from telpulse.plans.labels import stratified_holdout
from telpulse.plans.models import save_model, score, train_churn_model
from telpulse.session import checkpointed, scratch_path
from telpulse.sources.tables import Tables

HOME_SERVICES = ("HSIA", "TTV", "SHS", "SING")
RETENTION_REASONS = ("CANCEL SERVICE", "CONTRACT RENEWAL")
MODEL = "retention_calls"


def retention_calls(calls: DataFrame) -> DataFrame:
    """Distinct days on which an account called the retention desk."""
    wanted = trim_upper("call_rsn_txt").isin(*RETENTION_REASONS) & F.col("ban").isNotNull()
    return calls.where(wanted).select("ban", "part_dt").distinct()


def consumer_accounts(pi: DataFrame, ba: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(ban, ref_dt) of residential accounts with an active home service on each date."""
    active = active_instances(pi).where(F.col("snap_dt").isin(dates) & F.col("product").isin(*HOME_SERVICES))
    keys = active.select("ban", F.col("snap_dt").alias("ref_dt")).distinct()
    versions = ba.select("ban", "acct_ver_id", "eff_start_ts", "eff_end_ts", "acct_typ_cd")
    valid = join_valid_at(keys, versions, "ban", "ref_dt", "eff_start_ts", "eff_end_ts", ["eff_start_ts", "acct_ver_id"])
    return valid.where(F.col("acct_typ_cd") == "RES").select("ban", "ref_dt")


def with_outcome(keys: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the account calls the retention desk in ref_dt's month."""
    callers = (retention_calls(calls).select("ban", F.trunc("part_dt", "month").alias("ref_dt")).distinct()
               .withColumn("label", F.lit(1)))
    return keys.join(callers, ["ban", "ref_dt"], "left").withColumn("label", F.coalesce("label", F.lit(0)))


def earlier_retention_calls(keys: DataFrame, calls: DataFrame, days: int = 365) -> DataFrame:
    """Days with a retention call in the ``days`` days before ref_dt."""
    past = retention_calls(calls).withColumnRenamed("ban", "_b")
    near = keys.join(past, (F.col("ban") == F.col("_b")) & lookback_filter("ref_dt", "part_dt", days))
    return near.groupBy("ban", "ref_dt").agg(F.count(F.lit(1)).alias("retention_days"))


def call_features(keys: DataFrame, t: Tables) -> DataFrame:
    """Bills, discounts, calls, web visits and codes from before ref_dt, and
    the products on ref_dt's own snapshot."""
    # Holdings come from the snapshot of the month before the date asked for.
    holdings = (holding_family(keys.withColumn("ref_dt", F.add_months("ref_dt", 1)), t.product_instances)
                .withColumn("ref_dt", F.add_months("ref_dt", -1)))
    families = [billing_stats(keys, t.bill_documents).drop("last_z"), charge_family(keys, t.bill_charges, t.bill_documents),
                call_stats(keys, t.call_sessions), call_recency_family(keys, t.call_sessions),
                earlier_retention_calls(keys, t.call_sessions), web_family(keys, t.web_hits),
                browsing_family(keys, t.web_hits), holdings, profile_family(keys, t.billing_accounts)]
    out = keys
    for family in families:
        out = out.join(family, ["ban", "ref_dt"], "left")
    counts = ["call_days", "retention_days", "cancel_hits_3m", "billing_hits_3m", "offer_hits_3m"]
    return out.fillna(0, subset=counts).fillna("UNKNOWN", subset=list(CATEGORICAL))


def decile_lift(scored: DataFrame) -> DataFrame:
    """Mean score, actual rate and lift over the overall rate of each decile."""
    overall = scored.agg(F.avg("target").alias("rate"))
    per = scored.groupBy("decile").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                                       F.avg("target").alias("actual_rate"))
    return per.withColumn("lift", F.try_divide("actual_rate", overall.scalar()))


def retention_call_model(spark: SparkSession, root: str, lift_table: str | None = None,
                         train_dt: dt.date = d("2024-04-01"), test_dt: dt.date = d("2024-05-01")) -> DataFrame:
    """Learn from the accounts of ``train_dt`` and score those of ``test_dt``.

    A fifth of the training accounts, alike in target, decides when boosting
    stops.  The model is saved; ``lift_table`` receives the lift per decile of
    the scored accounts."""
    t = Tables(spark, root)
    keys = checkpointed(consumer_accounts(t.product_instances, t.billing_accounts, [train_dt, test_dt]))
    labelled = checkpointed(with_outcome(keys, t.call_sessions))
    parts = stratified_holdout(labelled.where(F.col("ref_dt") == F.lit(train_dt))).select(
        "ban", "ref_dt", "label", F.when(F.col("part") == "holdout", "validation").otherwise("train").alias("split_type"))
    rows = parts.unionByName(labelled.where(F.col("ref_dt") == F.lit(test_dt)).withColumn("split_type", F.lit("test")))
    path = scratch_path(spark, "retention-features")
    write_table(rows.join(call_features(keys, t), ["ban", "ref_dt"]), path, partition_by=["split_type"])
    table = spark.read.parquet(path)
    model, names = train_churn_model(spark, table, max_depth=3, min_leaf=20)  # callers are few
    save_model(spark, model, names, name=MODEL, source=root)
    scored = score(model, table.where(F.col("split_type") == "test")).select("ban", F.col("label").alias("target"), "score")
    ranked = global_tiles(scored, [F.col("score").desc(), F.col("ban")], 10, "decile")
    write_table(decile_lift(ranked), lift_table or scratch_path(spark, "retention-lift"))
    return ranked.select("ban", "target", "score", "decile")
