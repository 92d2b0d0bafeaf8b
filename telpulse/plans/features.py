"""Point-in-time feature families for the churn spine.

Every family looks only at facts dated before each row's ref_dt: bills and
charges of earlier months, calls and web hits before the reference day, the
product snapshot of the previous month and the account version valid the
day before.  Families aggregate to one row per (ban, ref_dt) before they are
left-joined, so the assembled table keeps exactly the spine's rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import code_or_unknown, contract_end_date
from telpulse.plans.billing import billing_stats, charge_pivot
from telpulse.plans.calls import call_stats
from telpulse.plans.common import (PRODUCT_TYPES, active_instances, active_spine, complete_snapshot, on_complete_snapshot,
                                   version_asof)
from telpulse.plans.products import product_mix
from telpulse.plans.web import trailing_counts, url_flags
from telpulse.session import checkpointed, scratch_path
from telpulse.sources.tables import Tables

CATEGORICAL = ("province", "cr_risk_txt", "ebill_ind", "lang_cd", "pay_mthd_cd")


def _keys(spine: DataFrame) -> DataFrame:
    return spine.select("ban", "ref_dt").distinct()


def join_families(rows: DataFrame, families: Sequence[DataFrame]) -> DataFrame:
    """Left-join feature families, each with one row per (ban, ref_dt).

    Families without text are stacked and merged by one aggregation.  Each is
    dealt out by keys in an order that its own steps do not use, which ends its
    stage: a task then holds the sorted rows of one family, never of all."""
    keys = ["ban", "ref_dt"]
    stacked = [f for f in families if not any(c.dataType.typeName() == "string" for c in f.schema)]
    tall = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [f.repartition("ref_dt", "ban") for f in stacked])
    out = rows.join(tall.groupBy(*keys).agg(*[F.max(c).alias(c) for c in tall.columns if c not in keys]), keys, "left")
    for f in families:
        if not any(f is s for s in stacked):
            out = out.join(f, keys, "left")
    return out.select(*keys, *[c for df in (rows, *families) for c in df.columns if c not in keys])


def bill_lag_family(keys: DataFrame, bills: DataFrame, n: int = 3) -> DataFrame:
    """Largest bill of each of the ``n`` months before ref_dt."""
    b = bills.select(F.col("ban").alias("_b"), F.trunc("bill_dt", "month").alias("_m"),
                     F.col("tot_inv_amt").cast("double").alias("_a")).where(F.col("_a").isNotNull())
    per_month = b.groupBy("_b", "_m").agg(F.max("_a").alias("_a"))
    k = F.months_between(F.trunc("ref_dt", "month"), F.col("_m")).cast("int")
    j = keys.join(per_month, (F.col("ban") == F.col("_b")) & (F.col("_m") < F.trunc("ref_dt", "month")) &
                  (F.col("_m") >= F.add_months(F.trunc("ref_dt", "month"), -n)))
    return j.groupBy("ban", "ref_dt").agg(
        *[F.max(F.when(k == i, F.col("_a"))).alias(f"bill_lag_{i}") for i in range(1, n + 1)])


def charge_family(keys: DataFrame, charges: DataFrame, bills: DataFrame, months: int = 12) -> DataFrame:
    """Debit, credit and discount totals of the ``months`` months before
    ref_dt, and the discount share of debits clamped to 0..1."""
    m = charge_pivot(charges, bills).withColumnRenamed("ban", "_b")
    j = keys.join(m, (F.col("ban") == F.col("_b")) & (F.col("month") < F.trunc("ref_dt", "month")) &
                  (F.col("month") >= F.add_months(F.trunc("ref_dt", "month"), -months)))
    agg = j.groupBy("ban", "ref_dt").agg(F.sum(F.col("dbt_amt").cast("double")).alias("debit_12m"),
                                         F.sum(F.col("crd_amt").cast("double")).alias("credit_12m"),
                                         F.sum(F.col("dsc_amt").cast("double")).alias("discount_12m"))
    share = F.when(F.col("debit_12m") > 0, -F.col("discount_12m") / F.col("debit_12m"))
    return agg.withColumn("discount_share", F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))


def call_recency_family(keys: DataFrame, calls: DataFrame, years: int = 3) -> DataFrame:
    """Distinct call days and days since the last call before ref_dt."""
    c = calls.where(F.col("ban").isNotNull()).select(F.col("ban").alias("_b"), "part_dt").distinct()
    j = keys.join(c, (F.col("ban") == F.col("_b")) & (F.col("part_dt") < F.col("ref_dt")) &
                  (F.col("part_dt") >= F.add_months("ref_dt", -12 * years)))
    return j.groupBy("ban", "ref_dt").agg(F.count(F.lit(1)).alias("call_days"),
                                         F.datediff(F.first("ref_dt"), F.max("part_dt")).alias("days_since_call"))


def holding_family(keys: DataFrame, pi: DataFrame) -> DataFrame:
    """Products, speeds, charge, tenure and contract horizon on the snapshot
    of the month before ref_dt."""
    a = active_instances(pi).select(F.col("ban").alias("_b"), "snap_dt", "prod_instnc_id", "product", "speed_mbps",
                                    "mthly_chrg_amt", F.to_date("actvn_ts").alias("_act"),
                                    contract_end_date("cntrct_end_ts").alias("_end"))
    j = keys.join(a, (F.col("ban") == F.col("_b")) & (F.col("snap_dt") == F.add_months(F.trunc("ref_dt", "month"), -1)))
    return j.groupBy("ban", "ref_dt").agg(
        *[F.countDistinct(F.when(F.col("product") == p, F.col("prod_instnc_id"))).alias(f"prev_n_{p.lower()}")
          for p in PRODUCT_TYPES],
        F.countDistinct("prod_instnc_id").alias("prev_instances"),
        F.max("speed_mbps").cast("double").alias("prev_speed"),
        F.sum("mthly_chrg_amt").alias("prev_charge"),
        F.max(F.datediff(F.col("snap_dt"), F.col("_act"))).alias("tenure_days"),
        F.min(F.datediff(F.col("_end"), F.col("snap_dt"))).alias("days_to_end"))


def profile_family(keys: DataFrame, ba: DataFrame) -> DataFrame:
    """Account codes of the version valid the day before ref_dt."""
    k = keys.withColumn("_asof", F.date_sub("ref_dt", 1))
    v = version_asof(k, ba, ref_col="_asof")
    return v.select("ban", "ref_dt", *[code_or_unknown(c).alias(c) for c in CATEGORICAL])


def web_family(keys: DataFrame, hits: DataFrame) -> DataFrame:
    return trailing_counts(keys, hits)


def browsing_family(keys: DataFrame, hits: DataFrame, months: int = 3) -> DataFrame:
    """Cancel, billing and offer page hits of the ``months`` whole months
    before ref_dt, from the monthly URL-taxonomy counts."""
    m = url_flags(hits).withColumnRenamed("ban", "_b")
    ref_month = F.trunc("ref_dt", "month")
    j = keys.join(m, (F.col("ban") == F.col("_b")) & (F.col("month") < ref_month) &
                  (F.col("month") >= F.add_months(ref_month, -months)))
    return j.groupBy("ban", "ref_dt").agg(F.sum("cancel_hits").alias("cancel_hits_3m"),
                                         F.sum("billing_hits").alias("billing_hits_3m"),
                                         F.sum("offer_hits").alias("offer_hits_3m"))


def deactivation_family(keys: DataFrame, deacts: DataFrame, months: int = 12) -> DataFrame:
    """Earlier product deactivations of the account (voluntary and
    involuntary) dated in the ``months`` months before ref_dt."""
    dv = (deacts.where(F.col("deact_dt").isNotNull()).select("ban", "prod_instnc_id", "deact_dt", "vol", "invol")
          .distinct().withColumnRenamed("ban", "_b"))
    j = keys.join(dv, (F.col("ban") == F.col("_b")) & (F.col("deact_dt") < F.col("ref_dt")) &
                  (F.col("deact_dt") >= F.add_months("ref_dt", -months)))
    return j.groupBy("ban", "ref_dt").agg(F.sum(F.when(F.col("vol") == 1, 1).otherwise(0)).alias("prior_vol_deacts"),
                                         F.sum(F.when(F.col("invol") == 1, 1).otherwise(0)).alias("prior_invol_deacts"))


def assemble(spine: DataFrame, t: Tables, with_web: bool = False) -> DataFrame:
    """Left-join every family onto the spine; counts without facts become 0.

    Without web data there are eight families; ``with_web`` adds trailing
    web activity and page-type browsing."""
    keys = _keys(spine)
    fams = [billing_stats(keys, t.bill_documents).drop("last_z"), bill_lag_family(keys, t.bill_documents),
            charge_family(keys, t.bill_charges, t.bill_documents),
            call_stats(keys, t.call_sessions), call_recency_family(keys, t.call_sessions),
            holding_family(keys, t.product_instances), profile_family(keys, t.billing_accounts),
            deactivation_family(keys, t.deactivations)]
    zero = ["call_days", "prev_instances", "prior_vol_deacts", "prior_invol_deacts"]
    zero += [f"prev_n_{p.lower()}" for p in PRODUCT_TYPES]
    if with_web:
        fams += [web_family(keys, t.web_hits), browsing_family(keys, t.web_hits)]
        zero += ["cancel_hits_3m", "billing_hits_3m", "offer_hits_3m"]
    return join_families(spine, fams).fillna(0, subset=zero).fillna("UNKNOWN", subset=list(CATEGORICAL))


def align_features(df: DataFrame, required, keys=("ban", "ref_dt"), categorical=CATEGORICAL) -> DataFrame:
    """Exactly ``keys`` plus the ``required`` feature columns, in that order:
    missing numeric columns are added as 0, missing categorical ones as
    'UNKNOWN', and columns the model never saw are dropped.  One select."""
    have = set(df.columns)
    cols = [F.col(k) for k in keys]
    for c in required:
        if c in have:
            cols.append(F.col(c))
        elif c in categorical:
            cols.append(F.lit("UNKNOWN").alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    return df.select(*cols)


def numeric_features(df: DataFrame, exclude=()) -> list[str]:
    """Numeric feature columns of an assembled table, in a fixed order."""
    skip = {"ban", "ref_dt", "cust_id", "label", "label_dt", "split_type", *exclude}
    return [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.typeName() in ("double", "long", "integer", "decimal")]


def serving_features(t: Tables) -> DataFrame:
    """Codes, bills, calls, web visits and products of every active account on
    the newest complete snapshot, as of that date.

    Each family has a row for every account, whatever its facts."""
    snapshot = on_complete_snapshot(t.product_instances)
    spine = checkpointed(active_spine(snapshot))
    families = [
        version_asof(spine, t.billing_accounts).select("ban", "ref_dt", "cust_id", "province", "cr_risk_txt"),
        billing_stats(spine, t.bill_documents).select("ban", "ref_dt", "n_months", "bill_mean", "bill_std"),
        call_stats(spine, t.call_sessions).select("ban", "ref_dt", "n_sessions", "talk_mean"),
        trailing_counts(spine, t.web_hits).select("ban", "ref_dt", "hits_7", "hits_30", "hits_90"),
        product_mix(snapshot, t.billing_accounts).select("ban", "ref_dt", "n_products", "new_30d")]
    return join_families(spine, families)


def churn_serving_features(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Build the serving features and store them in the feature table, which is
    partitioned by mode and date.  Running it again replaces the serving rows
    of that date; other dates and training rows stay."""
    table = table or scratch_path(spark, "feature_table")
    rows = serving_features(Tables(spark, root)).withColumn("mode", F.lit("serving"))
    schema = rows.schema
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mode", "ref_dt").parquet(table)
    stored = spark.read.schema(schema).parquet(table).where(F.col("mode") == "serving")
    return stored.where(F.col("ref_dt") == complete_snapshot(Tables(spark, root).product_instances).select("snap_dt").scalar()).select(
        *[c for c in schema.names if c != "mode"])
