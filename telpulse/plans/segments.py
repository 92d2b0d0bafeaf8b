"""Segment analysis: churn and charge by province and credit risk, and
monthly-charge band migration between consecutive snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import code_or_unknown, trim_upper
from telpulse.plans.common import active_instances, churn_labels, complete_snapshot, d, latest_bills, version_asof
from telpulse.sources.tables import Tables


def rates_by_segment(pi: DataFrame, ba: DataFrame, deacts: DataFrame, snap_dt: dt.date,
                     churn_end: dt.date) -> DataFrame:
    """Customers, share, churners, churn rate and mean charge per (province, risk)."""
    base = (active_instances(pi).where(F.col("snap_dt") == F.lit(snap_dt))
            .groupBy("ban").agg(F.sum("mthly_chrg_amt").alias("_charge"))
            .withColumn("ref_dt", F.lit(snap_dt)))
    seg = version_asof(base, ba).select(
        "ban", "_charge", code_or_unknown("province").alias("province"), code_or_unknown("cr_risk_txt").alias("risk"))
    churned = churn_labels(deacts, snap_dt, churn_end).withColumn("_c", F.lit(1))
    per = seg.join(churned, "ban", "left").groupBy("province", "risk").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_c").alias("churned"), F.avg("_charge").alias("mean_charge"))
    total = F.sum("customers").over(Window.partitionBy())
    return per.select("province", "risk", "customers", (F.col("customers") / total).alias("share"), "churned",
                      (F.col("churned") / F.col("customers")).alias("churn_rate"), "mean_charge")


def segment_rates(spark: SparkSession, root: str) -> DataFrame:
    """April 2024 base by province and credit risk with April-June churn."""
    t = Tables(spark, root)
    return rates_by_segment(t.product_instances, t.billing_accounts, t.deactivations,
                            d("2024-04-01"), d("2024-06-30"))


def charge_band(total):
    return F.when(total < 60, "low").when(total < 150, "mid").otherwise("high")


def band_migration(pi: DataFrame) -> DataFrame:
    """Accounts moving between charge bands from each snapshot to the next."""
    bands = (active_instances(pi).groupBy("ban", "snap_dt").agg(F.sum("mthly_chrg_amt").alias("_t"))
             .withColumn("band", charge_band(F.col("_t"))))
    dates = pi.select("snap_dt").distinct()
    nxt = dates.withColumn("_next", F.lead("snap_dt").over(Window.orderBy("snap_dt"))).where(F.col("_next").isNotNull())
    a = bands.join(F.broadcast(nxt), "snap_dt").select("ban", "snap_dt", "_next", F.col("band").alias("band_from"))
    b = bands.select("ban", F.col("snap_dt").alias("_next"), F.col("band").alias("band_to"))
    return a.join(b, ["ban", "_next"]).groupBy("snap_dt", "band_from", "band_to").agg(F.count(F.lit(1)).alias("n"))


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Monthly-charge band migration between consecutive snapshots."""
    return band_migration(Tables(spark, root).product_instances)


def month_panel(pi: DataFrame, bills: DataFrame, cohort_dt: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """One row per cohort account and month from ``first`` to ``last``.

    The cohort is the accounts active on ``cohort_dt``.  Each account's month
    series comes from a generator (no join), then the per-month holdings and
    the latest-reissue bills, both pre-aggregated to (ban, month), are
    left-joined on that key, so a month without data still has its row."""
    act = active_instances(pi).where(F.col("snap_dt").between(F.lit(first), F.lit(last)))
    cohort = act.where(F.col("snap_dt") == F.lit(cohort_dt)).select("ban").distinct()
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = cohort.select("ban", F.explode(months).alias("month"))
    held = act.groupBy("ban", F.col("snap_dt").alias("month")).agg(
        F.countDistinct("prod_instnc_id").alias("_n"))
    end = F.last_day(F.lit(last))
    billed = (latest_bills(bills.where(F.col("bill_dt").between(F.lit(first), end)))
              .groupBy("ban", F.trunc("bill_dt", "month").alias("month"))
              .agg(F.sum(F.col("tot_inv_amt").cast("double")).alias("_amt"), F.count(F.lit(1)).alias("_bills")))
    out = grid.join(held, ["ban", "month"], "left").join(billed, ["ban", "month"], "left")
    return out.select(
        "ban", "month",
        F.when(F.col("_n").isNotNull(), 1).otherwise(0).alias("present"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_products"),
        F.coalesce(F.col("_amt"), F.lit(0.0)).alias("billed"),
        F.when(F.col("_bills") > 0, 1).otherwise(0).alias("billed_flag"))


def monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 active cohort followed monthly through June 2024."""
    t = Tables(spark, root)
    return month_panel(t.product_instances, t.bill_documents, d("2024-01-01"), d("2024-01-01"), d("2024-06-01"))


def movement(pi: DataFrame) -> DataFrame:
    """Opening base, gained, returned and lost accounts and closing base per
    product and snapshot, up to the newest complete one; 'ALL' is any product.

    An account's snapshots with a product are looked at in order: one without
    the snapshot before it is a gain or a return, one without the snapshot
    after it a loss there.  Each holding adds to its own snapshot and to the
    next, and no snapshot is joined to another."""
    dates = pi.select("snap_dt").distinct().where(F.col("snap_dt") <= complete_snapshot(pi).select("snap_dt").scalar())
    number = dates.withColumn("_k", F.row_number().over(Window.orderBy("snap_dt")))  # a row per month
    product = F.explode(F.array(trim_upper("prod_typ_cd"), F.lit("ALL")))
    held = (pi.where(trim_upper("stat_cd").isin("A", "S")).join(F.broadcast(number), "snap_dt")
            .select("ban", product.alias("product"), "_k").where(F.col("product").isNotNull()).distinct())
    order = Window.partitionBy("ban", "product").orderBy("_k")
    before, after = F.lag("_k").over(order), F.lead("_k").over(order)
    steps = held.select("product", "_k", before.alias("_before"), after.alias("_after"))
    now = F.struct(F.col("_k").alias("_k"), F.lit(0).alias("opening"), F.col("_before").isNull().cast("int").alias("gained"),
                   (F.col("_before") < F.col("_k") - 1).cast("int").alias("returned"), F.lit(0).alias("lost"), F.lit(1).alias("closing"))
    then = F.struct((F.col("_k") + 1).alias("_k"), F.lit(1).alias("opening"), F.lit(0).alias("gained"), F.lit(0).alias("returned"),
                    (~F.col("_after").eqNullSafe(F.col("_k") + 1)).cast("int").alias("lost"), F.lit(0).alias("closing"))
    counts = ("opening", "gained", "returned", "lost", "closing")
    sums = (steps.select("product", F.explode(F.array(now, then)).alias("_s")).groupBy("product", "_s._k")
            .agg(*[F.sum(F.coalesce(f"_s.{c}", F.lit(0))).alias(c) for c in counts]))
    # A product given up by everybody keeps its row on later snapshots.
    known = sums.groupBy("product").agg(F.min("_k").alias("_first"))
    last = number.agg(F.max("_k")).scalar()
    rows = known.select("product", F.explode(F.sequence(F.col("_first"), F.greatest(last, F.col("_first")))).alias("_k")).join(F.broadcast(number.where("_k > 1")), "_k")
    return rows.join(sums, ["product", "_k"], "left").select("snap_dt", "product", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def subscriber_movement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly change in subscribers per product."""
    return movement(Tables(spark, root).product_instances)
