"""What became of home security sales: payments, churn and use of the app.

Facts of an account are gathered into one short list per account (its billed
months, its active days), which every sale then reads from its own start date.
No fact is joined to every sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import trim_upper
from telpulse.operators.dedup import latest_per_key
from telpulse.plans.common import d
from telpulse.sources.tables import Tables

FIRST, LAST = d("2023-01-01"), d("2024-06-30")


def security_sales(items: DataFrame, since: dt.date = FIRST) -> DataFrame:
    """The first processed order of each home security instance activated from ``since`` on."""
    sold = items.where((F.col("prod_typ_cd") == "SHS") & (trim_upper("ord_act_typ_cd") == "ADD") & (F.col("ord_stat_cd") == "Processed")
                       & F.col("prod_instnc_id").isNotNull() & (F.col("actvn_ts") >= F.lit(since).cast("timestamp_ntz")))
    first = latest_per_key(sold.select("prod_instnc_id", "ord_ts", "ord_item_id", "ban", "sls_chnl_cd", "actvn_ts"),
                           ["prod_instnc_id"], ["ord_ts", "ord_item_id"], smallest=True)
    return first.select("prod_instnc_id", "ban", trim_upper("sls_chnl_cd").alias("sls_chnl_cd"),
                        F.to_date("ord_ts").alias("order_dt"), F.to_date("actvn_ts").alias("activation_dt"))


def with_payments(sales: DataFrame, payments: DataFrame, months: int = 4, first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """``sales`` with ``never_paid`` and ``paid_m1`` to ``paid_m<months>``: whether a
    bill of that calendar month after the activation was paid, at any time."""
    def number(c):
        return F.year(c) * 12 + F.month(c)
    paid = (payments.where((F.col("pymt_amt") > 0) & F.col("bill_dt").between(F.lit(first), F.lit(last)))
            .groupBy("ban").agg(F.collect_set(number("bill_dt")).alias("_paid")))
    return sales.join(paid, "ban", "left").select(
        *sales.columns, F.col("_paid").isNull().cast("int").alias("never_paid"),
        *[F.coalesce(F.array_contains("_paid", number("activation_dt") + m), F.lit(False)).cast("int").alias(f"paid_m{m}")
          for m in range(1, months + 1)])


def payment_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Whether new home security customers pay the bills of their first four months."""
    t = Tables(spark, root)
    return with_payments(security_sales(t.order_items), t.payments).select(
        "prod_instnc_id", "ban", "order_dt", "activation_dt", "never_paid", *[f"paid_m{m}" for m in range(1, 5)])


def rated_sales(sales: DataFrame, deactivations: DataFrame, records: DataFrame, last: dt.date = LAST, slow_days: int = 30) -> DataFrame:
    """Activation delay, churn dates and app logins of each sale up to ``last``."""
    def ended(flag):
        return F.min(F.when(F.col(flag) == 1, F.col("deact_dt")))
    churn = (deactivations.where(F.col("deact_dt") <= F.lit(last)).groupBy("prod_instnc_id")
             .agg(ended("vol").alias("vol_churn_dt"), ended("invol").alias("invol_churn_dt")))
    logins = (records.where((F.col("rec_knd_cd") == "ACTIVITY") & (F.col("login_cnt") > 0) & (F.to_date("start_ts") <= F.lit(last)))
              .groupBy("ban").agg(F.collect_set(F.to_date("start_ts")).alias("_days")))
    slow = F.datediff("activation_dt", "order_dt") > slow_days
    return sales.join(churn, "prod_instnc_id", "left").join(logins, "ban", "left").select(
        "prod_instnc_id", "ban", "sls_chnl_cd", "order_dt", "activation_dt",
        F.when(slow, f"Activated_{slow_days}days+").otherwise(f"Activated_within_{slow_days}days").alias("day_gap"),
        "vol_churn_dt", "invol_churn_dt",
        F.coalesce(F.size(F.filter("_days", lambda day: day >= F.col("activation_dt"))), F.lit(0)).cast("long").alias("login_days"),
        F.datediff(F.lit(last), "activation_dt").alias("potential_days"))


def sales_quality(spark: SparkSession, root: str) -> DataFrame:
    """Home security sales rated by activation, churn and use."""
    t = Tables(spark, root)
    return rated_sales(security_sales(t.order_items), t.deactivations, t.security_records)
