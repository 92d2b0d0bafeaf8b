"""Billing features: reissue de-duplication, monthly statistics before a
reference date, monthly lags, last-bill breakdown and charge-type pivots.

The enterprise account with a large share of charge lines is handled by
aggregating per (account, month) or per bill before any join, so it becomes
a handful of rows early."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import code, trim_upper
from telpulse.operators.dedup import latest_per_key
from telpulse.plans.common import PRODUCT_TYPES, active_spine, d, latest_bills
from telpulse.sources.tables import Tables


def bill_dedup_reissued(spark: SparkSession, root: str) -> DataFrame:
    """One bill per (ban, bill_dt), the highest document id, with the number of versions."""
    return latest_bills(Tables(spark, root).bill_documents, count_as="n_versions")


def monthly_billed(bills: DataFrame) -> DataFrame:
    """Billed total per (ban, month) over de-duplicated bills, null totals ignored."""
    b = latest_bills(bills).where(F.col("tot_inv_amt").isNotNull())
    return (b.groupBy("ban", F.trunc("bill_dt", "month").alias("month"))
            .agg(F.sum("tot_inv_amt").cast("double").alias("subtotal")))


def billing_stats(spine: DataFrame, bills: DataFrame, months: int = 12) -> DataFrame:
    """Mean, sample stddev and last-month z-score of positive monthly
    subtotals in the ``months`` whole months before each ref_dt."""
    m = monthly_billed(bills).where(F.col("subtotal") > 0).withColumnRenamed("ban", "_b")
    cond = ((F.col("ban") == F.col("_b")) & (F.col("month") >= F.add_months(F.trunc("ref_dt", "month"), -months)) &
            (F.col("month") < F.trunc("ref_dt", "month")))
    j = spine.select("ban", "ref_dt").join(m, cond)
    agg = j.groupBy("ban", "ref_dt").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"), F.avg("subtotal").alias("bill_mean"),
        F.stddev_samp("subtotal").alias("bill_std"), F.max_by("subtotal", "month").alias("_last"))
    out = spine.select("ban", "ref_dt").join(agg, ["ban", "ref_dt"], "left")
    z = F.when(F.col("bill_std").isNotNull() & (F.col("bill_std") != 0),
               (F.col("_last") - F.col("bill_mean")) / F.col("bill_std"))
    return out.select("ban", "ref_dt", F.coalesce("n_months", F.lit(0)).cast("int").alias("n_months"),
                      "bill_mean", "bill_std", z.alias("last_z"))


def billing_stats_features(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month billing statistics for every active account-month."""
    t = Tables(spark, root)
    return billing_stats(active_spine(t.product_instances), t.bill_documents)


def monthly_lags(bills: DataFrame, as_of: dt.date, n: int = 6) -> DataFrame:
    """Largest bill total of each of the ``n`` calendar months before the
    as-of month, one zero-filled column per month."""
    start = F.add_months(F.trunc(F.lit(as_of), "month"), -n)
    b = bills.where((F.col("bill_dt") >= start) & (F.col("bill_dt") < F.trunc(F.lit(as_of), "month")))
    k = F.months_between(F.trunc(F.lit(as_of), "month"), F.trunc("bill_dt", "month")).cast("int")
    b = b.select("ban", k.alias("_k"), F.col("tot_inv_amt").cast("double").alias("_a"))
    return b.groupBy("ban").agg(
        *[F.coalesce(F.max(F.when(F.col("_k") == i, F.col("_a"))), F.lit(0.0)).alias(f"bill_m{i}")
          for i in range(1, n + 1)])


def monthly_bill_lags(spark: SparkSession, root: str) -> DataFrame:
    """Six monthly bill lags before 2024-06-01."""
    return monthly_lags(Tables(spark, root).bill_documents, d("2024-06-01"))


def last_bill_breakdown_of(bills: DataFrame, charges: DataFrame, as_of: dt.date) -> DataFrame:
    """Debit, credit, discount and net per product on each account's last
    bill in the year before ``as_of``."""
    start = F.add_months(F.lit(as_of), -12)
    b = bills.where((F.col("bill_dt") >= start) & (F.col("bill_dt") < F.lit(as_of)))
    last = latest_per_key(b.select("ban", "bill_dt", "bill_doc_id"), ["ban"], ["bill_dt", "bill_doc_id"])
    lines = charges.select("bill_doc_id", F.coalesce(trim_upper("srvc_resrc_typ_cd"), F.lit("UNKNOWN")).alias("product"),
                           trim_upper("chrg_typ_cd").alias("_t"), "net_chrg_amt")
    j = last.select("ban", "bill_doc_id").join(lines, "bill_doc_id")

    def part(kind):
        return F.coalesce(F.sum(F.when(F.col("_t") == kind, F.col("net_chrg_amt"))), F.lit(0)).cast("decimal(18,2)")
    out = j.groupBy("ban", "bill_doc_id", "product").agg(
        part("DBT").alias("debit_amt"), part("CRD").alias("credit_amt"), part("DSC").alias("discount_amt"),
        F.coalesce(F.sum("net_chrg_amt"), F.lit(0)).cast("decimal(18,2)").alias("net_amt"))
    deb = F.col("debit_amt").cast("double")
    raw = -F.col("discount_amt").cast("double") / F.when(deb != 0, deb).otherwise(F.lit(1.0))
    return out.withColumn("discount_pct", F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))


def last_bill_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Last-bill charge breakdown per account and product before 2024-06-01."""
    t = Tables(spark, root)
    return last_bill_breakdown_of(t.bill_documents, t.bill_charges, d("2024-06-01"))


def charge_pivot(charges: DataFrame, bills: DataFrame) -> DataFrame:
    """Per (ban, month) sums of debit, credit, discount and other lines.

    Lines are reduced per bill document first (partial aggregation), so the
    join to bills carries one row per document and charge type."""
    t = trim_upper("chrg_typ_cd")
    kind = F.when(t.isin("DBT", "CRD", "DSC"), t).otherwise(F.lit("OTHER"))
    per_doc = charges.groupBy("bill_doc_id", kind.alias("_k")).agg(
        F.sum("net_chrg_amt").alias("_amt"), F.count(F.lit(1)).alias("_n"))
    b = bills.select("bill_doc_id", "ban", F.trunc("bill_dt", "month").alias("month"))
    j = per_doc.join(b, "bill_doc_id")

    def part(k):
        return F.coalesce(F.sum(F.when(F.col("_k") == k, F.col("_amt"))), F.lit(0)).cast("decimal(28,2)")
    return j.groupBy("ban", "month").agg(
        part("DBT").alias("dbt_amt"), part("CRD").alias("crd_amt"), part("DSC").alias("dsc_amt"),
        part("OTHER").alias("other_amt"), F.sum("_n").cast("long").alias("n_lines"))


def charge_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly debit/credit/discount pivot of bill charges per account."""
    t = Tables(spark, root)
    return charge_pivot(t.bill_charges, t.bill_documents)


def recent_billed_months(bills: DataFrame, as_of: dt.date, n: int = 5, min_months: int = 2) -> DataFrame:
    """The ``n`` most recent billed months before the as-of month as
    columns (bill_1 the latest; months without a bill are skipped, not
    zero-filled), their count, and their mean when at least ``min_months``.

    Bills are first summed per (ban, month), so the window that orders an
    account's months holds at most one row per calendar month however many
    bills the account has."""
    m = monthly_billed(bills).where(F.col("month") < F.trunc(F.lit(as_of), "month"))
    w = Window.partitionBy("ban").orderBy(F.col("month").desc())
    r = m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    agg = r.groupBy("ban").agg(*[F.max(F.when(F.col("_rn") == i, F.col("subtotal"))).alias(f"bill_{i}")
                                 for i in range(1, n + 1)],
                               F.count(F.lit(1)).alias("n_months"), F.avg("subtotal").alias("_mean"))
    return agg.select("ban", *[f"bill_{i}" for i in range(1, n + 1)], "n_months",
                      F.when(F.col("n_months") >= min_months, F.col("_mean")).alias("recent_mean"))


def recent_bills(spark: SparkSession, root: str) -> DataFrame:
    """Last five billed months before 2024-06-01 per account."""
    return recent_billed_months(Tables(spark, root).bill_documents, d("2024-06-01"))


def product_revenue(spine: DataFrame, charges: DataFrame, bills: DataFrame, months: int = 12) -> DataFrame:
    """Per spine row and product type, the average monthly net charge over
    the billed months present in the ``months`` whole months before ref_dt
    (latest reissue of each bill; null when the product had no charge).

    Lines are summed per (bill, product) and then per (ban, month, product)
    before they meet the spine, so the lookback join carries at most one row
    per account, month and product."""
    per_doc = charges.groupBy("bill_doc_id", code("srvc_resrc_typ_cd").alias("product")).agg(
        F.sum("net_chrg_amt").alias("_amt"))
    b = latest_bills(bills).select("bill_doc_id", F.col("ban").alias("_b"), F.trunc("bill_dt", "month").alias("month"))
    monthly = (per_doc.join(b, "bill_doc_id").groupBy("_b", "month", "product")
               .agg(F.sum("_amt").cast("double").alias("_m")))
    ref_month = F.trunc("ref_dt", "month")
    keys = spine.select("ban", "ref_dt")
    j = keys.join(monthly, (F.col("ban") == F.col("_b")) & (F.col("month") < ref_month) &
                  (F.col("month") >= F.add_months(ref_month, -months)))
    agg = j.groupBy("ban", "ref_dt").agg(*[F.avg(F.when(F.col("product") == p, F.col("_m"))).alias(f"rev_{p.lower()}")
                                          for p in PRODUCT_TYPES])
    return keys.join(agg, ["ban", "ref_dt"], "left")


def product_revenue_average(spark: SparkSession, root: str) -> DataFrame:
    """Average monthly revenue per product type over the prior twelve months, per active account-month."""
    t = Tables(spark, root)
    return product_revenue(active_spine(t.product_instances), t.bill_charges, t.bill_documents)
