"""Home security: trouble incidents, app and arming habits, and the monthly
feature table of security accounts.

Activity days of one month are kept as a bit per day of the month, so distinct
days are counted in the same aggregation as everything else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import month_start, trim_upper
from telpulse.operators.sinks import replace_partition
from telpulse.plans.common import active_instances, d
from telpulse.plans.sales import security_sales, with_payments
from telpulse.session import scratch_path
from telpulse.sources.tables import Tables

#: Incident groups as stored, by the name of their columns.
GROUPS = {"central_station": "central station condition", "critical_system": "critical system issue",
          "engagement": "engagement issue", "system": "system condition"}


def midnight(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def incident_group() -> Column:
    return F.lower(F.trim("incident_grp_txt"))


def security_records_of(records: DataFrame, *kinds: str) -> DataFrame:
    """Records of some kinds, repeated ones once."""
    return records.where(F.col("rec_knd_cd").isin(*kinds)).dropDuplicates(["rec_id"])


def incident_months(records: DataFrame) -> DataFrame:
    """Closed incidents and their whole hours per (ban, month) and group, with
    the incidents of the month and the two before it.

    Times are summed before they are cut off to hours.  The three months are a
    range over month numbers, so months without incidents need no row."""
    closed = security_records_of(records, "INCIDENT").where(
        (F.col("closed_ind") == "Y") & F.col("end_ts").isNotNull() & incident_group().isin(*GROUPS.values()))
    lasted = F.greatest(F.col("end_ts") - F.col("start_ts"), F.expr("INTERVAL '0' DAY") + F.expr("INTERVAL '0' SECOND"))
    per = closed.groupBy("ban", month_start("start_ts").alias("month")).agg(
        *[F.count_if(incident_group() == text).alias(f"{name}_cnt") for name, text in GROUPS.items()],
        *[F.sum(F.when(incident_group() == text, lasted)).alias(f"_{name}") for name, text in GROUPS.items()])

    def hours(c: str) -> Column:
        return F.coalesce(F.extract(F.lit("DAY"), F.col(c)).cast("long") * 24 + F.extract(F.lit("HOUR"), F.col(c)), F.lit(0)).cast("long")
    number = F.year("month") * 12 + F.month("month")
    recent = Window.partitionBy("ban").orderBy(number).rangeBetween(-2, 0)
    counts = [f"{name}_cnt" for name in GROUPS]
    return per.select("ban", "month", *counts, *[hours(f"_{name}").alias(f"{name}_hours") for name in GROUPS],
                      F.sum(sum((F.col(c) for c in counts), F.lit(0))).over(recent).alias("total_3m"))


def incident_profile(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trouble incidents of every security account."""
    return incident_months(Tables(spark, root).security_records)


def share_of_days(account: Column, feed: Column) -> Column:
    """100 × the account's days / the days on which any account was active; 0 if none."""
    return F.coalesce(100.0 * F.bit_count(account) / F.nullif(F.bit_count(feed), F.lit(0)), F.lit(0.0))


def engagement_segment(practices: Column, login: Column, arming: Column) -> Column:
    """How an account uses its system; the first rule that holds decides."""
    return (F.when((practices >= 5) & (login >= 50) & (arming >= 50), "Heavy_User")
            .when((login >= 50) & (arming < 50), "Home_automation_Savvy")
            .when((arming >= 50) & (login < 50), "Old_Fashion")
            .when((login == 0) & (arming == 0), "Disengaged").otherwise("Moderate_Users"))


def security_features(accounts: DataFrame, records: DataFrame, month: dt.date) -> DataFrame:
    """One row per account with its state at the end of ``month``, its habits
    in that month and its incidents of the three months before.

    Devices and rules that exist at the month's end are those that started and
    did not end before it."""
    end = (month.replace(day=1) + dt.timedelta(32)).replace(day=1)
    before = F.add_months(F.lit(month), -3).cast("timestamp_ntz")
    r = security_records_of(records, "CHECK", "ACTIVITY", "DEVICE", "RULE", "INCIDENT").where(F.col("start_ts") < midnight(end))
    kind = F.col("rec_knd_cd")
    exists = F.col("end_ts").isNull() | (F.col("end_ts") >= midnight(end))
    recent = (kind == "ACTIVITY") & (F.col("start_ts") >= midnight(month))
    incident = (kind == "INCIDENT") & (F.col("closed_ind") == "Y") & (F.col("start_ts") >= before) & (F.col("start_ts") < midnight(month))
    day = F.expr("shiftleft(1, dayofmonth(start_ts) - 1)")
    latest = [F.max(F.when((kind == "CHECK") & (F.col("practice_no") == n), F.struct("start_ts", "rec_id", "passed"))).alias(f"_p{n}")
              for n in range(1, 7)]
    per = r.groupBy("ban").agg(
        *latest, F.bit_or(F.when(recent & (F.col("login_cnt") > 0), day)).alias("_login"),
        F.bit_or(F.when(recent & (F.col("arm_cnt") > 0), day)).alias("_arm"),
        F.count_if((kind == "DEVICE") & exists).alias("devices"), F.count_if((kind == "RULE") & exists & (F.col("enabled") == 1)).alias("rules"),
        *[F.count_if(incident & (incident_group() == text)).alias(text.replace(" ", "_")) for text in GROUPS.values()])
    feed = per.agg(F.struct(F.bit_or("_login").alias("login"), F.bit_or("_arm").alias("arm")).alias("_feed"))
    passed = sum((F.when(F.col(f"_p{n}.passed") == 1, 1).otherwise(0) for n in range(1, 7)), F.lit(0))
    counts = ["devices", "rules", *[text.replace(" ", "_") for text in GROUPS.values()]]
    out = accounts.join(per, "ban", "left").withColumn("_feed", feed.scalar()).select(
        "ban", passed.cast("int").alias("practices"), share_of_days(F.col("_login"), F.col("_feed.login")).alias("login_consistency"),
        share_of_days(F.col("_arm"), F.col("_feed.arm")).alias("arming_consistency"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])
    return out.withColumn("segment", engagement_segment(F.col("practices"), F.col("login_consistency"), F.col("arming_consistency")))


def security_feature_store(spark: SparkSession, root: str, table: str | None = None, month: dt.date = d("2024-05-01")) -> DataFrame:
    """Build one month of security features and put it into the feature table,
    which is partitioned by month.  Running a month again replaces its rows."""
    t = Tables(spark, root)
    held = active_instances(t.product_instances.where(F.col("snap_dt") == F.lit(month))).where(F.col("product") == "SHS")
    rows = security_features(held.select("ban").distinct(), t.security_records, month)
    table = table or scratch_path(spark, "security_features")
    replace_partition(rows.withColumn("month", F.lit(month)), table, "month", month.isoformat())
    return spark.read.parquet(f"{table.rstrip('/')}/month={month.isoformat()}")


def incident_churn(spark: SparkSession, root: str, snap: dt.date = d("2024-03-01"), first: dt.date = d("2024-01-01"),
                   last: dt.date = d("2024-06-30")) -> DataFrame:
    """Churn of security accounts by the kind of incident they had, next to those without.

    Incidents count from ``first`` to the end of the snapshot's month, and
    churn from then to ``last``."""
    t = Tables(spark, root)
    after = (snap.replace(day=1) + dt.timedelta(32)).replace(day=1)
    shs = t.product_instances.where(trim_upper("prod_typ_cd") == "SHS")
    base = shs.where((F.col("snap_dt") == F.lit(snap)) & (trim_upper("stat_cd") == "A")).select("ban", "prod_instnc_id").distinct()
    ended = (t.deactivations.select("prod_instnc_id", F.col("deact_dt").alias("day"))
             .unionByName(t.product_instances.where(trim_upper("stat_cd") == "C").select("prod_instnc_id", F.col("stat_dt").alias("day")))
             .where(F.col("day").between(F.lit(after), F.lit(last))).select("prod_instnc_id").distinct().withColumn("_ended", F.lit(1)))
    accounts = base.join(ended, "prod_instnc_id", "left").groupBy("ban").agg(F.count("_ended").alias("_ended"))
    group = F.coalesce(F.nullif(incident_group(), F.lit("")), F.lit("unknown"))
    incidents = (security_records_of(t.security_records, "INCIDENT")
                 .where((F.col("start_ts") >= midnight(first)) & (F.col("start_ts") < midnight(after)))
                 .groupBy("ban", group.alias("incident_grp")).agg(F.count("*").alias("_n")))
    per = accounts.join(incidents, "ban", "left").groupBy(F.coalesce("incident_grp", F.lit("none")).alias("incident_grp")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("incidents"), F.count("*").alias("accounts"), F.count_if(F.col("_ended") > 0).alias("churned"))
    return per.withColumn("churn_rate", 100.0 * F.col("churned") / F.col("accounts"))


def never_pay_usage(spark: SparkSession, root: str, months: tuple[dt.date, ...] = (d("2024-04-01"), d("2024-05-01"), d("2024-06-01"))) -> DataFrame:
    """App and arming habits of accounts that never paid a bill, next to those that did, by month.

    An account belongs to the months that begin after its activation."""
    t = Tables(spark, root)
    accounts = (with_payments(security_sales(t.order_items), t.payments).groupBy("ban", "never_paid")
                .agg(F.min("activation_dt").alias("_since"))
                .withColumn("month", F.explode(F.array(*[F.lit(m) for m in months]))).where(F.col("_since") < F.col("month")))
    day = F.expr("shiftleft(1, dayofmonth(start_ts) - 1)")
    days = (t.security_records.where((F.col("rec_knd_cd") == "ACTIVITY") & month_start("start_ts").isin(*months))
            .groupBy("ban", month_start("start_ts").alias("month"))
            .agg(F.bit_or(F.when(F.col("login_cnt") > 0, day)).alias("_login"), F.bit_or(F.when(F.col("arm_cnt") > 0, day)).alias("_arm")))
    feed = days.groupBy("month").agg(F.bit_or("_login").alias("_login_all"), F.bit_or("_arm").alias("_arm_all"))
    habits = (accounts.join(days, ["ban", "month"], "left").join(F.broadcast(feed), "month", "left")  # a row per month
              .withColumns({"_l": share_of_days(F.col("_login"), F.col("_login_all")), "_a": share_of_days(F.col("_arm"), F.col("_arm_all"))}))
    return habits.groupBy("never_paid", "month").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("_l") > 0).alias("users"),
        F.avg("_l").alias("login_consistency"), F.avg("_a").alias("arming_consistency"))
