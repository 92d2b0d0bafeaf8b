"""Campaign measurement: funnels, first touch, control groups, retention,
revenue per account, renewals, pre/post comparison, risk overlap and the
agent follow-up list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import contract_end_date, trim_upper
from telpulse.plans.common import (active_bans, active_instances, campaign_arms, complete_snapshot, d, latest_bills,
                                   latest_scores, CHURN_MODEL)
from telpulse.sources.tables import Tables

CHANNELS = ("EMAIL", "SMS", "DIGITAL", "AGENT")
FUNNEL_FLAGS = {"opens": "opened", "clicks": "clicked", "soft_bounces": "soft_bounce",
                "hard_bounces": "hard_bounce", "unsubscribes": "unsubscribed", "conversions": "converted"}


def funnel(contacts: DataFrame, channel: str = "EMAIL") -> DataFrame:
    """Per (camp_cd, creative): recipients and accounts with each response flag.

    Flags are first folded per account (map-side combinable), so each count
    is a plain sum instead of one distinct count per measure.
    """
    c = contacts.where(F.col("channel_cd") == channel).withColumn("creative", trim_upper("creative_cd"))
    per_ban = c.groupBy("camp_cd", "creative", "ban").agg(
        *[F.max(F.coalesce(F.col(src), F.lit(0))).alias(name) for name, src in FUNNEL_FLAGS.items()])
    out = per_ban.groupBy("camp_cd", "creative").agg(
        F.count(F.lit(1)).alias("recipients"),
        *[F.sum(F.when(F.col(n) == 1, 1).otherwise(0)).cast("long").alias(n) for n in FUNNEL_FLAGS])
    return out.withColumn("open_rate", F.col("opens") / F.col("recipients")) \
              .withColumn("click_rate", F.col("clicks") / F.col("recipients"))


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Email funnel per campaign and creative."""
    return funnel(Tables(spark, root).campaign_contacts)


def campaign_control_group(spark: SparkSession, root: str) -> DataFrame:
    """Eligible accounts of CMP2405 split into treatment (contacted) and control."""
    t = Tables(spark, root)
    return campaign_arms(t.campaign_contacts, t.product_instances)


def first_touch(cohort: DataFrame, contacts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Earliest targeted and reached contact dates per cohort account and channel."""
    c = contacts.where((F.col("contact_ts") >= F.lit(start)) &
                       (F.col("contact_ts") < F.lit(end + dt.timedelta(days=1))))
    reached = ((F.coalesce("opened", F.lit(0)) == 1) | (F.coalesce("clicked", F.lit(0)) == 1) |
               (F.coalesce("converted", F.lit(0)) == 1) |
               ((F.col("channel_cd") == "AGENT") & trim_upper("disposition").isNotNull() &
                (trim_upper("disposition") != "IGNORED")))
    day = F.to_date("contact_ts")
    per = c.groupBy("ban", "channel_cd").agg(F.min(day).alias("t"), F.min(F.when(reached, day)).alias("r"))
    never = F.lit(d("1900-01-01"))
    each_channel = cohort.select("ban", F.explode(F.array(*[F.lit(ch) for ch in CHANNELS])).alias("channel_cd"))
    return (each_channel.join(per, ["ban", "channel_cd"], "left")
            .select("ban", "channel_cd", F.coalesce("t", never).alias("first_targeted"),
                    F.coalesce("r", never).alias("first_reached")))


def campaign_first_touch(spark: SparkSession, root: str) -> DataFrame:
    """First targeted / reached dates per channel for the May 2024 active cohort."""
    t = Tables(spark, root)
    cohort = active_bans(t.product_instances, d("2024-05-01"))
    return first_touch(cohort, t.campaign_contacts, d("2024-05-01"), d("2024-06-30"))


def retention(arms: DataFrame, pi: DataFrame, dates) -> DataFrame:
    """Share of each arm with an active row on each date."""
    active = active_instances(pi.where(F.col("snap_dt").isin(dates))).select("ban", "snap_dt").distinct()
    sizes = arms.groupBy("arm").agg(F.count(F.lit(1)).alias("n_cohort"))
    hits = arms.join(active, "ban").groupBy("arm", "snap_dt").agg(F.count(F.lit(1)).alias("n_active"))
    each_date = sizes.select("*", F.explode(F.array(*[F.lit(x) for x in dates])).alias("snap_dt"))
    return (each_date.join(hits, ["arm", "snap_dt"], "left")
            .select("arm", "snap_dt", "n_cohort", F.coalesce("n_active", F.lit(0)).alias("n_active"))
            .withColumn("retention", F.col("n_active") / F.col("n_cohort")))


def campaign_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of the CMP2405 arms on 2024-05-01 and 2024-06-01."""
    t = Tables(spark, root)
    arms = campaign_arms(t.campaign_contacts, t.product_instances)
    return retention(arms, t.product_instances, [d("2024-05-01"), d("2024-06-01")])


def arpu(arms: DataFrame, bills: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue, billed accounts and revenue per billed account per arm and month."""
    b = (latest_bills(bills).where(F.col("tot_inv_amt").isNotNull() &
                                   F.col("bill_dt").between(F.lit(start), F.lit(end)))
         .select("ban", F.trunc("bill_dt", "month").alias("month"), "tot_inv_amt"))
    out = b.join(arms, "ban").groupBy("arm", "month").agg(
        F.sum("tot_inv_amt").alias("revenue"), F.countDistinct("ban").alias("billed_accounts"))
    return out.withColumn("arpu", F.col("revenue").cast("double") / F.col("billed_accounts"))


def campaign_arpu(spark: SparkSession, root: str) -> DataFrame:
    """ARPU per CMP2405 arm for April to June 2024."""
    t = Tables(spark, root)
    arms = campaign_arms(t.campaign_contacts, t.product_instances)
    return arpu(arms, t.bill_documents, d("2024-04-01"), d("2024-06-30"))


def renewals(cohort: DataFrame, pi: DataFrame, d1: dt.date, d2: dt.date, min_days: int = 350) -> DataFrame:
    """Per cohort account: instances present on both dates and whether any
    contract end moved forward by at least ``min_days``."""
    def ends(day, name):
        return (pi.where(F.col("snap_dt") == F.lit(day))
                .select("ban", "prod_instnc_id", contract_end_date("cntrct_end_ts").alias(name))
                .join(cohort, "ban", "left_semi").distinct())
    both = ends(d1, "e1").join(ends(d2, "e2"), ["ban", "prod_instnc_id"])
    per = both.groupBy("ban").agg(
        F.countDistinct("prod_instnc_id").alias("n_products"),
        F.max(F.when(F.datediff("e2", "e1") >= min_days, 1).otherwise(0)).alias("renewed"))
    return (cohort.join(per, "ban", "left")
            .select("ban", F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
                    F.coalesce("renewed", F.lit(0)).cast("int").alias("renewed")))


def campaign_renewal(spark: SparkSession, root: str) -> DataFrame:
    """Renewals of CMP2401 contacts between 2024-01-01 and 2024-05-01."""
    t = Tables(spark, root)
    cohort = t.campaign_contacts.where(F.col("camp_cd") == "CMP2401").select("ban").distinct()
    return renewals(cohort, t.product_instances, d("2024-01-01"), d("2024-05-01"))


def pre_post(arms: DataFrame, pi: DataFrame, bills: DataFrame, deacts: DataFrame, periods: dict) -> DataFrame:
    """Treatment against control on each period date: active share, churned
    accounts and revenue in the 30 days before, and mean active products."""
    spark = arms.sparkSession
    per_df = spark.createDataFrame([(k, v) for k, v in periods.items()], "period string, at date")
    sizes = arms.groupBy("arm").agg(F.count(F.lit(1)).alias("n_cohort"))
    act = (active_instances(pi.where(F.col("snap_dt").isin(list(periods.values()))))
           .join(F.broadcast(per_df), F.col("snap_dt") == F.col("at"))
           .join(arms, "ban").groupBy("arm", "period")
           .agg(F.countDistinct("ban").alias("_act"),
                F.countDistinct("ban", "prod_instnc_id").alias("_inst")))

    def near(day: str):
        """Between the first and the last day of all windows: a filter that reaches the scan."""
        return (F.col(day) >= F.lit(min(periods.values()) - dt.timedelta(days=30))) & (F.col(day) < F.lit(max(periods.values())))

    def in_windows(day: str):
        """The periods whose 30 days before their date contain ``day``, one
        row each: a generator over the (few) periods instead of a range join."""
        windows = F.array(*[F.struct(F.lit(k).alias("period"), F.lit(v).alias("at")) for k, v in periods.items()])
        hits = F.filter(windows, lambda p: (F.col(day) >= F.date_sub(p["at"], 30)) & (F.col(day) < p["at"]))
        return F.explode(hits).alias("_p")

    dv = deacts.where((F.col("vol") == 1) & near("deact_dt")).select("ban", in_windows("deact_dt")).select("ban", "_p.period")
    churn = dv.join(arms, "ban").groupBy("arm", "period").agg(F.countDistinct("ban").alias("churned"))
    # Reissues share their bill date, so other dates can go before the latest is chosen.
    b = latest_bills(bills.where(near("bill_dt"))).select("ban", "tot_inv_amt", in_windows("bill_dt")) \
        .select("ban", "tot_inv_amt", "_p.period")
    rev = b.join(arms, "ban").groupBy("arm", "period").agg(F.sum("tot_inv_amt").alias("_rev"))
    base = sizes.select("*", F.explode(F.array(*[F.lit(k) for k in periods])).alias("period"))
    out = (base.join(act, ["arm", "period"], "left").join(churn, ["arm", "period"], "left")
           .join(rev, ["arm", "period"], "left"))
    return out.select(
        "arm", "period", "n_cohort",
        (F.coalesce("_act", F.lit(0)) / F.col("n_cohort")).alias("active_share"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        (F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)) / F.col("n_cohort")).alias("revenue_30d"),
        (F.coalesce("_inst", F.lit(0)) / F.col("n_cohort")).alias("mean_products"))


def campaign_pre_post(spark: SparkSession, root: str) -> DataFrame:
    """CMP2405 treatment against control before (2024-05-01) and after (2024-06-01)."""
    t = Tables(spark, root)
    arms = campaign_arms(t.campaign_contacts, t.product_instances)
    return pre_post(arms, t.product_instances, t.bill_documents, t.deactivations,
                    {"pre": d("2024-05-01"), "post": d("2024-06-01")})


def top_risk(scores: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest scores, ties by ban; a distributed top-k (each task
    keeps n rows, then one merge)."""
    return scores.orderBy(F.col("score").desc(), F.col("ban").asc()).limit(n)


def risk_overlap(contacts: DataFrame, scores: DataFrame, n: int) -> DataFrame:
    """Per campaign: contacted accounts, those in the top-n risk list, and their mean score."""
    top = top_risk(scores, n).select("ban").withColumn("_top", F.lit(1))
    cb = contacts.select("camp_cd", "ban").distinct()
    j = cb.join(top, "ban", "left").join(scores.select("ban", "score"), "ban", "left")
    out = j.groupBy("camp_cd").agg(
        F.count(F.lit(1)).alias("contacted"),
        F.count("_top").alias("in_top"),
        F.avg("score").alias("mean_score"))
    return out.select("camp_cd", "contacted", "in_top", (F.col("in_top") / F.col("contacted")).alias("share"),
                      "mean_score")


def campaign_risk_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Campaign reach into the 1000 highest churn scores of 2024-06-01."""
    t = Tables(spark, root)
    scores = latest_scores(t.propensity_scores, [CHURN_MODEL], d("2024-06-01")).select("ban", "score")
    return risk_overlap(t.campaign_contacts, scores, 1000)


def followup_list(contacts: DataFrame, arms: DataFrame, min_attempts: int = 5) -> DataFrame:
    """Accounts with at least ``min_attempts`` agent attempts and no real
    contact, keeping an earlier arm assignment (default 'test')."""
    a = contacts.where(F.col("channel_cd") == "AGENT").distinct()
    reached = (trim_upper("disposition").isin("ACCEPTED", "DECLINED") |
               (F.coalesce("converted", F.lit(0)) == 1))
    per = a.groupBy("ban").agg(F.count(F.lit(1)).alias("attempts"),
                               F.max(F.when(reached, 1).otherwise(0)).alias("_reached"))
    listed = per.where((F.col("attempts") >= min_attempts) & (F.col("_reached") == 0))
    return (listed.join(arms, "ban", "left")
            .select("ban", "attempts", F.coalesce("arm", F.lit("test")).alias("assignment")))


def campaign_followup_list(spark: SparkSession, root: str) -> DataFrame:
    """Agent follow-up list with CMP2405 assignments kept."""
    t = Tables(spark, root)
    arms = campaign_arms(t.campaign_contacts, t.product_instances)
    return followup_list(t.campaign_contacts, arms)


def product_mix_by_arm(arms: DataFrame, pi: DataFrame, snap_dt: dt.date) -> DataFrame:
    """Accounts and mean distinct active product types per arm on ``snap_dt``
    (accounts without an active product count as 0)."""
    types = (active_instances(pi).where(F.col("snap_dt") == F.lit(snap_dt))
             .groupBy("ban").agg(F.countDistinct("product").alias("_types")))
    j = arms.join(types, "ban", "left")
    return j.groupBy("arm").agg(F.count(F.lit(1)).alias("n_accounts"),
                                F.avg(F.coalesce(F.col("_types"), F.lit(0))).alias("mean_products"))


def campaign_product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Product mix of the CMP2405 arms on the campaign's snapshot, 2024-05-01."""
    t = Tables(spark, root)
    return product_mix_by_arm(campaign_arms(t.campaign_contacts, t.product_instances), t.product_instances,
                              d("2024-05-01"))


def sizing(ba: DataFrame, pi: DataFrame, calls: DataFrame, snap_dt: dt.date, call_start: dt.date,
           call_end: dt.date, acct_type: str = "RES") -> DataFrame:
    """Audience left after each filter: current accounts, of ``acct_type``,
    active on ``snap_dt``, without a cancel or move call in the window."""
    from telpulse.plans.calls import exclude_callers
    from telpulse.plans.common import is_current_version
    current = ba.where(is_current_version()).select("ban", trim_upper("acct_typ_cd").alias("_t"))
    steps = [("current_accounts", current.select("ban").distinct())]
    steps.append(("account_type", current.where(F.col("_t") == acct_type).select("ban").distinct()))
    steps.append(("active", steps[-1][1].join(active_bans(pi, snap_dt), "ban", "left_semi")))
    steps.append(("no_cancel_call", exclude_callers(steps[-1][1], calls, call_start, call_end)))
    counts = None
    for i, (name, df) in enumerate(steps, start=1):
        c = df.agg(F.count(F.lit(1)).alias("n_accounts")).select(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                                                                 "n_accounts")
        counts = c if counts is None else counts.unionByName(c)
    start = counts.where(F.col("step") == 1).select("n_accounts").scalar()
    return counts.select("step", "step_name", "n_accounts",
                         F.when(start > 0, F.col("n_accounts") / start).alias("share"))


def campaign_sizing(spark: SparkSession, root: str) -> DataFrame:
    """Residential audience for a May 2024 campaign, after April cancel calls."""
    t = Tables(spark, root)
    return sizing(t.billing_accounts, t.product_instances, t.call_sessions, d("2024-05-01"), d("2024-04-01"),
                  d("2024-04-30"))


def segment_response(arms: DataFrame, contacts: DataFrame, pi: DataFrame, camp_cd: str) -> DataFrame:
    """Accounts and their share per (creative, arm, segment) after a campaign.

    Treated accounts carry the cleaned creative of their first contact of
    the campaign, control accounts 'NONE'.  The segment is the account's
    monthly-charge band on the newest complete snapshot, or 'inactive' when
    it holds no active product there.  Shares are within (creative, arm)."""
    from telpulse.plans.segments import charge_band
    first = (contacts.where(F.col("camp_cd") == camp_cd)
             .groupBy("ban").agg(F.min(F.struct("contact_ts", "contact_id", trim_upper("creative_cd").alias("c")))
                                 .alias("_f")))
    snap = complete_snapshot(pi).select("snap_dt")
    bands = (active_instances(pi).join(F.broadcast(snap), "snap_dt").groupBy("ban")
             .agg(F.sum("mthly_chrg_amt").alias("_t")).select("ban", charge_band(F.col("_t")).alias("_band")))
    rows = arms.join(first, "ban", "left").join(bands, "ban", "left").select(
        F.when(F.col("arm") == "treatment", F.col("_f.c")).otherwise(F.lit("NONE")).alias("creative"), "arm",
        F.coalesce("_band", F.lit("inactive")).alias("segment"))
    per = rows.groupBy("creative", "arm", "segment").agg(F.count(F.lit(1)).alias("customers"))
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("creative", "arm"))
    return per.select("creative", "arm", "segment", "customers", share.alias("share"))


def campaign_segment_response(spark: SparkSession, root: str) -> DataFrame:
    """Charge-band shares of the CMP2405 arms per creative on the newest complete snapshot."""
    t = Tables(spark, root)
    return segment_response(campaign_arms(t.campaign_contacts, t.product_instances), t.campaign_contacts,
                            t.product_instances, "CMP2405")
