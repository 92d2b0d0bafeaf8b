"""Web behaviour features from the hit log: URL taxonomy, trailing-window
counts, device shares, engagement consistency, identifier patterns and
approximate daily reach.

Redelivered hits are identical rows, so one row per hit_id is kept.  The
crawler visitor without an account drops out of every logged-in feature
before any shuffle on the account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import url_page, url_path
from telpulse.plans.common import active_spine, d
from telpulse.sources.tables import Tables


def unique_hits(hits: DataFrame, cols) -> DataFrame:
    """One row per hit_id, projected to ``cols`` first so the shuffle is narrow."""
    cols = list(dict.fromkeys(["hit_id", *cols]))
    return hits.select(*cols).dropDuplicates(["hit_id"])


def logged_in(hits: DataFrame, cols) -> DataFrame:
    return unique_hits(hits.where(F.col("ban").isNotNull()), ["ban", *cols])


def url_flags(hits: DataFrame) -> DataFrame:
    """Per (ban, month): kept hits and cancel, billing and offer browsing."""
    h = logged_in(hits, ["event_ts", "page_url"]).withColumn("_p", url_path("page_url"))
    h = h.where(~(F.col("_p").startswith("/login") | F.col("_p").startswith("/oauth")))
    cancel = F.col("_p").contains("cancel") | F.col("_p").contains("moving")
    billing = F.col("_p").contains("/bill") | F.col("_p").contains("/facture") | F.col("_p").contains("/payment")
    offer = F.col("_p").startswith("/offers")

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")
    return h.groupBy("ban", F.trunc(F.to_date("event_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hits"), cnt(cancel).alias("cancel_hits"),
        cnt(billing).alias("billing_hits"), cnt(offer).alias("offer_hits"))


def url_taxonomy_flags(spark: SparkSession, root: str) -> DataFrame:
    """Monthly URL-taxonomy counts per logged-in account."""
    return url_flags(Tables(spark, root).web_hits)


def trailing_counts(spine: DataFrame, hits: DataFrame, windows=(7, 30, 90)) -> DataFrame:
    """Hits, distinct pages and distinct visitors in trailing windows before ref_dt.

    Window bounds fall on midnight, so hits are first counted per (account,
    day, page, visitor); only those rows meet the spine, in one join on the
    widest window.  Each row gets the narrowest window that holds it and
    stands once for its page and once for its visitor.  Either counts in
    window W when its most recent day does, so all distinct counts are plain
    sums over one row per page or visitor.  The spine has one row per
    (ban, ref_dt)."""
    h = (logged_in(hits, ["event_ts", "page_url", "visitor_uuid"])
         .groupBy(F.col("ban").alias("_b"), F.to_date("event_ts").alias("_day"), url_page("page_url").alias("_page"),
                  "visitor_uuid")
         .agg(F.count(F.lit(1)).alias("_hits")))
    cond = ((F.col("ban") == F.col("_b")) & (F.col("_day") < F.col("ref_dt")) &
            (F.col("_day") >= F.date_sub("ref_dt", max(windows))))
    narrowest = F.coalesce(*[F.when(F.col("_day") >= F.date_sub("ref_dt", w), F.lit(w)) for w in sorted(windows)])
    seen = F.explode(F.array(F.struct(F.lit("pages").alias("kind"), F.col("_page").alias("id")),
                             F.struct(F.lit("visitors").alias("kind"), F.col("visitor_uuid").alias("id"))))
    per = (spine.select("ban", "ref_dt").join(h, cond, "left")
           .select("ban", "ref_dt", narrowest.alias("_w"), "_hits", seen.alias("_s"))
           .groupBy("ban", "ref_dt", F.col("_s.kind").alias("_kind"), F.col("_s.id").alias("_id"))
           .agg(F.min("_w").alias("_m"),
                *[F.sum(F.when(F.col("_w") <= w, F.col("_hits"))).alias(f"_hits_{w}") for w in windows]))

    def distinct(kind, w):
        return F.count(F.when((F.col("_kind") == kind) & F.col("_id").isNotNull() & (F.col("_m") <= w), 1))
    return per.groupBy("ban", "ref_dt").agg(
        *[F.coalesce(F.sum(F.when(F.col("_kind") == "pages", F.col(f"_hits_{w}"))), F.lit(0)).alias(f"hits_{w}")
          for w in windows],
        *[distinct(kind, w).alias(f"{kind}_{w}") for kind in ("pages", "visitors") for w in windows])


def web_trailing_counts(spark: SparkSession, root: str) -> DataFrame:
    """7/30/90-day web activity for every active account-month."""
    t = Tables(spark, root)
    return trailing_counts(active_spine(t.product_instances), t.web_hits)


def credited_hits(hits: DataFrame) -> DataFrame:
    """Per (ban, day): its logged-in hits, and the anonymous hits of visitors
    who logged in as that account on the same day.

    A visitor seen with several accounts on a day is credited to the one with
    most of the visitor's hits that day, then to the lowest ban.  Hits without
    a visitor id, and those of visitors who never log in that day, belong to
    nobody.  Hits are counted per visitor, day and account first, so a crawler
    is one row a day before anything is compared."""
    visitor = F.when(F.trim("visitor_uuid") != "", F.col("visitor_uuid"))
    per = (unique_hits(hits, ["ban", "visitor_uuid", "event_ts"])
           .groupBy(visitor.alias("_v"), F.to_date("event_ts").alias("day"), "ban").agg(F.count(F.lit(1)).alias("_n")))
    # Accounts without a visitor id have nothing to share, so each stands alone.
    same = Window.partitionBy("_v", "day", F.when(F.col("_v").isNull(), F.col("ban")))
    owner = F.max(F.when(F.col("ban").isNotNull(), F.struct("_n", (-F.col("ban")).alias("_b")))).over(same)
    known = F.col("ban").isNotNull()
    return (per.withColumn("_account", F.coalesce("ban", F.when(F.col("_v").isNotNull(), -owner["_b"])))
            .where(F.col("_account").isNotNull())
            .groupBy(F.col("_account").alias("ban"), "day")
            .agg(F.sum(F.when(known, F.col("_n")).otherwise(0)).alias("logged_in_hits"),
                 F.sum(F.when(known, 0).otherwise(F.col("_n"))).alias("anonymous_hits")))


def web_credited_hits(spark: SparkSession, root: str) -> DataFrame:
    """Daily web hits per account, those before login included."""
    return credited_hits(Tables(spark, root).web_hits)


def device_share(hits: DataFrame) -> DataFrame:
    """Per (ban, device): hits, share of the account's hits and dominance flag."""
    per = logged_in(hits, ["device_typ"]).groupBy("ban", "device_typ").agg(F.count(F.lit(1)).alias("n_hits"))
    w_all = Window.partitionBy("ban")
    w_top = Window.partitionBy("ban").orderBy(F.col("n_hits").desc(), F.col("device_typ").asc())
    return per.select("ban", "device_typ", "n_hits",
                      (F.col("n_hits") / F.sum("n_hits").over(w_all)).alias("share"),
                      F.when(F.row_number().over(w_top) == 1, 1).otherwise(0).alias("dominant"))


def device_channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Device mix and dominant device per logged-in account."""
    return device_share(Tables(spark, root).web_hits)


def consistency(hits: DataFrame) -> DataFrame:
    """100 × active days of the account / distinct days of the whole feed."""
    h = unique_hits(hits, ["ban", "event_ts"]).select("ban", F.to_date("event_ts").alias("_d"))
    feed = h.agg(F.countDistinct("_d").alias("_feed"))
    per = (h.where(F.col("ban").isNotNull()).select("ban", "_d").distinct()
           .groupBy("ban").agg(F.count(F.lit(1)).alias("active_days")))
    return per.withColumn("_feed", feed.scalar()).select(
        "ban", "active_days", (F.lit(100.0) * F.col("active_days") / F.col("_feed")).alias("consistency"))


def engagement_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Web engagement consistency per account."""
    return consistency(Tables(spark, root).web_hits)


def key_patterns(hits: DataFrame) -> DataFrame:
    """Rows by which identifiers they carry, with their share."""
    has_ban = F.col("ban").isNotNull()
    has_visitor = F.coalesce(F.trim("visitor_uuid") != "", F.lit(False))
    per = hits.groupBy(has_ban.alias("has_ban"), has_visitor.alias("has_visitor")).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def key_pattern_check(spark: SparkSession, root: str) -> DataFrame:
    """Identifier patterns of all web hits."""
    return key_patterns(Tables(spark, root).web_hits)


def daily_reach(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact distinct hits and HLL-sketch distinct visitors and accounts.

    The sketches (2^lg_k buckets, about 0.8% relative error at lg_k = 14)
    merge map-side, so a day's state stays a few kilobytes however many
    hits it holds; small days stay in the sketch's exact coupon mode."""
    day = F.to_date("event_ts").alias("day")
    agg = hits.groupBy(day).agg(
        F.countDistinct("hit_id").alias("hits"),
        F.hll_sketch_agg("visitor_uuid", lg_k).alias("_v"),
        F.hll_sketch_agg("ban", lg_k).alias("_a"))
    return agg.select("day", "hits", F.hll_sketch_estimate("_v").alias("visitors"),
                      F.hll_sketch_estimate("_a").alias("accounts"))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily visitors and accounts over the whole hit table."""
    return daily_reach(Tables(spark, root).web_hits)


def stitched_browsing(hits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Browsing per account from ``first`` to ``last``, anonymous hits included.

    A visitor belongs to every account it logged in to on a day, and its hits
    without an account count for each of them.  Authorisation pages prove the
    login but are not browsing.  Hits are summed per visitor, day and account
    before visitors meet their accounts, so a crawler is one row a day."""
    url = F.lower("page_url")
    browsed = ~(url.contains("authorization") | url.contains("/oauth"))
    internet = (url.contains("internet") | url.contains("fibre")) & ~url.contains("mobile-internet")
    within = F.col("event_ts").between(F.lit(first).cast("timestamp_ntz"), F.lit(last + dt.timedelta(1)).cast("timestamp_ntz"))

    def count(c):
        return F.count_if(browsed & c)
    daily = (unique_hits(hits.where(within), ["visitor_uuid", "ban", "event_ts", "page_url"])
             .groupBy("visitor_uuid", F.to_date("event_ts").alias("day"), "ban")
             .agg(count(F.lit(True)).alias("hits"), count(internet).alias("internet_hits"), count(url.contains("/tv")).alias("tv_hits"))
             .where(F.col("day") <= F.lit(last)))
    logins = daily.where(F.col("ban").isNotNull()).select("visitor_uuid", "day", "ban")
    anonymous = daily.where(F.col("ban").isNull()).drop("ban").join(logins, ["visitor_uuid", "day"])
    known = daily.where(F.col("ban").isNotNull()).withColumn("anonymous_hits", F.lit(0))
    both = known.unionByName(anonymous.withColumn("anonymous_hits", F.col("hits"))).where(F.col("hits") > 0)
    sums = [F.sum(c).alias(c) for c in ("hits", "anonymous_hits", "internet_hits", "tv_hits")]
    return (both.groupBy("ban", "visitor_uuid").agg(*sums)
            .groupBy("ban").agg(F.count("visitor_uuid").alias("visitors"), *sums))


def web_account_stitching(spark: SparkSession, root: str) -> DataFrame:
    """90 days of browsing per account, with the hits before its visitors logged in."""
    return stitched_browsing(Tables(spark, root).web_hits, d("2024-04-02"), d("2024-06-30"))
