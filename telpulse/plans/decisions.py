"""Published next-best-offer ranking, its validation and its dashboard counts.

An account's offers are those whose rules it meets and up to three renewal
offers from the digital price ladder.  They are ordered by preference:

* 0.5 for the first two renewal offers, 991 for the third,
* 0 when the account showed high interest in the offer,
* 999 when it showed no interest,
* otherwise the account's weighted model rank of the offer's category,
  99 when that category has no score.

Responses name campaign offer codes; a code list says for which offers each
code stands.  Ties go to the rule priority, then to a seeded hash of (account,
offer) in place of a random draw, then to the offer code, so the order is total
and repeatable.  Only one online-security offer is kept per account.  All steps
are joins and aggregations keyed by account; the window that numbers the offers
is partitioned by account, whose offer list is bounded by the size of the rule
sheet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import trim_upper
from telpulse.operators.sinks import guarded_publish, read_published
from telpulse.plans.common import PRODUCT_MODELS, latest_scores
from telpulse.plans.labels import seeded_hash
from telpulse.plans.offers import (CATEGORY_OF_MODEL, assert_rules_pass, catalog_flatten, digital_ladder, eligibility_base,
                                   eligible_offers, feedback, renewal_base_of, score_weighting)
from telpulse.session import checkpointed, scratch_path
from telpulse.sources.tables import Tables

RANKING_COLUMNS = ("ban", "offer_code", "digital_category", "preference", "rk", "ranking", "valid_from", "valid_to")
#: Code, priority and preference of the renewal offers, by their number.
RENEWAL_OFFERS = {1: ("RNW1", 11, 0.5), 2: ("RNW2", 21, 0.5), 3: ("RNW3", 31, 991.0)}


def interest_by_offer(flags: DataFrame, codes: DataFrame) -> DataFrame:
    """Interest flags per (ban, ncid), carried from the offer code that an
    account responded to over to every offer the code stands for.

    The code list is a fixed configuration table."""
    known = (codes.where(F.col("code_typ_cd") == "OFFER").select(trim_upper("code").alias("_code"), "ncid")
             .where(F.col("ncid").isNotNull()).distinct())
    return (flags.join(F.broadcast(known), trim_upper("offer_code") == F.col("_code")).groupBy("ban", "ncid")
            .agg(F.max("highly_interested").alias("highly_interested"), F.max("not_interested").alias("not_interested")))


def renewal_offers(renewals: DataFrame, grid: DataFrame) -> DataFrame:
    """The renewal ladder as offers of the ranking.  An account whose contract
    has no end date is re-contracted, any other renewed."""
    number = F.explode(F.array(*[F.struct(F.lit(n).alias("offer_no"), F.lit(c).alias("offer_code"), F.lit(rk).alias("rk"),
                                          F.lit(p).alias("preference")) for n, (c, rk, p) in RENEWAL_OFFERS.items()]))
    kind = F.when(F.col("days_to_contract_end").isNull(), "Re-contracting").otherwise("Renewal")
    account = renewals.select("ban", "cust_id", "promo_seg", kind.alias("digital_category"), number.alias("_o")) \
        .select("ban", "cust_id", "promo_seg", "digital_category", "_o.*")
    return digital_ladder(renewals, grid).select("ban", "offer_no", "valid_from", "valid_to").join(account, ["ban", "offer_no"]) \
        .withColumns({"category": F.lit("Internet"), "subcategory": F.lit("Renewal")}).drop("offer_no")


def rank_offers(eligible: DataFrame, weighted: DataFrame, interest: DataFrame, renewals: DataFrame,
                one_of: str = "Online Security") -> DataFrame:
    """Order each account's offers into gapless, untied ranks 1..n.

    ``eligible`` comes from ``eligible_offers``, ``weighted`` holds (ban,
    model_id, product_rank), ``interest`` comes from ``interest_by_offer`` and
    ``renewals`` from ``renewal_offers``.  Of the category ``one_of`` an
    account keeps the offer with the lowest rk.  Besides ``RANKING_COLUMNS``
    the result has the account's cust_id and promo_seg and the offer's category."""
    cat = eligible.sparkSession.createDataFrame(list(CATEGORY_OF_MODEL.items()), "model_id string, category string")
    model_rank = (weighted.join(F.broadcast(cat), "model_id")
                  .groupBy("ban", "category").agg(F.min("product_rank").alias("_mrank")))
    only = F.row_number().over(Window.partitionBy("ban", "category").orderBy("rk", "ncid"))
    offers = eligible.withColumn("_only", only).where((F.col("_only") == 1) | ~F.col("category").eqNullSafe(one_of)).drop("_only")
    preference = (F.when(F.col("highly_interested") == 1, 0.0).when(F.col("not_interested") == 1, 999.0)
                  .otherwise(F.coalesce(F.col("_mrank").cast("double"), F.lit(99.0))))
    offers = (offers.join(model_rank, ["ban", "category"], "left").join(interest, ["ban", "ncid"], "left")
              .withColumns({"preference": preference, "digital_category": F.lit(None).cast("string")})
              .withColumnRenamed("ncid", "offer_code").select(*renewals.columns))
    order = Window.partitionBy("ban").orderBy("preference", "rk", seeded_hash("ban", "offer_code"), "offer_code")
    ranked = offers.unionByName(renewals).withColumn("ranking", F.row_number().over(order))
    return ranked.select(*RANKING_COLUMNS, "cust_id", "promo_seg", "category", "subcategory")


def ranking_inputs(t: Tables, as_of_end: dt.datetime = dt.datetime(2024, 7, 1), base: DataFrame | None = None):
    """Eligible offers, weighted model ranks, interest flags and renewal
    offers.  The eligibility base (one row per account) feeds both the
    eligibility and the renewal audience, so it is checkpointed once."""
    base = base if base is not None else checkpointed(eligibility_base(t.product_instances, t.billing_accounts))
    eligible = eligible_offers(base, t.offer_rules)
    weighted = score_weighting(latest_scores(t.propensity_scores, list(PRODUCT_MODELS)), t.offer_rules)
    interest = interest_by_offer(feedback(t.campaign_contacts, as_of_end), t.code_lists)
    renewals = checkpointed(renewal_base_of(base, t.product_instances, t.bill_documents))
    return eligible, weighted, interest, renewal_offers(renewals, t.price_grid)


def publish_ranking(spark: SparkSession, root: str, target: str | None = None, min_rows: int = 0) -> DataFrame:
    """Check the rule sheet, rank every account's offers and publish the
    ranking when it has more than ``min_rows`` rows; returns what was
    published, all columns of ``rank_offers``."""
    t = Tables(spark, root)
    assert_rules_pass(t.offer_rules)
    ranked = rank_offers(*ranking_inputs(t))
    target = target or scratch_path(spark, "offer_ranking")
    n = guarded_publish(spark, ranked, target, min_rows)
    if n <= min_rows:
        raise RuntimeError(f"ranking has {n} rows, not above the floor {min_rows}; not published")
    return read_published(spark, target)


def offer_ranking(spark: SparkSession, root: str, target: str | None = None, min_rows: int = 0) -> DataFrame:
    """The published ranking of every account's offers."""
    return publish_ranking(spark, root, target, min_rows).select(*RANKING_COLUMNS)


def ranking_checks(ranked: DataFrame, key: str = "ban") -> DataFrame:
    """Integrity of a published ranking, one row per check.

    Per account: ranks start at 1 and have no gaps (max = count), no two
    offers share a rank, each offer appears once, and the account belongs to
    one population (promo segment).  A null key is checked as key 0.  All
    checks come from one aggregation keyed by account."""
    k = F.coalesce(F.col(key), F.lit(0)).alias("_k")
    per = ranked.groupBy(k).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ranking").alias("_min"), F.max("ranking").alias("_max"),
        F.countDistinct("ranking").alias("_ranks"), F.countDistinct("offer_code").alias("_offers"),
        F.countDistinct("promo_seg").alias("_pops"))
    fails = per.agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.sum(F.when((F.col("_min") != 1) | (F.col("_max") != F.col("_n")), 1).otherwise(0)).alias("rank_gapless"),
        F.sum(F.when(F.col("_ranks") != F.col("_n"), 1).otherwise(0)).alias("rank_untied"),
        F.sum(F.when(F.col("_offers") != F.col("_n"), 1).otherwise(0)).alias("offer_once"),
        F.sum(F.when(F.col("_pops") > 1, 1).otherwise(0)).alias("one_population"))
    names = ["rank_gapless", "rank_untied", "offer_once", "one_population"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                           F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_failed"))
                                  for n in names]))
    out = fails.select("n_checked", stacked.alias("_c"))
    return out.select("_c.check_name", F.col("n_checked").cast("long").alias("n_checked"), "_c.n_failed",
                      (F.col("_c.n_failed") == 0).alias("passed"))


def offer_ranking_validation(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Check the ranking published at ``published``; without a path, rank and publish first."""
    return ranking_checks(read_published(spark, published) if published else publish_ranking(spark, root))


def dashboard(ranked: DataFrame, base: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ranked accounts per (offer, province, rank bucket, available channel)
    and each cell's share of the offer's ranked accounts on that channel."""
    bucket = F.when(F.col("ranking") == 1, "1").when(F.col("ranking") <= 3, "2-3").otherwise("4+")
    renewals = ranked.sparkSession.createDataFrame([(c, "DIGITAL") for c, *_ in RENEWAL_OFFERS.values()],
                                                   "offer_code string, channel string")
    channels = (catalog.where(F.col("available")).select(F.col("ncid").alias("offer_code"), "channel").distinct()
                .unionByName(renewals))
    rows = (ranked.select("ban", "offer_code", bucket.alias("rank_bucket"))
            .join(base.select("ban", F.coalesce("province", F.lit("UNKNOWN")).alias("province")), "ban", "left")
            .join(F.broadcast(channels), "offer_code"))
    per = rows.groupBy("offer_code", "province", "rank_bucket", "channel").agg(F.count(F.lit(1)).alias("n_accounts"))
    total = F.sum("n_accounts").over(Window.partitionBy("offer_code", "channel"))
    return per.select("offer_code", "province", "rank_bucket", "channel", "n_accounts",
                      (F.col("n_accounts") / total).alias("share"))


def offer_dashboard(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Dashboard counts of the ranking published at ``published``, or of a new one."""
    t = Tables(spark, root)
    base = checkpointed(eligibility_base(t.product_instances, t.billing_accounts))
    ranked = read_published(spark, published) if published else rank_offers(*ranking_inputs(t, base=base))
    return dashboard(ranked, base, catalog_flatten(t.offer_rules))


def check_suite(*results: DataFrame) -> DataFrame:
    """Stack (check_name, n_failed) results and add an ``all_checks`` row
    that passes only when every check passed."""
    rows = None
    for r in results:
        part = r.select("check_name", F.col("n_failed").cast("long").alias("n_failed"))
        rows = part if rows is None else rows.unionByName(part)
    overall = rows.agg(F.lit("all_checks").alias("check_name"),
                       F.sum(F.when(F.col("n_failed") > 0, 1).otherwise(0)).cast("long").alias("n_failed"))
    out = rows.unionByName(overall)
    return out.select("check_name", "n_failed", (F.col("n_failed") == 0).alias("passed"))


def offer_publication_checks(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Checks run before an offer publication goes out: rule-sheet
    violations by kind, the published ranking's integrity, and a non-empty
    eligibility."""
    from telpulse.plans.offers import rules_check
    t = Tables(spark, root)
    kinds = ["duplicate_ncid", "bad_validity"]
    found = rules_check(t.offer_rules).groupBy("check_name").agg(F.count(F.lit(1)).alias("_n"))
    sheet = (spark.createDataFrame([(k,) for k in kinds], "check_name string").join(found, "check_name", "left")
             .select("check_name", F.coalesce("_n", F.lit(0)).alias("n_failed")))
    ranked = read_published(spark, published) if published else publish_ranking(spark, root)
    integrity = ranking_checks(ranked).select("check_name", "n_failed")
    nonempty = ranked.agg(F.lit("ranking_not_empty").alias("check_name"),
                          F.when(F.count(F.lit(1)) > 0, 0).otherwise(1).alias("n_failed"))
    return check_suite(sheet, integrity, nonempty)
