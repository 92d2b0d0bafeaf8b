"""Accounts: the version valid on a date, the neighbourhood they lie in, those
connected with one another, and
those already known as home security customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import postal_prefix, trim_upper
from telpulse.operators.components import connected_groups, shared_key_links
from telpulse.operators.dedup import latest_per_key
from telpulse.operators.joins import match_any_key
from telpulse.plans.common import active_spine, d, version_asof
from telpulse.sources.tables import Tables

VERSION_COLUMNS = ("acct_ver_id", "cust_id", "province", "cr_risk_txt", "ebill_ind", "lang_cd",
                   "pay_mthd_cd", "postal_prefix")


def account_version_asof(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned account attributes valid on each active account-month."""
    t = Tables(spark, root)
    out = version_asof(active_spine(t.product_instances), t.billing_accounts)
    return out.select("ban", "ref_dt", *VERSION_COLUMNS)


def area_profile(codes: DataFrame) -> DataFrame:
    """Means and shares over the neighbourhoods of each postal area."""
    def share(column: str, word: str):
        return F.avg(F.coalesce(F.lower(column).contains(word), F.lit(False)).cast("double"))
    return (codes.where(F.col("code_typ_cd") == "AREA").groupBy(trim_upper("code").alias("area_cd"))
            .agg(*[F.avg(c).alias(c) for c in ("med_age", "avg_hh_size", "avg_income")], share("social_grp_nm", "urban").alias("urban"),
                 share("social_grp_nm", "rural").alias("rural"), share("lifestage_nm", "families").alias("family")))


def area_demographics(ba: DataFrame, codes: DataFrame, as_of: dt.date) -> DataFrame:
    """Each account valid on ``as_of`` with the profile of its postal area.

    Neighbourhoods are averaged per area first, so an area with several of
    them gives one row.  The areas are a fixed list and are broadcast.  Postal
    codes too short for an area, and unknown areas, have no profile."""
    at = F.lit(as_of).cast("timestamp_ntz")
    valid = ba.where((F.col("eff_start_ts") <= at) & (F.col("eff_end_ts") >= at)).select("ban", "eff_start_ts", "acct_ver_id", "postal_cd")
    version = latest_per_key(valid, ["ban"], ["eff_start_ts", "acct_ver_id"])
    return version.select("ban", postal_prefix("postal_cd").alias("area_cd")).join(F.broadcast(area_profile(codes)), "area_cd", "left").select(
        "ban", "area_cd", "med_age", "avg_hh_size", "avg_income", "urban", "rural", "family")


def area_demographics_features(spark: SparkSession, root: str) -> DataFrame:
    """Age, household, income and character of the area of every account."""
    t = Tables(spark, root)
    return area_demographics(t.billing_accounts, t.code_lists, d("2024-06-30"))


def known_security_accounts(ba: DataFrame, pi: DataFrame) -> DataFrame:
    """Accounts that ever had home security, or share a customer or an address with one that did."""
    members = pi.where(trim_upper("prod_typ_cd") == "SHS").select("ban").distinct()
    postal = F.regexp_replace(F.upper("postal_cd"), r"[ \-]", "")
    flags = match_any_key(ba, ba.join(members, "ban", "left_semi"), "ban", {
        "by_account": F.col("ban"), "by_customer": F.col("cust_id"), "by_address": F.when(F.length(postal) >= 6, postal)})
    return flags.withColumn("alarm_universe", F.greatest("by_account", "by_customer", "by_address"))


def alarm_universe_match(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that security offers can leave out."""
    t = Tables(spark, root)
    return known_security_accounts(t.billing_accounts, t.product_instances)


def account_groups(ba: DataFrame, sims: DataFrame) -> DataFrame:
    """Accounts connected through shared customers or SIM cards, over any number
    of other accounts, with the lowest account and the size of their group."""
    holders = sims.where(F.col("rec_knd_cd") == "HOLDER")
    links = shared_key_links(ba, "ban", "cust_id").unionByName(shared_key_links(holders, "ban", "imsi_num"))
    groups = connected_groups(links).withColumnRenamed("node", "ban")
    accounts = ba.select("ban").unionByName(holders.select("ban")).where(F.col("ban").isNotNull()).distinct()
    placed = accounts.join(groups, "ban", "left").select("ban", F.coalesce("group", "ban").alias("group_id"))
    return placed.join(placed.groupBy("group_id").agg(F.count("*").alias("n_accounts")), "group_id").select("ban", "group_id", "n_accounts")


def linked_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Households of accounts, so that campaigns can treat each as one."""
    t = Tables(spark, root)
    return account_groups(t.billing_accounts, t.sim_records)
