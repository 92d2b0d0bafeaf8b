"""Mobile app usage credited to the accounts that held the SIM cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.operators.intervals import join_holders
from telpulse.operators.joins import lookback_filter
from telpulse.plans.common import active_spine, d
from telpulse.sources.tables import Tables

CATEGORIES = ("news", "sports", "tv")
MEASURES = {"cnt": "usage_cnt", "dl": "bytes_in", "ul": "bytes_out"}


def daily_app_usage(records: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(ban, day, category) sums of use, from ``first`` to ``last``.

    Usage is summed per SIM card, day and category before it meets the
    accounts that held the card."""
    broad, narrow = F.lower(F.trim("tier_1")), F.lower(F.trim("tier_2"))
    category = (F.when(broad == "news", "news").when(narrow == "sports", "sports").when(narrow == "tv and movies", "tv"))
    used = (records.where(F.col("rec_knd_cd") == "USAGE").where(F.col("start_dt").between(F.lit(first), F.lit(last)))
            .dropDuplicates(["rec_id"]).select("imsi_num", F.col("start_dt").alias("day"), category.alias("category"), *MEASURES.values())
            .where(F.col("category").isNotNull()).groupBy("imsi_num", "day", "category")
            .agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in MEASURES.values()]))
    holders = records.where((F.col("rec_knd_cd") == "HOLDER") & F.col("ban").isNotNull())
    held = join_holders(used, holders, "imsi_num", "ban", "day", "start_dt", "end_dt", first, last)
    return held.groupBy("ban", "day", "category").agg(*[F.sum(c).alias(c) for c in MEASURES.values()])


def app_usage(spine: DataFrame, records: DataFrame, days: int = 28, first: dt.date = d("2022-12-01"),
              last: dt.date = d("2024-06-30")) -> DataFrame:
    """Use per category in the ``days`` days before each ref_dt; null without any."""
    daily = daily_app_usage(records, first, last).withColumnRenamed("ban", "_b")
    cond = (F.col("ban") == F.col("_b")) & lookback_filter("ref_dt", "day", days)
    return spine.select("ban", "ref_dt").join(daily, cond, "left").groupBy("ban", "ref_dt").agg(
        *[F.sum(F.when(F.col("category") == c, F.col(source))).alias(f"{c}_{name}")
          for c in CATEGORIES for name, source in MEASURES.items()])


def app_usage_features(spark: SparkSession, root: str) -> DataFrame:
    """Four weeks of news, sports and television app use per active account-month."""
    t = Tables(spark, root)
    return app_usage(active_spine(t.product_instances), t.sim_records)
