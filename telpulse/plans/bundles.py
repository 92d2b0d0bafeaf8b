"""Product bundles scored from the scores of their members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.plans.common import latest_scores, newest
from telpulse.sources.tables import Tables

PRODUCTS = {"hsic": "hsia_prop_v2", "tv": "ttv_prop_v1", "shs": "shs_prop_v1"}
#: Bundles and their members, in the order in which equal scores are listed.
BUNDLES = {"hts": ("hsic", "tv", "shs"), "ht": ("hsic", "tv"), "hs": ("hsic", "shs"), "ts": ("tv", "shs")}


def ranked_bundles(scores: DataFrame, products: dict[str, str] = PRODUCTS, bundles: dict[str, tuple[str, ...]] = BUNDLES) -> DataFrame:
    """(ban, reco, score, rank) of bundles and single products with a score above 0.

    ``scores`` holds one score per (ban, model_id).  A bundle scores as its best
    member; missing and null members don't count.  Bundles precede products of
    the same score.  All offers of an account are ranked in one short array, so
    accounts are shuffled once."""
    per = scores.groupBy("ban").agg(*[F.max(F.when(F.col("model_id") == model, F.col("score"))).alias(f"_{p}") for p, model in products.items()])
    members = {**bundles, **{p: (p,) for p in products}}
    offers = F.array(*[F.struct((-F.array_max(F.array(*[F.col(f"_{p}") for p in of]))).alias("_below"), F.lit(i).alias("_place"), F.lit(name).alias("reco"))
                       for i, (name, of) in enumerate(members.items())])
    ranked = F.array_sort(F.filter(offers, lambda o: o["_below"] < 0))
    return (per.select("ban", F.posexplode(ranked).alias("_i", "_o"))
            .select("ban", "_o.reco", (-F.col("_o._below")).alias("score"), (F.col("_i") + 1).alias("rank")))


def bundle_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Bundles and products ranked per account by the newest propensity scores."""
    scores = newest(Tables(spark, root).propensity_scores, "score_dt")
    return ranked_bundles(latest_scores(scores, list(PRODUCTS.values())))
