"""Product recommendations from a matrix-factorisation model of implicit
holdings, with a seeded hold-out that compares it to popularity ranking.

Every active (account, product type) holding is an implicit positive.  Spark
ML's ALS (implicit preferences) learns account and product factors; each
account's candidates are the product types it does not hold, scored by the
model and cut to the best ``n``.  ALS needs integer ids: accounts get dense
ids from a distributed global numbering (account numbers exceed the integer
range), products from the small product list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.operators.ranking import global_row_number
from telpulse.plans.common import d
from telpulse.plans.labels import seeded_hash
from telpulse.plans.products import holdings
from telpulse.sources.tables import Tables

SNAPSHOT = d("2024-05-01")


def _ids(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = global_row_number(held.select("ban").distinct(), [F.col("ban").asc()], name="uid")
    users = users.select("ban", (F.col("uid") - 1).cast("int").alias("uid"))
    items = held.select("product").distinct()
    items = items.select("product", (F.dense_rank().over(Window.orderBy("product")) - 1).cast("int").alias("iid"))
    return users, items


def fit_factors(held: DataFrame, rank: int = 6, reg: float = 0.3, alpha: float = 1.0, iters: int = 15,
                seed: int = 7) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Implicit-preference ALS over (ban, product) holdings.

    The defaults give the model as many factors as there are product types
    and light regularisation; on hidden holdings they match or beat ranking
    by popularity, which a rank-1 model only reproduces."""
    users, items = _ids(held)
    ratings = (held.join(users, "ban").join(F.broadcast(items), "product")
               .select("uid", "iid", F.lit(1.0).alias("rating")))
    als = ALS(implicitPrefs=True, rank=rank, regParam=reg, alpha=alpha, maxIter=iters, seed=seed,
              userCol="uid", itemCol="iid", ratingCol="rating", nonnegative=True, coldStartStrategy="drop")
    return als.fit(ratings), users, items


def recommend_unheld(model: ALSModel, users: DataFrame, items: DataFrame, held: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best product types each account does not hold, ranked 1..n.

    Candidates are each account's unheld types: an explode of the product
    list (a scalar subquery holding a handful of rows), minus holdings."""
    catalogue = items.agg(F.collect_list(F.struct("iid", "product")).alias("_c")).scalar()
    cands = (users.select("ban", "uid", F.explode(catalogue).alias("_i"))
             .select("ban", "uid", "_i.iid", "_i.product")
             .join(held, ["ban", "product"], "left_anti"))
    scored = model.transform(cands).withColumnRenamed("prediction", "pref")
    w = Window.partitionBy("ban").orderBy(F.col("pref").desc(), F.col("product").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("ban", "product", F.col("pref").cast("double").alias("pref"), "rank"))


def reco_factorization(spark: SparkSession, root: str, snap_dt: dt.date = SNAPSHOT) -> DataFrame:
    """Top three unheld product types per account from implicit ALS."""
    held = holdings(Tables(spark, root).product_instances, snap_dt)
    model, users, items = fit_factors(held)
    return recommend_unheld(model, users, items, held)


def popularity_unheld(held: DataFrame, n: int = 3) -> DataFrame:
    """Baseline: each account's unheld types in order of overall holder count."""
    counts = held.groupBy("product").agg(F.count(F.lit(1)).alias("_pop"))
    catalogue = counts.agg(F.collect_list(F.struct("_pop", "product")).alias("_c")).scalar()
    cands = (held.select("ban").distinct().select("ban", F.explode(catalogue).alias("_i"))
             .select("ban", "_i.product", "_i._pop").join(held, ["ban", "product"], "left_anti"))
    w = Window.partitionBy("ban").orderBy(F.col("_pop").desc(), F.col("product").asc())
    return cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def holdout_hit_rates(held: DataFrame, fraction: float = 0.1, seed: int = 42, n: int = 3) -> DataFrame:
    """Hide a seeded ``fraction`` of holdings, refit on the rest, and report
    how often the hidden type is in each method's top ``n`` (one row per
    method: hidden, hits, hit_rate)."""
    h = held.withColumn("_u", F.conv(F.substring(seeded_hash("ban", "product", seed=seed), 1, 8), 16, 10)
                        .cast("double") / float(16 ** 8))
    hidden = h.where(F.col("_u") < fraction).select("ban", "product")
    kept = h.where(F.col("_u") >= fraction).select("ban", "product")
    model, users, items = fit_factors(kept)
    als = recommend_unheld(model, users, items, kept, n).select("ban", "product")
    pop = popularity_unheld(kept, n).select("ban", "product")
    rates = []
    for method, recs in (("als", als), ("popularity", pop)):
        hit = hidden.join(recs.withColumn("_hit", F.lit(1)), ["ban", "product"], "left")
        rates.append(hit.agg(F.count(F.lit(1)).alias("hidden"), F.count("_hit").alias("hits"))
                     .withColumn("method", F.lit(method)))
    out = rates[0].unionByName(rates[1])
    return out.select("method", "hidden", "hits", (F.col("hits") / F.col("hidden")).alias("hit_rate"))
