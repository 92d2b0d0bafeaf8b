"""Score post-processing: deciles and percentiles, ventile risk bands, the
customer behind each scored account, score upserts and snapshot
completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.operators.dedup import latest_per_key
from telpulse.operators.ranking import global_row_number, global_tiles, grouped_tiles, tile_of
from telpulse.operators.sinks import merge_latest
from telpulse.plans.common import (CHURN_MODEL, active_instances, complete_snapshot, d,
                                   is_current_version, latest_scores, newest, on_complete_snapshot)
from telpulse.session import scratch_path
from telpulse.sources.tables import Tables

def score_order():
    """Highest score first, ties by ban."""
    return [F.col("score").desc(), F.col("ban").asc()]


def deciles(scores: DataFrame) -> DataFrame:
    """Decile 1 for the highest scores (equal-count tiles by score, then ban)
    and percentile = round-half-even of 100 × (1 − average ascending rank / n).

    One global ordering serves both: tied scores occupy the same positions
    in either direction, so their average ascending rank is n + 1 minus the
    midpoint of their descending positions."""
    ranked = global_row_number(scores.select("ban", "score"), score_order(), name="_rn", total_as="_n")
    ranked = ranked.withColumn("decile", tile_of(F.col("_rn"), F.col("_n"), 10))
    spans = ranked.groupBy("score").agg(((F.min("_rn") + F.max("_rn")) / 2.0).alias("_mid"))
    r = ranked.join(spans, "score")
    avg_asc = F.col("_n") + 1 - F.col("_mid")
    pct = F.bround(F.lit(100.0) * (F.lit(1.0) - avg_asc / F.col("_n")), 0).cast("int")
    return r.select("ban", "score", "decile", pct.alias("percentile"))


def score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Churn score deciles and percentiles on the newest score date."""
    t = Tables(spark, root)
    return deciles(latest_scores(t.propensity_scores, [CHURN_MODEL]))


def risk_bands(scores: DataFrame, holdings: DataFrame, q: int = 20, top: int = 2) -> DataFrame:
    """High-risk list (the ``top`` highest of ``q`` rank tiles) summarised per held product."""
    t = global_tiles(scores.select("ban", "score"), score_order(), q, "ventile")
    high = t.where(F.col("ventile") <= top)
    return (high.join(holdings, "ban").groupBy("product")
            .agg(F.count(F.lit(1)).alias("n_high_risk"), F.avg("score").alias("mean_score")))


def score_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Top-two-ventile churn risk by product held on the newest complete snapshot."""
    t = Tables(spark, root)
    holdings = active_instances(on_complete_snapshot(t.product_instances)).select("ban", "product").distinct()
    return risk_bands(latest_scores(t.propensity_scores, [CHURN_MODEL]), holdings)


def owner_resolution(scored: DataFrame, ba: DataFrame, pi: DataFrame, snap_dt) -> DataFrame:
    """One customer per scored account: the current version's customer when
    the account holds an active core product, then any current one, then
    any; ties by the lowest customer id."""
    core = (active_instances(pi).where((F.col("snap_dt") == F.lit(snap_dt)) &
                                       F.col("product").isin("HSIA", "TTV"))
            .select("ban").distinct().withColumn("_core", F.lit(True)))
    cands = (ba.where(F.col("cust_id").isNotNull()).join(scored, "ban", "left_semi")
             .join(core, "ban", "left")
             .withColumn("_cur", is_current_version()))
    prio = (F.when(F.col("_cur") & F.col("_core").isNotNull(), 1).when(F.col("_cur"), 2).otherwise(3))
    best = cands.groupBy("ban").agg(F.min(F.struct(prio.alias("priority"), F.col("cust_id"))).alias("_b"))
    return (scored.join(best, "ban", "left")
            .select("ban", F.col("_b.cust_id").alias("cust_id"), F.col("_b.priority").cast("int").alias("priority")))


def score_owner_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Customer resolution for every account scored on the newest date."""
    t = Tables(spark, root)
    scored = newest(t.propensity_scores, "score_dt").select("ban").distinct()
    return owner_resolution(scored, t.billing_accounts, t.product_instances, d("2024-05-01"))


def latest_complete_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot date with at least 80% of the recent mean row count."""
    return complete_snapshot(Tables(spark, root).product_instances)


SCORE_KEYS = ("ban", "score_dt", "model_id")


def upsert_scores(spark: SparkSession, target: str, runs: DataFrame) -> None:
    """Merge score runs into the score table at ``target`` (partitioned by
    score_dt): per key the latest run wins, ties to the greater score."""
    merge_latest(spark, target, runs.select("ban", "score_dt", "model_id", "score", "run_ts"),
                 SCORE_KEYS, ["run_ts", "score"], "score_dt")


def score_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply each score date's runs in turn to an empty score table, apply the
    newest batch a second time (a rerun), and return the table."""
    t = Tables(spark, root)
    target = scratch_path(spark, "score_table")
    ps = t.propensity_scores
    dates = [r[0] for r in ps.select("score_dt").distinct().orderBy("score_dt").collect()]
    for day in dates + dates[-1:]:
        upsert_scores(spark, target, ps.where(F.col("score_dt") == F.lit(day)))
    out = spark.read.parquet(target)
    return out.select("ban", F.col("score_dt").cast("date").alias("score_dt"), "model_id", "score", "run_ts")


def decile_migration(ps: DataFrame, model_id: str = CHURN_MODEL) -> DataFrame:
    """Accounts moving from each score decile on one score date to each
    decile on the next score date (accounts scored on both).

    Deciles are cut per score date (score descending, ties by ban) with the
    grouped global ordering, so no date's scores land in one task."""
    s = ps.where(F.col("model_id") == model_id).select("ban", "model_id", "score_dt", "run_ts", "score")
    best = latest_per_key(s, ["ban", "model_id", "score_dt"], ["run_ts", "score"]).where(F.col("score").isNotNull())
    tiles = grouped_tiles(best.select("ban", "score_dt", "score"), "score_dt", score_order(), 10, "decile")
    dates = best.select("score_dt").distinct()
    nxt = dates.withColumn("_next", F.lead("score_dt").over(Window.orderBy("score_dt"))).where(F.col("_next").isNotNull())
    a = tiles.join(F.broadcast(nxt), "score_dt").select("ban", F.col("score_dt").alias("from_dt"),
                                                       F.col("_next").alias("to_dt"), F.col("decile").alias("from_decile"))
    b = tiles.select("ban", F.col("score_dt").alias("to_dt"), F.col("decile").alias("to_decile"))
    return (a.join(b, ["ban", "to_dt"]).groupBy("from_dt", "to_dt", "from_decile", "to_decile")
            .agg(F.count(F.lit(1)).alias("n_accounts")))


def score_decile_migration(spark: SparkSession, root: str) -> DataFrame:
    """Churn-score decile migration between consecutive score dates."""
    return decile_migration(Tables(spark, root).propensity_scores)
