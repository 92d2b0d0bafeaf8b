"""Training labels and splits: the churn spine with time-based splits, a
stratified hold-out and negative down-sampling.

Random choices use an MD5 of the key and a seed, so they repeat exactly
across runs, partitionings and engines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.operators.ranking import global_cumsum, grouped_row_number
from telpulse.plans.common import active_instances, d, version_asof
from telpulse.session import scratch_path
from telpulse.sources.tables import Tables

SPINE_START, SPINE_END, SEED = d("2023-01-01"), d("2024-05-31"), 42


def seeded_hash(*cols, seed: int = SEED) -> Column:
    """Repeatable pseudo-random key: MD5 of the columns and the seed."""
    return F.md5(F.concat_ws("|", *[F.col(c) for c in cols], F.lit(str(seed))))


def label_spine(pi: DataFrame, deacts: DataFrame, ba: DataFrame, start: dt.date = SPINE_START,
                end: dt.date = SPINE_END, seed: int = SEED, tiles: int = 6) -> DataFrame:
    """Voluntary-churn positives per (ban, month), one seeded negative month
    for each account that has no positive, customer as of ref_dt and
    newest-first time tiles as test / validation / train."""
    dv = (deacts.where((F.col("vol") == 1) & F.col("deact_dt").between(F.lit(start), F.lit(end)))
          .select("ban", "deact_dt").distinct())
    pos = (dv.groupBy("ban", F.trunc("deact_dt", "month").alias("ref_dt"))
           .agg(F.min("deact_dt").alias("label_dt")).withColumn("label", F.lit(1)))
    months = (active_instances(pi).where(F.col("snap_dt").between(F.lit(start), F.lit(end)))
              .select("ban", F.col("snap_dt").alias("ref_dt")).distinct())
    eligible = months.join(pos.select("ban"), "ban", "left_anti")
    neg = (eligible.withColumn("_h", seeded_hash("ban", "ref_dt", seed=seed)).groupBy("ban")
           .agg(F.min_by("ref_dt", "_h").alias("ref_dt"))
           .withColumn("label_dt", F.lit(None).cast("date")).withColumn("label", F.lit(0)))
    spine = pos.unionByName(neg)
    with_cust = version_asof(spine, ba, prefer_lowest_id=True)
    dates = spine.select("ref_dt").distinct()
    tiled = dates.withColumn("_t", F.ntile(tiles).over(Window.orderBy(F.col("ref_dt").desc())))
    split = F.when(F.col("_t") == 1, "test").when(F.col("_t") == 2, "validation").otherwise("train")
    return (with_cust.join(F.broadcast(tiled), "ref_dt")
            .select("ban", "ref_dt", "cust_id", F.col("label").cast("int").alias("label"), "label_dt",
                    split.alias("split_type")))


def period_spine(events: DataFrame, population: DataFrame, period: str, start: dt.date, end: dt.date) -> DataFrame:
    """Labelled (ban, ref_dt) rows by day, week or month.

    ``events`` and ``population`` hold (ban, day): what is to be predicted, and
    the days on which an account was observed.  An account with an event in a
    period has label 1 there and the first event's day; one that was only
    observed has label 0.  If ``start`` and ``end`` are the same day, the rows
    are there to be scored: everyone observed that day, none with a label 1."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"period must be day, week or month, not {period}")
    within = F.col("day").between(F.lit(start), F.lit(end)) & F.col("ban").isNotNull()
    seen = population.where(within)
    if start == end:
        return seen.select("ban", F.col("day").alias("ref_dt"), F.lit(0).alias("label"), F.lit(None).cast("date").alias("label_dt")).distinct()
    rows = events.where(within).withColumn("label_dt", F.col("day")).unionByName(seen.withColumn("label_dt", F.lit(None).cast("date")))
    ref = F.to_date(F.date_trunc(period, "day"))
    # One grouping settles both: a period with an event is never a negative.
    out = rows.groupBy("ban", ref.alias("ref_dt")).agg(F.min("label_dt").alias("label_dt"))
    return out.select("ban", "ref_dt", F.col("label_dt").isNotNull().cast("int").alias("label"), "label_dt")


def _churn_periods(t: Tables, period: str, start: dt.date, end: dt.date) -> DataFrame:
    churned = t.deactivations.where(F.col("vol") == 1).select("ban", F.col("deact_dt").alias("day"))
    return period_spine(churned, active_instances(t.product_instances).select("ban", F.col("snap_dt").alias("day")), period, start, end)


def weekly_churn_spine(spark: SparkSession, root: str) -> DataFrame:
    """Voluntary churn by week of 2024, next to the weeks of monthly snapshots without it."""
    return _churn_periods(Tables(spark, root), "week", d("2024-01-01"), SPINE_END)


def churn_prediction_spine(spark: SparkSession, root: str, day: dt.date = d("2024-05-01")) -> DataFrame:
    """Accounts to be scored for churn as of one day."""
    return _churn_periods(Tables(spark, root), "day", day, day)


SPINE_COLUMNS = ("ban", "ref_dt", "cust_id", "label", "label_dt", "split_type")


def persist_spine(spark: SparkSession, spine: DataFrame, path: str) -> DataFrame:
    """Write the spine partitioned by split_type, replacing every split the
    batch carries (a rerun replaces all training rows), and read it back."""
    (spine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("split_type").parquet(path))
    return spark.read.parquet(path).select(*SPINE_COLUMNS)


def spine_of(t: Tables) -> DataFrame:
    return label_spine(t.product_instances, t.deactivations, t.billing_accounts)


def churn_label_spine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Churn training spine, stored by split."""
    return persist_spine(spark, spine_of(Tables(spark, root)), path or scratch_path(spark, "churn_spine"))


def stratified_holdout(rows: DataFrame, label: str = "label", fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Assign 'holdout' to round(fraction × n) seeded rows of each label value, 'train' to the rest."""
    h = rows.withColumn("_h", seeded_hash("ban", "ref_dt", seed=seed))
    ranked = grouped_row_number(h, label, [F.col("_h"), F.col("ban"), F.col("ref_dt")], name="_r", size_as="_n")
    part = F.when(F.col("_r") <= F.round(F.col("_n") * fraction, 0), "holdout").otherwise("train")
    return ranked.select("ban", "ref_dt", F.col(label).cast("int").alias("label"), part.alias("part"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, label-preserving 20% hold-out of the churn spine."""
    return stratified_holdout(spine_of(Tables(spark, root)))


def downsample_negatives(rows: DataFrame, ratio: float = 3.0, seed: int = SEED) -> DataFrame:
    """All positives plus whole negative accounts, in seeded order, until
    their rows reach ``ratio`` × positives."""
    pos = rows.where(F.col("label") == 1)
    negs = rows.where(F.col("label") == 0)
    target = pos.agg((F.count(F.lit(1)) * ratio).alias("_target"))
    acc = negs.groupBy("ban").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_h", seeded_hash("ban", seed=seed))
    cum = global_cumsum(acc, [F.col("_h"), F.col("ban")], "_rows", "_cum")
    chosen = cum.where(F.col("_cum") <= target.scalar()).select("ban")
    kept = negs.join(chosen, "ban", "left_semi")
    return pos.unionByName(kept).select("ban", "ref_dt", F.col("label").cast("int").alias("label"))


def negative_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Training split of the churn spine down-sampled to three negatives per positive."""
    spine = spine_of(Tables(spark, root)).where(F.col("split_type") == "train")
    return downsample_negatives(spine)
