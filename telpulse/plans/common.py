"""Derived sets shared by many jobs: active holdings, the account spine,
de-duplicated bills, scored sets, campaign arms and the newest complete
snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telpulse.functions import code, trim_upper
from telpulse.operators.dedup import latest_per_key
from telpulse.operators.joins import join_valid_at

CHURN_MODEL = "churn_12m_v3"
PRODUCT_MODELS = {"hsia_prop_v2": "HSIA", "ttv_prop_v1": "TTV", "shs_prop_v1": "SHS"}
PRODUCT_TYPES = ("HSIA", "TTV", "SHS", "SING", "MOB", "WHSIA")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def active_instances(pi: DataFrame) -> DataFrame:
    """Product rows whose cleaned status is active, with a cleaned ``product``."""
    return pi.where(trim_upper("stat_cd") == "A").withColumn("product", code("prod_typ_cd"))


def active_bans(pi: DataFrame, snap_dt: dt.date) -> DataFrame:
    """Distinct accounts with an active product row on one snapshot."""
    return active_instances(pi).where(F.col("snap_dt") == F.lit(snap_dt)).select("ban").distinct()


def active_spine(pi: DataFrame) -> DataFrame:
    """The account-month spine: distinct (ban, ref_dt) of active product rows."""
    return active_instances(pi).select("ban", F.col("snap_dt").alias("ref_dt")).distinct()


def latest_bills(bills: DataFrame, count_as: str | None = None) -> DataFrame:
    """One bill per (ban, bill_dt): the reissue with the greatest document id."""
    return latest_per_key(bills, ["ban", "bill_dt"], ["bill_doc_id"], count_as=count_as)


def newest(df: DataFrame, col: str) -> DataFrame:
    """Rows carrying the greatest value of ``col`` (a one-row scalar join)."""
    top = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(top), col)


def latest_scores(ps: DataFrame, model_ids, score_dt: dt.date | None = None,
                  drop_null: bool = True) -> DataFrame:
    """Scores per (ban, model_id) of the given models on ``score_dt`` (the newest
    date when None): the row of the latest run, null scores dropped after."""
    s = ps.where(F.col("model_id").isin(list(model_ids)))
    s = s.where(F.col("score_dt") == F.lit(score_dt)) if score_dt else newest(s, "score_dt")
    best = latest_per_key(s.select("ban", "model_id", "score_dt", "run_ts", "score"),
                          ["ban", "model_id", "score_dt"], ["run_ts", "score"])
    return best.where(F.col("score").isNotNull()) if drop_null else best


def churn_labels(deacts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct accounts with a voluntary deactivation dated in [start, end]."""
    return (deacts.where((F.col("vol") == 1) & F.col("deact_dt").between(F.lit(start), F.lit(end)))
            .select("ban").distinct())


def scored_with_label(ps: DataFrame, deacts: DataFrame, score_dt: dt.date = d("2024-04-01"),
                      label_start: dt.date = d("2024-04-01"), label_end: dt.date = d("2024-06-30"),
                      model_id: str = CHURN_MODEL) -> DataFrame:
    """Churn scores of one date with the outcome label of the following window."""
    scores = latest_scores(ps, [model_id], score_dt).select("ban", "score")
    pos = churn_labels(deacts, label_start, label_end).withColumn("label", F.lit(1))
    return scores.join(pos, "ban", "left").withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))


def campaign_arms(contacts: DataFrame, pi: DataFrame, camp_cd: str = "CMP2405",
                  snap_dt: dt.date = d("2024-05-01")) -> DataFrame:
    """Eligible accounts (active on ``snap_dt``) with arm 'treatment' when the
    campaign contacted them, else 'control'."""
    eligible = active_bans(pi, snap_dt)
    treated = (contacts.where(F.col("camp_cd") == camp_cd).select("ban").distinct()
               .withColumn("_t", F.lit(1)))
    return (eligible.join(treated, "ban", "left")
            .select("ban", F.when(F.col("_t") == 1, "treatment").otherwise("control").alias("arm")))


def snapshot_counts(pi: DataFrame) -> DataFrame:
    return pi.groupBy("snap_dt").agg(F.count(F.lit(1)).alias("n_rows"))


def complete_snapshot(pi: DataFrame, recent: int = 6, ratio: float = 0.8) -> DataFrame:
    """The newest snapshot date whose row count reaches ``ratio`` × the mean
    count of the ``recent`` newest dates; one row (snap_dt, n_rows) or none.

    Works on the per-date counts, a table with one row per snapshot date.
    """
    counts = snapshot_counts(pi)
    w = Window.orderBy(F.col("snap_dt").desc())
    recent_rows = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= recent)
    mean = recent_rows.agg(F.avg("n_rows").alias("_mean"))
    ok = recent_rows.where(F.col("n_rows") >= ratio * mean.scalar())
    return ok.orderBy(F.col("snap_dt").desc()).limit(1).select("snap_dt", "n_rows")


def on_complete_snapshot(pi: DataFrame) -> DataFrame:
    """Product rows of the newest complete snapshot."""
    return pi.join(F.broadcast(complete_snapshot(pi).select("snap_dt")), "snap_dt")


def account_versions(ba: DataFrame) -> DataFrame:
    """Account versions with cleaned codes and the postal prefix."""
    from telpulse.functions import ebill_flag, postal_prefix
    return ba.select(
        "ban", "acct_ver_id", "cust_id", "eff_start_ts", "eff_end_ts",
        code("province").alias("province"), code("cr_risk_txt").alias("cr_risk_txt"),
        ebill_flag("ebill_ind").alias("ebill_ind"), code("lang_cd").alias("lang_cd"),
        code("pay_mthd_cd").alias("pay_mthd_cd"), postal_prefix("postal_cd").alias("postal_prefix"))


def version_asof(spine: DataFrame, ba: DataFrame, ref_col: str = "ref_dt",
                 prefer_lowest_id: bool = False) -> DataFrame:
    """Attach the account version valid on ``ref_col``.

    Overlaps resolve to the greatest start, then the greatest version id; with
    ``prefer_lowest_id`` to the lowest version id.
    """
    v = account_versions(ba)
    if prefer_lowest_id:
        return join_valid_at(spine, v, "ban", ref_col, "eff_start_ts", "eff_end_ts",
                             ["acct_ver_id"], smallest=True)
    return join_valid_at(spine, v, "ban", ref_col, "eff_start_ts", "eff_end_ts",
                         ["eff_start_ts", "acct_ver_id"])


def is_current_version(c="eff_end_ts"):
    return F.to_date(F.col(c)) == F.lit(d("9999-12-31"))
