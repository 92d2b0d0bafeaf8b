"""Evaluation of churn and product scores against later outcomes: lift by
score quantile, ventile gains, confusion matrix, ROC and PR areas, score
histograms and top-k product capture.  Any scored table works, so the same
code evaluates upstream scores and the engine's own models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import trim_upper
from telpulse.operators.ranking import average_rank, global_cumsum, global_row_number, grouped_tiles
from telpulse.operators.stats import exact_quantiles
from telpulse.plans.common import PRODUCT_MODELS, d, is_current_version, latest_scores, scored_with_label
from telpulse.operators.dedup import latest_per_key
from telpulse.sources.tables import Tables


def _scored(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return scored_with_label(t.propensity_scores, t.deactivations)


def lift_by_quantile(scored: DataFrame, q: int = 10) -> DataFrame:
    """Bins cut at the interpolated 1/q .. (q−1)/q quantiles of score, right
    closed, bin 1 highest; mean score, actual rate and lift per non-empty bin."""
    probs = [i / q for i in range(1, q)]
    cuts = (exact_quantiles(scored.withColumn("_g", F.lit(0)), "_g", "score", probs)
            .groupBy("_g").agg(F.array_sort(F.collect_list(F.struct("prob", "value"))).alias("_c"))
            .select(F.transform("_c", lambda s: s["value"]).alias("_cuts")))
    overall = scored.agg(F.avg("label").alias("_overall"))
    binned = scored.withColumn("_cuts", cuts.scalar()).withColumn(
        "bin", (F.lit(q) - F.size(F.filter("_cuts", lambda c: F.col("score") > c))).cast("int"))
    out = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                                    F.avg("label").alias("actual_rate"))
    return out.withColumn("_overall", overall.scalar()).select(
        "bin", "n", "mean_score", "actual_rate",
        F.when(F.col("_overall") != 0, F.col("actual_rate") / F.col("_overall")).alias("lift"))


def eval_lift(spark: SparkSession, root: str) -> DataFrame:
    """Ten-quantile lift table of the April 2024 churn scores."""
    return lift_by_quantile(_scored(spark, root))


def gains_table(scored: DataFrame, q: int = 20) -> DataFrame:
    """Per (segment, tile) gains: counts, rate, lift, cumulative lift, capture."""
    tiles = grouped_tiles(scored, "segment", [F.col("score").desc(), F.col("ban").asc()], q, "ventile")
    per = tiles.groupBy("segment", "ventile").agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("label").cast("long").alias("positives"))
    w = Window.partitionBy("segment").orderBy("ventile").rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy("segment")
    seg_n, seg_p = F.sum("n").over(wt), F.sum("positives").over(wt)
    cum_n, cum_p = F.sum("n").over(w), F.sum("positives").over(w)
    seg_rate = F.when(seg_n > 0, seg_p / seg_n)
    rate = F.col("positives") / F.col("n")
    return per.select(
        "segment", "ventile", "n", "positives", rate.alias("rate"),
        F.when(seg_rate != 0, rate / seg_rate).alias("lift"),
        F.when(seg_rate != 0, (cum_p / cum_n) / seg_rate).alias("cum_lift"),
        F.when(seg_p != 0, cum_p / seg_p).alias("capture"))


def eval_capture(spark: SparkSession, root: str) -> DataFrame:
    """Ventile gains overall and per province of the account's current version."""
    t = Tables(spark, root)
    scored = scored_with_label(t.propensity_scores, t.deactivations)
    cur = latest_per_key(t.billing_accounts.where(is_current_version()).select("ban", "acct_ver_id", "province"),
                         ["ban"], ["acct_ver_id"], smallest=True)
    prov = (scored.join(cur, "ban", "left")
            .withColumn("segment", F.coalesce(trim_upper("province"), F.lit("UNKNOWN"))))
    both = scored.withColumn("segment", F.lit("ALL")).unionByName(prov.select(*scored.columns, "segment"))
    return gains_table(both)


def classification(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 at ``threshold``."""
    pred = (F.col("score") >= threshold).cast("int")
    c = scored.agg(
        F.sum(F.when((pred == 1) & (F.col("label") == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when((pred == 1) & (F.col("label") == 0), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when((pred == 0) & (F.col("label") == 0), 1).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when((pred == 0) & (F.col("label") == 1), 1).otherwise(0)).cast("long").alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return c.select("tp", "fp", "tn", "fn", F.when(n > 0, (tp + tn) / n).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def eval_classification(spark: SparkSession, root: str) -> DataFrame:
    """Threshold-0.5 classification report of the April 2024 churn scores."""
    return classification(_scored(spark, root))


def roc_pr_auc(scored: DataFrame) -> DataFrame:
    """ROC area (Mann-Whitney with ties as one half, from average ranks) and
    average precision (distinct thresholds high to low, ties together).

    Both use distributed global ranks; nothing is collected."""
    s = scored.select("ban", "score", "label")
    ranks = average_rank(s, "score", "ban", "_r")
    totals = s.agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives"))
    rsum = ranks.where(F.col("label") == 1).agg(F.sum("_r").alias("_rs"))
    # average precision: for each distinct score, rows and positives at or above it
    all_rn = global_row_number(s, [F.col("score").desc(), F.col("ban").asc()], name="_ra")
    at_or_above = all_rn.groupBy("score").agg(F.max("_ra").alias("_all"))
    pos = s.where(F.col("label") == 1)
    pos_rn = global_row_number(pos, [F.col("score").desc(), F.col("ban").asc()], name="_rp")
    tp = pos_rn.groupBy("score").agg(F.max("_rp").alias("_tp"), F.count(F.lit(1)).alias("_ps"))
    ap = tp.join(at_or_above, "score").agg(F.sum(F.col("_ps") * F.col("_tp") / F.col("_all")).alias("_ap"))
    out = totals.withColumn("_rs", rsum.scalar()).withColumn("_ap", ap.scalar())
    p, n = F.col("positives"), F.col("n")
    neg = n - p
    ok = (p > 0) & (neg > 0)
    roc = (F.col("_rs") - p * (p + 1) / 2) / (p * neg)
    return out.select("n", "positives", F.when(ok, roc).alias("roc_auc"), F.when(ok, F.col("_ap") / p).alias("pr_auc"))


def eval_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC and PR areas of the April 2024 churn scores."""
    return roc_pr_auc(_scored(spark, root))


def curve_points(scored: DataFrame) -> DataFrame:
    """One point of the ROC and precision-recall curves per distinct score:
    true and false positives, their rates and the precision when every row
    with at least that score counts as positive.

    Rates are null without positives (or negatives).  Running totals go over
    distinct scores, not rows."""
    per = scored.groupBy("score").agg(F.sum("label").cast("long").alias("_p"), F.sum(1 - F.col("label")).cast("long").alias("_n"))
    order = [F.col("score").desc()]
    points = global_cumsum(global_cumsum(per, order, "_p", "tp"), order, "_n", "fp")
    totals = scored.agg(F.sum("label").alias("p"), F.sum(1 - F.col("label")).alias("n"))
    points = points.withColumns({"_tot_p": totals.select("p").scalar(), "_tot_n": totals.select("n").scalar()})
    return points.select(
        F.col("score").alias("threshold"), F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        F.when(F.col("_tot_p") > 0, F.col("tp") / F.col("_tot_p")).alias("tpr"),
        F.when(F.col("_tot_n") > 0, F.col("fp") / F.col("_tot_n")).alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))


def eval_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC and precision-recall curve points of the April 2024 churn scores."""
    return curve_points(_scored(spark, root))


def score_histogram(scored: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width score bins on [0, 1] per label, with the share of that label."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    per = scored.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("label")))


def eval_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """100-bin score histogram of the April 2024 churn scores per outcome."""
    return score_histogram(_scored(spark, root))


def top_k_capture(scores: DataFrame, truth: DataFrame, k: int = 2) -> DataFrame:
    """Share of true (ban, product) pairs whose product ranks within the
    account's top ``k`` scores, per product and overall ('ALL')."""
    w = Window.partitionBy("ban").orderBy(F.col("score").desc(), F.col("product").asc())
    ranked = scores.withColumn("_rank", F.row_number().over(w))
    t = truth.join(scores.select("ban").distinct(), "ban", "left_semi")
    j = t.join(ranked.select("ban", "product", "_rank"), ["ban", "product"], "left")
    hit = F.when(F.col("_rank") <= k, 1).otherwise(0)
    per = j.groupBy("product").agg(F.count(F.lit(1)).alias("n_truth"), F.sum(hit).cast("long").alias("hits"))
    total = per.agg(F.lit("ALL").alias("product"), F.sum("n_truth").cast("long").alias("n_truth"),
                    F.sum("hits").cast("long").alias("hits"))
    both = per.unionByName(total)
    return both.withColumn("capture", F.when(F.col("n_truth") > 0, F.col("hits") / F.col("n_truth")))


def eval_top_k_product(spark: SparkSession, root: str) -> DataFrame:
    """Top-two capture of April-June 2024 product acquisitions by April propensity scores."""
    t = Tables(spark, root)
    mapping = F.create_map(*[x for kv in PRODUCT_MODELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    scores = (latest_scores(t.propensity_scores, list(PRODUCT_MODELS), d("2024-04-01"))
              .select("ban", mapping[F.col("model_id")].alias("product"), "score"))
    acts = t.product_instances.select("ban", trim_upper("prod_typ_cd").alias("product"),
                                      F.to_date("actvn_ts").alias("_a"))
    truth = (acts.where(F.col("_a").between(F.lit(d("2024-04-01")), F.lit(d("2024-06-30"))) &
                        F.col("product").isin(*PRODUCT_MODELS.values()))
             .select("ban", "product").distinct())
    return top_k_capture(scores, truth)


def cumulative_lift(scored: DataFrame, step_pct: int = 5) -> DataFrame:
    """Lift of the top x% of rows by score, for x = step, 2 × step, .. 100.

    The top x% is the first ceil(n × x / 100) rows in score order (ties by
    ban).  Each row is assigned the first step whose top contains it, steps
    are counted, and running totals over the (at most 100) steps give the
    cumulative rows and positives; every step appears even when empty."""
    steps = 100 // step_pct
    ranked = global_row_number(scored.select("ban", "score", "label"), [F.col("score").desc(), F.col("ban").asc()],
                               name="_rn", total_as="_n")
    first_step = (F.floor((F.col("_rn") - 1) * steps / F.col("_n")) + 1).cast("int")
    per = ranked.groupBy(first_step.alias("_s")).agg(F.count(F.lit(1)).alias("_rows"),
                                                     F.sum("label").alias("_pos"))
    totals = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_p"))
    grid = totals.select("_n", "_p", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_s"))
    w = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(per, "_s", "left").select(
        "_s", "_n", "_p", F.sum(F.coalesce("_rows", F.lit(0))).over(w).alias("n_top"),
        F.sum(F.coalesce("_pos", F.lit(0))).over(w).alias("positives"))
    rate = F.when(F.col("n_top") > 0, F.col("positives") / F.col("n_top"))
    overall = F.when(F.col("_p") > 0, F.col("_p") / F.col("_n"))
    return cum.select((F.col("_s") * step_pct).cast("int").alias("pct"), F.col("n_top").cast("long").alias("n_top"),
                      F.col("positives").cast("long").alias("positives"), rate.alias("cum_rate"),
                      (rate / overall).alias("cum_lift"))


def eval_cumulative_lift(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative lift of the April 2024 churn scores in 5% steps."""
    return cumulative_lift(_scored(spark, root))
