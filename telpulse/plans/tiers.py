"""Which internet speed tier an account without internet would take."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import code, code_or_unknown
from telpulse.operators.dedup import latest_per_key
from telpulse.operators.sinks import write_table
from telpulse.plans.accounts import area_profile
from telpulse.plans.common import active_instances, d, latest_scores, version_asof
from telpulse.plans.features import CATEGORICAL, holding_family
from telpulse.plans.labels import seeded_hash
from telpulse.plans.models import _cast_numeric, _numeric_columns, _prep_stages, save_model
from telpulse.session import checkpointed, scratch_path
from telpulse.sources.tables import Tables

TIERS = ("low", "medium", "high")
MODEL = "internet_tier"


def speed_tier(speed: str):
    """Low below 500 Mbps, medium below 1000, high from there."""
    return F.when(F.col(speed) < 500, "low").when(F.col(speed) < 1000, "medium").when(F.col(speed) >= 1000, "high")


def first_tiers(pi: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(instance, ban, ref_dt, tier) of internet activated from ``first`` to
    ``last``: the tier of the earliest snapshot that knows a speed."""
    internet = pi.where((code("prod_typ_cd") == "HSIA") & F.col("speed_mbps").isNotNull())
    start = latest_per_key(internet.select("prod_instnc_id", "snap_dt", "snap_id", "ban", "actvn_ts", "speed_mbps"),
                           ["prod_instnc_id"], ["snap_dt", "snap_id"], smallest=True)
    activated = F.to_date("actvn_ts")
    return start.where(activated.between(F.lit(first), F.lit(last))).select(
        "prod_instnc_id", "ban", F.trunc(activated, "month").alias("ref_dt"), speed_tier("speed_mbps").alias("tier"))


def tier_features(keys: DataFrame, t: Tables) -> DataFrame:
    """Holdings, account codes and area of (ban, ref_dt) as known before ref_dt."""
    valid = version_asof(keys.withColumn("_asof", F.date_sub("ref_dt", 1)), t.billing_accounts, ref_col="_asof")
    profile = valid.select("ban", "ref_dt", F.col("postal_prefix").alias("area_cd"),
                           *[code_or_unknown(c).alias(c) for c in CATEGORICAL])
    # Areas are a fixed list.
    located = profile.join(F.broadcast(area_profile(t.code_lists)), "area_cd", "left").drop("area_cd")
    return located.join(holding_family(keys, t.product_instances), ["ban", "ref_dt"], "left")


def fit_tiers(rows: DataFrame, seed: int = 7):
    """A forest of shallow trees with large leaves, whose probabilities stay
    near the tiers' shares where the features say little."""
    numeric = [c for c in _numeric_columns(rows) if c != "prod_instnc_id"]
    stages, names = _prep_stages(numeric)
    label = StringIndexerModel.from_labels(list(TIERS), inputCol="tier", outputCol="label")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=100, maxDepth=4,
                                    minInstancesPerNode=20, maxBins=64, seed=seed)
    return Pipeline(stages=[*stages, forest]).fit(label.transform(_cast_numeric(rows, numeric))), numeric, names


def tier_probabilities(model, numeric: list[str], rows: DataFrame) -> DataFrame:
    """``rows`` with a probability column for each tier."""
    p = vector_to_array("probability")
    return model.transform(_cast_numeric(rows, numeric)).select(
        *rows.columns, *[p[i].alias(tier) for i, tier in enumerate(TIERS)])


def tier_log_loss(model, numeric: list[str], train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Held-out rows, and the log loss of the model and of the learning shares."""
    def loss(source):
        chosen = F.coalesce(*[F.when(F.col("tier") == tier, source(tier)) for tier in TIERS])
        return F.avg(-F.log(F.greatest(chosen, F.lit(1e-15))))
    shares = train.agg(F.struct(*[F.avg((F.col("tier") == tier).cast("double")).alias(tier) for tier in TIERS]).alias("s"))
    scored = tier_probabilities(model, numeric, held_out).withColumn("_shares", shares.scalar())
    return scored.agg(F.count(F.lit(1)).alias("n"), loss(F.col).alias("model_loss"),
                      loss(lambda tier: F.col("_shares")[tier]).alias("share_loss"))


def without_internet(pi: DataFrame, snap_dt: dt.date) -> DataFrame:
    """Accounts active on a snapshot, none of whose active products is internet."""
    active = active_instances(pi).where(F.col("snap_dt") == F.lit(snap_dt))
    has = F.max(F.coalesce(F.col("product") == "HSIA", F.lit(False)))
    return active.groupBy("ban").agg(has.alias("_has")).where(~F.col("_has")).select("ban")


def internet_tier_recommendation(spark: SparkSession, root: str, evaluation: str | None = None,
                                 snap_dt: dt.date = d("2024-05-01"), first: dt.date = d("2023-02-01"),
                                 last: dt.date = d("2024-04-30")) -> DataFrame:
    """Tier probabilities, the tier to offer and the internet score of every
    active account without internet.

    The model learns from four fifths of the instances activated from
    ``first`` to ``last`` and is saved; ``evaluation`` receives its log loss on
    the others.  The low tier is never offered."""
    t = Tables(spark, root)
    taken = first_tiers(t.product_instances, first, last)
    keys = taken.select("ban", "ref_dt").distinct()
    held = F.conv(F.substring(seeded_hash("prod_instnc_id"), 1, 8), 16, 10).cast("long") % 5 == 0
    rows = checkpointed(taken.join(tier_features(keys, t), ["ban", "ref_dt"]).withColumn("_held", held))
    train, held_out = rows.where(~F.col("_held")).drop("_held"), rows.where("_held").drop("_held")
    model, numeric, names = fit_tiers(train)
    save_model(spark, model, names, name=MODEL, source=root)
    write_table(tier_log_loss(model, numeric, train, held_out), evaluation or scratch_path(spark, "tier-evaluation"))
    accounts = without_internet(t.product_instances, snap_dt).withColumn("ref_dt", F.lit(snap_dt))
    scored = tier_probabilities(model, numeric, tier_features(accounts, t))
    scores = latest_scores(t.propensity_scores, ["hsia_prop_v2"], snap_dt, drop_null=False).select("ban", "score")
    return scored.join(scores, "ban", "left").select(
        "ban", "score", *TIERS, F.when(F.col("high") > F.col("medium"), "hsic_3").otherwise("hsic_2").alias("reco"),
        F.greatest("medium", "high").alias("tier_score"))
