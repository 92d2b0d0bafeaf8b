"""Next-product propensity: which product type an account acquires next.

Training rows are (account, month) pairs in which the account activated an
instance of a type it did not hold on the previous month's snapshot; the
class is that type (the earliest activation when several).  Features come
only from facts before the month: the previous snapshot's holdings, twelve
months of bills, the account version valid the day before and trailing web
activity.  A multiclass random forest gives one probability per type; types
never seen in training get probability 0, so each account's six
probabilities sum to 1.

Scoring covers accounts active on a snapshot, with features as of the first
day of the following month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.functions import code
from telpulse.plans.billing import billing_stats
from telpulse.plans.common import PRODUCT_TYPES, active_instances, d
from telpulse.plans.features import CATEGORICAL, holding_family, join_families, profile_family, web_family
from telpulse.plans.labels import seeded_hash
from telpulse.plans.models import _cast_numeric, _numeric_columns, _prep_stages
from telpulse.session import checkpointed
from telpulse.sources.tables import Tables

SCORE_SNAPSHOT = d("2024-05-01")


def acquisitions(pi: DataFrame, first: dt.date = d("2023-02-01"), last: dt.date = d("2024-05-01")) -> DataFrame:
    """(ban, ref_dt, product): the earliest new-type activation per account-month."""
    acts = (pi.select("ban", code("prod_typ_cd").alias("product"), "actvn_ts")
            .withColumn("ref_dt", F.trunc(F.to_date("actvn_ts"), "month"))
            .where(F.col("ref_dt").between(F.lit(first), F.lit(last)) & F.col("product").isin(*PRODUCT_TYPES))
            .distinct())
    prev = (active_instances(pi).select("ban", "product", F.add_months("snap_dt", 1).alias("ref_dt"))
            .distinct())
    new = acts.join(prev, ["ban", "product", "ref_dt"], "left_anti")
    first_new = new.groupBy("ban", "ref_dt").agg(F.min(F.struct("actvn_ts", "product")).alias("_f"))
    return first_new.select("ban", "ref_dt", F.col("_f.product").alias("product"))


def product_features(keys: DataFrame, t: Tables) -> DataFrame:
    """Point-in-time features for (ban, ref_dt) keys."""
    families = [billing_stats(keys, t.bill_documents).drop("last_z"), holding_family(keys, t.product_instances),
                profile_family(keys, t.billing_accounts), web_family(keys, t.web_hits)]
    return join_families(keys, families).fillna("UNKNOWN", subset=list(CATEGORICAL))


def _holdout_flag(rows: DataFrame, fraction: float = 0.2, seed: int = 42):
    u = F.conv(F.substring(seeded_hash("ban", "ref_dt", seed=seed), 1, 8), 16, 10).cast("double") / float(16 ** 8)
    return rows.withColumn("_holdout", u < fraction)


def fit_next_product(train: DataFrame, trees: int = 60, depth: int = 8, seed: int = 7):
    """Fit encoders, imputer and a multiclass forest on ``train`` (features plus ``product``)."""
    numeric = _numeric_columns(train)
    stages, _ = _prep_stages(numeric)
    label = StringIndexer(inputCol="product", outputCol="label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                                    seed=seed, maxBins=64)
    model = Pipeline(stages=[label, *stages, forest]).fit(_cast_numeric(train, numeric))
    return model, numeric, list(model.stages[0].labels)


def type_probabilities(model, numeric, labels, rows: DataFrame, keys=("ban",)) -> DataFrame:
    """One row per (keys, product type) with the predicted probability."""
    p = vector_to_array(F.col("probability"))
    pos = {lab: i for i, lab in enumerate(labels)}
    per = F.array(*[F.struct(F.lit(t).alias("product"),
                             (p[pos[t]] if t in pos else F.lit(0.0)).cast("double").alias("prob"))
                    for t in PRODUCT_TYPES])
    scored = model.transform(_cast_numeric(rows, numeric).withColumn("product", F.lit(labels[0])))
    return scored.select(*keys, F.explode(per).alias("_p")).select(*keys, "_p.product", "_p.prob")


def training_rows(t: Tables) -> DataFrame:
    """Features and class of every acquisition, stored once: encoders, imputer
    and model each scan them, some many times."""
    acq = checkpointed(acquisitions(t.product_instances))
    return checkpointed(product_features(acq.select("ban", "ref_dt"), t).join(acq, ["ban", "ref_dt"]))


def next_product_model(spark: SparkSession, root: str, snap_dt: dt.date = SCORE_SNAPSHOT) -> DataFrame:
    """Fit on all acquisitions and score every account active on ``snap_dt``."""
    t = Tables(spark, root)
    model, numeric, labels = fit_next_product(training_rows(t))
    pop = (active_instances(t.product_instances).where(F.col("snap_dt") == F.lit(snap_dt)).select("ban").distinct()
           .withColumn("ref_dt", F.add_months(F.lit(snap_dt), 1)))
    return type_probabilities(model, numeric, labels, product_features(pop, t))


def next_product_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Top-two accuracy on a seeded 20% hold-out of training rows, for the
    model and for always predicting the two most frequent training classes."""
    rows = _holdout_flag(training_rows(Tables(spark, root)))
    train, test = rows.where(~F.col("_holdout")), rows.where(F.col("_holdout"))
    model, numeric, labels = fit_next_product(train.drop("_holdout"))
    features = test.select(*[c for c in test.columns if c != "product"])
    probs = type_probabilities(model, numeric, labels, features, keys=("ban", "ref_dt"))
    order = Window.partitionBy("ban", "ref_dt").orderBy(F.col("prob").desc(), F.col("product"))
    top2 = probs.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= 2).select("ban", "ref_dt", "product")
    truth = test.select("ban", "ref_dt", "product")
    freq = train.groupBy("product").agg(F.count(F.lit(1)).alias("_n"))
    top_classes = freq.orderBy(F.col("_n").desc(), F.col("product")).limit(2).select("product")
    model_hits = truth.join(top2, ["ban", "ref_dt", "product"], "left_semi").count()
    base_hits = truth.join(F.broadcast(top_classes), "product", "left_semi").count()
    n = truth.count()
    return spark.createDataFrame([("model", n, model_hits), ("top_two_classes", n, base_hits)],
                                 "method string, n bigint, hits bigint").withColumn("top2_rate", F.col("hits") / F.col("n"))


def fit_next_product_mlp(train: DataFrame, hidden: int = 8, iters: int = 40, seed: int = 7):
    """Same encoders and imputer as the forest, then z-scored features into a
    dense softmax network (one hidden layer) over the product classes.  The
    network has no weight penalty, so it is kept small and stopped early."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler
    numeric = _numeric_columns(train)
    stages, _ = _prep_stages(numeric, one_hot=True)
    assembler = stages[-1]
    assembler.setOutputCol("_raw")
    label = StringIndexer(inputCol="product", outputCol="label", stringOrderType="alphabetAsc")
    cast = _cast_numeric(train, numeric)
    prep = Pipeline(stages=[label, *stages, StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                                                           withStd=True)]).fit(cast)
    labels = list(prep.stages[0].labels)
    width = len(prep.transform(cast.limit(1)).first()["features"])
    mlp = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=[width, hidden, len(labels)],
                                         maxIter=iters, seed=seed)
    model = Pipeline(stages=[prep, mlp]).fit(cast)
    return model, numeric, labels


def next_product_mlp(spark: SparkSession, root: str, snap_dt: dt.date = SCORE_SNAPSHOT) -> DataFrame:
    """Next-product probabilities from a dense softmax network, for accounts
    active on ``snap_dt``."""
    t = Tables(spark, root)
    model, numeric, labels = fit_next_product_mlp(training_rows(t))
    pop = (active_instances(t.product_instances).where(F.col("snap_dt") == F.lit(snap_dt)).select("ban").distinct()
           .withColumn("ref_dt", F.add_months(F.lit(snap_dt), 1)))
    return type_probabilities(model, numeric, labels, product_features(pop, t))
