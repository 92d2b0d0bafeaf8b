"""Churn models on Spark ML: feature table, boosted-tree training with
validation early stopping, saved models with their feature list and
creation time, batch scoring into a date-partitioned score table,
importances, readable tree rules and a cross-validated leaderboard.

Encoders and imputers are fitted on the training split only and travel
inside the saved pipeline, so scoring applies exactly what training fitted."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.operators.ranking import global_row_number, global_tiles
from telpulse.operators.sinks import path_exists, replace_partition, write_table
from telpulse.plans.common import active_instances, d, on_complete_snapshot
from telpulse.plans.features import CATEGORICAL, align_features, assemble, numeric_features
from telpulse.plans.labels import persist_spine, spine_of
from telpulse.session import checkpoint_root, scratch_path
from telpulse.sources.tables import Tables

MODEL_NAME = "churn_gbt"
REGISTRY = "model_id string, features string, created_ts timestamp_ntz, name string, source string"


def model_root(spark: SparkSession) -> str:
    """Folder of saved models and their registry table, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/telpulse/models"


def feature_table(spark: SparkSession, t: Tables, spine: DataFrame, with_web: bool = False) -> DataFrame:
    """Assembled features for ``spine``, written once and read back so model
    fitting (which scans its input many times) starts from a short lineage."""
    path = scratch_path(spark, "features")
    write_table(assemble(spine, t, with_web=with_web), path, partition_by=["split_type"])
    return spark.read.parquet(path)


def churn_feature_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Spine plus all ten feature families, stored by split (the mode of
    each row).  The spine is written first, so every family starts from a
    short lineage instead of re-deriving the labels."""
    t = Tables(spark, root)
    spine = persist_spine(spark, spine_of(t), scratch_path(spark, "churn_spine"))
    target = path or scratch_path(spark, "churn_feature_table")
    (assemble(spine, t, with_web=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("split_type").parquet(target))
    return spark.read.parquet(target)


def _prep_stages(numeric: list[str], one_hot: bool = False) -> tuple[list, list[str]]:
    """Encoders, median imputer and assembler.  Trees read category indices
    directly; ``one_hot`` expands them into indicator vectors for linear
    models, which would otherwise read the indices as magnitudes."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in numeric]
    imputer = Imputer(inputCols=numeric, outputCols=imputed, strategy="median")
    stages = indexers + [imputer]
    cats = [f"{c}_idx" for c in CATEGORICAL]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=cats, outputCols=[f"{c}_ohe" for c in CATEGORICAL], handleInvalid="keep"))
        cats = [f"{c}_ohe" for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=imputed + cats, outputCol="features", handleInvalid="keep")
    return stages + [assembler], numeric + [f"{c}_idx" for c in CATEGORICAL]


def _class_weights(df: DataFrame) -> DataFrame:
    """Weight each class by n / (2 × class count) so both classes count alike."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    w = counts.select("label", (total.scalar() / (2.0 * F.col("_c"))).alias("weight"))
    return df.join(F.broadcast(w), "label")


def _numeric_columns(df: DataFrame) -> list[str]:
    cols = numeric_features(df, exclude=[f"{c}" for c in CATEGORICAL])
    return [c for c in cols if c != "weight"]


def _cast_numeric(df: DataFrame, cols) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])


def train_churn_model(spark: SparkSession, table: DataFrame, max_iter: int = 100, max_depth: int = 5,
                      seed: int = 7, min_leaf: int = 1) -> tuple[PipelineModel, list[str]]:
    """Fit encoders on the training split, then a GBT on train with the
    validation split as early-stopping set.  Returns the full pipeline and
    the ordered feature names."""
    numeric = _numeric_columns(table)
    table = _cast_numeric(table, numeric)
    stages, names = _prep_stages(numeric)
    train = table.where(F.col("split_type") == "train")
    prep = Pipeline(stages=stages).fit(train)
    fit_rows = _class_weights(table.where(F.col("split_type").isin("train", "validation")))
    fit_rows = prep.transform(fit_rows).withColumn("is_val", F.col("split_type") == "validation")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
                        maxDepth=max_depth, stepSize=0.1, validationIndicatorCol="is_val", validationTol=0.001,
                        seed=seed, maxBins=64, minInstancesPerNode=min_leaf)
    model = gbt.fit(fit_rows)
    return PipelineModel(stages=list(prep.stages) + [model]), names


def save_model(spark: SparkSession, model: PipelineModel, features: list[str], root: str | None = None,
               name: str = MODEL_NAME, source: str | None = None) -> str:
    """Save a pipeline and register its id, feature list, creation time, name
    and the folder of tables it learnt from."""
    base = root or model_root(spark)
    created = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    model_id = f"{name}_{created:%Y%m%d%H%M%S}_{uuid.uuid4().hex[:6]}"
    model.write().overwrite().save(f"{base}/{model_id}")
    meta = spark.createDataFrame([(model_id, json.dumps(features), created, name, source)], REGISTRY)
    meta.write.mode("append").parquet(f"{base}/registry")
    return model_id


def newest_model(spark: SparkSession, root: str | None = None, name: str = MODEL_NAME,
                 source: str | None = None) -> tuple[str, PipelineModel, list[str]] | None:
    """The last saved model of a name, or None; with ``source``, only of those
    that learnt from that folder of tables."""
    base = root or model_root(spark)
    if not path_exists(spark, f"{base}/registry"):
        return None
    saved = spark.read.schema(REGISTRY).parquet(f"{base}/registry").where(F.col("name") == name)
    if source is not None:
        saved = saved.where(F.col("source") == source)
    row = saved.orderBy(F.col("created_ts").desc(), F.col("model_id").desc()).first()
    if row is None:
        return None
    return row["model_id"], PipelineModel.load(f"{base}/{row['model_id']}"), json.loads(row["features"])


def score(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Churn probability of each row (class 1)."""
    numeric = [c for c in _numeric_columns(table)]
    out = model.transform(_cast_numeric(table, numeric))
    return out.withColumn("score", vector_to_array("probability")[1])


def churn_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the churn model; scores of the test split."""
    t = Tables(spark, root)
    spine = persist_spine(spark, spine_of(t), scratch_path(spark, "churn_spine"))
    table = feature_table(spark, t, spine)
    model, names = train_churn_model(spark, table)
    save_model(spark, model, names, source=root)
    test = table.where(F.col("split_type") == "test")
    return score(model, test).select("ban", "ref_dt", F.col("label").cast("int").alias("label"), "score")


def ensure_model(spark: SparkSession, root: str) -> tuple[str, PipelineModel, list[str]]:
    found = newest_model(spark, source=root)
    if found is None:
        churn_model_training(spark, root).count()
        found = newest_model(spark, source=root)
    return found


def churn_batch_scoring(spark: SparkSession, root: str, score_table: str | None = None,
                        score_date: dt.date = d("2024-06-01")) -> DataFrame:
    """Score every active account of the newest complete snapshot with the
    newest saved model and replace the score date's partition.  Features
    are aligned to the model's saved feature list before scoring."""
    t = Tables(spark, root)
    model_id, model, names = ensure_model(spark, root)
    pop = (active_instances(on_complete_snapshot(t.product_instances)).select("ban").distinct()
           .withColumn("ref_dt", F.lit(score_date)).withColumn("split_type", F.lit("score"))
           .withColumn("label", F.lit(None).cast("int")).withColumn("label_dt", F.lit(None).cast("date"))
           .withColumn("cust_id", F.lit(None).cast("long")))
    required = [n for n in names if not n.endswith("_idx")] + list(CATEGORICAL)
    feats = align_features(assemble(pop, t), required)
    scored = score(model, feats).select("ban", "score")
    ranked = global_tiles(scored, [F.col("score").desc(), F.col("ban").asc()], 10, "decile")
    out = ranked.select(F.col("ban").cast("string").alias("ban"), F.lit(score_date.isoformat()).alias("score_date"),
                        F.lit(model_id).alias("model_id"), "score", "decile")
    target = score_table or scratch_path(spark, "churn_scores")
    replace_partition(out, target, "score_date", score_date.isoformat())
    part = spark.read.parquet(f"{target}/score_date={score_date.isoformat()}")
    return part.select("ban", F.lit(score_date.isoformat()).alias("score_date"), "model_id", "score", "decile")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importances of the newest saved churn model, normalised to sum to 1."""
    _, model, names = ensure_model(spark, root)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(n, float(v) / total) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _rules(node, names, path, categories):
    """Walk a fitted tree; yield (conditions, prediction) per leaf.

    ``categories`` names the values behind each indexed column's numbers."""
    if node.getClass().getSimpleName() == "LeafNode":
        yield path, float(node.prediction())
        return
    split = node.split()
    name = names[split.featureIndex()]
    if split.getClass().getSimpleName() == "ContinuousSplit":
        thr = split.threshold()
        left, right = f"{name} <= {thr!r}", f"{name} > {thr!r}"
        lsql, rsql = f"`{name}` <= {thr!r}", f"`{name}` > {thr!r}"
    else:
        cats = sorted(float(c) for c in split.leftCategories())
        lst = ", ".join(f"{c:g}" for c in cats)
        known = categories[name]
        said = ", ".join(known[int(c)] if c < len(known) else "unknown" for c in cats)
        left, right = f"{name.removesuffix('_idx')} in ({said})", f"{name.removesuffix('_idx')} not in ({said})"
        lsql, rsql = f"`{name}` IN ({lst})", f"NOT (`{name}` IN ({lst}))"
    yield from _rules(node.leftChild(), names, path + [(left, lsql)], categories)
    yield from _rules(node.rightChild(), names, path + [(right, rsql)], categories)


def churn_tree_rules(spark: SparkSession, root: str, max_depth: int = 3) -> DataFrame:
    """Depth-limited decision tree on the training split, one readable rule per leaf."""
    t = Tables(spark, root)
    spine = spine_of(t).where(F.col("split_type") == "train")
    table = feature_table(spark, t, spine)
    numeric = _numeric_columns(table)
    rows = _cast_numeric(table, numeric)
    med = Imputer(inputCols=numeric, outputCols=numeric, strategy="median").fit(rows)
    rows = med.transform(rows)
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(rows)
    rows = indexer.transform(rows)
    names, categories = numeric + indexed, dict(zip(indexed, indexer.labelsArray))
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    bins = max(32, *(len(c) + 1 for c in categories.values()))
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=bins, seed=7).fit(assembled)
    leaves = list(_rules(tree._java_obj.rootNode(), names, [], categories))
    rule_of = None
    for i, (conds, _) in enumerate(leaves):
        cond = F.expr(" AND ".join(c[1] for c in conds)) if conds else F.lit(True)
        rule_of = F.when(cond, F.lit(i)) if rule_of is None else rule_of.when(cond, F.lit(i))
    per = rows.groupBy(rule_of.alias("_leaf")).agg(F.count(F.lit(1)).alias("support"),
                                                   F.avg("label").alias("probability"))
    meta = spark.createDataFrame(
        [(i, " AND ".join(c[0] for c in conds) or "all rows", int(pred)) for i, (conds, pred) in enumerate(leaves)],
        "_leaf int, rule string, predicted_class int")
    return meta.join(per, "_leaf").select("rule", "predicted_class", "probability", "support")


class TopShareCaptured(Evaluator):
    """Share of positives among the top ``fraction`` of rows by score."""

    def __init__(self, fraction: float = 0.1):
        super().__init__()
        self.fraction = fraction

    def _evaluate(self, dataset):
        s = dataset.select(vector_to_array("probability")[1].alias("score"), F.col("label").alias("_y"))
        s = s.withColumn("_id", F.monotonically_increasing_id())
        ranked = global_row_number(s, [F.col("score").desc(), F.col("_id").asc()], name="_rn", total_as="_n")
        agg = ranked.agg(F.sum(F.when(F.col("_rn") <= F.ceil(F.col("_n") * self.fraction), F.col("_y")).otherwise(0)).alias("_top"),
                         F.sum("_y").alias("_pos")).first()
        return float(agg["_top"]) / agg["_pos"] if agg["_pos"] else 0.0

    def isLargerBetter(self):
        return True


def model_leaderboard(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Grid-searched boosted trees, random forest and logistic regression,
    compared on the test split by recall then precision.

    Numeric features enter as sign(x) · log(1 + |x|): trees are unaffected
    by this monotone map, and the linear model is no longer dominated by
    the few very large accounts."""
    t = Tables(spark, root)
    spine = spine_of(t).where(F.col("split_type").isin("train", "test"))
    table = feature_table(spark, t, spine)
    numeric = _numeric_columns(table)
    table = _cast_numeric(table, numeric)
    table = table.select(*[(F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))).alias(c) if c in numeric else F.col(c)
                           for c in table.columns])
    stages, _ = _prep_stages(numeric, one_hot=True)
    prep = Pipeline(stages=stages).fit(table.where(F.col("split_type") == "train"))
    data = prep.transform(_class_weights(table.where(F.col("split_type") == "train")))
    test = prep.transform(table.where(F.col("split_type") == "test"))
    # Boosting learns a few hundred rows by heart unless trees are shallow and leaves hold many rows.
    gbt = GBTClassifier(labelCol="label", weightCol="weight", seed=7, maxIter=30, minInstancesPerNode=20, subsamplingRate=0.7)
    rf = RandomForestClassifier(labelCol="label", weightCol="weight", seed=7)
    lr = LogisticRegression(labelCol="label", weightCol="weight", maxIter=50, standardization=True)
    candidates = [("gbt", gbt, ParamGridBuilder().addGrid(gbt.maxDepth, [2, 3]).build()),
                  ("random_forest", rf, ParamGridBuilder().addGrid(rf.numTrees, [20, 50]).build()),
                  ("logistic_regression", lr, ParamGridBuilder().addGrid(lr.regParam, [0.3, 3.0]).build())]
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for name, est, grid in candidates:
        cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=TopShareCaptured(0.1),
                            numFolds=folds, seed=7, parallelism=len(grid))
        best = cv.fit(data).bestModel
        params = {p.name: best.getOrDefault(p) for p in grid[0].keys()}
        pred = best.transform(test)
        m = pred.agg(F.sum(F.when((F.col("prediction") == 1) & (F.col("label") == 1), 1).otherwise(0)).alias("tp"),
                     F.sum(F.when((F.col("prediction") == 1) & (F.col("label") == 0), 1).otherwise(0)).alias("fp"),
                     F.sum(F.when((F.col("prediction") == 0) & (F.col("label") == 1), 1).otherwise(0)).alias("fn")).first()
        recall = m["tp"] / (m["tp"] + m["fn"]) if (m["tp"] + m["fn"]) else None
        precision = m["tp"] / (m["tp"] + m["fp"]) if (m["tp"] + m["fp"]) else None
        rows.append((name, json.dumps(params, sort_keys=True), recall, precision, float(auc.evaluate(pred))))
    df = spark.createDataFrame(rows, "model string, params string, recall double, precision double, roc_auc double")
    return df.orderBy(F.col("recall").desc_nulls_last(), F.col("precision").desc_nulls_last())
