"""Model jobs: quality bars, saved-model round trip, partition replacement,
recommender and multiclass properties."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from telpulse.plans import models, propensity, reco
from telpulse.plans.evaluation import roc_pr_auc
from telpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def trained(spark, sf001):
    scored = models.churn_model_training(spark, sf001).toPandas()
    return scored


def test_training_scores_the_test_split_better_than_chance(spark, trained):
    assert len(trained) > 0
    assert trained["score"].notna().all() and trained["score"].between(0, 1).all()
    assert trained["score"].nunique() > 1
    df = spark.createDataFrame(trained[["ban", "score", "label"]])
    auc = roc_pr_auc(df).first()["roc_auc"]
    assert auc >= 0.5


def test_saved_model_scores_a_replaced_partition(spark, sf001, trained):
    table = os.path.join(tempfile.mkdtemp(prefix="scores-"), "churn_scores")
    first = models.churn_batch_scoring(spark, sf001, score_table=table).toPandas()
    again = models.churn_batch_scoring(spark, sf001, score_table=table).toPandas()
    assert len(first) == len(again) == first["ban"].nunique()
    stored = spark.read.parquet(table)
    assert stored.count() == len(first)
    assert stored.select("score_date").distinct().count() == 1
    sizes = first.groupby("decile").size()
    assert sorted(sizes.index) == list(range(1, 11)) and sizes.max() - sizes.min() <= 1
    top = first.sort_values(["score", "ban"], ascending=[False, True]).head(int(sizes[1]))
    assert (top["decile"] == 1).all()
    _, _, names = models.newest_model(spark)
    assert names


def test_importances_are_a_ranked_distribution(spark, sf001, trained):
    imp = models.feature_importance(spark, sf001).toPandas()
    assert abs(imp["importance"].sum() - 1.0) < 1e-6 and (imp["importance"] >= 0).all()
    assert sorted(imp["rank"]) == list(range(1, len(imp) + 1))


def test_tree_rules_partition_the_training_rows(spark, sf001):
    rules = models.churn_tree_rules(spark, sf001).toPandas()
    t = Tables(spark, sf001)
    from telpulse.plans.labels import spine_of
    n_train = spine_of(t).where(F.col("split_type") == "train").count()
    assert rules["support"].sum() == n_train
    assert set(rules["predicted_class"]) <= {0, 1}
    assert rules["probability"].between(0, 1).all()


def test_next_product_probabilities(spark, sf001):
    probs = propensity.next_product_model(spark, sf001).toPandas()
    sums = probs.groupby("ban")["prob"].sum()
    assert ((sums - 1).abs() < 1e-6).all()
    assert (probs.groupby("ban").size() == 6).all()
    rates = {r["method"]: r["top2_rate"] for r in propensity.next_product_holdout(spark, sf001).collect()}
    assert rates["model"] >= rates["top_two_classes"]


def test_next_product_network_probabilities(spark, sf001):
    probs = propensity.next_product_mlp(spark, sf001).toPandas()
    sums = probs.groupby("ban")["prob"].sum()
    assert ((sums - 1).abs() < 1e-6).all() and probs["prob"].between(0, 1).all()
    assert (probs.groupby("ban").size() == 6).all()


def test_leaderboard_orders_candidates_that_beat_chance(spark, sf001):
    board = models.model_leaderboard(spark, sf001).toPandas()
    assert sorted(board["model"]) == ["gbt", "logistic_regression", "random_forest"]
    assert (board["roc_auc"] >= 0.5).all()
    keys = list(zip(board["recall"].fillna(-1), board["precision"].fillna(-1)))
    assert keys == sorted(keys, reverse=True)
