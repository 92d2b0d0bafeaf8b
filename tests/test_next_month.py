"""Retention-call scores and internet tiers: who is scored, what is true, and
what the written reports say."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from telpulse.plans import retention, tiers
from telpulse.plans.common import d

CALLERS = """
WITH active AS (
  SELECT DISTINCT ban FROM '{0}/product_instances.parquet'
  WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A' AND upper(trim(prod_typ_cd)) IN ('HSIA', 'TTV', 'SHS', 'SING')),
version AS (
  SELECT ban, arg_max(acct_typ_cd, (eff_start_ts, acct_ver_id)) AS kind FROM '{0}/billing_accounts.parquet'
  WHERE TIMESTAMP '2024-05-01' BETWEEN eff_start_ts AND eff_end_ts GROUP BY ban),
callers AS (
  SELECT DISTINCT ban FROM '{0}/call_sessions.parquet'
  WHERE part_dt BETWEEN DATE '2024-05-01' AND DATE '2024-05-31' AND lower(trim(call_rsn_txt)) IN ('cancel service', 'contract renewal'))
SELECT ban, CAST(c.ban IS NOT NULL AS INT) AS target
FROM active JOIN version USING (ban) LEFT JOIN callers c USING (ban) WHERE kind = 'RES'"""

NO_INTERNET = """
SELECT ban FROM '{0}/product_instances.parquet'
WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A'
GROUP BY ban HAVING NOT coalesce(bool_or(upper(trim(prod_typ_cd)) = 'HSIA'), false)"""


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="report-"), name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_scores_cover_next_months_consumer_accounts(spark, folder, request):
    root, path = request.getfixturevalue(folder), fresh("lift")
    got = retention.retention_call_model(spark, root, lift_table=path).toPandas()
    want = dict(duckdb.sql(CALLERS.format(root)).fetchall())
    assert len(got) == len(want) and dict(zip(got["ban"], got["target"])) == want
    assert got["score"].between(0, 1).all()
    sizes = got.groupby("decile").size()
    assert list(sizes.index) == list(range(1, 11)) and sizes.max() - sizes.min() <= 1
    assert (got.groupby("decile")["score"].min().values[:-1] >= got.groupby("decile")["score"].max().values[1:]).all()
    lift = spark.read.parquet(path).toPandas().set_index("decile")
    rates = got.groupby("decile")["target"].mean()
    assert (abs(lift["lift"] - rates / got["target"].mean()) < 1e-9).all()


def test_features_ignore_what_follows_the_date(spark):
    """Made-up calls: only the one before the date counts as an earlier call."""
    calls = spark.sql("""SELECT * FROM VALUES (1L, DATE'2024-03-31', ' Cancel Service'), (1L, DATE'2024-04-01', 'cancel service'),
        (1L, DATE'2024-04-09', 'contract renewal'), (2L, DATE'2024-05-01', 'cancel service'), (null, DATE'2024-04-02', 'cancel service'),
        (3L, DATE'2024-04-30', 'other'), (3L, DATE'2024-04-30', null) AS t(ban, part_dt, call_rsn_txt)""")
    keys = spark.range(1, 4).select(F.col("id").alias("ban"), F.lit(d("2024-04-01")).alias("ref_dt"))
    assert {tuple(r) for r in retention.with_outcome(keys, calls).select("ban", "label").collect()} == {(1, 1), (2, 0), (3, 0)}
    earlier = retention.earlier_retention_calls(keys, calls).select("ban", "retention_days").collect()
    assert [tuple(r) for r in earlier] == [(1, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tiers_of_accounts_without_internet(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = tiers.internet_tier_recommendation(spark, root).toPandas()
    want = {r[0] for r in duckdb.sql(NO_INTERNET.format(root)).fetchall()}
    assert len(got) == len(want) and set(got["ban"]) == want
    p = got[["low", "medium", "high"]]
    assert ((p.sum(axis=1) - 1).abs() < 1e-6).all() and ((p >= 0) & (p <= 1)).all().all()
    assert ((got["reco"] == "hsic_3") == (got["high"] > got["medium"])).all()
    assert (got["tier_score"] == p[["medium", "high"]].max(axis=1)).all()


def test_tier_probabilities_are_no_worse_than_the_shares(spark):
    root, path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), fresh("evaluation")
    tiers.internet_tier_recommendation(spark, root, evaluation=path)
    held = spark.read.parquet(path).first()
    assert held["n"] >= 100 and held["model_loss"] <= 1.05 * held["share_loss"]


def test_first_tier_is_that_of_the_first_known_speed(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, 1L, DATE'2023-03-01', 9L, 'hsia ', TIMESTAMP_NTZ'2023-02-10 00:00:00', CAST(NULL AS INT)),
        (2L, 1L, DATE'2023-04-01', 9L, 'HSIA', TIMESTAMP_NTZ'2023-02-10 00:00:00', 500),
        (3L, 1L, DATE'2023-05-01', 9L, 'HSIA', TIMESTAMP_NTZ'2023-02-10 00:00:00', 1000),
        (4L, 2L, DATE'2023-05-01', 9L, 'TTV', TIMESTAMP_NTZ'2023-02-10 00:00:00', 1000),
        (5L, 3L, DATE'2023-05-01', 9L, 'HSIA', TIMESTAMP_NTZ'2022-02-10 00:00:00', 1000),
        (6L, 4L, DATE'2024-05-01', 9L, 'HSIA', TIMESTAMP_NTZ'2024-04-30 23:59:00', 499)
        AS t(snap_id, prod_instnc_id, snap_dt, ban, prod_typ_cd, actvn_ts, speed_mbps)""")
    got = tiers.first_tiers(rows, d("2023-02-01"), d("2024-04-30")).select("prod_instnc_id", "tier").collect()
    assert {tuple(r) for r in got} == {(1, "medium"), (4, "low")}
