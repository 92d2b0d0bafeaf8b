"""Connected groups, similar accounts and stored serving features."""

import datetime as dt

import numpy as np

from telpulse.operators.components import connected_groups, shared_key_links
from telpulse.plans import features


def test_long_chains_cycles_and_hubs_become_one_group_each(spark):
    chain = [(i, i + 1) for i in range(1000, 1200)]
    edges = chain + [(1, 2), (2, 3), (3, 1), (5, 5), (None, 1)] + [(20, i) for i in range(21, 400)] + [(7, 21)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 1000 for i in range(1000, 1201)} | {1: 1, 2: 1, 3: 1, 7: 7} | {i: 7 for i in range(20, 400)}
    assert got == want
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_shared_key_needs_one_link_per_member(spark):
    rows = spark.createDataFrame([(i, 9) for i in (3, 1, 2, 2)] + [(4, None), (None, 9), (5, 8)], "ban long, cust long")
    assert sorted(tuple(r) for r in shared_key_links(rows, "ban", "cust").collect()) == [(2, 1), (3, 1)]


def test_serving_rows_leave_other_rows_of_the_table_alone(spark, sf001, tmp_path):
    table = str(tmp_path / "features")
    first = features.churn_serving_features(spark, sf001, table)
    day, n = first.first().ref_dt, first.count()
    old = first.limit(5).drop("ref_dt")
    for mode, when in (("training", day), ("serving", day - dt.timedelta(31))):
        old.write.parquet(f"{table}/mode={mode}/ref_dt={when}")
    assert features.churn_serving_features(spark, sf001, table).count() == n
    kept = {(r["mode"], r["ref_dt"]): r["count"] for r in spark.read.parquet(table).groupBy("mode", "ref_dt").count().collect()}
    assert kept == {("serving", day): n, ("training", day): 5, ("serving", day - dt.timedelta(31)): 5}
