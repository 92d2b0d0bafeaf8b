"""Steps over account-months keep their memory and scans bounded, and give the right rows."""

import datetime as dt

from telpulse.operators.joins import join_valid_at
from telpulse.plans.features import join_families
from telpulse.plans.propensity import training_rows
from telpulse.sources.tables import Tables

MAY = dt.date(2024, 5, 1)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_rows_are_read_from_storage(spark, sf001):
    rows = training_rows(Tables(spark, sf001))
    assert rows.count() > 0
    assert not rows.inputFiles()


def test_version_is_picked_without_grouping_the_spine(spark):
    at = dt.datetime(2024, 1, 1)
    spine = spark.createDataFrame([(1, MAY, "a"), (1, MAY, "b"), (2, MAY, "c"), (None, MAY, "d"), (1, None, "e")], "ban long, ref_dt date, row string")
    versions = spark.createDataFrame(
        [(1, 5, at, dt.datetime(2024, 5, 1), "old"), (1, 6, at, dt.datetime(2025, 1, 1), "new"), (1, 9, at, at, "over"),
         (2, 7, dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1), "later"), (None, 8, at, dt.datetime(2025, 1, 1), "nobody")],
        "ban long, ver long, start timestamp_ntz, end timestamp_ntz, text string")
    for smallest, picked in ((False, "new"), (True, "old")):
        got = join_valid_at(spine, versions, "ban", "ref_dt", "start", "end", ["ver"], smallest=smallest)
        assert got.columns == ["ban", "ref_dt", "row", "ver", "start", "end", "text"]
        assert {r["row"]: r.text for r in got.collect()} == {"a": picked, "b": picked, "c": None, "d": None, "e": None}
        assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_families_are_joined_at_once(spark):
    keys = spark.createDataFrame([(1, MAY, "x"), (1, MAY, "y"), (2, MAY, "z")], "ban long, ref_dt date, label string")
    families = [spark.createDataFrame([(1, MAY, i)], f"ban long, ref_dt date, f{i} long") for i in range(6)]
    families.insert(2, spark.createDataFrame([(2, MAY, "t")], "ban long, ref_dt date, text string"))
    got = join_families(keys, families)
    assert got.columns == ["ban", "ref_dt", "label", "f0", "f1", "text", "f2", "f3", "f4", "f5"]
    assert {r.label: tuple(r)[3:] for r in got.collect()} == {"x": (0, 1, None, 2, 3, 4, 5), "y": (0, 1, None, 2, 3, 4, 5), "z": (None, None, "t", None, None, None, None)}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
