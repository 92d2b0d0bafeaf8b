"""Events given to whoever held their key on that day, and keys matched one by one."""

import datetime as dt

from pyspark.sql import functions as F

from telpulse.operators.intervals import join_holders, merged_intervals
from telpulse.operators.joins import match_any_key


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


HOLDERS = [(7, 1, 0, 9), (7, 1, 5, 20), (7, 2, 9, 40), (7, 3, 60, None), (8, 1, 0, None), (7, 4, 30, 25), (None, 1, 0, None), (7, None, 0, None)]


def test_events_reach_every_holder_of_the_day_once(spark):
    held = spark.createDataFrame([(k, o, day(a), b if b is None else day(b)) for k, o, a, b in HOLDERS], "sim long, ban long, since date, until date")
    events = spark.createDataFrame([(7, day(n), n) for n in (0, 7, 9, 20, 21, 40, 41, 59, 60, 99, 100)] + [(9, day(3), -1), (None, day(3), -2)],
                                   "sim long, day date, n long")
    for bucket in (1, 16, 1000):
        got = join_holders(events, held, "sim", "ban", "day", "since", "until", day(0), day(99), bucket_days=bucket)
        assert sorted((r.n, r.ban) for r in got.collect()) == [
            (0, 1), (7, 1), (9, 1), (9, 2), (20, 1), (20, 2), (21, 2), (40, 2), (60, 3), (99, 3)]


def test_adjoining_intervals_become_one(spark):
    rows = spark.createDataFrame([(1, day(a), day(b)) for a, b in ((0, 30), (2, 3), (31, 35), (37, 38), (40, 39))], "k int, a date, b date")
    assert sorted(tuple(r) for r in merged_intervals(rows, ["k"], "a", "b").collect()) == [(1, day(0), day(35)), (1, day(37), day(38))]


def test_any_key_matches_without_comparing_all_rows(spark):
    rows = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 11, None), (3, None, "c"), (4, 12, "b")], "ban long, cust long, place string")
    known = spark.createDataFrame([(1, 11, None), (9, None, "c")], "ban long, cust long, place string")
    got = match_any_key(rows, known, "ban", {"account": F.col("ban"), "customer": F.col("cust"), "address": F.upper("place")})
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1, 0), (2, 0, 1, 0), (3, 0, 0, 1), (4, 0, 0, 0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
