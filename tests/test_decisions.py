"""Published ranking: integrity on real tables, and the checks catch faults."""

import datetime as dt

from pyspark.sql import functions as F

from telpulse.plans import decisions


def test_published_ranking_passes_its_checks(spark, sf001):
    ranked = decisions.publish_ranking(spark, sf001).cache()
    assert ranked.count() > 0
    checks = {r["check_name"]: r for r in decisions.ranking_checks(ranked).collect()}
    assert set(checks) == {"rank_gapless", "rank_untied", "offer_once", "one_population"}
    assert all(r["passed"] for r in checks.values())
    tiers = ranked.where(F.col("category") == "Online Security").groupBy("ban").count().where(F.col("count") > 1).count()
    assert tiers == 0


def test_checks_catch_a_broken_ranking(spark):
    # made-up ranking rows: account 1 has a gap, 2 a tie (which also leaves a
    # gap at the top), 3 an offer twice, 4 two populations; null key rows
    # count as account 0 and are fine
    rows = [(1, "EXISTING", "A", 1), (1, "EXISTING", "B", 3),
            (2, "EXISTING", "A", 1), (2, "EXISTING", "B", 1),
            (3, "EXISTING", "A", 1), (3, "EXISTING", "A", 2),
            (4, "EXISTING", "A", 1), (4, "MOBILE_ONLY", "B", 2),
            (None, "EXISTING", "A", 1), (5, "PENDING_ORDER", "C", 1)]
    df = spark.createDataFrame(rows, "ban long, promo_seg string, offer_code string, ranking int")
    got = {r["check_name"]: (r["n_checked"], r["n_failed"], r["passed"]) for r in decisions.ranking_checks(df).collect()}
    assert got["rank_gapless"] == (6, 2, False)
    assert got["rank_untied"] == (6, 1, False)
    assert got["offer_once"] == (6, 1, False)
    assert got["one_population"] == (6, 1, False)


def test_check_suite_fails_when_any_check_fails(spark):
    # made-up check results
    a = spark.createDataFrame([("x", 0), ("y", 2)], "check_name string, n_failed long")
    b = spark.createDataFrame([("z", 0)], "check_name string, n_failed long")
    got = {r["check_name"]: (r["n_failed"], r["passed"]) for r in decisions.check_suite(a, b).collect()}
    assert got == {"x": (0, True), "y": (2, False), "z": (0, True), "all_checks": (1, False)}


def test_publication_checks_report_the_sheet(spark, sf001):
    got = {r["check_name"]: r["passed"] for r in decisions.offer_publication_checks(spark, sf001).collect()}
    assert got["rank_gapless"] and got["rank_untied"] and got["offer_once"] and got["ranking_not_empty"]
    # the newest rule load repeats one offer code
    assert got["duplicate_ncid"] is False and got["all_checks"] is False
