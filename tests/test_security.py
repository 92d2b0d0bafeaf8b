"""Home security features on built records and across reruns."""

import datetime as dt

from telpulse.plans import bundles, sales, security, web


def at(text):
    return dt.datetime.fromisoformat(text)


def test_three_month_total_spans_months_without_incidents(spark):
    def row(i, start, end, group="System Condition", closed="Y"):
        return (i, 1, "INCIDENT", at(start), end and at(end), group, closed)
    rows = [row(1, "2023-11-30", "2023-12-02T00:30"), row(2, "2024-01-31T23:00", "2024-02-01T00:40"), row(3, "2024-01-02", "2024-01-02T00:30"),
            row(4, "2024-05-01", "2024-04-01", " engagement issue "), row(5, "2024-05-01", None), row(6, "2024-05-01", "2024-05-02", "Other"), row(3, "2024-01-02", "2024-01-02T00:30")]
    got = security.incident_months(spark.createDataFrame(
        rows, "rec_id long, ban long, rec_knd_cd string, start_ts timestamp_ntz, end_ts timestamp_ntz, incident_grp_txt string, closed_ind string"))
    assert sorted((str(r.month), r.system_cnt, r.system_hours, r.engagement_cnt, r.engagement_hours, r.total_3m) for r in got.collect()) == [
        ("2023-11-01", 1, 48, 0, 0, 1), ("2024-01-01", 2, 2, 0, 0, 3), ("2024-05-01", 0, 0, 1, 0, 1)]


def test_a_rerun_of_a_month_replaces_it_in_the_feature_table(spark, sf001, tmp_path):
    table = str(tmp_path / "features")
    first = security.security_feature_store(spark, sf001, table).count()
    security.security_feature_store(spark, sf001, table, dt.date(2024, 4, 1))
    security.security_feature_store(spark, sf001, table)
    by_month = {str(r.month): r["count"] for r in spark.read.parquet(table).groupBy("month").count().collect()}
    assert set(by_month) == {"2024-04-01", "2024-05-01"} and by_month["2024-05-01"] == first > 0


def test_anonymous_hits_count_for_every_account_of_their_visitor(spark):
    # made-up hits: one visitor shared by two accounts, one crawler that never logs in
    day, url = "2024-05-01", "https://x.ca/en/"
    rows = [(1, "v", 1, day, url + "login/authorization"), (2, "v", 2, day, url + "TV"), (3, "v", None, day, url + "Internet?a=/tv"), (3, "v", None, day, url + "Internet?a=/tv"),
            (4, "v", None, "2024-05-02", url + "tv"), (5, "bot", None, day, url), (6, "w", 1, "2024-07-01", url), (7, "w", 3, day, url + "oauth"), (8, "w", 4, day, url + "mobile-internet")]
    hits = spark.createDataFrame([(i, v, b, at(t), u) for i, v, b, t, u in rows], "hit_id long, visitor_uuid string, ban long, event_ts timestamp_ntz, page_url string")
    got = web.stitched_browsing(hits, dt.date(2024, 4, 2), dt.date(2024, 6, 30))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1, 1, 1, 1), (2, 1, 2, 1, 1, 2), (4, 1, 1, 0, 0, 0)]


def test_bundles_need_no_complete_scores(spark):
    rows = [(1, "hsia_prop_v2", 0.5), (1, "ttv_prop_v1", 0.5), (2, "shs_prop_v1", None), (3, "shs_prop_v1", 0.2), (3, "ttv_prop_v1", 0.0)]
    got = bundles.ranked_bundles(spark.createDataFrame(rows, "ban long, model_id string, score double")).orderBy("ban", "rank").collect()
    assert [(r.ban, r.reco) for r in got] == [(1, x) for x in ("hts", "ht", "hs", "ts", "hsic", "tv")] + [(3, x) for x in ("hts", "hs", "ts", "shs")]


def test_payments_follow_the_calendar_across_years(spark):
    sold = spark.createDataFrame([(1, 1, dt.date(2023, 11, 30)), (2, 2, dt.date(2023, 12, 1))], "prod_instnc_id long, ban long, activation_dt date")
    paid = spark.createDataFrame([(1, dt.date(2023, 12, 1), 5.0), (1, dt.date(2024, 3, 31), 5.0), (2, dt.date(2024, 1, 1), -5.0)],
                                 "ban long, bill_dt date, pymt_amt double")
    got = sales.with_payments(sold, paid).orderBy("ban").select("never_paid", "paid_m1", "paid_m2", "paid_m3", "paid_m4").collect()
    assert [tuple(r) for r in got] == [(0, 1, 0, 0, 1), (1, 0, 0, 0, 0)]
