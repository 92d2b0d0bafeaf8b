"""Column pruning: mostly-null and collinear columns, on rows the test builds."""


def test_align_features_adds_missing_and_drops_extra(spark):
    from telpulse.plans.features import align_features
    # made-up feature rows with one extra and two missing columns
    df = spark.createDataFrame([(1, "2024-05-01", 2.5, "x", 9.0)], "ban long, ref_dt string, a double, province string, extra double")
    out = align_features(df, ["a", "b", "province", "lang_cd"])
    assert out.columns == ["ban", "ref_dt", "a", "b", "province", "lang_cd"]
    row = out.first()
    assert (row["a"], row["b"], row["province"], row["lang_cd"]) == (2.5, 0.0, "x", "UNKNOWN")
