"""Global ranks stay exact when the frame outgrows Spark's range sample."""

from pyspark.sql import functions as F

from telpulse.operators.ranking import global_cumsum, global_row_number
from telpulse.operators.stats import exact_quantiles
from telpulse.plans.labels import spine_of
from telpulse.sources.tables import Tables


def test_row_numbers_of_a_wide_frame_are_1_to_n_in_order(spark):
    n = 250_000
    wide = spark.range(n).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.lit("x"), 20).alias("pad"), (F.col("id") % 7).alias("label"))
    ranked = global_row_number(wide, [F.col("k").asc()], total_as="total")
    pairs = ranked.select("rn", "k", "label").toPandas().sort_values("rn")
    assert pairs.rn.tolist() == list(range(1, n + 1))
    assert pairs.k.is_monotonic_increasing


def test_running_total_of_a_wide_frame_ends_at_the_sum(spark):
    wide = spark.range(50_000).select(F.xxhash64("id").alias("k"), F.lit(2).alias("v"), F.repeat(F.lit("x"), 20).alias("pad"))
    got = [r.c for r in global_cumsum(wide, [F.col("k")], "v", "c").orderBy("k").select("c").collect()]
    assert got == list(range(2, 100_001, 2))


def test_quantiles_with_one_dominant_value(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [5] * 90 + list(range(10))] + [(None, 1.0), (None, 2.0)], "g string, v double")
    got = {(r.g, r.prob): r.value for r in exact_quantiles(df, "g", "v", [0.0, 0.03, 0.5, 1.0]).collect()}
    assert got[("a", 0.0)] == 0.0 and got[("a", 0.5)] == 5.0 and got[("a", 1.0)] == 9.0
    assert abs(got[("a", 0.03)] - 2.97) < 1e-9 and got[(None, 0.5)] == 1.5


def test_no_account_has_both_labels(spark, sf001):
    spine = spine_of(Tables(spark, sf001))
    assert spine.groupBy("ban").agg(F.countDistinct("label").alias("n")).filter("n > 1").count() == 0


def test_quantiles_of_any_group_column(spark):
    for name in ("_g", "_of", "_v", "n_"):
        df = spark.createDataFrame([(1, 1.0), (1, 3.0), (None, 5.0)], f"{name} int, value double")
        assert {tuple(r) for r in exact_quantiles(df, name, "value", [0.5]).collect()} == {(1, 0.5, 2.0, 2), (None, 0.5, 5.0, 1)}
