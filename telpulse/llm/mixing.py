"""Mixing sources to target weights with hash thresholds, without sorting rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.llm.common import WORD, documents, row_key, sized
from telpulse.session import checkpointed

#: Each level of the histogram splits a source's hash range into so many buckets.
LEVEL_BITS = 10


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source_col: str, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """(source, source_size, target) from the total size of each source.

    Sources in code point order, null last, take the weights in turn.  The
    targets share the whole size by weight.  None exceeds ``most_repeats``
    times its source: capped sources leave their excess to the others.  With
    sources ordered by cap over weight, the share of one unit of weight is the
    largest that any number of capped sources leaves to the rest."""
    turn = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    s = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    # One row per source: these windows stay small at any corpus size.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col(source_col))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    s = s.withColumn("unit", (total - capped) / rest)
    s = s.withColumn("unit", F.max("unit").over(Window.partitionBy(F.lit(1))))
    return s.select(source_col, "source_size", F.least("cap", F.col("unit") * F.col("weight")).alias("target"))


def _limits(rows: DataFrame, budgets: DataFrame, share: float) -> DataFrame:
    """(of, limit): below which ``place`` the rows of a source keep within its
    budget, of the last one at least ``share``.

    ``rows`` has ``source``, ``size`` and ``place``, ``budgets`` (of, budget).
    Sizes summed by coarse buckets give the bucket where a budget ends, and
    only that bucket is summed again in finer steps."""
    coarse = checkpointed(rows.groupBy("source", F.shiftright("place", LEVEL_BITS).alias("bucket")).agg(F.sum("size").alias("size")))

    def below(sums: DataFrame) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")

    edge = coarse.withColumn("below", below(coarse)).join(sized(budgets), F.col("source").eqNullSafe(F.col("of"))) \
        .filter("below <= budget").groupBy("source").agg(F.max(F.struct("bucket", "below", "budget")).alias("edge")) \
        .select(F.col("source").alias("of"), "edge.*")
    edge = checkpointed(edge)
    fine = rows.join(sized(edge), F.col("source").eqNullSafe(F.col("of"))
                     & (F.shiftright("place", LEVEL_BITS) == F.col("bucket"))) \
        .groupBy("source", "below", "budget", F.col("place").alias("bucket")).agg(F.sum("size").alias("size"))
    before = F.col("below") + below(fine)
    fine = fine.withColumn("before", before).filter(F.col("before") + share * F.col("size") <= F.col("budget")) \
        .groupBy("source").agg((F.max("bucket") + 1).alias("limit"))
    return edge.select("of", F.col("bucket").alias("first")).join(fine, F.col("source").eqNullSafe(F.col("of")), "left") \
        .select("of", F.coalesce("limit", F.col("first") * (1 << LEVEL_BITS)).alias("limit"))


def mix_sources(docs: DataFrame, size_col: str, key_col: str, source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the
    mix takes each row, from 0 to ``most_repeats``.

    ``key_col`` is a uniform 64-bit hash of the row.  A source is taken whole
    as often as its target allows; for the rest of its budget, rows whose hash
    lies below a threshold are taken once more.  A larger budget keeps all rows
    of a smaller one, and reruns agree.

    A row larger than what is left of a budget ends the first threshold.  If
    more than ``tolerance`` of the target is still missing then, a further
    threshold is set among the rows that fit, until none does; then one more row
    is taken if that lands nearer to the target.  Sources of many rows need one
    threshold.

    Rows with equal keys are taken together.  Null sources form a source of
    their own; null sizes count as 0.  Columns of ``docs`` that bear the name
    of a new one are replaced."""
    docs = docs.drop("source_size", "target", "copies")
    place = F.shiftrightunsigned(F.col(key_col), 64 - 2 * LEVEL_BITS)
    rows = docs.select(F.col(source_col).alias("source"), F.coalesce(size_col, F.lit(0)).alias("size"), place.alias("place"))
    sizes = checkpointed(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(sizes, "source", weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    step = "array<struct<most:bigint,limit:bigint>>"
    # Rows of a source up to the size ``most`` are taken once more where their place is below ``limit``.
    state = checkpointed(targets.select(
        F.col("source").alias("of"), "source_size", "target", whole.cast("int").alias("whole"), F.array().cast(step).alias("steps"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")))

    def taken(size: Column, at: Column) -> Column:
        return F.exists("steps", lambda s: (size <= s["most"]) & (at < s["limit"]))

    def with_step(state: DataFrame, most: Column, share: float = 1.0) -> DataFrame:
        """``state`` with one more threshold for each source that asks, among its rows up to the size ``most``."""
        asking = state.filter("asks").select("of", "budget", "steps", most.cast("long").alias("most"))
        left = rows.join(sized(asking), F.col("source").eqNullSafe(F.col("of"))) \
            .filter((F.col("size") <= F.col("most")) & ~taken(F.col("size"), F.col("place"))).select("source", "size", "place")
        found = checkpointed(_limits(left, asking.select("of", "budget"), share))
        gained = left.join(sized(found), F.col("source").eqNullSafe(F.col("of"))).filter("place < limit") \
            .groupBy("source").agg(F.sum("size").alias("gained"))
        new = asking.select("of", "most").join(found.withColumnRenamed("of", "_f"), F.col("of").eqNullSafe(F.col("_f"))) \
            .join(gained, F.col("of").eqNullSafe(F.col("source"))) \
            .select(F.col("of").alias("_n"), F.array(F.struct("most", "limit")).alias("_step"), "gained")
        missing = F.col("budget") - F.coalesce("gained", F.lit(0))
        return checkpointed(state.join(new, F.col("of").eqNullSafe(F.col("_n")), "left").select(
            "of", "source_size", "target", "whole", F.concat("steps", F.coalesce("_step", F.array().cast(step))).alias("steps"),
            missing.alias("budget"), (F.col("gained").isNotNull() & (missing > tolerance * F.col("target"))).alias("asks")))

    state = with_step(state.withColumn("asks", F.col("budget") > 0), F.lit((1 << 63) - 1))
    while not state.filter("asks").isEmpty():
        state = with_step(state, F.floor("budget"))
    # Where no row fits any more, one that is too large may still land nearer to the target than none.
    state = with_step(state.withColumn("asks", F.col("budget") > tolerance * F.col("target")), F.floor(2 * F.col("budget")), share=0.5)
    limits = sized(state.select(F.col("of").alias("_mixed"), "source_size", "target", F.col("whole").alias("_whole"), "steps"))
    copies = F.least(F.col("_whole") + taken(F.coalesce(size_col, F.lit(0)), place).cast("int"), F.lit(most_repeats))
    return docs.join(limits, F.col(source_col).eqNullSafe(F.col("_mixed")), "left") \
        .withColumn("copies", copies).drop("_mixed", "_whole", "steps")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = documents(spark, folder)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), row_key("doc_id", "text").alias("key"))
    mixed = mix_sources(checkpointed(sizes), "size", "key")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
