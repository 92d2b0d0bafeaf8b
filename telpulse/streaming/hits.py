"""Structured Streaming jobs over the web hit feed.

Hits land as Parquet files in arrival order.  Two jobs read them:

* ``start_hit_ingest`` appends each on-time hit once to a hit table and
  sends hits that arrived more than the lateness allowance after their
  event to a quarantine table.  Redelivered copies are dropped with
  ``dropDuplicatesWithinWatermark`` on ``hit_id``, so the dedup state only
  holds the hits that arrived within the lateness allowance.
* ``start_daily_activity`` counts hits, distinct logged-in accounts and
  distinct visitors per event day and device type.  Distinct counts are
  built from two chained event-time aggregations (one row per day, device
  and identifier, then one row per day and device), which Spark finalises
  in append mode when the watermark passes the day's end plus the
  allowance.

Both write to Parquet file sinks, whose commit log together with the
checkpoint makes a stopped and restarted run produce each row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telpulse.sources.tables import Tables

ALLOWANCE = "3 days"
HIT_COLUMNS = ("hit_id", "visitor_uuid", "ban", "event_ts", "ingest_ts", "page_url", "referrer_url", "device_typ")


def read_hit_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the hit files at ``path``, oldest first.

    ``path`` is the folder in which the files land, or one file.  The schema is
    taken from the files already present, so the stream never infers types per
    batch."""
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    # A plain path must be a folder; a pattern finds a single file as well.
    parent, _, name = path.rstrip("/").rpartition("/")
    return stream.parquet(f"{parent}/{{{name}}}")


def is_late(allowance: str = ALLOWANCE):
    """A hit is late when it arrived more than ``allowance`` after its event."""
    return F.col("ingest_ts") > F.col("event_ts") + F.expr(f"INTERVAL {allowance}")


def _as_instant(c: str):
    """Watermarks need zone-aware timestamps; the feed's are zone-less UTC
    wall times, which the UTC session casts without shifting."""
    return F.col(c).cast("timestamp")


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_hit_ingest(hits: DataFrame, table: str, quarantine: str, checkpoint: str,
                     allowance: str = ALLOWANCE, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the hit-table and quarantine writers; returns both queries.

    Two on-time copies of a hit both arrive within ``allowance`` of its event,
    so arrival-time state that outlives the allowance by an hour meets every
    one of them; copies that come later still are late hits and go to the
    quarantine.  ``page_url`` is kept as delivered."""
    cols = [F.col(c) for c in HIT_COLUMNS]
    on_time = (hits.where(~is_late(allowance)).select(*cols, _as_instant("ingest_ts").alias("_arrival"))
               .withWatermark("_arrival", f"{allowance} 1 hour").dropDuplicatesWithinWatermark(["hit_id"])
               .select(*cols))
    late = hits.where(is_late(allowance)).select(*cols)
    q1 = _start(on_time, table, f"{checkpoint}/hits", available_now)
    q2 = _start(late, quarantine, f"{checkpoint}/quarantine", available_now)
    return q1, q2


def daily_activity_stream(hits: DataFrame, allowance: str = ALLOWANCE) -> DataFrame:
    """Per (event day, device type): hits, distinct accounts, distinct visitors.

    Each de-duplicated hit yields one identifier row for its visitor and one
    for its account when logged in.  The first aggregation keeps one row per
    (day, device, kind, identifier) with its hit count; the second counts
    those rows per (day, device), which are then distinct by construction."""
    clean = (hits.where(~is_late(allowance)).withColumn("_event", _as_instant("event_ts"))
             .withWatermark("_event", allowance).dropDuplicatesWithinWatermark(["hit_id"]))
    ids = F.array_compact(F.array(
        F.struct(F.lit("v").alias("kind"), F.col("visitor_uuid").alias("id")),
        F.when(F.col("ban").isNotNull(), F.struct(F.lit("a").alias("kind"), F.col("ban").cast("string").alias("id")))))
    per_id = (clean.select("_event", "device_typ", F.explode(ids).alias("_i"))
              .groupBy(F.window("_event", "1 day"), "device_typ", F.col("_i.kind").alias("kind"),
                       F.col("_i.id").alias("id"))
              .agg(F.count(F.lit(1)).alias("n")))
    per_day = (per_id.groupBy(F.window(F.window_time("window"), "1 day"), "device_typ")
               .agg(F.sum(F.when(F.col("kind") == "v", F.col("n")).otherwise(0)).alias("hits"),
                    F.count(F.when(F.col("kind") == "a", 1)).alias("accounts"),
                    F.count(F.when(F.col("kind") == "v", 1)).alias("visitors")))
    return per_day.select(F.to_date(F.col("window.start")).alias("day"), "device_typ",
                          F.col("hits").cast("long").alias("hits"), F.col("accounts").cast("long").alias("accounts"),
                          F.col("visitors").cast("long").alias("visitors"))


def start_daily_activity(hits: DataFrame, table: str, checkpoint: str, allowance: str = ALLOWANCE,
                         available_now: bool = True) -> StreamingQuery:
    """Start the daily activity writer (append: one row per finalised day and device)."""
    return _start(daily_activity_stream(hits, allowance), table, checkpoint, available_now)


def daily_activity_batch(hits: DataFrame, allowance: str = ALLOWANCE) -> DataFrame:
    """The same daily activity over a static table of hits."""
    clean = hits.where(~is_late(allowance)).dropDuplicates(["hit_id"])
    return (clean.groupBy(F.to_date("event_ts").alias("day"), "device_typ")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("ban").alias("accounts"),
                 F.countDistinct("visitor_uuid").alias("visitors")))


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.id} failed: {q.exception()}")


def web_hits_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the folder's hit feed once, to exhaustion; returns the hit table.

    ``out`` holds the hit table, the quarantine and the checkpoints; running
    again over the same ``out`` resumes from the checkpoint and adds only
    unseen files."""
    from telpulse.session import scratch_path
    base = out or scratch_path(spark, "web_hits_ingest")
    hits = read_hit_stream(spark, Tables(spark, root).path("web_hits"))
    _finish(*start_hit_ingest(hits, f"{base}/hits", f"{base}/quarantine", f"{base}/_checkpoints"))
    return spark.read.parquet(f"{base}/hits").select(*HIT_COLUMNS)


def web_daily_activity_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily activity of the folder's hit feed, streamed to exhaustion.

    Days the stream has finalised come from its table.  When the feed ends,
    the last days are still inside the lateness allowance; their rows are
    computed from the same feed over the days after the last finalised one,
    which is what the stream emits once the allowance passes."""
    from telpulse.session import scratch_path
    base = out or scratch_path(spark, "web_daily_activity")
    source = Tables(spark, root).path("web_hits")
    _finish(start_daily_activity(read_hit_stream(spark, source), f"{base}/daily", f"{base}/_checkpoint"))
    final = spark.read.parquet(f"{base}/daily")
    last = final.agg(F.max("day").alias("_last"))
    tail_hits = spark.read.parquet(source).where(
        F.to_date("event_ts") > F.coalesce(last.scalar(), F.lit("0001-01-01").cast("date")))
    return final.unionByName(daily_activity_batch(tail_hits))
