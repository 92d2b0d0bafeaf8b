"""Account events of all kinds, counted by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.functions import month_start
from telpulse.operators.sinks import write_table
from telpulse.session import scratch_path
from telpulse.sources.tables import Tables

#: Kind of event: its table, id and time.
EVENTS = {
    "call": ("call_sessions", "sess_id", "start_ts"),
    "web": ("web_hits", "hit_id", "event_ts"),
    "contact": ("campaign_contacts", "contact_id", "contact_ts"),
    "bill": ("bill_documents", "bill_doc_id", "bill_dt"),
    "order": ("order_items", "ord_item_id", "ord_ts"),
    "payment": ("payments", "pymt_id", "pymt_dt"),
    "deactivation": ("deactivations", "prod_instnc_id", "deact_dt"),
    "incident": ("security_records", "rec_id", "start_ts"),
}


def monthly_events(events: DataFrame, ident: str, time: str) -> DataFrame:
    """(ban, month, n_events, active_days): distinct ids and days of an account's month.

    Both are counted by their values first, so an account with very many
    events is spread over tasks."""
    return (events.where(F.col("ban").isNotNull() & F.col(time).isNotNull())
            .groupBy("ban", month_start(time).alias("month"))
            .agg(F.countDistinct(ident).alias("n_events"), F.countDistinct(F.to_date(time)).alias("active_days")))


def account_event_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Events per account, month and kind, written as a table partitioned by
    month.  Running it again replaces the table's rows."""
    t = Tables(spark, root)
    kinds = []
    for kind, (table, ident, time) in EVENTS.items():
        events = t.read(table)
        if kind == "incident":
            events = events.where(F.col("rec_knd_cd") == "INCIDENT")
        kinds.append(monthly_events(events, ident, time).withColumn("event_type", F.lit(kind)))
    target = target or scratch_path(spark, "account_events")
    write_table(reduce(DataFrame.unionByName, kinds), target, partition_by=["month"])
    return spark.read.parquet(target).select("ban", F.col("month").cast("date").alias("month"), "event_type", "n_events", "active_days")
