"""The hit streams stopped and resumed from their checkpoints give the same
tables as one batch computation over the whole feed."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from telpulse.streaming import hits as H


def _land(source_folder, staged, parts):
    """Write the feed's rows into ``parts`` files in arrival order, with
    increasing modification times so the stream takes them oldest first.
    Files are later hard-linked into the landing folder, keeping those times."""
    feed = pq.read_table(os.path.join(source_folder, "web_hits.parquet"))
    feed = feed.sort_by([("ingest_ts", "ascending"), ("hit_id", "ascending")])
    step = -(-feed.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staged, f"hits_{i:03d}.parquet")
        pq.write_table(feed.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _rows(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def _equal(a, b, keys):
    pa_, pb_ = _rows(a, keys), _rows(b.select(*a.columns), keys)
    assert len(pa_) == len(pb_), (len(pa_), len(pb_))
    assert pa_.equals(pb_)


def test_ingest_resumes_without_loss_or_copies(spark, odd):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    chunks = _land(odd, staged, 6)
    table, quarantine, ckpt = (os.path.join(work, n) for n in ("hits", "quarantine", "ckpt"))
    for batch in (chunks[:2], chunks[2:5], chunks[5:], []):
        for p in batch:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        stream = H.read_hit_stream(spark, landing, files_per_trigger=1)
        H._finish(*H.start_hit_ingest(stream, table, quarantine, ckpt))
    feed = spark.read.parquet(os.path.join(odd, "web_hits.parquet"))
    expected = feed.where(~H.is_late()).dropDuplicates(["hit_id"]).select(*H.HIT_COLUMNS)
    got = spark.read.parquet(table)
    assert got.count() == got.select("hit_id").distinct().count()
    _equal(got.select(*H.HIT_COLUMNS), expected, ["hit_id"])
    late = feed.where(H.is_late()).select(*H.HIT_COLUMNS)
    _equal(spark.read.parquet(quarantine).select(*H.HIT_COLUMNS), late, ["hit_id", "ingest_ts"])


def test_daily_activity_resumes_and_finalises_days(spark, odd):
    work = tempfile.mkdtemp(prefix="daily-")
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    chunks = _land(odd, staged, 5)
    table, ckpt = os.path.join(work, "daily"), os.path.join(work, "ckpt")
    for batch in (chunks[:3], chunks[3:], []):
        for p in batch:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        H._finish(H.start_daily_activity(H.read_hit_stream(spark, landing, files_per_trigger=1), table, ckpt))
    feed = spark.read.parquet(os.path.join(odd, "web_hits.parquet"))
    expected = H.daily_activity_batch(feed)
    final = spark.read.parquet(table)
    assert final.count() > 0
    assert final.count() == final.select("day", "device_typ").distinct().count()
    finalised_days = expected.join(final.select("day").distinct(), "day", "left_semi")
    _equal(final.select("day", "device_typ", "hits", "accounts", "visitors"), finalised_days, ["day", "device_typ"])


def test_copy_redelivered_days_later_is_dropped(spark):
    """Made-up hits: the first is delivered again two and a half days later, after others moved time on."""
    work = tempfile.mkdtemp(prefix="redelivery-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    start = dt.datetime(2024, 5, 1)
    deliveries = [(1, 0.0, 0.1), (2, 2.1, 2.2), (3, 2.3, 2.3), (1, 0.0, 2.5), (4, 9.0, 9.0), (1, 0.0, 9.1)]
    for i, (hit, event, arrival) in enumerate(deliveries):
        row = {"hit_id": hit, "visitor_uuid": "v", "ban": 7, "event_ts": start + dt.timedelta(days=event),
               "ingest_ts": start + dt.timedelta(days=arrival), "page_url": "/", "referrer_url": "/", "device_typ": "mobile"}
        path = os.path.join(landing, f"hits_{i}.parquet")
        pq.write_table(pa.Table.from_pylist([row]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    table, quarantine, ckpt = (os.path.join(work, n) for n in ("hits", "quarantine", "ckpt"))
    H._finish(*H.start_hit_ingest(H.read_hit_stream(spark, landing, files_per_trigger=1), table, quarantine, ckpt))
    assert sorted(r.hit_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4]
    assert [r.hit_id for r in spark.read.parquet(quarantine).collect()] == [1]


def test_feed_of_one_file_and_of_many_files_give_the_same(spark, tmp_path):
    """Made-up hits, stored once as a single file and once as a folder of files."""
    start = dt.datetime(2024, 5, 1)
    rows = [{"hit_id": i, "visitor_uuid": f"v{i % 3}", "ban": i % 2 or None, "event_ts": start + dt.timedelta(days=i),
             "ingest_ts": start + dt.timedelta(days=i), "page_url": "/", "referrer_url": "/", "device_typ": "mobile"} for i in range(9)]
    single, many = tmp_path / "single", tmp_path / "many"
    single.mkdir()
    (many / "web_hits.parquet").mkdir(parents=True)
    pq.write_table(pa.Table.from_pylist(rows), single / "web_hits.parquet")
    for i in range(3):
        pq.write_table(pa.Table.from_pylist(rows[i::3]), many / "web_hits.parquet" / f"part-{i}.parquet")
    for job, keys in ((H.web_hits_stream_ingest, ["hit_id"]), (H.web_daily_activity_stream, ["day", "device_typ"])):
        got = job(spark, str(many))
        assert got.count() == 9
        _equal(got, job(spark, str(single)), keys)
