"""Streaming reports: watermarks drop late windows, alerts are raised once."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sluice.plans import traffic
from sluice.plans.event_time import stream_event_time_counts
from sluice.sources.tables import AD_LOGS_SCHEMA, event_schemas
from sluice.streaming import jobs
from sluice.streaming import reports as R

BASE = dt.datetime(2026, 11, 2, 18, 0, 0, tzinfo=dt.timezone.utc)


def _line(ctime, do="App.Essential", extra=""):
    return '{"ctime":"%s","ip":"1.2.3.4","uri_args":{"do":"%s"%s}}' % (ctime, do, extra)


def _write_batches(folder, batches):
    """One Parquet file per batch, with increasing modification times."""
    offset = 0
    for b, rows in enumerate(batches):
        cols = {k: [] for k in ["log_id", "topic", "kafka_partition", "kafka_offset", "msg_key", "value", "arrival_ts", "batch_id"]}
        for arrival, value in rows:
            for k, v in zip(cols, [offset, "t", 0, offset, "dev", value, arrival, b]):
                cols[k].append(v)
            offset += 1
        table = pa.table({k: pa.array(v, type=pa.timestamp("us", tz="UTC") if k == "arrival_ts" else None) for k, v in cols.items()})
        table = table.cast(pa.schema([
            ("log_id", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
            ("msg_key", pa.string()), ("value", pa.string()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("batch_id", pa.int64()),
        ]))
        path = os.path.join(folder, f"b{b:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + b, 1_000_000 + b))


def _epoch(t):
    return f"{t.timestamp():.3f}"


def test_stream_emits_closed_windows_once_across_restarts(spark, tmp_path):
    t0 = BASE
    at = lambda **k: t0 + dt.timedelta(**k)
    # Made-up batches: the second moves the watermark past the first window, to which the third brings a late record.
    batches = [
        [(t0, _line(_epoch(t0))), (t0, _line(_epoch(at(seconds=20))))],
        [(at(minutes=20), _line(_epoch(at(minutes=20))))],
        [(at(minutes=21), _line(_epoch(at(seconds=30)))), (at(minutes=21), _line(_epoch(at(minutes=15))))],
        [(at(hours=2), _line(_epoch(at(hours=2)))), (at(hours=2), _line("x"))],
    ]
    (tmp_path / "ad_logs.parquet").mkdir()
    _write_batches(str(tmp_path / "ad_logs.parquet"), batches)
    got = stream_event_time_counts(spark, str(tmp_path)).collect()
    window = lambda m: (t0 + dt.timedelta(minutes=m)).replace(tzinfo=None)
    assert sorted((r.window_start, r.on_time, r.included) for r in got) == [(window(0), 2, 3), (window(15), 1, 1), (window(20), 1, 1)]
    # Spark may still count a late record that arrives right after the watermark has moved.
    assert all(r.on_time <= r.streamed <= r.included for r in got)


def test_stream_counts_lie_between_those_on_time_and_all(spark, data_root):
    rows = stream_event_time_counts(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(r.on_time <= r.streamed <= r.included for r in rows)


def test_new_checkpoint_keeps_profiles_and_alerts(spark, data_root, tmp_path):
    catalog = event_schemas(spark, os.path.join(data_root, "sf0.001"))
    for name, device, key in (("one", "a1", "zz"), ("two", "b2", "zz"), ("three", "c3", "yy")):
        (tmp_path / name).mkdir()
        _write_batches(str(tmp_path / name), [[(BASE, _line(_epoch(BASE), extra=f',"androidID":"{device}","{key}":"1"'))]])
        stream = lambda: jobs.read_file_stream(spark, str(tmp_path / name), AD_LOGS_SCHEMA)
        R.start_profiles(stream(), str(tmp_path / "profiles"), str(tmp_path / f"{name}-p"), {"availableNow": True}).awaitTermination()
        R.start_drift_alerts(stream(), catalog, str(tmp_path / "drift"), str(tmp_path / f"{name}-d"), {"availableNow": True}).awaitTermination()
    assert {r.androidID for r in R.current_profiles(spark, str(tmp_path / "profiles/states")).collect()} == {"a1", "b2", "c3"}
    assert sorted(r.field_key for r in spark.read.parquet(str(tmp_path / "drift/alerts")).where("field_key != 'androidID'").collect()) == ["yy", "zz"]


def test_drift_alerts_raised_once(spark, data_root, tmp_path):
    catalog = event_schemas(spark, os.path.join(data_root, "sf0.001"))
    t0 = BASE
    rows = [
        [(t0, _line(_epoch(t0), extra=',"zz":"1"'))],
        [(t0 + dt.timedelta(seconds=5), _line(_epoch(t0), extra=',"zz":"2","yy":"3"'))],
    ]
    folder = tmp_path / "in"
    folder.mkdir()
    _write_batches(str(folder), rows)
    alerts = str(tmp_path / "alerts")
    stream = jobs.read_file_stream(spark, str(folder), AD_LOGS_SCHEMA)

    def run(df, epoch):
        R.raise_drift_alerts(df, epoch, catalog, alerts)

    q = stream.writeStream.foreachBatch(run).option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.field_key, r.alert_batch) for r in spark.read.parquet(alerts).collect())
    assert got == [("yy", 1), ("zz", 0)]
    # Replaying the second batch raises nothing new.
    R.raise_drift_alerts(spark.read.parquet(str(folder)).where(F.col("batch_id") == 1), 1, catalog, alerts)
    assert sorted((r.field_key, r.alert_batch) for r in spark.read.parquet(alerts).collect()) == got


def test_ingest_stream_lands_each_record_once_across_restart(spark, data_root, tmp_path):
    import pyarrow.parquet as pq2

    table = pq2.read_table(os.path.join(data_root, "sf0.001", "ad_logs.parquet"))
    folder = tmp_path / "in"
    folder.mkdir()
    half = table.num_rows // 2
    pq2.write_table(table.slice(0, half), folder / "a.parquet")
    os.utime(folder / "a.parquet", (1_000_000, 1_000_000))
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    q = R.ingest(jobs.read_file_stream(spark, str(folder), AD_LOGS_SCHEMA), bronze, ckpt)
    q.processAllAvailable()
    q.stop()
    # A restart from the same checkpoint picks up only the new file.
    pq2.write_table(table.slice(half), folder / "b.parquet")
    os.utime(folder / "b.parquet", (1_000_001, 1_000_001))
    q = R.ingest(jobs.read_file_stream(spark, str(folder), AD_LOGS_SCHEMA), bronze, ckpt)
    q.processAllAvailable()
    q.stop()
    landed = R.read_ingested(spark, bronze)
    keys = ["topic", "kafka_partition", "kafka_offset"]
    raw = spark.read.parquet(str(folder))
    assert landed.select(*keys).distinct().count() == raw.select(*keys).distinct().count()
    assert landed.count() == raw.select(*keys).distinct().count()
    assert "ingest_date" in landed.columns


def test_stream_sessions_close_and_match_batch(spark, tmp_path):
    t0 = BASE
    at = [
        [t0, t0 + dt.timedelta(minutes=10)],
        [t0 + dt.timedelta(minutes=20)],
        [t0 + dt.timedelta(hours=2)],
        [t0 + dt.timedelta(hours=5)],
    ]
    # Made-up arrivals of one device: two sessions close, the last stays open.
    batches = [[(a, _line(_epoch(a))) for a in b] for b in at]
    folder = tmp_path / "in"
    folder.mkdir()
    _write_batches(str(folder), batches)
    stream = jobs.read_file_stream(spark, str(folder), AD_LOGS_SCHEMA)
    q = (
        R.device_sessions(stream).writeStream.format("memory").queryName("sessions").outputMode("append")
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    streamed = sorted((r.session_start, r.session_end, r.messages) for r in spark.sql("select * from sessions").collect())
    table_root = tmp_path / "tables"
    table_root.mkdir()
    spark.read.parquet(str(folder)).write.parquet(str(table_root / "ad_logs.parquet"))
    batch = sorted((r.session_start, r.session_end, r.messages) for r in traffic.device_sessions(spark, str(table_root)).collect())

    def naive(d):
        return d.replace(tzinfo=None)

    assert batch == [
        (naive(t0), naive(t0 + dt.timedelta(minutes=20)), 3),
        (naive(t0 + dt.timedelta(hours=2)), naive(t0 + dt.timedelta(hours=2)), 1),
        (naive(t0 + dt.timedelta(hours=5)), naive(t0 + dt.timedelta(hours=5)), 1),
    ]
    assert streamed == batch[:2]


def test_stream_dedupe_keeps_first_delivery(spark, tmp_path):
    t0 = BASE
    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up deliveries: log 0 is retried in the next batch under a new offset.
    rows = [
        [(0, 0, t0, "a"), (1, 1, t0, "b")],
        [(0, 2, t0 + dt.timedelta(seconds=9), "a"), (2, 3, t0 + dt.timedelta(seconds=9), "c")],
    ]
    schema = pa.schema([
        ("log_id", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
        ("msg_key", pa.string()), ("value", pa.string()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("batch_id", pa.int64()),
    ])
    for b, batch in enumerate(rows):
        table = pa.table(
            [[r[0] for r in batch], ["t"] * len(batch), [0] * len(batch), [r[1] for r in batch], [None] * len(batch),
             [r[3] for r in batch], [r[2] for r in batch], [b] * len(batch)],
            schema=schema,
        )
        path = folder / f"b{b}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + b, 1_000_000 + b))
    stream = jobs.read_file_stream(spark, str(folder), AD_LOGS_SCHEMA)
    q = (
        R.dedupe(stream).writeStream.format("memory").queryName("deduped").outputMode("append")
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = sorted((r.log_id, r.kafka_offset) for r in spark.sql("select * from deduped").collect())
    assert got == [(0, 0), (1, 1), (2, 3)]
