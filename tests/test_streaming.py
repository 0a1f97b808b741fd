"""The streaming cleaners give the batch results, also after restart and replay."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.operators import evolve as E
from sluice.plans.evolving import landed_lines
from sluice.plans.fixed import fixed_outcomes
from sluice.plans.silver import parse_messages
from sluice.sinks.files import read_landed, read_quarantine
from sluice.sources.tables import AD_LOGS_SCHEMA, event_schemas
from sluice.streaming import jobs, landing
from sluice.streaming.registry import RegistryStore

GROUPS = 4


@pytest.fixture(scope="module")
def batch_files(data_root, tmp_path_factory):
    """The smallest log table split into files of consecutive batches, in order."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "ad_logs.parquet"))
    ids = sorted(set(table.column("batch_id").to_pylist()))
    bounds = [ids[i * len(ids) // GROUPS] for i in range(GROUPS)] + [ids[-1] + 1]
    folder = tmp_path_factory.mktemp("stream-in")
    batch_ids = table.column("batch_id").to_pylist()
    for g in range(GROUPS):
        mask = [bounds[g] <= b < bounds[g + 1] for b in batch_ids]
        path = folder / f"part-{g:03d}.parquet"
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_000_000 + g, 1_000_000 + g))
    return str(folder), bounds


def _null_first(row):
    return tuple((v is not None, v) for v in row)


def _registry_rows(df):
    rows = [(r.event_type, r.column_name, r.first_batch, r.position) for r in df.select(*E.REGISTRY_COLUMNS).collect()]
    return sorted(rows, key=_null_first)


def _landed(spark, root):
    lines = read_landed(spark, root)
    return sorted(
        (r.label, int(r.window), r.value, r.n)
        for r in lines.groupBy("label", "window", "value").agg(F.count(F.lit(1)).alias("n")).collect()
    )


def _as_read_back(df, label, window, line, count):
    """Expected lines as a text reader returns them: split at CR, LF and CRLF."""
    parts = df.select(label, window, F.explode(F.split(line, "\r\n|\r|\n")).alias("_l"), count)
    out = parts.groupBy(label, window, "_l").agg(F.sum(count).alias("_n")).collect()
    return sorted((r[0], int(r[1]), r[2], int(r[3])) for r in out)


def _run(spark, folder, checkpoint, fn, max_batches=None):
    stream = jobs.read_file_stream(spark, folder, AD_LOGS_SCHEMA)
    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn).trigger(availableNow=True).start()
    q.awaitTermination()


def test_evolving_stream_equals_batch(spark, batch_files, tmp_path):
    folder, _ = batch_files
    outputs = jobs.Outputs(str(tmp_path / "out"))
    store = RegistryStore(spark, str(tmp_path / "registry"))
    publish = jobs.parquet_publisher(outputs.path("topic"))
    def fn(df, epoch):
        jobs.clean_evolving_batch(df, epoch, store, outputs, publish)

    _run(spark, folder, str(tmp_path / "ckpt"), fn)
    landing.close_all(spark, outputs.root)

    raw = spark.read.parquet(folder)
    parsed = parse_messages(raw)
    expected = E.learn_registry(parsed.where(F.col("reason").isNull()))
    assert _registry_rows(store.current()) == _registry_rows(expected)

    lines = landed_lines(parsed, expected).select("label", F.unix_millis("window_start").alias("w"), "line", "copies")
    want = _as_read_back(lines, "label", "w", "line", "copies")
    assert _landed(spark, outputs.path("landed")) == want

    published = spark.read.parquet(outputs.path("topic"))
    assert published.count() == parsed.where(F.col("reason").isNull()).count()


def test_evolving_replay_and_restart_change_nothing(spark, batch_files, tmp_path):
    folder, bounds = batch_files
    outputs = jobs.Outputs(str(tmp_path / "out"))
    store = RegistryStore(spark, str(tmp_path / "registry"))
    publish = jobs.parquet_publisher(outputs.path("topic"))
    raw = spark.read.parquet(folder)
    groups = [raw.where((F.col("batch_id") >= bounds[g]) & (F.col("batch_id") < bounds[g + 1])) for g in range(GROUPS)]
    for g, df in enumerate(groups[:3]):
        jobs.clean_evolving_batch(df, g, store, outputs, publish)
    before = _registry_rows(store.current())
    # A crash after batch 2: the same batch is consumed again.
    jobs.clean_evolving_batch(groups[2], 2, store, outputs, publish)
    assert _registry_rows(store.current()) == before
    for g, df in enumerate(groups[3:], start=3):
        jobs.clean_evolving_batch(df, g, store, outputs, publish)
    expected = E.learn_registry(parse_messages(raw).where(F.col("reason").isNull()))
    assert _registry_rows(store.current()) == _registry_rows(expected)
    published = spark.read.parquet(outputs.path("topic"))
    assert published.count() == published.select("topic", "kafka_partition", "kafka_offset").distinct().count()


def test_fixed_stream_equals_batch(spark, batch_files, tmp_path, data_root):
    folder, _ = batch_files
    catalog = event_schemas(spark, os.path.join(data_root, "sf0.001"))
    outputs = jobs.Outputs(str(tmp_path / "out"))
    publish = jobs.parquet_publisher(outputs.path("topic"))
    def fn(df, epoch):
        jobs.clean_fixed_batch(df, epoch, catalog, outputs, publish)

    _run(spark, folder, str(tmp_path / "ckpt"), fn)
    landing.close_all(spark, outputs.root)
    out = fixed_outcomes(parse_messages(spark.read.parquet(folder)), catalog)
    landed = out.where(F.col("outcome") == "landed").groupBy(
        "label", F.unix_millis("window_start").alias("w"), "row_text"
    ).agg(F.count(F.lit(1)).alias("n"))
    want = _as_read_back(landed, "label", "w", "row_text", "n")
    assert _landed(spark, outputs.path("landed")) == want
    rejects = spark.read.parquet(outputs.path("rejects"))
    assert rejects.count() == out.where(F.col("outcome") == "rejected").count()
    quarantine = read_quarantine(spark, outputs.path("quarantine"))
    assert quarantine.count() == out.where(F.col("outcome") == "quarantined").count()
