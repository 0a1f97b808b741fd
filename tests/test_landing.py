"""Windows land once when they close, and released records join their own folders."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.operators.parse import evolving_label
from sluice.plans import evolving
from sluice.sinks.files import read_landed
from sluice.sources.kafka import project_kafka_record
from sluice.sources.tables import event_schemas
from sluice.streaming import jobs, landing
from sluice.streaming.registry import RegistryStore

START = dt.datetime(2026, 11, 2, 18, 0)


def rows(spark, *messages):
    """Made-up messages (offset, seconds after START, undeclared arguments)."""
    text = lambda more: json.dumps({"ctime": "1793642400.000", "ip": "192.0.2.1", "uri_args": {"do": "Conf.Get", **more}})
    data = [("logs", 0, o, None, bytearray(text(more), "utf-8"), START + dt.timedelta(seconds=s)) for o, s, more in messages]
    return project_kafka_record(spark.createDataFrame(data, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"))


def files_below(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(root) for name in names if name.startswith("part-")}


def test_window_of_many_batches_is_written_once(spark, tmp_path):
    out, store = jobs.Outputs(str(tmp_path / "out")), RegistryStore(spark, str(tmp_path / "registry"))
    publish = jobs.parquet_publisher(str(tmp_path / "topic"))
    clean = lambda batch, *messages: jobs.clean_evolving_batch(rows(spark, *messages), batch, store, out, publish)
    for batch in range(6):
        clean(batch, (batch, 25 * batch, {"k": "1"}))
        assert not files_below(out.path("landed"))
    clean(6, (6, 149, {}), (7, 151, {"later": "1"}))
    first = files_below(out.path("landed"))
    assert len(first) == 1 and read_landed(spark, out.path("landed")).count() == 7
    # A late message does not touch the closed window, nor does a restart with another replay.
    clean(7, (8, 100, {}), (9, 160, {}))
    clean(7, (8, 100, {}), (9, 160, {}))
    assert files_below(out.path("landed")) == first
    assert read_landed(spark, out.path("late")).count() == 1
    landing.close_all(spark, out.root)
    assert read_landed(spark, out.path("landed")).count() == 9 and first.items() <= files_below(out.path("landed")).items()
    listed = {(r.close_batch, r.records, r.file_header) for r in spark.read.parquet(out.path("manifest")).collect()}
    assert listed == {(6, 7, "ctime,ip,k,later"), (7, 2, None)}


def test_closed_windows_of_the_table_equal_those_of_the_stream(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    seen, newest, closed = set(), None, {}
    messages = evolving.messages(spark, root).select("batch_id", "arrival_ts", "reason", evolving_label(F.col("event_type")).alias("label")).orderBy("batch_id").collect()
    window = lambda t: t - dt.timedelta(seconds=(t.minute * 60 + t.second) % 150, microseconds=t.microsecond)
    landed, late = Counter(), Counter()
    by_batch = {}
    for m in messages:
        by_batch.setdefault(m.batch_id, []).append(m)
    for batch, own in by_batch.items():
        for m in own:
            if m.reason is None:
                (late if window(m.arrival_ts) in closed else landed)[window(m.arrival_ts), m.label] += 1
        newest = max([m.arrival_ts for m in own] + ([newest] if newest else []))
        seen |= {window(m.arrival_ts) for m in own}
        closed |= {w: batch for w in seen if w not in closed and w + dt.timedelta(seconds=150) <= newest}
    expected = {(*k, closed[k[0]], landed[k], late[k]) for k in landed.keys() | late.keys() if k[0] in closed}
    got = evolving.land_closed_windows(spark, root).withColumn("label", evolving_label(F.col("event_type")))
    assert {(r.window_start, r.label, r.close_batch, r.landed, r.late) for r in got.collect()} == expected


@pytest.mark.parametrize("closed", [True, False])
def test_released_records_join_their_own_window(spark, data_root, tmp_path, closed):
    catalog, out = event_schemas(spark, f"{data_root}/sf0.001"), jobs.Outputs(str(tmp_path / "out"))
    publish = jobs.parquet_publisher(str(tmp_path / "topic"))
    clean = lambda batch, *messages: jobs.clean_fixed_batch(rows(spark, *messages), batch, catalog, out, publish)
    clean(0, (0, 0, {}), (1, 1, {"extra1": "x"}), (2, 2, {"extra2": "y"}))
    clean(1, (3, 200, {}))
    clean(2, (4, 400, {}))
    before = files_below(out.path("landed"))
    if not closed:
        clean(3, (5, 401, {"extra1": "z"}))
    updated = catalog.withColumn("fields", F.when(F.col("event_type") == "Conf.Get", F.array_sort(F.array_union("fields", F.array(F.lit("extra1"))))).otherwise(F.col("fields")))
    assert landing.release_quarantined(spark, out.root, updated) == (1 if closed else 2)
    assert landing.release_quarantined(spark, out.root, updated) == 0
    assert landing.still_quarantined(spark, out.root).count() == 1
    lines = read_landed(spark, out.path("landed"))
    assert lines.count() == 3 and lines.where("value LIKE '%x%'").count() == 1
    # Only the window that gained a line was written anew.
    assert len(before.keys() & files_below(out.path("landed")).keys()) == 1
    landing.close_all(spark, out.root)
    assert read_landed(spark, out.path("landed")).count() == (4 if closed else 5)
