"""Histories, profiles and audits recomputed in plain Python from the raw lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from sluice.plans import daily, deployments, device_history, evolving, fixed, reports, traffic
from sluice.sources.settings import load_settings, validate_settings
from sluice.streaming.reports import current_profiles, update_profiles
from tests import oracle


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(spark, tables):
    return spark.read.parquet(f"{tables}/ad_logs.parquet").collect()


@pytest.fixture(scope="module")
def readable(raw):
    """{(topic, partition, offset): (row, fields)} of the messages that parse."""
    found = {}
    for r in raw:
        reason, outer, args = oracle.parse(r.value)
        if reason is None:
            found[r.topic, r.kafka_partition, r.kafka_offset] = r, oracle.flatten(outer, args)
    return found


@pytest.fixture(scope="module")
def first_copies(readable):
    """The copy of each collector message that arrived first."""
    best = {}
    for key, (r, fields) in readable.items():
        if r.log_id not in best or (r.arrival_ts, key) < best[r.log_id][0]:
            best[r.log_id] = (r.arrival_ts, key), r, fields
    return {log_id: (r, fields) for log_id, (_, r, fields) in best.items()}


@pytest.fixture(scope="module")
def client_times(spark, tables):
    return {(r.topic, r.kafka_partition, r.kafka_offset): r.event_ts for r in reports.parse_ctime(spark, tables).collect()}


@pytest.fixture(scope="module")
def learned(spark, tables):
    found = defaultdict(list)
    for r in sorted(evolving.evolve_schema(spark, tables).collect(), key=lambda r: r.position):
        found[r.event_type].append((r.column_name, r.first_batch))
    return found


def test_offset_audit(spark, tables, raw):
    seen = defaultdict(lambda: defaultdict(list))
    for r in raw:
        seen[r.topic, r.kafka_partition][r.kafka_offset].append(r.arrival_ts)
    want = set()
    for source, offsets in seen.items():
        runs = []
        for o in sorted(offsets):
            if runs and runs[-1][-1] == o - 1:
                runs[-1].append(o)
            else:
                runs.append([o])
        for before, run in zip([None, *runs], runs):
            times = [t for o in run for t in offsets[o]]
            want.add((*source, run[0], run[-1], len(run), before and run[0] - before[-1] - 1, min(times), max(times)))
    for block in (100_000, 7):
        got = traffic.offset_audit(spark, tables, block).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_registry_history(spark, tables, raw, readable, learned):
    first = {}
    for r, fields in readable.values():
        first[fields.get("do")] = min(first.get(fields.get("do"), r.batch_id), r.batch_id)
    want = {}
    for batch in {r.batch_id for r in raw}:
        for kind, start in first.items():
            if start <= batch:
                columns = [c for c, b in learned[kind] if b <= batch]
                changed = any(b == batch for _, b in learned[kind])
                want[kind, batch] = (columns, ",".join(c for c in columns if c != "do"), len(columns), changed)
    got = evolving.registry_history(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r.event_type, r.batch_id): (r.columns, r.file_header, r.n_columns, r.changed) for r in got} == want


def test_daily_type_tables(spark, tables, first_copies, client_times, learned, tmp_path):
    want = {}
    for log_id, (r, fields) in first_copies.items():
        time = client_times[r.topic, r.kafka_partition, r.kafka_offset]
        if time is None or time > r.arrival_ts + dt.timedelta(minutes=5):
            time = r.arrival_ts
        columns = [c for c, _ in learned[fields.get("do")] if c != "do"]
        want[log_id] = (fields.get("do"), time.date(), columns, [fields.get(c) for c in columns])
    rows = daily.daily_type_tables(spark, tables)
    # The rerun must also clear a date that has no rows any more.
    daily.write_daily_tables(rows.unionByName(rows.limit(3).withColumn("event_date", F.lit(dt.date(2020, 1, 1)))), str(tmp_path))
    daily.write_daily_tables(rows, str(tmp_path))
    for got in (rows.collect(), daily.read_daily_tables(spark, str(tmp_path)).collect()):
        assert len(got) == len(want)
        assert {r.log_id: (r.event_type, r.event_date, r.columns, r.cells) for r in got} == want


def test_clashing_columns(spark):
    registry = spark.createDataFrame([("A", "id"), ("A", "ID"), ("A", "x"), ("B", "id")], "event_type string, column_name string")
    assert [tuple(r) for r in daily.clashing_columns(registry).collect()] == [("A", ["ID", "id"])]


def _given(text):
    return None if text in (None, "", "null") else text


def test_attribute_installs(spark, tables, first_copies, client_times):
    clicks, installs = defaultdict(list), []
    for log_id, (r, fields) in first_copies.items():
        if fields.get("do") not in ("Collect.Install", "Collect.Click"):
            continue
        pair = _given(fields.get("androidID")), _given((fields.get("adid") or "").strip())
        time = client_times[r.topic, r.kafka_partition, r.kafka_offset] or r.arrival_ts
        if fields["do"] == "Collect.Install":
            installs.append((log_id, pair, time))
        elif None not in pair:
            clicks[pair].append((time, log_id))
    want = {(i, *pair, t, *max((c for c in clicks[pair] if c[0] <= t), default=(None, None))[::-1]) for i, pair, t in installs}
    got = device_history.attribute_installs(spark, tables).collect()
    assert len(got) == len(installs) and {tuple(r) for r in got} == want


def test_credits_the_last_click(spark):
    """Made-up events: ties, clicks long before the install, later clicks, missing names."""
    at = lambda s: dt.datetime(2026, 11, 2, 18) + dt.timedelta(seconds=s)
    rows = [
        (1, "d", "a", at(0), False), (2, "d", "a", at(0), False), (3, "d", "a", at(0), True), (4, "d", "a", at(9000), True),
        (5, "d", "a", at(9001), False), (6, "e", "a", at(10), True), (7, None, "a", at(10), True), (8, None, "a", at(5), False), (9, "d", "a", at(20000), True),
    ]
    events = spark.createDataFrame(rows, "log_id bigint, device string, adid string, time timestamp, is_install boolean")
    got = {r.install_log_id: r.click_log_id for r in device_history.credit_installs(events).collect()}
    assert got == {3: 2, 4: 2, 6: None, 7: None, 9: 5}


def test_device_profiles(spark, tables, readable, tmp_path):
    want = {}
    for key, (r, fields) in sorted(readable.items(), key=lambda item: (item[1][0].arrival_ts, item[0])):
        if _given(fields.get("androidID")):
            one = want.setdefault(fields["androidID"], {"first": r.arrival_ts})
            one["last"] = r.arrival_ts
            one |= {f: fields[f] for f in device_history.PROFILE_FIELDS if _given(fields.get(f))}
    want = {(d, *(one.get(f) for f in device_history.PROFILE_FIELDS), one["first"], one["last"]) for d, one in want.items()}
    logs, root = spark.read.parquet(f"{tables}/ad_logs.parquet"), str(tmp_path / "profiles")
    for part in (2, 0, 1, 0):
        update_profiles(logs.where(f"batch_id % 3 = {part}"), part, root)
    for got in (device_history.device_profiles(spark, tables).collect(), current_profiles(spark, root).collect()):
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_start_cleaners(spark, tables, readable):
    refused = {r.deployment for r in validate_settings(spark, tables).collect()}
    settings = defaultdict(dict)
    for r in load_settings(spark, tables).collect():
        settings[r.deployment][r.setting] = r.value
    conforming = {(r.topic, r.kafka_partition, r.kafka_offset): r.conforming for r in fixed.split_conforming(spark, tables).collect()}
    want = Counter()
    for name, own in settings.items():
        if name in refused:
            continue
        topics, seconds = [t.strip() for t in own["topics"].split(",")], int(own["writeFileWindowLength"])
        for key, (r, fields) in readable.items():
            if r.topic in topics and (name != "fixed-prod" or conforming[key]):
                kind = fields.get("do")
                label = (kind or "null") if name == "fixed-prod" else "NoType" if kind is None else kind
                start = int((r.arrival_ts - dt.datetime(1970, 1, 1)).total_seconds() // seconds * seconds)
                start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)
                want[name, label, start, start + dt.timedelta(seconds=seconds), own["topicForOutPut"]] += 1
    got = deployments.start_cleaners(spark, tables).collect()
    assert want and {(r.deployment, r.label, r.window_start, r.window_end, r.out_topic): r.landed for r in got} == want
