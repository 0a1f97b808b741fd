"""Every value of conformance, routing, key and window reports, recomputed in plain Python from raw lines."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from sluice.plans import evolving, fixed, traffic
from sluice.sources.tables import event_schemas
from tests import oracle

EPOCH = dt.datetime(1970, 1, 1)
VALID = re.compile(r"[0-9A-Za-z_-]+")


def window(time):
    return time - (time - EPOCH) % dt.timedelta(seconds=150)


@pytest.fixture(scope="module")
def recs(spark, sf001):
    """(key, fields, type, row) of each readable message."""
    rows = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in spark.read.parquet(f"{sf001}/ad_logs.parquet").collect()}
    found = []
    for key, r in rows.items():
        reason, outer, args = oracle.parse(r.value)
        if reason is None:
            fields = oracle.flatten(outer, args)
            found.append((key, fields, fields.get("do"), r))
    return found


@pytest.fixture(scope="module")
def checked(spark, sf001, recs):
    """(key, padded, fields added, schema, conforming, row) of each readable message."""
    catalog = event_schemas(spark, sf001).collect()
    equals = {s.event_type: s for s in catalog if s.match_rule == "equals"}
    absent, otherwise = (next(s for s in catalog if s.match_rule == rule) for rule in ("absent", "otherwise"))
    found = []
    for key, fields, kind, r in recs:
        schema = absent if kind is None else equals.get(kind, otherwise)
        missing = [f for f in schema.fields if f not in fields]
        conforming = schema is not otherwise and not set(fields) - {"do"} - set(schema.fields)
        found.append((key, fields | dict.fromkeys(missing, "null"), len(missing), schema, conforming, r))
    return found


def by_key(df):
    return {(r.topic, r.kafka_partition, r.kafka_offset): r for r in df.collect()}


def test_pad_missing_and_normalize_empty(spark, sf001, checked):
    padded, normal = by_key(fixed.pad_missing(spark, sf001)), by_key(fixed.normalize_empty(spark, sf001))
    assert len(padded) == len(normal) == len(checked)
    for key, fields, added, *_ in checked:
        assert (padded[key].padded, padded[key].n_padded) == (fields, added)
        assert (normal[key].fields, normal[key].n_replaced) == ({k: v or "null" for k, v in fields.items()}, list(fields.values()).count(""))


def test_route_by_type(spark, sf001, checked):
    want = Counter(schema.schema_name for *_, schema, conforming, _ in checked if conforming)
    rows = fixed.route_by_type(spark, sf001).collect()
    catalog = {s.schema_name: s.event_type or "null" for s in event_schemas(spark, sf001).collect() if s.match_rule != "otherwise"}
    assert {r.schema_name: (r.label, r.records) for r in rows} == {name: (label, want[name]) for name, label in catalog.items()} and len(rows) == len(catalog)


def test_typed_table(spark, sf001, checked):
    want = {key: tuple(fields[f] or "null" for f in ("channel", "ctime", "ip")) for key, fields, _, schema, conforming, _ in checked if conforming and schema.schema_name == "App.Show"}
    assert {key: (r.channel, r.ctime, r.ip) for key, r in by_key(fixed.typed_table(spark, sf001)).items()} == want


def test_latest_event_date(spark, sf001, checked):
    times = defaultdict(list)
    for _, fields, _, _, conforming, r in checked:
        if conforming:
            own = times[fields.get("do") or "null", window(r.arrival_ts)]
            if re.fullmatch(r"[0-9]+(\.[0-9]{1,3})?", fields.get("ctime", "")):
                own.append(EPOCH + dt.timedelta(milliseconds=int(Decimal(fields["ctime"]) * 1000)))
    want = {k: (max(v), max(v).date()) if v else (None, None) for k, v in times.items()}
    assert {(r.label, r.window_start): (r.max_ctime, r.event_date) for r in fixed.latest_event_date(spark, sf001).collect()} == want


def test_observed_and_valid_keys(spark, sf001, recs):
    per_batch, overall = Counter(), Counter()
    for _, fields, kind, r in recs:
        per_batch.update((kind, r.batch_id, k) for k in fields)
        overall.update(fields.keys())
    assert {(r.event_type, r.batch_id, r.field_key): r.records for r in evolving.observed_keys(spark, sf001).collect()} == per_batch
    assert {r.field_key: (r.valid, r.records) for r in evolving.valid_keys(spark, sf001).collect()} == {k: (bool(VALID.fullmatch(k)), n) for k, n in overall.items()}


def test_order_new_columns(spark, sf001, recs):
    first = {}
    for _, fields, kind, r in recs:
        for k in filter(VALID.fullmatch, fields):
            first[kind, k] = min(first.get((kind, k), r.batch_id), r.batch_id)
    want = {}
    for (kind, k), batch in first.items():
        same = [c for (other, c), b in first.items() if other == kind and b == batch]
        rank = 1 + sum(c < k for c in same)
        want[kind, k] = (batch, rank, rank + sum(other == kind and b < batch for (other, _), b in first.items()))
    got = evolving.order_new_columns(spark, sf001).collect()
    assert {(r.event_type, r.column_name): (r.first_batch, r.rank_in_batch, r.position) for r in got} == want


def test_windows_and_their_types(spark, sf001, recs):
    batches = defaultdict(list)
    for _, _, kind, r in recs:
        batches[window(r.arrival_ts), "NoType" if kind is None else kind].append(r.batch_id)
    rows = traffic.tumbling_window(spark, sf001).collect()
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=150) for r in rows)
    assert {(r.window_start, r.label): (r.records, r.first_batch, r.last_batch) for r in rows} == {k: (len(b), min(b), max(b)) for k, b in batches.items()}
    labels = defaultdict(set)
    for start, label in batches:
        labels[start].add(label)
    assert {r.window_start: (r.labels, r.n_labels) for r in traffic.distinct_types(spark, sf001).collect()} == {k: (sorted(v), len(v)) for k, v in labels.items()}


def test_landing_path(spark, sf001, recs, checked):
    want = {}
    millis = lambda start: (start - EPOCH) // dt.timedelta(milliseconds=1)
    for _, _, kind, r in recs:
        label, start = "NoType" if kind is None else kind, window(r.arrival_ts)
        want["evolving", label, start] = f"adlog-userlog-{label.replace('.', '_')}/{start:%y-%m-%d-%H}-{millis(start)}"
    for _, fields, _, _, conforming, r in checked:
        if conforming:
            label, start = fields.get("do") or "null", window(r.arrival_ts)
            want["fixed", label, start] = f"{label.replace('.', '_')}/{start:%Y-%m-%d}_{millis(start)}"
    assert {(r.job, r.label, r.window_start): r.path for r in traffic.landing_path(spark, sf001).collect()} == want
