"""Reports recomputed in plain Python from raw lines, independently of Spark's parsing."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from sluice.plans import evolving, fixed, reports, traffic
from sluice.sources.tables import event_schemas
from tests import oracle

INTEGER = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"(?=[^.]*[0-9])[0-9]*\.?[0-9]*")
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


@pytest.fixture(scope="module")
def world(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ad_logs.parquet").collect()
    msgs = {}
    for r in raw:
        msgs[(r.topic, r.kafka_partition, r.kafka_offset)] = r
    recs = {}
    for key, r in msgs.items():
        reason, outer, args = oracle.parse(r.value)
        if reason is None:
            fields = oracle.flatten(outer, args)
            recs[key] = (fields, fields.get("do"), r)
    catalog = {row.schema_name: row for row in event_schemas(spark, sf001).collect()}
    by_type = {row.event_type: row for row in catalog.values() if row.match_rule == "equals"}
    return recs, catalog, by_type


def _schema_of(event_type, by_type):
    if event_type is None:
        return "Other"
    return by_type[event_type].schema_name if event_type in by_type else "Error"


def test_field_fill_rates(spark, sf001, world):
    recs, catalog, by_type = world
    per_schema = defaultdict(list)
    for fields, et, _ in recs.values():
        per_schema[_schema_of(et, by_type)].append(fields)
    want = {}
    for name, row in catalog.items():
        if row.match_rule == "otherwise":
            continue
        items = per_schema.get(name, [])
        for f in row.fields:
            present = sum(1 for x in items if f in x)
            filled = sum(1 for x in items if f in x and x[f] != "")
            want[(name, f)] = (len(items), present, filled)
    got = {(r.schema_name, r.field_name): (r.records, r.present, r.filled) for r in reports.field_fill_rates(spark, sf001).collect()}
    assert got == want


def test_drift_report_counts(spark, sf001, world):
    recs, catalog, by_type = world
    totals, carried = Counter(), Counter()
    for fields, et, _ in recs.values():
        name = _schema_of(et, by_type)
        totals[name] += 1
        for k in set(fields) - {"do"} - set(catalog[name].fields):
            carried[(name, k)] += 1
    got = {(r.schema_name, r.field_key): (r.records, r.share) for r in reports.drift_report(spark, sf001).collect()}
    assert set(got) == set(carried)
    for key, n in carried.items():
        assert got[key][0] == n
        assert abs(got[key][1] - n / totals[key[0]]) < 1e-12


def test_value_type_inference(spark, sf001, world):
    recs, _, _ = world
    values = defaultdict(list)
    for fields, et, _ in recs.values():
        for k, v in fields.items():
            if oracle.valid_key(k) and v not in ("", "null"):
                values[(et, k)].append(v)
    got = {(r.event_type, r.column_name): (r.inferred, r.values, r.distinct_values) for r in reports.value_type_inference(spark, sf001).collect()}
    for key, vals in values.items():
        if all(INTEGER.fullmatch(v) for v in vals):
            kind = "integer"
        elif all(DECIMAL.fullmatch(v) for v in vals):
            kind = "decimal"
        elif all(v.startswith(("{", "[")) for v in vals):
            kind = "json"
        else:
            kind = "string"
        assert got[key] == (kind, len(vals), len(set(vals))), key
    assert all(v[0] == "empty" for k, v in got.items() if k not in values)


def test_geo_validity(spark, sf001, world):
    recs, _, by_type = world
    want = Counter()
    for fields, et, _ in recs.values():
        row = by_type.get(et)
        if row is None or "lat" not in row.fields or "lng" not in row.fields:
            continue
        lat, lng = fields.get("lat"), fields.get("lng")
        if lat in (None, "", "null") or lng in (None, "", "null"):
            status = "missing"
        elif not (PLAIN.fullmatch(lat) and PLAIN.fullmatch(lng)):
            status = "unreadable"
        elif abs(float(lat)) > 90 or abs(float(lng)) > 180:
            status = "out_of_range"
        elif float(lat) == 0 and float(lng) == 0:
            status = "zero"
        else:
            status = "ok"
        want[(row.schema_name, status)] += 1
    got = {(r.schema_name, r.status): r.records for r in reports.geo_validity(spark, sf001).collect()}
    assert got == dict(want)


def test_registry_and_change_lines(spark, sf001, world):
    recs, _, _ = world
    first = {}
    for fields, et, r in recs.values():
        for k in fields:
            if oracle.valid_key(k):
                first[(et, k)] = min(first.get((et, k), r.batch_id), r.batch_id)
    per_type = defaultdict(list)
    for (et, k), b in first.items():
        per_type[et].append((b, k))
    want = {}
    for et, cols in per_type.items():
        for pos, (b, k) in enumerate(sorted(cols), start=1):
            want[(et, k)] = (b, pos)
    got = {(r.event_type, r.column_name): (r.first_batch, r.position) for r in evolving.evolve_schema(spark, sf001).collect()}
    assert got == want
    lines = set()
    for et, cols in per_type.items():
        label = "NoType" if et is None else et
        for b in {b for b, _ in cols}:
            names = [k for bb, k in sorted(cols) if bb <= b and k != "do"]
            lines.add((b, f"{label} Scheme Update:" + ",".join(names)))
    assert {(r.batch_id, r.line) for r in evolving.schema_changes(spark, sf001).collect()} == lines


def test_fixed_outcome_counts(spark, sf001, world):
    recs, catalog, by_type = world
    landed = quarantined = 0
    for fields, et, _ in recs.values():
        name = _schema_of(et, by_type)
        extra = set(fields) - {"do"} - set(catalog[name].fields)
        if name != "Error" and not extra:
            landed += 1
        else:
            quarantined += 1
    out = Counter(r.outcome for r in fixed.clean_fixed(spark, sf001).select("outcome").collect())
    assert out["landed"] == landed and out["quarantined"] == quarantined


def test_key_and_label_reports(spark, sf001, world):
    recs, _, by_type = world
    invalid, case, labels = Counter(), defaultdict(lambda: defaultdict(set)), Counter()
    for fields, et, r in recs.values():
        for k in fields:
            if not oracle.valid_key(k):
                invalid[(et, k)] += 1
        groups = defaultdict(set)
        for k in fields:
            groups[k.lower()].add(k)
        for f, ks in groups.items():
            case[(et, f)]["variants"] |= ks
        labels["NoType" if et is None else et] += 1
    got = {(r.event_type, r.field_key): r.records for r in reports.invalid_key_report(spark, sf001).collect()}
    assert got == dict(invalid)
    clashes = {k: sorted(v["variants"]) for k, v in case.items() if len(v["variants"]) >= 2}
    got = {(r.event_type, r.folded): list(r.variants) for r in reports.key_case_clashes(spark, sf001).collect()}
    assert got == clashes
    variants = Counter()
    for fields, et, _ in recs.values():
        if et is not None and et not in by_type:
            folded = et.strip().lower()
            if any(t.lower() == folded for t in by_type):
                variants[et] += 1
    got = {r.raw_do: r.records for r in reports.type_label_variants(spark, sf001).collect()}
    assert got == dict(variants)


def test_aligned_rows(spark, sf001, world):
    recs, _, _ = world
    first = {}
    for fields, et, r in recs.values():
        for k in fields:
            if oracle.valid_key(k):
                first[(et, k)] = min(first.get((et, k), r.batch_id), r.batch_id)
    cols = defaultdict(list)
    for (et, k), b in first.items():
        cols[et].append((b, k))
    for et in cols:
        cols[et].sort()
    want = {}
    for key, (fields, et, r) in recs.items():
        names = [k for b, k in cols.get(et, []) if b <= r.batch_id]
        cells = [fields.get(k, "") for k in names]
        want[key] = "\u0001".join(c for k, c in zip(names, cells) if k != "do")
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.row_text for r in evolving.drop_type_field(spark, sf001).collect()}
    assert got == want


def test_ad_funnel(spark, sf001, world):
    recs, _, _ = world
    kinds = {"Collect.Show": 0, "Collect.Click": 1, "Collect.Download": 2, "Collect.Install": 3}
    seen, counts = set(), defaultdict(lambda: [0, 0, 0, 0])
    for fields, et, r in sorted(recs.values(), key=lambda x: (x[2].topic, x[2].kafka_partition, x[2].kafka_offset)):
        if r.log_id in seen:
            continue
        seen.add(r.log_id)
        if et in kinds:
            adid = fields.get("adid")
            adid = adid.strip() if adid is not None else None
            if adid not in (None, "", "null"):
                counts[adid][kinds[et]] += 1
    got = {r.adid: [r.shows, r.clicks, r.downloads, r.installs] for r in traffic.ad_funnel(spark, sf001).collect()}
    assert got == dict(counts)


CTIME = re.compile(r"[0-9]+(\.[0-9]{1,3})?")


def _event_ms(ctime):
    if ctime is None or not CTIME.fullmatch(ctime):
        return None
    whole, _, frac = ctime.partition(".")
    return int(whole) * 1000 + int((frac + "000")[:3])


def test_lateness_and_ctime(spark, sf001, world):
    import datetime as dt
    import math

    recs, _, _ = world
    late = defaultdict(list)
    for key, (fields, et, r) in recs.items():
        ms = _event_ms(fields.get("ctime"))
        if ms is None:
            continue
        arrival = r.arrival_ts.replace(tzinfo=dt.timezone.utc) if r.arrival_ts.tzinfo is None else r.arrival_ts
        arrival_us = int(arrival.timestamp()) * 1_000_000 + arrival.microsecond
        late["NoType" if et is None else et].append((arrival_us - ms * 1000) / 1e6)
    got = {r.label: r for r in reports.event_lateness(spark, sf001).collect()}
    assert set(got) == set(late)
    for label, xs in late.items():
        xs.sort()
        row = got[label]
        assert row.records == len(xs)
        assert row.late_10m == sum(x > 600 for x in xs) and row.late_1h == sum(x > 3600 for x in xs)
        assert row.ahead == sum(x < 0 for x in xs)
        assert math.isclose(row.max_lateness, xs[-1], abs_tol=1e-6)
        assert math.isclose(row.p99_lateness, xs[math.ceil(0.99 * len(xs)) - 1], abs_tol=1e-6)
    statuses = Counter(
        "missing" if f.get("ctime") in (None, "") else ("ok" if _event_ms(f["ctime"]) is not None else "unreadable")
        for f, _, _ in recs.values()
    )
    assert Counter(r.status for r in reports.parse_ctime(spark, sf001).collect()) == statuses


def test_propose_catalog(spark, sf001, world):
    recs, _, by_type = world
    seen, per_type, carried = set(), Counter(), Counter()
    for fields, et, r in recs.values():
        if et is None or r.log_id in seen:
            continue
        seen.add(r.log_id)
        per_type[et] += 1
        for k in fields:
            if k != "do" and oracle.valid_key(k):
                carried[(et, k)] += 1
    want = {}
    for (et, k), n in carried.items():
        declared = et in by_type and k in by_type[et].fields
        cov = n / per_type[et]
        if cov >= 0.05:
            want[(et, k)] = "keep" if declared else "add"
        elif declared:
            want[(et, k)] = "review"
    for et, row in by_type.items():
        if per_type[et]:
            for f in row.fields:
                if (et, f) not in carried:
                    want[(et, f)] = "review"
    got = {(r.event_type, r.field_name): r.action for r in reports.propose_catalog(spark, sf001).collect()}
    assert got == want


def test_quarantine_reasons(spark, sf001, world):
    recs, catalog, by_type = world
    want = Counter()
    for fields, et, _ in recs.values():
        name = _schema_of(et, by_type)
        drift = bool(set(fields) - {"do"} - set(catalog[name].fields))
        unknown = name == "Error"
        if drift or unknown:
            want["both" if drift and unknown else ("unknown_type" if unknown else "drift")] += 1
    assert Counter(r.cause for r in fixed.quarantine_reasons(spark, sf001).collect()) == want
