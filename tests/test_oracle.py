"""Queries that SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from sluice.plans import traffic
from sluice.sources import settings

CASES = {
    "ingest_raw_logs": (traffic.ingest_raw_logs, traffic.INGEST_RAW_LOGS_SQL),
    "kafka_source": (traffic.kafka_source, traffic.KAFKA_SOURCE_SQL),
    "dedupe_logs": (traffic.dedupe_logs, traffic.DEDUPE_LOGS_SQL),
    "batch_throughput": (traffic.batch_throughput, traffic.BATCH_THROUGHPUT_SQL),
    "hot_device_keys": (traffic.hot_device_keys, traffic.HOT_DEVICE_KEYS_SQL),
    "load_settings": (settings.load_settings, settings.LOAD_SETTINGS_SQL),
    "validate_settings": (settings.validate_settings, settings.VALIDATE_SETTINGS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    fn, sql = CASES[name]
    root = os.path.join(data_root, scale)
    df = fn(spark, root)
    cols, want = _duck(root, sql)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=1e-9)
            else:
                assert a == b
