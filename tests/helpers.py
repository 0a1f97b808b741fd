"""Builders for small raw-log inputs used across tests."""

from __future__ import annotations

import datetime as dt

from sluice.sources.tables import AD_LOGS_SCHEMA

BASE = dt.datetime(2026, 11, 2, 18, 0, 0)


def raw_logs(spark, values, batches=None, topic="t"):
    """One raw message per value, offsets 0.., all in batch 0 unless given."""
    rows = []
    for i, v in enumerate(values):
        b = batches[i] if batches else 0
        rows.append((i, topic, 0, i, None, v, BASE + dt.timedelta(seconds=5 * b, milliseconds=i), b))
    return spark.createDataFrame(rows, AD_LOGS_SCHEMA)
