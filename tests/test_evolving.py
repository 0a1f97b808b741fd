"""The evolving cleaner's learned schemas on a hand-made batch sequence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators import evolve as E
from sluice.plans.evolving import evolving_outcomes
from sluice.plans.silver import parse_messages
from sluice.streaming import jobs
from sluice.streaming.registry import RegistryStore
from tests.helpers import raw_logs

S = "\u0001"
SEQUENCE = [
    (0, '{"do":"A.x","b":"1","m":"2"}'),
    (0, '{"do":"A.x","Z":"3","bad key":"9"}'),
    (0, '{"q":"1"}'),
    (1, '{"do":"A.x","a":"4"}'),
    (2, '{"do":"A.x","b":"5","c.d":"6"}'),
    (3, '{"do":"A.x","m":"7"}'),
]
ROWS = [f"{S}1{S}2", f"3{S}{S}", "1", f"{S}{S}{S}4", f"{S}5{S}{S}", f"{S}{S}7{S}"]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_logs(spark, ['{"uri_args":' + v + "}" for _, v in SEQUENCE], [b for b, _ in SEQUENCE])


@pytest.fixture(scope="module")
def registry(raw):
    return E.learn_registry(parse_messages(raw).where("reason is null")).cache()


def test_columns_by_first_batch_then_name(registry):
    rows = registry.where(F.col("event_type") == "A.x").orderBy("position").collect()
    assert [r.column_name for r in rows] == ["Z", "b", "do", "m", "a"]
    assert [r.first_batch for r in rows] == [0, 0, 0, 0, 1]


def test_file_rows_and_message(raw, registry):
    out = evolving_outcomes(parse_messages(raw), registry).orderBy("kafka_offset").collect()
    assert [r.row_text for r in out] == ROWS
    assert out[0].message == f"Z -> {S}b -> 1{S}do -> A.x{S}m -> 2"
    assert out[2].label == "NoType"


def test_change_lines(registry):
    lines = {(r.batch_id, r.line) for r in E.schema_changes(registry).collect()}
    assert lines == {(0, "A.x Scheme Update:Z,b,m"), (0, "NoType Scheme Update:q"), (1, "A.x Scheme Update:Z,b,m,a")}


def test_restart_before_last_batch_keeps_positions(spark, raw, registry, tmp_path):
    store = RegistryStore(spark, str(tmp_path / "registry"))
    outputs = jobs.Outputs(str(tmp_path / "out"))
    publish = jobs.parquet_publisher(outputs.path("topic"))
    for b in range(3):
        jobs.clean_evolving_batch(raw.where(F.col("batch_id") == b), b, store, outputs, publish)
    # A new store object stands for the restarted job reading the stored registry.
    restarted = RegistryStore(spark, str(tmp_path / "registry"))
    jobs.clean_evolving_batch(raw.where(F.col("batch_id") == 3), 3, restarted, outputs, publish)
    got = sorted((r.event_type or "", r.column_name, r.position) for r in restarted.current().collect())
    want = sorted((r.event_type or "", r.column_name, r.position) for r in registry.collect())
    assert got == want
    changes = spark.read.text(outputs.path("changes"))
    assert {(int(r.batch_id), r.value) for r in changes.collect()} == {
        (0, "A.x Scheme Update:Z,b,m"),
        (0, "NoType Scheme Update:q"),
        (1, "A.x Scheme Update:Z,b,m,a"),
    }


def test_resume_appends_after_stored_columns(spark, raw):
    state = spark.createDataFrame(
        [("A.x", "m", 1, -5), ("A.x", "zz", 2, -5), (None, "q", 1, -5)],
        "event_type string, column_name string, position int, first_batch bigint",
    )
    reg = E.resume_registry(parse_messages(raw).where("reason is null"), state)
    rows = {(r.event_type, r.column_name): r.position for r in reg.collect()}
    assert rows[("A.x", "m")] == 1 and rows[("A.x", "zz")] == 2
    assert [c for c, _ in sorted(((c, p) for (t, c), p in rows.items() if t == "A.x"), key=lambda x: x[1])] == [
        "m", "zz", "Z", "b", "do", "a"
    ]
    assert rows[(None, "q")] == 1
