"""Cases that only bad values, large lookups, restarts or replaced files bring up.  All log lines here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.functions.time import ctime_millis
from sluice.operators.joins import lookup_join
from sluice.plans import deployments, reports, silver, traffic
from sluice.sinks import files
from sluice.sinks.kafka import SinkIsSource, check_sink
from sluice.sources.kafka import project_kafka_record
from sluice.sources.settings import validate_settings
from sluice.sources.tables import AD_LOGS_SCHEMA, ad_logs, event_schemas, job_settings
from sluice.streaming import jobs
from sluice.streaming.registry import RegistryStore

START = dt.datetime(2026, 11, 2, 18, 0)


def line(offset, **args):
    return json.dumps({"ctime": "1793642400.000", "ip": "192.0.2.1", "uri_args": {"do": "Conf.Get", **args}})


def kafka_rows(spark, rows):
    """(offset, value) as Spark's Kafka source gives them, all within one landing window."""
    data = [("logs", 0, o, None, bytearray(v, "utf-8"), START + dt.timedelta(seconds=o)) for o, v in rows]
    return project_kafka_record(spark.createDataFrame(data, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_safe", [True, False])
def test_lookup_join_beyond_the_limit(spark, how, null_safe):
    big = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "a")], "n int, k string")
    small = spark.createDataFrame([("a", 1), (None, 2)], "s string, v int")
    rows = [sorted(map(str, lookup_join(big, small, ["k"], ["s"], how, null_safe, limit=limit).collect())) for limit in (0, 10)]
    assert rows[0] == rows[1]


def test_unreadable_times(spark):
    values = ["1793642400.5", "1793642400000000", "9" * 25, "253402300799", "253402300800", "x", None]
    rows = spark.createDataFrame([(v,) for v in values], "c string").select(ctime_millis(F.col("c"))).collect()
    assert [r[0] for r in rows] == [1793642400500, None, None, 253402300799000, None, None, None]


def test_replaced_input_and_oversized_values(spark, data_root, tmp_path):
    root = str(tmp_path)
    shutil.copy(f"{data_root}/sf0.001/event_schemas.parquet", tmp_path / "event_schemas.parquet")

    def write(values):
        rows = [(k, "t", 0, k, "d", v, START, 20000) for k, v in enumerate(values)]
        pq.write_table(spark.createDataFrame(rows, AD_LOGS_SCHEMA).toArrow(), tmp_path / "ad_logs.parquet")

    write([line(0)])
    assert silver.messages(spark, root).count() == 1
    show = lambda lat, ctime="1793642400": json.dumps({"ctime": ctime, "ip": "i", "uri_args": {"do": "Collect.Show", "lat": lat, "lng": "1.5"}})
    write([show("9" * 25), show("1.0", "1" * 16), show("2.0", "1" * 25)])
    assert silver.messages(spark, root).count() == 3
    assert {r.status for r in reports.geo_validity(spark, root).collect()} == {"out_of_range", "ok"}
    assert reports.parse_ctime(spark, root).where("event_ts is null").count() == 2
    assert traffic.hourly_event_counts(spark, root).agg(F.sum("events")).first()[0] == 1


def test_batches_of_one_window_keep_every_quarantined_record(spark, data_root, tmp_path):
    catalog, outputs = event_schemas(spark, f"{data_root}/sf0.001"), jobs.Outputs(str(tmp_path / "out"))
    publish = jobs.parquet_publisher(str(tmp_path / "topic"))
    for batch in (0, 1, 2, 1):
        rows = kafka_rows(spark, [(2 * batch, line(0, undeclared="x")), (2 * batch + 1, line(0, undeclared="y"))])
        jobs.clean_fixed_batch(rows, batch, catalog, outputs, publish)
    assert files.read_quarantine(spark, outputs.path("quarantine")).count() == 6


def test_registry_only_grows_under_a_new_checkpoint(spark, tmp_path):
    outputs, store = jobs.Outputs(str(tmp_path / "out")), RegistryStore(spark, str(tmp_path / "registry"))
    publish = jobs.parquet_publisher(str(tmp_path / "topic"))
    for name, args in (("one", {"m": "1"}), ("two", {"b": "1"})):
        first = jobs.first_batch(spark, outputs, str(tmp_path / name))
        jobs.clean_evolving_batch(kafka_rows(spark, [(0, line(0, **args))]), first, store, outputs, publish)
    columns = [r.column_name for r in store.current().orderBy("position").collect()]
    assert columns == ["ctime", "do", "ip", "m", "b"]


def test_sink_on_a_shared_broker_is_refused():
    with pytest.raises(SinkIsSource):
        check_sink("b1:9092", "logs", "b1:9092, b2:9092", "logs")


def test_deployment_with_comments_only_lacks_every_setting(spark, tmp_path):
    spark.createDataFrame([("d", 1, "# nothing yet")], "deployment string, line_no int, line string").write.parquet(str(tmp_path / "job_settings.parquet"))
    assert validate_settings(spark, str(tmp_path)).count() == 10


def test_only_new_files_are_parsed(spark, tmp_path, monkeypatch):
    (tmp_path / "ad_logs.parquet").mkdir()

    def write(name, offsets, **args):
        rows = [(o, "t", 0, o, "d", line(0, **args), START, 20000) for o in offsets]
        pq.write_table(spark.createDataFrame(rows, AD_LOGS_SCHEMA).toArrow(), tmp_path / "ad_logs.parquet" / name)

    parsed = []
    monkeypatch.setattr(silver, "_parsed", lambda rows, plain=silver._parsed: parsed.append(rows.count()) or plain(rows))
    found = lambda: sorted((r.kafka_offset, r.fields["k"]) for r in silver.messages(spark, str(tmp_path)).collect())
    write("a.parquet", [0, 1, 1, 2], k="old")
    assert found() == [(0, "old"), (1, "old"), (2, "old")] == found()
    write("b.parquet", [2, 3, 3], k="new")
    assert found() == [(0, "old"), (1, "old"), (2, "old"), (3, "new")]
    assert parsed == [3, 1]
    write("a.parquet", [0], k="newer")
    assert found() == [(0, "newer"), (2, "new"), (3, "new")]
    assert parsed == [3, 1, 3]


def test_raw_lines_are_not_sorted(spark, data_root):
    plan = silver.single_copies(ad_logs(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("length, batch, problems", [("10000000000", "5", []), ("9" * 40, "5", ["window_not_multiple"]), ("5" * 40, "5", []), ("5" * 41, "5" * 40, ["window_not_multiple"]), ("0" + "5" * 40, "5" * 40, [])])
def test_long_numbers_in_settings(spark, data_root, tmp_path, length, batch, problems):
    """One deployment's odd window length is judged by itself and leaves the others alone."""
    lines = job_settings(spark, f"{data_root}/sf0.001").where("deployment = 'fixed-prod'")
    odd = lines.withColumn("deployment", F.lit("odd")).withColumn("line", F.when(F.col("line").startswith("writeFileWindowLength"), f"writeFileWindowLength={length}").when(F.col("line").startswith("batchDuration"), f"batchDuration={batch}").otherwise(F.col("line")))
    lines.unionByName(odd).write.parquet(str(tmp_path / "job_settings.parquet"))
    for name in ("ad_logs", "event_schemas"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    assert [r.problem for r in validate_settings(spark, str(tmp_path)).where("deployment = 'odd'").collect()] == problems
    assert {r.deployment for r in deployments.start_cleaners(spark, str(tmp_path)).collect()} == {"fixed-prod"} | ({"odd"} if len(length) == 11 else set())
