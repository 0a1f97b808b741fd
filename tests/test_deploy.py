"""Cleaners start from their stored settings, and only from sound ones."""

from __future__ import annotations

import os

import pytest

from sluice.sinks.files import read_landed
from sluice.sinks.kafka import SinkIsSource
from sluice.sources.tables import AD_LOGS_SCHEMA, event_schemas
from sluice.streaming import deploy, jobs


def settings_lines(spark, root, **changed):
    """Made-up settings of the deployment ``one``; a changed value of None leaves the line out."""
    values = {
        "batchDuration": "5", "writeFileWindowLength": "300", "zkQuorum": "zk.invalid:2181", "group": "cleaner", "topics": "logs",
        "numThreads": "2", "outputBrokerList": "out.invalid:9092", "topicForOutPut": "clean", "ErrorDataDir": f"{root}/out", "CheckpointDir": f"{root}/progress",
    } | changed
    rows = [("one", n, f"{k} = {v}") for n, (k, v) in enumerate(values.items(), 1) if v is not None]
    return spark.createDataFrame(rows, "deployment string, line_no int, line string")


@pytest.mark.parametrize("fixed", [True, False])
def test_runs_from_its_settings(spark, data_root, tmp_path, fixed):
    tables = os.path.join(data_root, "sf0.001")
    raw = spark.readStream.schema(AD_LOGS_SCHEMA).option("pathGlobFilter", "ad_logs.parquet").parquet(tables)
    publish = jobs.parquet_publisher(str(tmp_path / "topic"))
    catalog = event_schemas(spark, tables) if fixed else None
    query = deploy.start_cleaner(settings_lines(spark, tmp_path), "one", "in.invalid:9092", catalog, raw, publish, {"availableNow": True})
    query.awaitTermination()
    windows = [int(r.window) for r in read_landed(spark, str(tmp_path / "out" / "landed")).select("window").distinct().collect()]
    assert windows and all(w % 300_000 == 0 for w in windows)
    assert os.path.isdir(tmp_path / "progress" / "offsets")
    assert spark.read.parquet(str(tmp_path / "topic")).count() > 0


def test_refuses_unsound_settings(spark, tmp_path):
    with pytest.raises(deploy.SettingsRefused, match="missing:group, window_not_multiple"):
        deploy.checked_settings(settings_lines(spark, tmp_path, group=None, writeFileWindowLength="151"), "one")
    with pytest.raises(deploy.SettingsRefused, match="missing:topics"):
        deploy.checked_settings(settings_lines(spark, tmp_path), "unknown")


def test_refuses_to_publish_into_its_input(spark, tmp_path):
    lines = settings_lines(spark, tmp_path, topicForOutPut="logs")
    with pytest.raises(SinkIsSource):
        deploy.start_cleaner(lines, "one", "in.invalid:9092,out.invalid:9092")
