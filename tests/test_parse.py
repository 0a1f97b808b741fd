"""Parsing, rejection and flattening of raw log lines."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.operators import parse as P
from sluice.plans import silver
from sluice.sources.tables import AD_LOGS_SCHEMA, ad_logs
from tests import oracle

ENV = '"ctime":"1700000000.120","ip":"192.0.2.1"'

# Invented log lines covering the parsing rules, with the expected outcome.
CASES = [
    ("{" + ENV + ',"uri_args":{"do":"App.Ad","ads_id":"7"}}', None, {"ctime": "1700000000.120", "ip": "192.0.2.1", "do": "App.Ad", "ads_id": "7"}),
    ("{" + ENV + ',"uri_args":{"do":"App.Ad","ads_id":1.50}}', None, {"ctime": "1700000000.120", "ip": "192.0.2.1", "do": "App.Ad", "ads_id": "1.50"}),
    ("{" + ENV + ',"uri_args":{"do":"App.Ad","ads_id":{"x":1}}}', None, {"ctime": "1700000000.120", "ip": "192.0.2.1", "do": "App.Ad", "ads_id": '{"x":1}'}),
    ("{" + ENV + ',"uri_args":{"do":"App.Ad","ads_id":"1","ads_id":"2"}}', None, {"ctime": "1700000000.120", "ip": "192.0.2.1", "do": "App.Ad", "ads_id": "2"}),
    ("{" + ENV + ',"uri_args":{"do":"App.Essential","ip":"198.51.100.9"}}', None, {"ctime": "1700000000.120", "ip": "192.0.2.1", "do": "App.Essential"}),
    ('  {"uri_args":{"do":"x","n":-0.5e3,"t":true,"a":[1,2.50,"3"]}}\n', None, {"do": "x", "n": "-0.5e3", "t": "true", "a": '[1,2.50,"3"]'}),
    ('{"uri_args":{"k":"}{\\"]"}}', None, {"k": '}{"]'}),
    ("{bad", "malformed_json", None),
    (None, "malformed_json", None),
    ('{"uri_args":{}} xyz', "malformed_json", None),
    ('{"uri_args":{}}{"a":"1"}', "malformed_json", None),
    ('{"uri_args":{}} }', "malformed_json", None),
    ("{'uri_args':{}}", "malformed_json", None),
    ('{"uri_args":{"a":NaN}}', "malformed_json", None),
    ('{"uri_args":{"a":01}}', "malformed_json", None),
    ("[1,2]", "malformed_json", None),
    ("{" + ENV + "}", "missing_args", None),
    ('{"uri_args":"{\\"do\\":\\"x\\"}"}', "missing_args", None),
    ('{"uri_args":null}', "missing_args", None),
    ('{"uri_args":{"do":"App.Ad","ads_id":null}}', "null_value", None),
    ('{"x":null,"uri_args":{"do":"App.Ad"}}', "null_value", None),
]


@pytest.fixture(scope="module")
def case_frame(spark):
    rows = [(i, "t", 0, i, None, v, None, 0) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, AD_LOGS_SCHEMA)


def test_golden_cases(case_frame):
    out = P.flatten_args(P.parse_logs(case_frame)).select("kafka_offset", "reason", "fields").collect()
    got = {r.kafka_offset: (r.reason, r.fields) for r in out}
    for i, (value, reason, fields) in enumerate(CASES):
        assert got[i][0] == reason, value
        assert got[i][1] == fields, value


def test_oracle_agrees_on_cases():
    for value, reason, fields in CASES:
        r, outer, args = oracle.parse(value)
        assert r == reason, value
        if fields is not None:
            assert oracle.flatten(outer, args) == fields


def test_parse_matches_oracle_on_table(spark, sf001):
    raw = ad_logs(spark, sf001)
    parsed = P.distinct_messages(P.parse_logs(raw)).select("topic", "kafka_partition", "kafka_offset", "value", "reason", "outer", "args")
    mismatches = []
    for row in parsed.toLocalIterator():
        reason, outer, args = oracle.parse(row.value)
        if reason != row.reason or (reason is None and (outer != row.outer or args != row.args)):
            mismatches.append((row.value, row.reason, reason))
    assert not mismatches, mismatches[:3]


def test_odd_rows_parse(spark, data_root):
    raw = ad_logs(spark, f"{data_root}/odd")
    out = P.distinct_messages(P.parse_logs(raw)).select("value", "reason", "outer", "args").collect()
    for row in out:
        reason, outer, args = oracle.parse(row.value)
        assert reason == row.reason, row.value
        if reason is None:
            assert (outer, args) == (row.outer, row.args)


def test_rejects_keep_raw_line(spark, sf001):
    raw = ad_logs(spark, sf001)
    rejects = P.reject_malformed(raw)
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert rejects.count() == rejects.select("topic", "kafka_partition", "kafka_offset").distinct().count()


def test_line_holding_the_number_mark_still_parses(spark):
    # Made-up line that already contains the private-use character.
    line = '{"uri_args":{"k":"","n":2.50,"o":{"x":3}}}'
    df = spark.createDataFrame([(1, "t", 0, 1, None, line, None, 0)], AD_LOGS_SCHEMA)
    row = P.parse_logs(df).collect()[0]
    assert row.reason is None
    assert row.args == {"k": "", "n": "2.50", "o": '{"x":3}'}


def test_a_single_file_is_parsed_by_many_tasks(spark, tmp_dir):
    """Lines are dealt evenly before parsing; arguments come back whole, also those that an outer field hides."""
    line = '{"ctime":"1.5","n":7,"uri_args":{"do":"A","n":1.50,"x":-2e3}}'
    rows = [(i, "t", 0, i, "k", line, datetime(2026, 1, 1), 1) for i in range(200)]
    spark.createDataFrame(rows, AD_LOGS_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/ad_logs.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parsed = silver.messages(spark, tmp_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parsed.inputFiles()) > 1 and parsed.count() == 200
    row = parsed.first()
    assert row.args == {"do": "A", "n": "1.50", "x": "-2e3"} and row.fields == {"do": "A", "x": "-2e3", "ctime": "1.5", "n": "7"}


def test_lines_are_shuffled_only_if_cores_would_idle(spark, tmp_dir):
    """A table with a part for each core is parsed in place; repeated, missing and unreadable lines are kept as ever."""
    line = '{"ctime":"1","uri_args":{"do":"A"}}'
    cores = spark.sparkContext.defaultParallelism
    rows = [(i, "t", 0, i // 2, "k", line, datetime(2026, 1, 1), 1) for i in range(8 * cores)]
    rows += [(-1, "t", 1, 0, None, None, datetime(2026, 1, 1), 1), (-2, "t", 1, 1, "k", "", datetime(2026, 1, 1), 1)]
    table = spark.createDataFrame(rows, AD_LOGS_SCHEMA)

    def exchanges(parts):
        table.repartition(parts).write.parquet(f"{tmp_dir}/{parts}/ad_logs.parquet")
        raw = ad_logs(spark, f"{tmp_dir}/{parts}")
        return silver._spread(raw, raw)._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert exchanges(cores - 1) == 1 and exchanges(cores) == 0
    parsed = [silver.messages(spark, f"{tmp_dir}/{parts}").select("kafka_partition", "kafka_offset", "reason", "args") for parts in (cores - 1, cores)]
    few, many = (sorted(map(str, p.collect())) for p in parsed)
    assert few == many and len(many) == 4 * cores + 2
