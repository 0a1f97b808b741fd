"""Reports checked against plain-Python versions on small and real inputs."""

from __future__ import annotations

import csv
import io
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sluice.functions.text import csv_line
from sluice.operators import linking
from sluice.operators.linking import components
from sluice.operators.sketches import heavy_hitters
from sluice.operators.stats import exact_quantile
from sluice.plans import traffic
from sluice.plans.devices import declared_fields, identifier_sets, labelled_and_unlabelled, predict_types, type_model
from sluice.plans.silver import records
from sluice.sources.settings import effective_settings, settings_problems
from sluice.sources.tables import AD_LOGS_SCHEMA, event_schemas


def test_labels_do_not_pass_through_the_driver(spark, monkeypatch):
    """However many identifiers there are, no join asks for a copy of all labels in every task."""
    plans, write = [], linking.materialize
    monkeypatch.setattr(linking, "materialize", lambda df, name: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, name))[1])
    got = components(spark.createDataFrame([(["a", "b"],), (["b", "c"],), (["d"],)], "ids array<string>")).collect()
    assert {r.node: r.label for r in got} == {"a": "a", "b": "a", "c": "a", "d": "d"}
    assert any("Join" in p for p in plans) and not any("broadcast" in p for p in plans)


def test_components_match_union_find(spark):
    rng = random.Random(7)
    sets = [[f"n{rng.randrange(60)}" for _ in range(rng.randrange(1, 4))] for _ in range(80)]
    sets.append(["hub"] + [f"n{i}" for i in range(0, 60, 7)])
    df = spark.createDataFrame([(list(dict.fromkeys(s)),) for s in sets], "ids array<string>")
    got = {r.node: r.label for r in components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s in sets:
        for x in s[1:]:
            a, b = find(s[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in sets:
        for x in s:
            groups[find(x)].append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    assert got == want


def test_exact_quantile_matches_definition(spark):
    rng = random.Random(3)
    rows = [("a", rng.choice([rng.uniform(-50, 50), 1.5])) for _ in range(700)] + [("b", float(i)) for i in range(101)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.v for r in exact_quantile(df, ["g"], "v", 0.99).collect()}
    for g in ("a", "b"):
        vals = sorted(v for k, v in rows if k == g)
        k = math.ceil(0.99 * len(vals))
        assert got[g] == vals[k - 1]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + ["warm"] * 400 + [f"k{rng.randrange(5000)}" for _ in range(16600)]
    df = spark.createDataFrame([(x,) for x in items], "item_key string").repartition(8)
    k = 100
    hits = {r.item: (r.est, r.total) for r in heavy_hitters(df, "item_key", k).collect()}
    true = Counter(items)
    n = len(items)
    assert all(t == n for _, t in hits.values())
    for key, (est, _) in hits.items():
        assert true[key] - n / (k + 1) <= est <= true[key]
    assert "hot" in hits and "warm" in hits


def test_csv_line_round_trips(spark):
    # Made-up cells with separators, quotes and line breaks.
    cells = ["a,b", 'say "hi"', "line\nbreak", "plain", "", "cr\rx"]
    line = spark.createDataFrame([(cells,)], "cells array<string>").select(csv_line(F.col("cells")).alias("l")).first().l
    assert next(csv.reader(io.StringIO(line, newline=""))) == cells


def test_settings_rules(spark):
    # Made-up settings files of two deployments.
    lines = [
        ("a", 1, "# comment"), ("a", 2, " batchDuration = 5 "), ("a", 3, "writeFileWindowLength:12"),
        ("a", 4, "zkQuorum=z:1"), ("a", 5, "topics=in, out"), ("a", 6, "outputBrokerList=z:1"),
        ("a", 7, "topicForOutPut=out"), ("a", 8, "numThreads=0"), ("a", 9, "group=g"), ("a", 10, "ErrorDataDir="),
        ("a", 11, "CheckpointDir=/c"), ("a", 12, "batchDuration=7"), ("a", 13, "! bang"), ("a", 14, ""),
        ("b", 1, "batchDuration=5"), ("b", 2, "writeFileWindowLength=150"), ("b", 3, "zkQuorum=z"), ("b", 4, "group=g"),
        ("b", 5, "topics=t"), ("b", 6, "numThreads=15"), ("b", 7, "outputBrokerList=k"), ("b", 8, "topicForOutPut=t"),
        ("b", 9, "ErrorDataDir=/e"), ("b", 10, "CheckpointDir=/c"),
    ]
    df = spark.createDataFrame(lines, "deployment string, line_no int, line string")
    eff = {(r.deployment, r.setting): (r.value, r.line_no) for r in effective_settings(df).collect()}
    assert eff[("a", "batchDuration")] == ("7", 12)
    assert eff[("a", "writeFileWindowLength")] == ("12", 3)
    assert eff[("a", "zkQuorum")] == ("z:1", 4)
    assert eff[("a", "ErrorDataDir")] == ("", 10)
    problems = {(r.deployment, r.problem) for r in settings_problems(effective_settings(df), df).collect()}
    assert problems == {
        ("a", "missing:ErrorDataDir"),
        ("a", "not_integer:numThreads"),
        ("a", "window_not_multiple"),
        ("a", "sink_is_source"),
    }


def test_sample_sizes_within_bounds(spark, sf001):
    sample = traffic.sample_by_type(spark, sf001)
    again = traffic.sample_by_type(spark, sf001)
    assert sorted(sample.collect()) == sorted(again.collect())
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    pop = records(spark, sf001).withColumn("label", F.coalesce("event_type", F.lit("NoType")))
    for r in pop.groupBy("label").count().collect():
        n = r["count"]
        assert abs(sizes.get(r.label, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
        assert sizes.get(r.label, 0) >= 1


def test_distinct_device_estimate_exact_when_small(spark, sf001):
    est = {(r.hour, r.label): r.devices_est for r in traffic.approx_distinct_devices(spark, sf001).collect()}
    recs = records(spark, sf001).withColumn("label", F.coalesce("event_type", F.lit("NoType")))
    exact = recs.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"), "label").agg(F.count_distinct("msg_key").alias("n"))
    for r in exact.collect():
        if r.n <= 100:
            assert est[(r.hour, r.label)] == r.n
        else:
            assert abs(est[(r.hour, r.label)] - r.n) <= 0.05 * r.n


def test_type_inference_held_out_accuracy(spark, sf001):
    known, _ = labelled_and_unlabelled(spark, sf001)
    bucket = F.pmod(F.xxhash64("topic", "kafka_partition", "kafka_offset"), F.lit(5))
    train = known.where(bucket != 0).select("event_type", "keys")
    test = known.where(bucket == 0).select("event_type", "keys")
    model = type_model(train, declared_fields(event_schemas(spark, sf001)))
    scored = predict_types(model, test)
    accuracy = scored.where(F.col("inferred_type") == F.col("event_type")).count() / scored.count()
    assert accuracy >= 0.9


def test_identifier_sets_skip_junk(spark):
    # Made-up records: one with junk identifiers, one with usable ones.
    df = spark.createDataFrame(
        [("k1", {"androidID": "", "imei": "000", "mac": "null"}), (None, {"uuid": "u-1", "imei": "861"})],
        "msg_key string, fields map<string,string>",
    )
    got = sorted(sorted(r.ids) for r in identifier_sets(df).collect())
    assert got == [["imei:861", "uuid:u-1"], ["key:k1"]]


def test_first_per_group_matches_sorting(spark):
    from sluice.plans.fixed import first_per_group

    rng = random.Random(5)
    rows = [(rng.randrange(4), rng.randrange(1000), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, t int, i int")
    for n in (1, 3):
        got = sorted((r.g, r.t, r.i) for r in first_per_group(df, "g", ["t", "i"], n).collect())
        want = sorted(x for g in range(4) for x in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))[:n])
        assert got == want


def test_volume_anomalies_count_messages_once(spark, tmp_dir):
    """A sudden peak is found; what follows reads the few window counts, not the messages again."""
    counts = [1, 2] * 6 + [10]
    times = [datetime(2026, 1, 1) + timedelta(seconds=150 * w) for w, n in enumerate(counts) for _ in range(n)]
    line = '{"ctime":"1","uri_args":{"do":"%s"}}'
    rows = [(i, "t", 0, i, "k", line % "A", t, 1) for i, t in enumerate(times)]
    # Copies of the last message, one without a time, an unreadable line, and a type that appears late.
    rows += [rows[-1]] * 5 + [(-1, "t", 1, 0, "k", line % "A", None, 1), (-2, "t", 1, 1, "k", None, times[0], 1)]
    rows += [(-3, "t", 1, 2, None, line % "B", times[-1] + timedelta(seconds=300), 1)]
    spark.createDataFrame(rows, AD_LOGS_SCHEMA).write.parquet(f"{tmp_dir}/ad_logs.parquet")
    found = traffic.volume_anomalies(spark, tmp_dir)
    assert not any("sluice-messages-" in f for f in found.inputFiles())
    assert [(r.label, r["count"], r.mean, round(r.sd, 9), round(r.z, 9)) for r in found.collect()] == [("A", 10, 1.5, 0.5, 17.0)]
