"""Importance resampling against a plain recomputation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from sluice.llm.importance import checksums, rank_by_importance, resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target):
    found = [(doc, *features(text)) for doc, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for doc, words, own in found:
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = Counter()
    for rank, r in enumerate(order[: 25 * len(order) // 100], 1):
        drawn[r[:4], rank] += 1
    return Counter(r[:4] for r in rows), drawn


def check(spark, docs, target):
    got = rank_by_importance(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    rows, drawn = plain(docs, target)
    assert Counter(tuple(r)[:4] for r in got) == rows
    assert Counter((tuple(r)[:4], r["rank"]) for r in got if r["rank"]) == drawn


def test_checksums_of_all_lengths():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    start, length = np.arange(0, 3000, 7), np.arange(0, 3000, 7) % 61 + 1
    assert checksums(data, start, length).tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(start, length)]


def test_equals_plain_computation(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, docs, [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").collect()])


def test_odd_rows(spark):
    long = "Wort, später! " * 40_000
    docs = [(1, None), (2, ""), (3, "..."), (4, "One-two 3"), (5, long), (5, long), (None, "é " * 30), (None, None), (7, "x " * 20), (8, "x\n" * 19), (9, "y" * 50_000)]
    check(spark, docs, ["one TWO", None, "später"])
    check(spark, docs, [])
    check(spark, [], ["one"])


def test_drawn_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(k, f"{'good' if k % 4 else 'bad'} " * 25, k, k) for k in range(80)], "doc_id long, text string, rank int, place int")
    drawn = resample(docs, docs.where("doc_id = 1"))
    assert drawn.columns == docs.columns and drawn.count() == 20
    assert drawn.where("doc_id % 4 = 0").count() < 5
