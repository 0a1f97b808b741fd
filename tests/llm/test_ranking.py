"""Ranked search against the scores of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from sluice.llm import ranking


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    counted = [(doc, Counter(words(text))) for doc, text in docs]
    size, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, c in counted:
            drag = 25 + 75 * c.total() * size // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * drag)) for w in words(text) if c[w])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return sorted(out, key=str)


def check(spark, docs, items, k=10):
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, query int, score int"), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect()), key=str) == plain([d[:2] for d in docs], items, k)


def test_equals_all_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(ranking, "TERMS_PER_PASS", 700)
    docs = [(*r, 0, 0) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, docs, [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()])


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "a B"), (3, "a B"), (4, "A c, " * 30_000), (5, "b"), (None, "a"), (6, "...!"), (7, "é a"), (8, "a"), (9, "a")]
    docs, items = [(*t, 1, 1) for t in texts], [(1, "a"), (1, "a"), (2, None), (3, "É b a A"), (None, "c"), (4, "unknown")]
    check(spark, docs, items, 3)
    check(spark, docs, [], 3)
    check(spark, [], items, 3)


def test_stops_early_and_keeps_ties():
    rng = np.random.default_rng(3)
    impacts = np.sort(rng.integers(1, 1000, (5000, 2)), axis=0).astype(np.int32)
    impacts[-20:] = 5000
    best = ranking._Best(10)
    lists = [np.argsort(-impacts[:, k], kind="stable") for k in range(2)]
    assert ranking.best_positions(lists, impacts, np.array([3, 2]), np.arange(5000)[::-1], best) < 200
    assert best.doc.tolist() == list(range(10)) and set(best.score) == {25_000}
