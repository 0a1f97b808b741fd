"""Top-k search against BM25 scores of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from sluice.llm import search


def plain(docs, queries, k):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(d, Counter(words(t))) for d, t in docs]
    average = sum(c.total() for _, c in counted) / len(counted)
    frequency = Counter(w for _, c in counted for w in c)
    out = []
    for q, text in queries:
        scores = []
        for d, c in counted:
            score = 0.0
            for w, n in Counter(words(text)).items():
                if c[w]:
                    idf = math.log(1 + (len(counted) - frequency[w] + 0.5) / (frequency[w] + 0.5))
                    score += n * idf * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / average))
            if score:
                scores.append((-round(score, 6), d))
        out += [(q, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def same(got, expected):
    got = sorted((r.query_id, r["rank"], r.doc_id, r.score) for r in got)
    return [g[:3] for g in got] == [e[:3] for e in expected] and all(abs(g[3] - e[3]) < 2e-6 for g, e in zip(got, expected))


def test_equals_all_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(search, "TERMS_PER_PASS", 500)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 3)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    queries = docs.where("doc_id % 50 = 0")
    assert same(search.search_top(docs, queries).collect(), plain(rows, [r for r in rows if r[0] % 50 == 0], 10))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A c " * 30_000), (5, "b"), (None, "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    known = [r for r in rows if r[0]]
    assert same(search.search_top(docs, docs.where("doc_id < 5"), 3).collect(), plain(known, [known[2], known[4]], 3))
    assert search.search_top(docs.limit(0), docs).count() == 0 and search.search_top(docs, docs.limit(0)).count() == 0


def test_skipped_blocks_cost_nothing():
    """One block holds the best documents for a rare term, so the postings of the others are never read."""
    docs = np.arange(64 * search.BLOCK_DOCS)
    rare = docs[:: 32]
    queries = search.Queries(1, np.array([0]), np.array([0]), np.array([1.0]), np.array([7], np.uint64))
    score = np.where(rare < search.BLOCK_DOCS, 5.0, 1.0)
    top = search.Top(1, 5)
    added = search._search_shard(queries, top, docs, (rare, np.zeros(len(rare), np.int64), score))
    assert top.doc[0].tolist() == rare[:5].tolist() and added == search.BLOCK_DOCS // 32


def test_tasks_return_only_what_may_rank(spark, monkeypatch):
    """More tasks do not mean more rows: what earlier parts found keeps the rest out."""
    counts, write = [], search.written
    monkeypatch.setattr(search, "written", lambda df, name: (out := write(df, name), name == "found" and counts.append(out.count()))[0])
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{w}" for w in rng.integers(0, 60, 12))) for i in range(6400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(64)
    queries = [r for r in rows if r[0] % 800 == 0]
    assert same(search.search_top(docs, docs.where("doc_id % 800 = 0")).collect(), plain(rows, queries, 10))
    assert sum(counts) < len(queries) * 10 * 64 / 2
