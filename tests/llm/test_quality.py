"""Held-out accuracy of the quality classifier, and its result for odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.quality import BUCKET_BITS, KINDS, _features, _score, fit_quality, score_quality


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out), rows=1500)
    scored = score_quality(docs.join(labels.where(held_out), "doc_id"), model).select("quality", (F.col("score") >= 0.5).cast("int").alias("guess"))
    right = {(r.quality, r.guess): r["count"] for r in scored.groupBy("quality", "guess").count().collect()}
    good, bad = (right.get((q, q), 0) / sum(n for (label, _), n in right.items() if label == q) for q in (1, 0))
    assert good > 0.97 and bad > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "some text", "x"), (2, "b" * 100_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (2, 0), (9, 1)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).count() == 0


def test_scores_do_not_depend_on_the_rows_beside():
    model = np.random.default_rng(1).normal(0, 5, (KINDS << BUCKET_BITS) + 1).astype(np.float32)
    texts = ["a", "short text", "", "é", "ab", "short text", "one two three four", None, "abc", "short text"]
    alone = [_score(model, pa.array([text], pa.string()))[0] for text in texts]
    assert np.allclose(_score(model, pa.array(texts)), alone, atol=1e-9)
    (_, offsets, data), = hashing.chunks(pa.array(["ab cd", "x", "wxyz"]))
    assert [np.diff(first).tolist() for _, first in _features(offsets, data)] == [[2, 1, 1], [1, 0, 0], [3, 0, 2], [2, 0, 1]]
