"""Text quality classifier on learned subword embeddings.

Words, word pairs and character n-grams are hashed to buckets, each with a
learned vector; a document is the average of its vectors, and a softmax layer
turns it into class probabilities.  Training is stochastic gradient descent in
numpy over a bounded sample of labelled rows, inside one task.  Both layers are
linear, so they fold into one number per bucket for scoring whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.tables import with_field, written

BUCKET_BITS = 16
#: Features: words, word pairs, runs of 3 and of 4 bytes; each kind has its own buckets.
KINDS = 4
#: At most this many labelled rows are learned from, chosen by a hash of their id.
TRAINING_ROWS = 8000
#: Averages count this many features more, without weight, so that a few words alone decide little.
CALM = 8


def _inside(found: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of ``length`` units without those that reach into the next row, and each row's first one; ``first`` has each row's first unit."""
    kept = np.ones(len(found), bool)
    for k in range(1, length):
        crossing = first[1:] - k
        kept[crossing[(crossing >= 0) & (crossing < len(found))]] = False
    return found[kept], np.concatenate([[0], np.cumsum(kept)])[np.minimum(first, len(found))]


def _features(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind: the bucket of every feature in text order, and each row's first one."""
    shift = np.uint64(64 - BUCKET_BITS)
    hashes, first = hashing.words(offsets, data)
    yield (hashes >> shift).astype(np.int64), first
    pairs = hashing.mix(hashes[:-1] - hashes[1:])  # a word after itself is always the same pair
    yield _inside((pairs >> shift).astype(np.int64), first, 2)
    for length in (3, 4):
        runs = np.zeros(max(0, len(data) - length + 1), np.uint32)
        for k in range(length):
            runs |= data[k : k + len(runs)].astype(np.uint32) << np.uint32(8 * k)
        yield _inside(((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), offsets, length)


def _train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 4, rate: float = 0.4) -> np.ndarray:
    """One weight per bucket and a last one, the bias: the log odds of label 1."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (KINDS << BUCKET_BITS, size)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, step = epochs * max(1, len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, share, label = examples[i]
            text = share @ vectors[buckets]
            scores = text @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            now = rate * (1 - step / steps)
            back = output @ error
            output -= now * np.outer(text, error)
            bias -= now * error
            vectors[buckets] -= (now * 20) * share[:, None] * back
            step += 1
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for row, offsets, data in hashing.chunks(batch.column(0)):
            kinds = list(_features(offsets, data))
            for i in range(len(offsets) - 1):
                buckets, share = [], []
                for kind, (own, first) in enumerate(kinds):
                    if first[i] < first[i + 1]:
                        found, times = np.unique(own[first[i] : first[i + 1]], return_counts=True)
                        buckets.append((found + (kind << BUCKET_BITS)).astype(np.int32))
                        share.append((times / (times.sum() + CALM) / KINDS).astype(np.float32))
                if buckets:
                    examples.append((np.concatenate(buckets), np.concatenate(share), int(labels[row + i])))
    yield pa.RecordBatch.from_arrays([pa.array([_train(examples).tobytes()], pa.binary())], ["model"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from at most ``rows`` labelled documents; labels other than 0 and 1 are ignored.

    Without any labelled text every score is one half.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = written(chosen.orderBy(F.xxhash64("id"), "id", "label").limit(rows), "labelled")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.orderBy(F.xxhash64("id"), "id", "label").select("text", "label").limit(rows).coalesce(1).mapInArrow(_fit, "model binary").collect()
    return np.frombuffer(found[0].model, np.float32) if found else np.zeros((KINDS << BUCKET_BITS) + 1, np.float32)


def _score(model: np.ndarray, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for every text."""
    odds = np.full(len(column), model[-1], np.float64)
    weights = model[:-1].reshape(KINDS, -1)
    for row, offsets, data in hashing.chunks(column):
        for kind, (own, first) in enumerate(_features(offsets, data)):
            sums = np.concatenate([[0.0], np.cumsum(weights[kind][own], dtype=np.float64)])
            odds[row : row + len(offsets) - 1] += (sums[first[1:]] - sums[first[:-1]]) / (np.diff(first) + CALM) / KINDS
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_quality(docs: DataFrame, model: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality; null and empty texts get the bias alone.

    A column that already has the name ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_score(shared.value, batch.column(at)))], [*batch.schema.names, score_col])

    return kept.mapInArrow(scores, with_field(kept.schema, score_col, "double"))
