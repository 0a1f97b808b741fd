"""Draws the documents that look most like a target collection, by importance weights of hashed word features.

A document's features are its words and pairs of neighbouring words, counted in
buckets by checksum.  A bucket gains as much as it is more frequent in the
target than in the corpus; a document's weight is its mean gain.  Random keys
that depend on nothing but the seed and the id make the draw proportional to
the weights and the same in every run.

Checksums are computed for many features at once: the distinct ones of equal
length form a matrix of bytes whose columns update all checksums in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.tables import written

BUCKETS = 10_000
_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, np.uint32(0xEDB88320) ^ (_TABLE >> np.uint32(1)), _TABLE >> np.uint32(1))


def checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of the byte strings of ``data`` at ``start``."""
    out = np.zeros(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    edges = np.flatnonzero(np.diff(length[order], prepend=-1, append=-1))
    for low, high in zip(edges[:-1], edges[1:]):
        rows = order[low:high]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        # Long strings are taken a few at a time, so that a matrix stays small.
        size = int(length[rows[0]])
        step = max(1, (1 << 24) // max(size, 1))
        for part in range(0, len(rows), step):
            own = crc[part : part + step]
            matrix = np.lib.stride_tricks.sliding_window_view(data, size)[start[rows[part : part + step]]]
            for column in np.ascontiguousarray(matrix.T):
                own[:] = _TABLE[(own ^ column) & np.uint32(255)] ^ (own >> np.uint32(8))
        out[rows] = ~crc
    return out


def _features(column: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, words per row, and row and bucket of every feature."""
    for row, offsets, data in hashing.chunks(column):
        start, end, first = hashing.spans(offsets, data, hashing.NOT_ALPHANUMERIC)
        length, n = end - start, np.diff(first)
        if not len(start):
            yield row, n, np.zeros(0, np.int64), np.zeros(0, np.int64)
            continue
        # All words in lower case, each with one space behind it: a pair of neighbours is one string there.
        at = np.concatenate([[0], np.cumsum(length + 1)])
        source = np.arange(at[-1]) + np.repeat(start - at[:-1], length + 1)
        text = np.append(data, 32)[source]
        text[at[1:] - 1] = 32
        text[(text >= 65) & (text <= 90)] += 32
        of = np.repeat(np.arange(len(n)), n)
        pairs = np.flatnonzero(of[1:] == of[:-1])
        begin, size = np.concatenate([at[:-1], at[pairs]]), np.concatenate([length, length[pairs] + 1 + length[pairs + 1]])
        _, some, back = np.unique(hashing.range_hash(hashing.prefix_sums(text), begin, begin + size), return_index=True, return_inverse=True)
        yield row, n, np.concatenate([of, of[pairs]]), (checksums(text, begin[some], size[some]) % np.uint32(buckets)).astype(np.int64)[back]


def _totals(buckets: int):
    """Mapper to one histogram of features per task."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, bucket in _features(batch.column(0), buckets):
                total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return totals


def _histogram(texts: DataFrame, buckets: int) -> list[int]:
    """How often each bucket occurs in all ``texts``; a row per bucket comes to the driver."""
    found = texts.mapInArrow(_totals(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = dict(zip(found["bucket"].to_pylist(), found["n"].to_pylist()))
    return [total.get(k, 0) for k in range(buckets)]


def _weighed(gains: np.ndarray):
    """Mapper to words, features and weight of each text."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = (np.zeros(len(batch), np.int64) for _ in range(3))
            for row, n, of, bucket in _features(batch.column(1), len(gains)):
                rows = slice(row, row + len(n))
                words[rows], features[rows] = n, np.bincount(of, minlength=len(n))
                np.add.at(total[rows], of, gains[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, total // np.maximum(features, 1)))], ["id", "words", "n_features", "weight"])

    return weighed


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` in the given order over all tasks, from 1."""
    # Ranges are found by reading the rows once more, so they are computed before.
    rows, own = written(rows, "scored"), F.monotonically_increasing_id()
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", own), "ranked")
    # The upper bits of that id are the task's number, the lower 33 its rows in order.
    task, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    before, steps = 0, []
    for part in sorted(rows.groupBy(task.alias("task")).count().collect()):
        steps.append((part["task"], before))
        before += part["count"]
    first = rows.sparkSession.createDataFrame(steps, "task long, before long")
    return rows.join(F.broadcast(first), task == F.col("task")).withColumn("place", F.col("before") + row + 1).drop("_row", "task", "before")


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null for those not drawn.

    ``percent`` of the documents with ``least_words`` words are drawn, those with
    the highest scores; equal scores go to the smaller id.  ``target`` has the
    same ``text_col``.  A null or blank text has no features and weight 0.
    Repeated rows are drawn on their own.  A row without an id has the random
    key of an empty id and comes after equal scores with one.
    """
    corpus, wanted = _histogram(docs.select(text_col), buckets), _histogram(target.select(text_col), buckets)
    all_corpus, all_wanted = sum(corpus) + buckets, sum(wanted) + buckets
    gains = np.array([math.floor(1000 * math.log(float(t + 1) * all_corpus / (float(s + 1) * all_wanted))) for s, t in zip(corpus, wanted)], np.int64)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = texts.mapInArrow(_weighed(gains), f"id {docs.schema[id_col].dataType.simpleString()}, words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    eligible = F.col("words") >= least_words
    rows = _ranked(weighed.select("id", "n_features", "weight", score.alias("score"), eligible.alias("eligible")), [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id")])
    drawn = rows.where("eligible").count() * percent // 100
    return rows.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ids must be unique.  Takes the options of ``rank_by_importance``."""
    drawn = rank_by_importance(docs, target, id_col=id_col, **options).where("rank IS NOT NULL").select(id_col)
    return docs.join(drawn, id_col, "left_semi")
