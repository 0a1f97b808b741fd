"""Exact ranked search over impact-ordered lists with best-position stopping.

Every task lists the documents of each query term by falling impact.  A query
reads its lists in parallel from the top.  A document met anywhere is scored at
once by direct access to its impacts in all lists, so its place in every list
counts as seen.  The best position of a list is the end of its unbroken run of
seen places, often far beyond the last place read.  The impacts that follow the
best positions bound every document not yet seen; the query stops when that
bound is strictly below its k-th best score, so ties are settled exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.asked import numbered, passes
from sluice.llm.tables import written

#: Terms of all queries that search the corpus at once; more take several passes.
TERMS_PER_PASS = 1_000_000
#: A run of documents fills at most so many cells of impacts.
CELLS = 1 << 24
#: Places read from each list at first; every further step reads twice as many.
FIRST_READ = 16
_NO_ID = np.iinfo(np.int64).max


def _statistics(terms: object):
    """Mapper to how many documents hold each of the sorted ``terms``; -1 counts all documents with terms, -2 their terms."""

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, docs, length = terms.value, np.zeros(len(terms.value), np.int64), 0, 0
        for batch in batches:
            for _, n, _, found, _ in hashing.counted_words(batch.column(0), hashing.NOT_ALPHANUMERIC):
                docs, length = docs + np.count_nonzero(n), length + int(n.sum())
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                held += np.bincount(at[known[at] == found], minlength=len(known))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [docs, length]))], ["place", "n"])

    return statistics


class _Best:
    """The k best (score, id) so far; equal scores keep the smaller id, and each row counts on its own."""

    def __init__(self, k: int):
        self.k, self.score, self.doc = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        good = np.flatnonzero((score > 0) & (score >= self.least))
        if len(good):
            score, doc = np.concatenate([self.score, score[good]]), np.concatenate([self.doc, doc[good]])
            order = np.lexsort((doc, -score))[: self.k]
            self.score, self.doc = score[order], doc[order]

    @property
    def least(self) -> int:
        """The k-th best score; 0 while there are fewer."""
        return int(self.score[-1]) if len(self.score) == self.k else 0


def best_positions(lists: list[np.ndarray], impacts: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: _Best) -> int:
    """Add to ``best`` what the documents of a run can contribute to one query; returns how many were scored.

    ``lists`` hold the rows with each term by falling impact, ``impacts`` has a row per document and a column per term.
    """
    seen, position, read = np.zeros(len(ids), bool), np.zeros(len(lists), np.int64), FIRST_READ
    while True:
        bound = sum(int(w) * int(impacts[rows[p], k]) for k, (rows, p, w) in enumerate(zip(lists, position, weights)) if p < len(rows))
        if bound == 0 or bound < best.least:
            return int(np.count_nonzero(seen))
        met = np.concatenate([rows[p : p + read] for rows, p in zip(lists, position)])
        fresh = np.unique(met[~seen[met]])
        seen[fresh] = True
        best.add(impacts[fresh].astype(np.int64) @ weights, ids[fresh])
        for k, rows in enumerate(lists):
            p = position[k]
            while p < len(rows):
                unseen = ~seen[rows[p : p + 4 * read]]
                if unseen.any():
                    p += int(unseen.argmax())
                    break
                p += len(unseen)
            position[k] = p
        read *= 2


def _search(shared: object, k: int):
    """Mapper to the k best documents of each query among a task's own."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, terms, queries, docs, length = shared.value
        best = [_Best(k) for _ in queries]
        step = max(1, CELLS // max(len(terms), 1))

        def run(ids: np.ndarray, n: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
            drag = 100 - 75 + 75 * n * docs // max(length, 1)
            impact = 1_000_000_000 * times // (1000 * times + 8 * drag[doc])
            table = np.zeros((len(ids), len(terms)), np.int32)
            table[doc, term] = impact
            order = np.lexsort((doc, -impact, term))
            edges = np.searchsorted(term[order], np.arange(len(terms) + 1))
            lists = doc[order]
            for (own, weights), top in zip(queries, best):
                best_positions([lists[edges[t] : edges[t + 1]] for t in own], table[:, own], weights, ids, top)

        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for row, n, of, found, times in hashing.counted_words(batch.column(1), hashing.NOT_ALPHANUMERIC):
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                known = terms[at] == found
                of, at, times = of[known], at[known], times[known]
                for low in range(0, len(n), step):
                    part = slice(*np.searchsorted(of, [low, low + step]))
                    run(ids[row + low : row + min(low + step, len(n))], n[low : low + step], of[part] - low, at[part], times[part])
        for query, top in enumerate(best):
            if len(top.doc):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top.doc), numbers[query])), pa.array(top.doc, mask=top.doc == _NO_ID), pa.array(top.score)], ["query", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query id, rank, doc_id, score): the k best documents for the words of each query.

    Ids of documents are integers.  Rare words weigh more, and repeats in a
    document count less and less, the more so in long ones.  Documents without
    a common word are not returned, so a blank query has no rows.  Equal scores
    rank by id, a missing id last.  Rows that repeat an id are ranked on their
    own; equal rows of ``queries`` count once, and different texts under one
    query id are ranked apart.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = numbered(queries.select(F.col(query_col).alias("name"), F.col(query_text_col).alias("text")))
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for numbers, known, query, term, times in passes(asked, hashing.NOT_ALPHANUMERIC, TERMS_PER_PASS):
        counts = texts.select("text").mapInArrow(_statistics(spark.sparkContext.broadcast(known)), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        n = dict(zip(counts["place"].to_pylist(), counts["n"].to_pylist()))
        size, length = n.get(-1, 0), n.get(-2, 0)
        weight = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * n.get(t, 0) + 1))) for t in range(len(known))], np.int64)
        edges = np.searchsorted(query, np.arange(len(numbers) + 1))
        own = [(term[low:high], weight[term[low:high]] * times[low:high]) for low, high in zip(edges[:-1], edges[1:])]
        shared = spark.sparkContext.broadcast((numbers, known, own, size, length))
        found = found.unionByName(written(texts.mapInArrow(_search(shared, k), "query long, doc_id long, score long"), "found"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "name"), "query").select(F.col("name").alias(query_col), "rank", "doc_id", "score")
