"""Exact BM25 top-k search with block-max pruning, shard by shard.

Every task indexes the documents of one shard, ordered by length, in blocks.
For each block and term the index knows the greatest score that the term adds
to any document there.  A query looks into a block only if these bounds add up
to its k-th best score so far.  Scores use term and length statistics of the
whole corpus, so the best documents of all shards merge exactly.

A small part of the documents is searched first, then a larger one, then the
rest.  A query's k-th best score so far is its floor for the next part: tasks
skip blocks below it, and return only documents that may still rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.asked import numbered, passes
from sluice.llm.tables import written

#: Queries with about so many distinct terms together search the corpus at once; more take several passes.
TERMS_PER_PASS = 2_000_000
#: Documents indexed at once, and those of one block.
SHARD_DOCS, BLOCK_DOCS = 2048, 256
#: Open queries scored at once in a block.
QUERIES_AT_ONCE = 1024
#: Of ``PARTS`` equal parts of the documents, the first is searched by ``FIRST_TASKS`` tasks, then those below ``NEXT``, then the rest.
PARTS, NEXT, FIRST_TASKS = 64, 8, 8
K1, B = 1.2, 0.75
#: Terms in at least this share of a shard's documents are scored by a dense product.
DENSE_SHARE = 0.04


def _known(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are terms, and their places in the sorted ``terms``."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return terms[at] == words, at


def _frequencies(terms: object):
    """Mapper to partial document frequencies of the query terms; term -1 has the documents, -2 the words."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs, length = np.zeros(len(terms.value), np.int64), 0, 0
        for batch in batches:
            docs += len(batch)
            for _, lengths, _, words, _ in hashing.counted_words(batch.column(0)):
                length += int(lengths.sum())
                known, at = _known(terms.value, words)
                total += np.bincount(at[known], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(total[some], [docs, length]))], ["term", "n"])

    return frequencies


class Queries:
    """A set of queries as (query, term, weight) triples sorted by query."""

    def __init__(self, count: int, query: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: np.ndarray):
        self.count, self.query, self.term, self.weight, self.terms = count, query.astype(np.int32, copy=False), term.astype(np.int32, copy=False), weight, terms

    def split(self, dense: np.ndarray) -> tuple[np.ndarray, Queries]:
        """Weights of the ``dense`` terms, one row per query, and the queries without these terms."""
        place = np.full(len(self.terms), -1)
        place[dense] = np.arange(len(dense))
        at = place[self.term]
        some, out = at >= 0, np.zeros((self.count, len(dense)))
        out[self.query[some], at[some]] = self.weight[some]
        return out, Queries(self.count, self.query[~some], self.term[~some], self.weight[~some], self.terms)


class Top:
    """The k best (score, document) of every query so far, none below its ``floor``; equal scores keep the smaller id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray | None = None):
        self.floor = np.full(queries, -1.0) if floor is None else floor
        self.k, self.score, self.doc = k, np.full((queries, k), -1.0), np.full((queries, k), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The score that a document needs to enter each query's list."""
        return np.maximum(self.score[:, -1], self.floor)

    def add(self, queries: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        # Only documents that may enter a query's list are sorted, side by side from the left.
        row, column = np.nonzero((scores >= self.least()[queries, None]) & (scores > 0))
        if not len(row):
            return
        better, first, n = np.unique(row, return_index=True, return_counts=True)
        at = np.repeat(np.arange(len(better)), n), np.arange(len(row)) - np.repeat(first, n)
        score, doc = np.full((len(better), n.max()), -1.0), np.full((len(better), n.max()), np.iinfo(np.int64).max)
        score[at], doc[at] = scores[row, column], docs[column]
        rows = queries[better]
        score, doc = np.concatenate([self.score[rows], score], axis=1), np.concatenate([self.doc[rows], doc], axis=1)
        best = np.lexsort((doc, -score))[:, : self.k]
        self.score[rows], self.doc[rows] = np.take_along_axis(score, best, 1), np.take_along_axis(doc, best, 1)


def _search_shard(queries: Queries, top: Top, ids: np.ndarray, postings: tuple[np.ndarray, np.ndarray, np.ndarray]) -> int:
    """Add a shard's documents to ``top``; postings are (document, term, score), documents in block order.

    Returns how many scores of rare terms were added up.
    """
    doc, term, score = postings
    blocks = -(-len(ids) // BLOCK_DOCS)
    often = np.bincount(term, minlength=len(queries.terms)) >= max(2, DENSE_SHARE * len(ids))
    common = np.flatnonzero(often)
    place = np.zeros(len(queries.terms), np.int64)
    place[common] = np.arange(len(common))
    dense = often[term]
    weights, queries = queries.split(common)
    matrix = np.zeros((len(ids), len(common)))
    matrix[doc[dense], place[term[dense]]] = score[dense]
    most = np.maximum.reduceat(matrix, np.arange(0, len(ids), BLOCK_DOCS), axis=0)
    bound = weights @ most.T

    # Postings of rare terms by block and term, and the greatest score of each term in each block.
    doc, term, score = doc[~dense], term[~dense], score[~dense]
    order = np.lexsort((term, doc // BLOCK_DOCS))
    doc, term, score = doc[order], term[order], score[order]
    block = doc // BLOCK_DOCS
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])])[: len(term)])
    times, greatest = np.diff(np.append(first, len(term))), np.maximum.reduceat(score, first) if len(first) else score
    edges, place, added = np.searchsorted(block[first], np.arange(blocks + 1)), np.full(len(queries.terms), -1), 0
    for b in np.argsort(-bound.sum(axis=0)):
        here = slice(edges[b], edges[b + 1])
        place[term[first[here]]] = np.arange(edges[b], edges[b + 1])
        at = place[queries.term]
        place[term[first[here]]] = -1
        hit = np.flatnonzero(at >= 0)
        query, at = queries.query[hit], at[hit]
        limit = bound[:, b] + np.bincount(query, queries.weight[hit] * greatest[at], queries.count)
        opened = (limit > 0) & (limit + 1e-6 >= top.least())
        chosen = np.flatnonzero(opened)
        if not len(chosen):
            continue
        low, high = b * BLOCK_DOCS, min((b + 1) * BLOCK_DOCS, len(ids))
        # Only the postings of queries that the bounds leave open are added up, for a part of these at a time.
        for some in np.split(chosen, range(QUERIES_AT_ONCE, len(chosen), QUERIES_AT_ONCE)):
            scores = weights[some] @ matrix[low:high].T
            own = slice(*np.searchsorted(query, [some[0], some[-1] + 1]))
            own = np.flatnonzero(opened[query[own]]) + own.start
            n = times[at[own]]
            posting = np.repeat(first[at[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            flat = np.repeat(np.searchsorted(some, query[own]) * (high - low), n) + doc[posting] - low
            scores += np.bincount(flat, np.repeat(queries.weight[hit[own]], n) * score[posting], scores.size).reshape(scores.shape)
            top.add(some, np.round(scores, 6), ids[low:high])
            added += len(posting)
    return added


def _search(shared: object, k: int, floor: object):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, rarity, average = shared.value
        top = Top(queries.count, k, floor.value)

        def shard(ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
            score = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / average))
            order = np.argsort(lengths, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            _search_shard(queries, top, ids[order], (rank[doc], term, score))

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low in range(0, len(batch), SHARD_DOCS):
                part = batch.column(1).slice(low, SHARD_DOCS)
                lengths, docs, terms, times = np.zeros(len(part), np.int64), [], [], []
                for row, n, of, words, count in hashing.counted_words(part):
                    known, at = _known(queries.terms, words)
                    lengths[row : row + len(n)] = n
                    docs.append(row + of[known]), terms.append(at[known]), times.append(count[known])
                shard(ids[low : low + SHARD_DOCS], lengths, *(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (docs, terms, times)))
        query, place = np.nonzero(top.score > 0)
        yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(top.doc[query, place]), pa.array(top.score[query, place])], ["query", "doc_id", "score"])

    return search


def search_top(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(query_id, doc_id, score, rank): the k best documents by BM25 for the whole text of each query.

    ``docs`` and ``queries`` both have an integer ``id_col`` and ``text_col``;
    rows without an id are left out, as nothing could name them.  Equal scores
    rank by id.  Documents without a common word are never found, so blank
    queries have no rows.  Rows that repeat an id rank separately.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = numbered(queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("query_id"), F.col(text_col).alias("text")))
    found = spark.createDataFrame([], "query long, doc_id long, score double")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    for numbers, terms, query, term, times in passes(asked, hashing.WHITE_SPACE, TERMS_PER_PASS):
        counts = texts.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(terms)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        place, n = counts["term"].to_numpy(), counts["n"].to_numpy()
        frequency = np.zeros(len(terms), np.int64)
        frequency[place[place >= 0]] = n[place >= 0]
        size, length = (int(n[place == x].sum()) for x in (-1, -2))
        rarity = np.log(1 + (size - frequency + 0.5) / (frequency + 0.5))
        shared = spark.sparkContext.broadcast((numbers, Queries(len(numbers), query, term, times.astype(float), terms), rarity, max(length, 1) / max(size, 1)))
        floor, mine = np.full(len(numbers), -1.0), None
        for part in (texts.where(share == 0).repartition(FIRST_TASKS), texts.where((share > 0) & (share < NEXT)), texts.where(share >= NEXT)):
            if mine is not None:
                last = mine.withColumn("rank", rank).where(F.col("rank") == k).select("query", "score").toArrow()
                floor[np.searchsorted(numbers, last["query"].to_numpy())] = last["score"].to_numpy()
            hits = written(part.mapInArrow(_search(shared, k, spark.sparkContext.broadcast(floor.copy())), "query long, doc_id long, score double"), "found")
            mine = hits if mine is None else mine.unionByName(hits)
        found = found.unionByName(mine)
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "query_id"), "query").select("query_id", "doc_id", "score", "rank")
