"""Query texts as sets of counted words, in passes of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.tables import written


def _terms(outside: np.ndarray):
    """Mapper from (query, text) to (query, term, times)."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, of, found, times in hashing.counted_words(batch.column(1), outside):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + of)), pa.array(found.view(np.int64)), pa.array(times)], ["query", "term", "times"])

    return terms


def numbered(queries: DataFrame) -> DataFrame:
    """Distinct rows of ``queries`` with a number each, ``query``, written once."""
    return written(queries.distinct().withColumn("query", F.monotonically_increasing_id()), "queries")


def passes(queries: DataFrame, outside: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of numbered queries with about ``most`` terms together: numbers, sorted terms, and (query, term, times) by their places in these."""
    terms = written(queries.select("query", "text").mapInArrow(_terms(outside), "query long, term long, times long"), "terms")
    groups = -(-terms.count() // most)
    for group in range(groups):
        part = terms.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).orderBy("query").toArrow()
        if len(part):
            numbers, query = np.unique(part["query"].to_numpy(), return_inverse=True)
            known, term = np.unique(part["term"].to_numpy().view(np.uint64), return_inverse=True)
            yield numbers, known, query, term, part["times"].to_numpy()
