"""Finds passages of benchmark items inside documents.

Every item-sized window of a document that shares a shingle with an item gets
a SimHash fingerprint.  Fingerprints are compared block by block: within the
radius, at least one block must be within its share of it, so blocks decide
most comparisons and no fingerprint within the radius is missed.  The weighted
Jaccard similarity of the shingle bags then decides exactly.  Windows without
a common shingle have similarity 0 and are never fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import hashing

#: 64-bit blocks of a fingerprint, and the greatest distance of two fingerprints.
#: Windows at similarity 0.75 differ in about 64 of the 256 bits, unrelated ones in 128.
BLOCKS, RADIUS = 4, 96
#: So many benchmark items travel with the tasks at once; more are searched in several passes.
ITEMS_PER_PASS = 20_000
#: Running sums take 1 KB a shingle, so a task holds at most so many of them.
SUMS_AT_ONCE = 1 << 16
_SEEDS = np.arange(1, BLOCKS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _bit_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 for every fingerprint bit, from which any window's sums follow."""
    bits = np.unpackbits(hashing.mix(values[:, None] ^ _SEEDS).view(np.uint8), axis=1)
    sums = np.zeros((len(values) + 1, 64 * BLOCKS), np.int32)
    np.cumsum(bits.astype(np.int32) * 2 - 1, axis=0, out=sums[1:])
    return sums


def _fingerprints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.packbits(sums[end] - sums[start] > 0, axis=1).view(np.uint64)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles, each shingle weighing as often as it occurs."""
    values, which = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = (np.bincount(w, minlength=len(values)) for w in (which[: len(one)], which[len(one) :]))
    return np.minimum(a, b).sum() / np.maximum(a, b).sum()


class ItemIndex:
    """Benchmark items by shingle, with their fingerprints."""

    def __init__(self, texts: list[str], least: float):
        self.least, self.items = least, []
        for _, offsets, data in hashing.chunks(pa.array(texts, pa.string())):
            values, ends = hashing.shingles(*hashing.words(offsets, data, letters_only=True))
            self.items += [values[a:b] for a, b in zip(ends, ends[1:])]
        every = np.concatenate([*self.items, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], np.repeat(np.arange(len(self.items)), [len(x) for x in self.items])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.shingles >> np.uint64(44)] = True
        self.prints = [_fingerprints(_bit_sums(x), np.array([0]), np.array([len(x)]))[0] if len(x) else None for x in self.items]

    def search(self, values: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(item, first shingle, similarity) of the best window for each item that one text holds."""
        maybe = np.flatnonzero(self.seen[values >> np.uint64(44)])
        left, right = (np.searchsorted(self.shingles, values[maybe], side) for side in ("left", "right"))
        hits = np.repeat(maybe, right - left)
        if not len(hits):
            return
        owners = self.owners[np.concatenate([np.arange(a, b) for a, b in zip(left, right) if a < b])]
        longest = max(len(self.items[i]) for i in np.unique(owners))
        low, high = max(0, hits.min() - longest), hits.max() + longest
        # Sums serve all items of a short text; in a long one each item computes them where it needs them.
        sums = _bit_sums(values[low:high]) if high - low <= SUMS_AT_ONCE else None
        for item in np.unique(owners):
            own = self.items[item]
            size = min(len(own), len(values))
            at = np.unique(hits[owners == item])
            opening = np.zeros(len(values) + 1, np.int32)
            np.add.at(opening, np.maximum(at - size + 1, 0), 1)
            np.add.at(opening, at + 1, -1)
            start = np.flatnonzero(np.cumsum(opening)[: len(values) - size + 1] > 0)
            if sums is not None:
                prints = _fingerprints(sums, start - low, start - low + size)
            else:
                parts = np.split(start, np.flatnonzero(np.diff(start // SUMS_AT_ONCE)) + 1)
                prints = np.concatenate([_fingerprints(_bit_sums(values[p[0] : p[-1] + size]), p - p[0], p - p[0] + size) for p in parts])
            apart = np.bitwise_count(prints ^ self.prints[item]).astype(np.int32)
            near = start[(apart.min(axis=1) <= RADIUS // BLOCKS) & (apart.sum(axis=1) <= RADIUS)]
            found = [(similarity(values[s : s + size], own), -s) for s in near]
            if found and max(found)[0] >= self.least:
                yield int(item), -max(found)[1], float(max(found)[0])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least: float = 0.75
) -> DataFrame:
    """(id, item, first_shingle, similarity) for every document and benchmark item whose passage it holds.

    Words are compared without case and punctuation.  Null and blank texts and
    items match nothing; an item of fewer than five words matches only a
    document that consists of it.  Repeated rows give repeated results.
    """
    spark, item_kind = docs.sparkSession, benchmark.schema[item_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], f"{id_col} {kind}, {item_col} {item_kind}, first_shingle long, similarity double")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        shared = spark.sparkContext.broadcast((part["item"].to_pylist(), ItemIndex(part["text"].to_pylist(), least)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in batches:
                at, item, start, score = [], [], [], []
                for row, offsets, data in hashing.chunks(batch.column(1)):
                    values, ends = hashing.shingles(*hashing.words(offsets, data, letters_only=True))
                    for i in np.unique(np.searchsorted(ends, np.flatnonzero(index.seen[values >> np.uint64(44)]), "right") - 1):
                        for which, first, similar in index.search(values[ends[i] : ends[i + 1]]):
                            at.append(row + int(i)), item.append(names[which]), start.append(first), score.append(similar)
                if at:
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(item, part["item"].type), pa.array(start, pa.int64()), pa.array(score)], ["id", "item", "first_shingle", "similarity"])

        found = found.union(rows.mapInArrow(search, f"id {kind}, item {item_kind}, first_shingle long, similarity double"))
    return found
