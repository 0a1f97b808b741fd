"""Removes byte strings of a given length that also start earlier in the corpus.

Sorting every suffix of a corpus moves many times its size, so suffixes are
sampled by a difference cover: a set of positions such that any two equal
strings of ``length`` bytes hold a sampled position at the same offset.  The
cover follows the content (the least fingerprint in each string), so it needs
one position in 25.  Then, as in suffix sorting by a difference cover:

1. the sampled substrings, half the length, get names (their fingerprints), and
   strings around a name that occurs once are known to be unique;
2. the remaining strings go, sorted by name and place, to the tasks that
   merge them: of equal strings the first one stays, the others are removed.

Names that hold a good part of the corpus are split by whole strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.tables import written

#: Names that occur again are marked in a bitmap of fixed size that every task reads; a name marked by mistake costs time only.
BITMAP_WORDS = 1 << 21
#: Names beyond this frequency, and one part in a million of all, are split by whole strings; at most a million are.
FREQUENT, FREQUENT_PARTS = 5_000, 1 << 20
_LAST = np.iinfo(np.int64).max


def _sampled(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, first string, last string) for every run of strings with the same sampled position, and prefix sums."""
    half = length // 2 + 1
    width = length - half + 1
    sums = hashing.prefix_sums(data)
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), sums
    at = np.arange(len(data) - half + 1)
    names = hashing.range_hash(sums, at, at + half)
    least = (names & ~np.uint64((1 << 32) - 1)) | at.astype(np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    chosen = (least & np.uint64((1 << 32) - 1)).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, np.int32)
    long = np.diff(offsets) >= length
    inside[offsets[:-1][long]] += 1
    np.subtract.at(inside, offsets[1:][long] - length + 1, 1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    starts = offsets[:-1][long]
    new[starts] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(chosen)) - 1
    kept = inside[first]
    return names[chosen[first[kept]]], first[kept], last[kept], sums


def _names(length: int):
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in hashing.chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_sampled(offsets, data, length)[0].view(np.int64))], ["name"])

    return names


def _strings(length: int, marks: object, frequent: object):
    """Rows of strings whose name occurs again: a run as bytes, or single strings by fingerprint for frequent names."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(_LAST).to_numpy()
            for row, offsets, data in hashing.chunks(batch.column(1)):
                names, first, last, sums = _sampled(offsets, data, length)
                bit = names & np.uint64(BITMAP_WORDS * 64 - 1)
                again = (marks.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
                names, first, last = names[again], first[again], last[again]
                split = np.isin(names, frequent.value)
                doc = np.searchsorted(offsets, first, "right") - 1
                runs = [data[a : b + length].tobytes() for a, b in zip(first[~split], last[~split])]
                times = (last - first + 1)[split]
                at = np.repeat(first[split] - np.cumsum(times) + times, times) + np.arange(times.sum())
                docs = np.concatenate([doc[~split], np.repeat(doc[split], times)])
                keys = np.concatenate([names[~split], hashing.range_hash(sums, at, at + length)])
                start = np.concatenate([first[~split], at]) - offsets[docs]
                if len(keys):
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[row + docs]), pa.array(start), pa.array(runs + [None] * len(at), pa.binary())], ["name", "doc", "start", "bytes"])

    return strings


def _merge(length: int):
    """Spans of strings that an earlier row of the same name has too; rows come sorted by name, document and start."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {k: np.zeros(0, t) for k, t in (("name", np.int64), ("key", np.uint64), ("doc", np.int64), ("start", np.int64))}
        for batch in batches:
            name, doc, start = (batch.column(k).to_numpy() for k in range(3))
            single = batch.column(3).is_null().to_numpy(zero_copy_only=False)
            keys, row, at = [name[single].view(np.uint64)], [np.flatnonzero(single)], [start[single]]
            runs = np.flatnonzero(~single)
            for first, offsets, data in hashing.chunks(batch.column(3).take(pa.array(runs))):
                sums, times = hashing.prefix_sums(data), np.diff(offsets) - length + 1
                which = np.repeat(np.arange(len(times)), times)
                step = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
                keys.append(hashing.range_hash(sums, offsets[which] + step, offsets[which] + step + length))
                row.append(runs[first + which])
                at.append(start[row[-1]] + step)
            keys, row, at = np.concatenate(keys), np.concatenate(row), np.concatenate(at)
            # The first place of each string so far comes first: that of an earlier batch, else the least here.
            every = {"name": np.concatenate([held["name"], name[row]]), "key": np.concatenate([held["key"], keys]), "doc": np.concatenate([held["doc"], doc[row]]), "start": np.concatenate([held["start"], at])}
            order = np.lexsort((every["start"], every["doc"], every["key"]))
            key = every["key"][order]
            new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
            lead = order[new][np.cumsum(new) - 1]
            later = np.zeros(len(key), bool)
            later[order] = (every["doc"][order] != every["doc"][lead]) | (every["start"][order] != every["start"][lead])
            later = later[len(held["name"]) :]
            found, where = np.unique(row[later], return_index=True)
            if len(found):
                low, high = np.full(len(name), _LAST), np.full(len(name), -1)
                np.minimum.at(low, row[later], at[later])
                np.maximum.at(high, row[later], at[later])
                yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(low[found]), pa.array(high[found] + length)], ["doc", "low", "high"])
            firsts = order[new]
            firsts = firsts[every["name"][firsts] == name[-1]] if len(name) else firsts
            held = {k: v[firsts] for k, v in every.items()}

    return spans


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(doc, low, high): byte spans to remove, overlapping and in no order.  Ids are integers; a null id comes last."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    counts = written(texts.select("text").mapInArrow(_names(length), "name long").groupBy("name").count().where("count > 1"), "names")
    total = counts.agg(F.sum("count")).first()[0] or 0
    bit = F.col("name").bitwiseAND(BITMAP_WORDS * 64 - 1)
    words = counts.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(name & 63 as int))")).alias("bits")).toArrow()
    marks = np.zeros(BITMAP_WORDS, np.uint64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    frequent = counts.where(F.col("count") > FREQUENT + total / FREQUENT_PARTS).select("name").toArrow()["name"].to_numpy().astype(np.int64).view(np.uint64)
    share = spark.sparkContext.broadcast
    strings = texts.mapInArrow(_strings(length, share(marks), share(frequent)), "name long, doc long, start long, bytes binary")
    return strings.repartition("name").sortWithinPartitions("name", "doc", "start").mapInArrow(_merge(length), "doc long, low long, high long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, lows, highs in zip(batch.column(1), batch.column(2), batch.column(3)):
            data = (text.as_py() or "").encode()
            parts, at, spans, gone = [], 0, 0, 0
            if lows.is_valid:
                low, high = (np.asarray(x.values.to_numpy(), np.int64) for x in (lows, highs))
                order = np.argsort(low, kind="stable")
                low, high = low[order], np.maximum.accumulate(high[order])
                opens = np.concatenate([[True], low[1:] > high[:-1]])
                for a, b in zip(low[opens], high[np.append(np.flatnonzero(opens)[1:] - 1, len(low) - 1)]):
                    parts.append(data[at:a])
                    at, spans, gone = b, spans + 1, gone + int(b - a)
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
            runs.append(spans)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(id, kept, n_removed, n_spans) for every row: the remaining bytes, and how many bytes and runs of them went.

    A byte goes if a string of ``length`` bytes around it also starts earlier,
    in a document with a smaller id or earlier in the same one.  A null text is
    empty.  Rows that repeat an id count as the same document: equal rows keep
    what one of them would, and what is removed from one is removed from all.
    """
    found = written(repeated_spans(docs, id_col, text_col, length), "spans")
    spans = found.groupBy("doc").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(spans, F.coalesce(F.col("id").cast("long"), F.lit(int(_LAST))) == F.col("doc"), "left").select("id", "text", "lows", "highs")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"id {kind}, kept binary, n_removed long, n_spans long").withColumnRenamed("id", id_col)


def digest(kept: DataFrame) -> DataFrame:
    """The remaining bytes as their SHA-256 and the original length."""
    return kept.select(*[c for c in kept.columns if c not in ("kept", "n_removed", "n_spans")], (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

