"""Bounded-memory heavy hitters: Misra-Gries summaries merged across partitions.

Each partition keeps at most ``k`` counters.  A batch of keys is counted
exactly with pandas and merged into the partition's summary; when more than
``k`` counters remain, the (k+1)-th largest count is subtracted from all and
non-positive counters are dropped.  Summaries of all partitions are then
summed by key.  Every estimate is a lower bound at most ``N / (k + 1)`` below
the true count, where N is the number of counted items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, est long, seen long"


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            batch = pdf[column].value_counts()
            seen += int(batch.sum())
            counts = counts.add(batch, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype(str), "est": counts.values.astype("int64")})
        out["seen"] = 0
        yield pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "seen": [seen]})], ignore_index=True)

    return run


def heavy_hitters(items: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """Per-item count estimates and the total count N, from one pass.

    Returns (item, est, total): one row per item kept by some partition
    summary, with ``total`` the number of non-null items counted.
    """
    summaries = items.select(column).where(F.col(column).isNotNull()).mapInPandas(_summaries(column, k), SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("seen").alias("seen"))
    total = merged.where(F.col("item").isNull()).select(F.sum("seen")).scalar()
    return merged.where(F.col("item").isNotNull()).select("item", "est", total.alias("total"))
