"""Runs a streaming query over a stored table, a run of batches at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.session import scratch_path


def replay(table: DataFrame, start: Callable[[DataFrame, str], StreamingQuery], parts: int = 4) -> None:
    """Feed ``table`` to ``start(stream, checkpoint)`` in order of ``batch_id``, in about ``parts`` micro-batches of whole batches.

    The query is started anew for every part with the same checkpoint, which
    continues its state.  Rows without a batch come first.
    """
    spark, batch = table.sparkSession, F.col("batch_id")
    folder, checkpoint = scratch_path(spark, "replay"), scratch_path(spark, "progress")
    shares = [k / parts for k in range(1, parts)] + [1.0]
    ends = table.agg(F.percentile_approx("batch_id", shares)).first()[0] or [None]
    low = None
    for high in sorted(set(ends), key=lambda b: (b is not None, b)):
        part = table if high is None else table.where(batch <= high if low is not None else batch.isNull() | (batch <= high))
        if low is not None:
            part = part.where(batch > low)
        part.write.mode("append").parquet(folder)
        start(spark.readStream.schema(table.schema).parquet(folder), checkpoint).awaitTermination()
        low = high
