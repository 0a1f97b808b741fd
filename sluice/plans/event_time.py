"""Event-time window counts of a running stream beside those that the stored log gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.defaults import MESSAGE_KEY, WINDOW_SECONDS
from sluice.functions.time import window_start
from sluice.operators.parse import evolving_label
from sluice.plans import traffic
from sluice.plans.silver import records
from sluice.session import scratch_path
from sluice.streaming.replay import replay
from sluice.streaming.reports import count_event_times


def stream_event_time_counts(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS, delay_seconds: int = 600) -> DataFrame:
    """What a stream over the whole log emits for every closed window, to see how many late records it drops.

    ``included`` counts all records of the window, ``on_time`` those that a
    stream with one micro-batch per batch keeps, ``streamed`` those emitted.
    """
    out = scratch_path(spark, "emitted")

    def start(stream: DataFrame, checkpoint: str):
        counts = count_event_times(stream, seconds, delay_seconds)
        return counts.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).format("parquet").start(out)

    # The stored messages are parsed already, so the stream does not parse them again.
    parsed = records(spark, root)
    replay(parsed.select(*MESSAGE_KEY, "batch_id", "arrival_ts", "event_type", "fields"), start)
    recs = traffic.timely_records(parsed)
    newest = recs.agg(F.max("event_ts")).first()[0]
    begin = window_start(F.col("event_ts"), seconds)
    included = recs.groupBy(begin.alias("window_start"), evolving_label(F.col("event_type")).alias("label")).agg(F.count(F.lit(1)).alias("included"))
    closed = included.where(F.col("window_start") + F.expr(f"INTERVAL {seconds + delay_seconds} SECONDS") <= F.lit(newest))
    keys = ["window_start", "label"]
    streamed = spark.read.schema("window_start timestamp, label string, counted bigint").parquet(out).withColumnRenamed("counted", "streamed")
    on_time = traffic.event_time_counts(spark, root, seconds, delay_seconds).withColumnRenamed("counted", "on_time")
    return closed.join(streamed, keys, "left").join(on_time, keys, "left").fillna(0).select(*keys, "streamed", "on_time", "included")
