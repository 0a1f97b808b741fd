"""Streaming cleaners: each micro-batch is cleaned with the batch operators.

``foreachBatch`` hands every micro-batch to a function that parses it,
deduplicates its messages, and writes each output idempotently by batch:
rejects, published messages, quarantine or change log, and staged landing
rows, which ``landing`` writes as text once their window has closed.  Spark's
checkpoint records which batches committed; a restart resumes at the first
uncommitted one.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.defaults import MESSAGE_KEY, WINDOW_SECONDS
from sluice.operators import evolve as E
from sluice.plans.evolving import evolving_outcomes
from sluice.plans.fixed import OUTCOME_LANDED, OUTCOME_REJECTED, fixed_outcomes, quarantined
from sluice.plans.silver import parse_messages
from sluice.session import path_exists
from sluice.sinks import files
from sluice.sinks.kafka import check_sink
from sluice.sinks.kafka import publish as kafka_publish
from sluice.streaming.landing import land_batch
from sluice.streaming.registry import RegistryStore

Publisher = Callable[[DataFrame, int], None]


@dataclass
class Outputs:
    """Folders of a cleaner's outputs."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def first_batch(spark: SparkSession, outputs: Outputs, checkpoint: str) -> int:
    """The number of a stream's batch 0 among all batches that wrote to ``outputs``.

    A new checkpoint counts from 0 again.  So its batches start at the time of
    its first start, in milliseconds: after every earlier batch, and the same
    after each restart.
    """
    runs = outputs.path("runs")
    if path_exists(spark, runs) and path_exists(spark, f"{checkpoint}/offsets"):
        known = spark.read.parquet(runs).where(F.col("checkpoint") == checkpoint).agg(F.max("first")).first()[0]
        if known is not None:
            return known
    first = time.time_ns() // 1_000_000
    spark.createDataFrame([(checkpoint, first)], "checkpoint string, first bigint").write.mode("append").parquet(runs)
    return first


def _with_batch(df: DataFrame, batch: int) -> DataFrame:
    if "batch_id" in df.columns:
        return df
    return df.withColumn("batch_id", F.lit(batch).cast("bigint"))


def _land(landed: DataFrame, parsed: DataFrame, outputs: Outputs, batch: int, seconds: int, headers: DataFrame | None = None) -> None:
    """Stage this batch's landed lines and land the windows that its messages close."""
    arrived = parsed.agg(F.max(F.unix_millis("arrival_ts"))).first()[0]
    lines = landed.select(*MESSAGE_KEY, "label", "window_start", F.col("row_text").alias("line"))
    land_batch(lines, arrived, outputs.root.rstrip("/"), batch, seconds, headers)


def clean_fixed_batch(batch_df: DataFrame, batch: int, catalog: DataFrame, outputs: Outputs, publish: Publisher, seconds: int = WINDOW_SECONDS) -> None:
    """Clean one micro-batch with the declared catalog and write all its outputs."""
    parsed = parse_messages(_with_batch(batch_df, batch)).persist()
    try:
        out = fixed_outcomes(parsed, catalog, seconds).persist()
        rejects = out.where(F.col("outcome") == OUTCOME_REJECTED).select(
            *MESSAGE_KEY, "log_id", "reason", F.col("value").alias("raw"), "arrival_ts", "batch_id"
        )
        files.write_rejects(rejects, outputs.path("rejects"), batch)
        publish(out.where(F.col("outcome") != OUTCOME_REJECTED).select(*MESSAGE_KEY, "message"), batch)
        q = quarantined(out, "event_type")
        if q.take(1):
            files.write_quarantine(q, outputs.path("quarantine"), batch)
        _land(out.where(F.col("outcome") == OUTCOME_LANDED), parsed, outputs, batch, seconds)
        out.unpersist()
    finally:
        parsed.unpersist()


def clean_evolving_batch(batch_df: DataFrame, batch: int, store: RegistryStore, outputs: Outputs, publish: Publisher, seconds: int = WINDOW_SECONDS) -> None:
    """Learn from one micro-batch, log schema changes, align and write its outputs."""
    parsed = parse_messages(_with_batch(batch_df, batch)).persist()
    try:
        recs = parsed.where(F.col("reason").isNull())
        state = store.state_before(batch).persist()
        base = state.groupBy(F.col("event_type").alias("_base_type")).agg(F.count(F.lit(1)).alias("_base"))
        added = E.rank_columns(E.new_columns(recs, state), base).select(*E.REGISTRY_COLUMNS)
        store.commit(batch, added)
        registry = store.state_before(batch + 1)
        new_batches = [r.first_batch for r in added.select("first_batch").distinct().collect()]
        if new_batches:
            changes = E.schema_changes(registry).where(F.col("batch_id").isin(new_batches))
            files.write_change_log(changes, outputs.path("changes"))
        out = evolving_outcomes(parsed, registry, seconds).persist()
        rejects = out.where(F.col("outcome") == "rejected").select(
            *MESSAGE_KEY, "log_id", "reason", F.col("value").alias("raw"), "arrival_ts", "batch_id"
        )
        files.write_rejects(rejects, outputs.path("rejects"), batch)
        aligned = out.where(F.col("outcome") == "landed")
        publish(aligned.select(*MESSAGE_KEY, "message"), batch)
        _land(aligned, parsed, outputs, batch, seconds, E.file_headers(registry))
        out.unpersist()
        state.unpersist()
    finally:
        parsed.unpersist()


def parquet_publisher(root: str) -> Publisher:
    """Publish into a Parquet folder per batch: a stand-in topic for tests and replays."""

    def publish(messages: DataFrame, batch: int) -> None:
        (
            messages.withColumn("batch", F.lit(batch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(root)
        )

    return publish


def kafka_publisher(out_servers: str, out_topic: str, in_servers: str, in_topics: str) -> Publisher:
    """Publish each batch's messages to the output topic with Spark's Kafka sink.

    The sink is checked when the job is set up: publishing into a topic the
    cleaner consumes on the same cluster is refused before any batch runs.
    """
    check_sink(out_servers, out_topic, in_servers, in_topics)

    def publish(messages: DataFrame, batch: int) -> None:
        kafka_publish(messages, out_servers, out_topic, in_servers, in_topics)

    return publish


def preview_batch(batch_df: DataFrame, batch: int, catalog: DataFrame, n: int = 1) -> list:
    """Print and return the first ``n`` published messages of a micro-batch."""
    out = fixed_outcomes(parse_messages(_with_batch(batch_df, batch)), catalog).where(F.col("outcome") != OUTCOME_REJECTED)
    rows = out.orderBy("arrival_ts", *MESSAGE_KEY).select("batch_id", *MESSAGE_KEY, "message").take(n)
    for r in rows:
        print(f"batch {r.batch_id}: {r.message}")
    return rows


def start_preview(raw_stream: DataFrame, catalog: DataFrame, checkpoint: str, n: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Show the first ``n`` cleaned messages of every micro-batch."""
    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: preview_batch(df, epoch, catalog, n)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_fixed(raw_stream: DataFrame, catalog: DataFrame, outputs: Outputs, checkpoint: str, publish: Publisher, trigger: dict | None = None, seconds: int = WINDOW_SECONDS) -> StreamingQuery:
    """Run the fixed cleaner on a stream of raw log messages."""
    first = first_batch(raw_stream.sparkSession, outputs, checkpoint)
    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: clean_fixed_batch(df, first + epoch, catalog, outputs, publish, seconds)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_evolving(raw_stream: DataFrame, store: RegistryStore, outputs: Outputs, checkpoint: str, publish: Publisher, trigger: dict | None = None, seconds: int = WINDOW_SECONDS) -> StreamingQuery:
    """Run the evolving cleaner on a stream of raw log messages."""
    first = first_batch(raw_stream.sparkSession, outputs, checkpoint)
    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: clean_evolving_batch(df, first + epoch, store, outputs, publish, seconds)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw messages from Parquet files, one file per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
