"""Streaming forms of the timing, session, alert and ingest reports.

Each function takes a stream of raw log messages (Kafka or a file stand-in)
and returns a started or startable query.  State lives in the checkpoint:
watermarked aggregations emit a window once the watermark passes its end,
session windows close after the gap, deduplication forgets keys older than
its watermark, and raised drift alerts are kept in a stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.defaults import MESSAGE_KEY, WINDOW_SECONDS
from sluice.functions.time import ctime_to_timestamp, seconds_between
from sluice.operators import conform as C
from sluice.operators import parse as P
from sluice.plans.device_history import merge_profiles, profile_states, profiles
from sluice.session import path_exists
from sluice.streaming.jobs import Outputs, first_batch


def readable(raw: DataFrame) -> DataFrame:
    """Readable messages of a stream, flattened, with their raw type (no state)."""
    flat = P.flatten_args(P.parse_logs(raw)).where(F.col("reason").isNull())
    return flat.withColumn("event_type", P.event_type(F.col("fields")))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The bronze table with each Kafka record once, also where the source itself repeated it."""
    return P.distinct_messages(spark.read.parquet(table))


def ingest(raw: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append every raw message to a bronze table partitioned by ingest date.

    No watermark drops records of a lagging partition; the checkpoint keeps a restart from reading an offset twice.
    """
    out = raw.withColumn("ingest_date", F.to_date("arrival_ts"))
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingest_date")
        .outputMode("append")
        .start(table)
    )


def dedupe(raw: DataFrame, horizon: str = "12 hours") -> DataFrame:
    """One copy per collector message within ``horizon`` of arrival."""
    return raw.withWatermark("arrival_ts", horizon).dropDuplicatesWithinWatermark(["log_id"])


def count_event_times(recs: DataFrame, seconds: int = WINDOW_SECONDS, delay_seconds: int = 600, ahead_seconds: int = 300) -> DataFrame:
    """Messages per event-time window and label, each window once when the watermark passes its end.

    For append mode, over readable messages (see ``readable``).  The first aggregation holds each message once, however
    often its topic repeats it; the second counts them.
    """
    recs = recs.withColumn("event_ts", ctime_to_timestamp(F.try_element_at("fields", F.lit("ctime"))))
    recs = recs.where(F.col("event_ts").isNotNull() & (seconds_between(F.col("event_ts"), F.col("arrival_ts")) <= ahead_seconds))
    timed = recs.select(*MESSAGE_KEY, "event_ts", P.evolving_label(F.col("event_type")).alias("label")).withWatermark("event_ts", f"{delay_seconds} seconds")
    length = f"{seconds} seconds"
    single = timed.groupBy(F.window("event_ts", length).alias("w"), "label", *MESSAGE_KEY).agg(F.count("*").alias("copies"))
    counts = single.groupBy(F.window(F.window_time("w"), length).alias("w"), "label").agg(F.count("*").alias("counted"))
    return counts.select(F.col("w.start").alias("window_start"), "label", "counted")


# Sessions split after strictly more than the gap: a session window of the gap
# plus one microsecond (Spark's timestamp unit) keeps messages exactly one
# gap apart in one session.
SESSION_GAP = f"{1800 * 1_000_000 + 1} microseconds"


def device_sessions(raw: DataFrame, gap: str = SESSION_GAP, horizon: str = "30 minutes") -> DataFrame:
    """Device sessions closed once no message arrived for the gap, by arrival time."""
    dedup = raw.withWatermark("arrival_ts", horizon).dropDuplicatesWithinWatermark(["log_id"])
    recs = readable(dedup).where(F.col("msg_key").isNotNull())
    agg = recs.groupBy("msg_key", F.session_window("arrival_ts", gap).alias("s")).agg(
        F.min("arrival_ts").alias("session_start"),
        F.max("arrival_ts").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.sort_array(F.collect_set("event_type")).alias("types"),
    )
    return agg.select("msg_key", "session_start", "session_end", "messages", "types")


def update_profiles(batch_df: DataFrame, epoch: int, root: str) -> None:
    """Add one micro-batch to the stored device profiles; a replayed batch changes nothing."""
    parsed = readable(batch_df).persist()  # parsed once, not once per attribute
    try:
        states = profile_states(parsed).withColumn("epoch", F.lit(epoch).cast("bigint"))
        states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(root)
    finally:
        parsed.unpersist()


def start_profiles(raw: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the device profiles below ``root`` up to date; a new checkpoint adds to what earlier ones stored."""
    return _numbered(raw, root, checkpoint, trigger, lambda df, batch: update_profiles(df, batch, f"{root}/states"))


def start_drift_alerts(raw: DataFrame, catalog: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raise each drift alert once below ``root``, also across checkpoints."""
    return _numbered(raw, root, checkpoint, trigger, lambda df, batch: raise_drift_alerts(df, batch, catalog, f"{root}/alerts"))


def _numbered(raw: DataFrame, root: str, checkpoint: str, trigger: dict | None, update: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Start ``update`` for every micro-batch, with numbers that no earlier checkpoint used below ``root``."""
    first = first_batch(raw.sparkSession, Outputs(root), checkpoint)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, epoch: update(df, first + epoch))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every device from all batches stored so far."""
    return profiles(merge_profiles(spark.read.parquet(root)))


def raise_drift_alerts(batch_df: DataFrame, epoch: int, catalog: DataFrame, alerts_root: str) -> None:
    """Store alerts for (type, field) pairs this batch carries for the first time.

    The stored alerts are the memory across restarts; a replayed batch
    overwrites its own partition.
    """
    spark = batch_df.sparkSession
    recs = P.flatten_args(P.parse_logs(P.distinct_messages(batch_df))).where(F.col("reason").isNull())
    recs = recs.withColumn("event_type", P.event_type(F.col("fields")))
    checked = C.conform(C.lookup_schema(recs, catalog)).where(F.col("match_rule") == C.RULE_EQUALS)
    extras = checked.select("event_type", "batch_id", "arrival_ts", "log_id", F.explode("extra").alias("field_key"))
    by_batch = extras.groupBy("event_type", "field_key", "batch_id").agg(
        F.min("arrival_ts").alias("arrival_ts"), F.min("log_id").alias("log_id"), F.count(F.lit(1)).alias("n")
    )
    batch = by_batch.groupBy("event_type", "field_key").agg(F.min(F.struct("batch_id", "arrival_ts", "log_id", "n")).alias("_f"))
    fresh = batch.select(
        "event_type", "field_key", F.col("_f.batch_id").alias("alert_batch"), F.col("_f.arrival_ts").alias("alert_ts"),
        F.col("_f.log_id").alias("example_log_id"), F.col("_f.n").alias("records_in_batch"),
    )
    if path_exists(spark, alerts_root):
        raised = spark.read.parquet(alerts_root).where(F.col("epoch") < epoch).select("event_type", "field_key")
        fresh = fresh.join(raised, ["event_type", "field_key"], "left_anti")
    (
        fresh.withColumn("epoch", F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(alerts_root)
    )
