"""Publishing cleaned records to the output topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.kafka import subscribed_topics


class SinkIsSource(ValueError):
    """The output topic is one of the input topics on the same cluster."""


def check_sink(out_servers: str, out_topic: str, in_servers: str, in_topics: str) -> None:
    """Refuse to publish into a topic the cleaner itself consumes."""
    same_cluster = {s.strip() for s in out_servers.split(",")} & {s.strip() for s in in_servers.split(",")}
    if same_cluster and out_topic in subscribed_topics(in_topics):
        raise SinkIsSource(f"output topic {out_topic!r} is an input topic on {out_servers}")


def kafka_records(messages: DataFrame, value_col: str = "message", key_col: str | None = None) -> DataFrame:
    """The (key, value) text columns Spark's Kafka sink expects."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return messages.select(key.alias("key"), F.col(value_col).cast("string").alias("value"))


def publish(messages: DataFrame, out_servers: str, out_topic: str, in_servers: str, in_topics: str, value_col: str = "message") -> None:
    """Send every message to the output topic; a delivery error fails the write.

    Spark's Kafka sink waits for every send of a task and fails the task on a
    delivery error, so a batch is published at least once before it lands.
    """
    check_sink(out_servers, out_topic, in_servers, in_topics)
    (
        kafka_records(messages, value_col)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", out_servers)
        .option("topic", out_topic)
        .save()
    )
