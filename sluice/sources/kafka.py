"""The log topics as a Structured Streaming source.

The cleaners consume a comma-separated list of topics.  ``kafka_options``
turns the deployment settings into the options of Spark's Kafka source, and
``read_log_stream`` projects the source's columns onto the raw log layout
(``value`` and ``key`` as text, topic coordinates, arrival time).  Any other
streaming source with those columns (a folder of Parquet files in tests) can
stand in for Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Record header in which the collector may send its message id.
LOG_ID_HEADER = "log_id"


def subscribed_topics(topics: str) -> list[str]:
    """Topic names of a comma-separated list, trimmed, empties dropped."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def kafka_options(servers: str, topics: str, group: str, min_partitions: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for the given cluster, topics and group."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(subscribed_topics(topics)),
        "groupIdPrefix": group,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def project_kafka_record(df: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Kafka source columns as the raw log layout of the cleaners.

    ``log_id`` comes from the record header of that name and is null without one.
    """
    headers = F.col("headers") if "headers" in df.columns else F.array().cast("array<struct<key:string,value:binary>>")
    sent = F.get(F.filter(headers, lambda h: h["key"] == LOG_ID_HEADER), 0)["value"]
    out = df.select(
        sent.cast("string").try_cast("bigint").alias("log_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return out


def read_log_stream(spark: SparkSession, servers: str, topics: str, group: str, min_partitions: int | None = None) -> DataFrame:
    """A stream of raw log messages from the subscribed Kafka topics."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(servers, topics, group, min_partitions).items():
        reader = reader.option(k, v)
    return project_kafka_record(reader.load())
