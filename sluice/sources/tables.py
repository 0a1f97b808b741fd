"""Read the cleaner's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import apply_settings

# Column layout of raw log messages as they come off the log topics.
AD_LOGS_SCHEMA = (
    "log_id bigint, topic string, kafka_partition int, kafka_offset bigint, "
    "msg_key string, value string, arrival_ts timestamp, batch_id bigint"
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``; dates and windows are in UTC from then on."""
    apply_settings(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(path, file) for each file of a table; ``file`` is another number once the file is replaced.  Contents are not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{name}.parquet")
    return listed.select("path", F.xxhash64("path", "length", "modificationTime").alias("file"))


def read_files(table: DataFrame, paths: list[str], root: str, name: str) -> DataFrame:
    """Some files of ``table``, with its columns."""
    whole = f"{root.rstrip('/')}/{name}.parquet"
    reader = table.sparkSession.read.schema(table.schema)
    return (reader if len(paths) == 1 and paths[0].endswith(whole) else reader.option("basePath", whole)).parquet(*paths)


def ad_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw log messages: one row per consumed Kafka record, copies included."""
    return read_table(spark, root, "ad_logs")


def event_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The declared catalog: one row per schema with its ordered field list."""
    return read_table(spark, root, "event_schemas")


def schema_state(spark: SparkSession, root: str) -> DataFrame:
    """A stored column registry of the evolving cleaner."""
    return read_table(spark, root, "schema_state")


def job_settings(spark: SparkSession, root: str) -> DataFrame:
    """Raw settings lines of the deployments."""
    return read_table(spark, root, "job_settings")
