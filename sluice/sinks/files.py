"""File outputs: landed text, quarantine JSON, change log, rejects, typed tables.

Every writer partitions by the output's natural key (label and window, batch,
reason) so a replayed batch or window rewrites exactly its own partitions
(dynamic partition overwrite) and no empty partition is ever created.
Large partitions are spread over several files by a rebalance hint, which
adaptive execution splits when one label or window is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.defaults import MESSAGE_KEY, TYPE_KEY
from sluice.operators.conform import case_clashes
from sluice.session import scratch_path

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def window_millis(col: str = "window_start"):
    """A window start as epoch milliseconds, a stable folder value."""
    return F.unix_millis(F.col(col))


def land_text(lines: DataFrame, root: str, label_col: str = "label", line_col: str = "line", max_records: int = 1_000_000, batch: int | None = None) -> None:
    """Write headerless text lines, one folder per label and landing window, and below it one for ``batch`` if given.

    A replay of a window or batch rewrites its own folders completely.
    """
    out = lines.select(
        F.col(label_col).alias("label"), window_millis().alias("window"), F.col(line_col).alias("value")
    ).hint("rebalance", "label", "window")
    by = ["label", "window"]
    if batch is not None:
        out, by = out.withColumn("batch", F.lit(batch).cast("bigint")), [*by, "batch"]
    (
        out.write.mode("overwrite")
        .options(**DYNAMIC)
        .option("maxRecordsPerFile", max_records)
        .partitionBy(*by)
        .text(root)
    )


def read_landed(spark, root: str) -> DataFrame:
    """Read landed text back as (label, window, value).

    Spark stores an empty partition value in its default partition folder,
    which reads back as null.  Landed labels are never null (a record without
    a type is labelled 'NoType'), so a null label is the empty label.
    """
    lines = spark.read.option("basePath", root).text(root)
    return lines.withColumn("label", F.coalesce(F.col("label").cast("string"), F.lit("")))


def write_quarantine(quarantined: DataFrame, root: str, batch: int = 0) -> None:
    """Write a batch's quarantined records as JSON, one folder per landing window and batch.

    A replayed batch rewrites its own folders and leaves those of other batches in the window.
    """
    out = quarantined.withColumn("window", window_millis()).drop("window_start").withColumn("batch", F.lit(batch).cast("bigint")).hint("rebalance", "window")
    out.write.mode("overwrite").options(**DYNAMIC).partitionBy("window", "batch").json(root)


QUARANTINE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, label string, "
    "event_type string, fields map<string,string>, extra array<string>, window bigint"
)


def read_quarantine(spark, root: str) -> DataFrame:
    """Read quarantined records back with their fields as a map.

    An explicit schema keeps keys that differ only by case (androidID and
    androidid) apart; schema inference would turn them into clashing columns.
    """
    return spark.read.schema(QUARANTINE_SCHEMA).json(root)


def distinct_quarantined(records: DataFrame) -> DataFrame:
    """Records read from the quarantine, each message once, with their type back among the fields."""
    typed = F.when(F.col("event_type").isNull(), F.col("fields")).otherwise(F.map_concat(F.create_map(F.lit(TYPE_KEY), "event_type"), "fields"))
    return records.dropDuplicates(MESSAGE_KEY).drop("extra").withColumn("fields", typed)


def write_change_log(changes: DataFrame, root: str) -> None:
    """Write each batch's change lines as one text file under its batch folder."""
    out = changes.select("batch_id", F.col("line").alias("value")).repartition("batch_id")
    out.write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").text(root)


def write_rejects(rejects: DataFrame, root: str, batch: int = 0) -> None:
    """Append rejected messages to a Parquet table partitioned by reason and stream batch.

    Partitioning by batch as well lets a replayed batch overwrite its own
    rejects instead of appending them twice.
    """
    rejects.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite").options(**DYNAMIC).partitionBy("reason", "batch").parquet(root)


def write_typed_tables(conforming: DataFrame, schemas: list[tuple[str, list[str]]], root: str, keep: list[str]) -> dict[str, str]:
    """One Parquet table per schema with its declared fields as string columns.

    Returns the folder of each table.  Field names that are equal ignoring
    case cannot both be columns; such a schema raises with the names.  The
    records are first staged once, partitioned by schema, under the
    checkpoint folder, so each table reads only its own partition instead of
    filtering all records again.
    """
    for name, fields in schemas:
        clashes = case_clashes(fields)
        if clashes:
            raise ValueError(f"schema {name}: fields clash ignoring case: {clashes}")
    spark = conforming.sparkSession
    staged = scratch_path(spark, "typed-stage")
    conforming.select("schema_name", *keep, "normalized").write.partitionBy("schema_name").parquet(staged)
    source = spark.read.parquet(staged)
    written = {}
    for name, fields in schemas:
        table = source.where(F.col("schema_name") == name).select(
            *keep, *[F.element_at("normalized", F.lit(f)).alias(f) for f in fields]
        )
        path = f"{root.rstrip('/')}/{name.replace('.', '_')}"
        table.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
