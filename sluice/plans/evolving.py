"""The evolving cleaner over stored logs: learned registry, alignment, outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.defaults import EVOLVING_SEPARATOR, MESSAGE_KEY, TYPE_KEY, WINDOW_SECONDS
from sluice.functions.keys import is_valid_key
from sluice.functions.time import window_start
from sluice.operators import evolve as E
from sluice.operators import parse as P
from sluice.operators.joins import lookup_join
from sluice.plans.silver import messages, records
from sluice.session import materialize
from sluice.sources.tables import ad_logs, schema_state

OUTCOME_LANDED = "landed"
OUTCOME_REJECTED = "rejected"


_LEARNED: dict[tuple, DataFrame] = {}


def learned_registry(recs: DataFrame) -> DataFrame:
    """Registry learned over all readable messages, written once and re-read.

    Writing it cuts the lineage back to the raw scan and gives the size
    check of the later broadcast an exact, cheap row count.  Within a
    session it is reused for the same plan over the same input files.
    """
    spark = recs.sparkSession
    files = recs.inputFiles()
    plan = recs._jdf.queryExecution().analyzed().semanticHash()
    key = (spark.sparkContext.applicationId, plan, hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()) if files else None
    if key is not None and key in _LEARNED:
        return _LEARNED[key]
    registry = materialize(E.learn_registry(recs).select(*E.REGISTRY_COLUMNS), "registry")
    if key is not None:
        _LEARNED[key] = registry
    return registry


def aligned_records(recs: DataFrame, registry: DataFrame) -> DataFrame:
    """Readable messages aligned to their type's schema as of their batch."""
    return E.drop_type_field(E.align(E.join_learned_schema(recs, registry)))


def observed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct field names per event type and micro-batch."""
    return E.observed_keys(records(spark, root))


def valid_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every observed field name, whether it may become a learned column."""
    recs = records(spark, root)
    keys = recs.select(F.explode(F.map_keys("fields")).alias("field_key"))
    return keys.groupBy("field_key").agg(F.count(F.lit(1)).alias("records")).select(
        "field_key", is_valid_key(F.col("field_key")).alias("valid"), "records"
    )


def new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Valid keys per type that the stored registry lacks, at the batch they first occur."""
    added = E.new_columns(records(spark, root), schema_state(spark, root))
    return added.select("event_type", F.col("first_batch").alias("batch_id"), F.col("column_name").alias("field_key"))


def order_new_columns(spark: SparkSession, root: str) -> DataFrame:
    """Learned columns from an empty start with their rank within the first batch."""
    reg = E.learn_registry(records(spark, root))
    return reg.select("event_type", "column_name", "first_batch", "rank_in_batch", "position")


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """The learned schema registry from an empty start."""
    reg = E.learn_registry(records(spark, root))
    return reg.select("event_type", P.evolving_label(F.col("event_type")).alias("label"), "column_name", "first_batch", "position")


def resume_evolving(spark: SparkSession, root: str) -> DataFrame:
    """The registry after continuing the stored state over the logs."""
    reg = E.resume_registry(records(spark, root), schema_state(spark, root))
    return reg.select("event_type", "column_name", "position", "first_batch")


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change lines for every (batch, type) whose schema grew."""
    reg = E.learn_registry(records(spark, root))
    return E.schema_changes(reg)


def change_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines the change-log sink writes, by batch folder."""
    return schema_changes(spark, root).select("batch_id", "line")


def registry_at_batch(spark: SparkSession, root: str, batch: int = 24000) -> DataFrame:
    """Each type's schema as it stood after ``batch``."""
    reg = E.learn_registry(records(spark, root))
    return E.registry_at_batch(reg, batch)


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Each type's schema as of every batch, to read any landed file by its batch."""
    recs = records(spark, root)
    first = recs.groupBy("event_type").agg(F.min("batch_id").alias("first"))
    batches = materialize(ad_logs(spark, root).select("batch_id").where("batch_id IS NOT NULL").distinct(), "batches")
    return E.registry_history(learned_registry(recs), first, batches)


def join_learned_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct readable message with its type's columns as of its batch."""
    recs = records(spark, root)
    joined = E.join_learned_schema(recs, learned_registry(recs))
    return joined.select(*MESSAGE_KEY, "event_type", "batch_id", "columns")


def align_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct readable message projected onto its learned columns."""
    recs = records(spark, root)
    out = aligned_records(recs, learned_registry(recs))
    return out.select(*MESSAGE_KEY, P.evolving_label(F.col("event_type")).alias("label"), "columns", "cells")


def drop_type_field(spark: SparkSession, root: str) -> DataFrame:
    """File columns and rows without the type key, and the published message."""
    recs = records(spark, root)
    out = aligned_records(recs, learned_registry(recs))
    return out.select(*MESSAGE_KEY, "file_columns", "file_cells", "row_text", "message")


def format_messages(spark: SparkSession, root: str) -> DataFrame:
    """Published message text of every aligned record."""
    recs = records(spark, root)
    out = aligned_records(recs, learned_registry(recs))
    return out.select(*MESSAGE_KEY, "message", F.size("columns").alias("n_pairs"))


def evolving_outcomes(parsed: DataFrame, registry: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every distinct parsed message: rejected with a reason, or aligned and rendered."""
    out = E.drop_type_field(E.align(E.join_learned_schema(parsed, registry)))
    ok = F.col("reason").isNull()
    return (
        out.withColumn("outcome", F.when(ok, F.lit(OUTCOME_LANDED)).otherwise(F.lit(OUTCOME_REJECTED)))
        .withColumn("label", F.when(ok, P.evolving_label(F.col("event_type"))))
        .withColumn("window_start", window_start(F.col("arrival_ts"), seconds))
        .withColumn("row_text", F.when(ok, F.col("row_text")))
        .withColumn("message", F.when(ok, F.col("message")))
    )


def clean_evolving(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct message under the evolving cleaner."""
    parsed = messages(spark, root)
    out = evolving_outcomes(parsed, learned_registry(records(spark, root)))
    return out.select(*MESSAGE_KEY, "outcome", "reason", "label", "batch_id", "window_start", "row_text", "message")


def landed_lines(parsed: DataFrame, registry: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct landed lines per label and window, with how many messages wrote each."""
    out = evolving_outcomes(parsed, registry, seconds).where(F.col("outcome") == OUTCOME_LANDED)
    return out.groupBy("label", "window_start", F.col("row_text").alias("line")).agg(F.count(F.lit(1)).alias("copies"))


def land_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The evolving cleaner's landed text lines per label and landing window."""
    return landed_lines(messages(spark, root), learned_registry(records(spark, root)))


def read_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines read back into named fields with the final registry."""
    registry = learned_registry(records(spark, root))
    lines = landed_lines(messages(spark, root), registry).select("label", "window_start", "line")
    return E.split_landed_line(lines, registry, sep=EVOLVING_SEPARATOR)


def land_closed_windows(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """What lands of each type when its window closes, what comes too late for it, and the columns of its files.

    A window closes with the first batch that brings a message from after its
    end; windows that no batch closes are left out.
    """
    window = window_start(F.col("arrival_ts"), seconds)
    first = messages(spark, root).where("arrival_ts IS NOT NULL").groupBy(window.alias("_start")).agg(F.min("batch_id").alias("first"))
    # One row per window, so the running minimum over all later windows is a small sort.
    later = Window.orderBy(F.desc("_start")).rowsBetween(Window.unboundedPreceding, -1)
    closes = materialize(first.select("_start", F.min("first").over(later).alias("close_batch")).where("close_batch IS NOT NULL"), "closes")
    recs = records(spark, root)
    counts = recs.groupBy(window.alias("window_start"), "event_type", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    closed = lookup_join(counts, closes, ["window_start"], ["_start"], "inner")
    on_time = F.col("batch_id") <= F.col("close_batch")
    landed = closed.groupBy("window_start", "event_type", "close_batch").agg(
        F.sum(F.when(on_time, F.col("n")).otherwise(0)).alias("landed"), F.sum(F.when(on_time, 0).otherwise(F.col("n"))).alias("late")
    )
    schemas = E.schemas_by_type(learned_registry(recs).where(F.col("column_name") != TYPE_KEY))
    known = lookup_join(landed, schemas, ["event_type"], ["_schema_type"], null_safe=True)
    header = F.coalesce(F.array_join(E.columns_as_of(F.col("_schema"), F.col("close_batch")), ","), F.lit(""))
    return known.select("window_start", "event_type", "close_batch", "landed", "late", header.alias("file_header"))
