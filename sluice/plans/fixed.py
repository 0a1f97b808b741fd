"""The fixed cleaner over stored logs: outcomes, conformance views and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.defaults import FIXED_SEPARATOR, MESSAGE_KEY, TYPE_KEY, WINDOW_SECONDS
from sluice.functions.text import csv_line, join_cells
from sluice.functions.time import ctime_millis, window_start
from sluice.operators import conform as C
from sluice.operators import parse as P
from sluice.plans.silver import messages, records
from sluice.sources.tables import event_schemas

OUTCOME_LANDED = "landed"
OUTCOME_QUARANTINED = "quarantined"
OUTCOME_REJECTED = "rejected"


def checked_records(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readable messages with their schema and conformance columns."""
    return C.conform(C.lookup_schema(recs, catalog))


def fixed_outcomes(parsed: DataFrame, catalog: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every distinct parsed message with its outcome under the declared catalog.

    One pass over the parsed messages: look the schema up by broadcast and
    derive the landed row, the published message and the drift.  Rejected
    messages keep their reason and get no label, row or message.
    """
    checked = C.with_fixed_rows(C.conform(C.lookup_schema(parsed, catalog)))
    ok = F.col("reason").isNull()
    outcome = (
        F.when(~ok, F.lit(OUTCOME_REJECTED))
        .when(F.col("conforming"), F.lit(OUTCOME_LANDED))
        .otherwise(F.lit(OUTCOME_QUARANTINED))
    )
    label = P.fixed_label(F.col("event_type"))
    return (
        checked.withColumn("outcome", outcome)
        .withColumn("label", F.when(ok, label))
        .withColumn("window_start", window_start(F.col("arrival_ts"), seconds))
        .withColumn("extra", F.when(ok, F.col("extra")))
        .withColumn("row_text", F.when(F.col("outcome") == OUTCOME_LANDED, F.col("row_text")))
        .withColumn("message", F.when(ok, C.fixed_message(F.col("normalized"), label)))
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return records(spark, root), event_schemas(spark, root)


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return fixed_outcomes(messages(spark, root), event_schemas(spark, root))


def lookup_schema(spark: SparkSession, root: str) -> DataFrame:
    """Declared schema of every distinct readable message."""
    recs, catalog = _inputs(spark, root)
    return C.lookup_schema(recs, catalog).select(*MESSAGE_KEY, "schema_name", "known", "declared")


def extra_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per message, the keys beyond its declared schema (its drift)."""
    recs, catalog = _inputs(spark, root)
    return checked_records(recs, catalog).select(
        *MESSAGE_KEY, "schema_name", "extra", F.size("extra").alias("n_extra")
    )


def pad_missing(spark: SparkSession, root: str) -> DataFrame:
    """Per message, the record completed with 'null' for lacking declared fields."""
    recs, catalog = _inputs(spark, root)
    recs = C.lookup_schema(recs, catalog)
    return recs.select(
        *MESSAGE_KEY,
        C.pad(F.col("fields"), F.col("declared")).alias("padded"),
        F.size(C.missing_keys(F.col("fields"), F.col("declared"))).alias("n_padded"),
    )


def normalize_empty(spark: SparkSession, root: str) -> DataFrame:
    """Per message, the padded record with '' replaced by 'null'."""
    recs, catalog = _inputs(spark, root)
    return checked_records(recs, catalog).select(
        *MESSAGE_KEY, F.col("normalized").alias("fields"), C.count_empty(F.col("padded")).alias("n_replaced")
    )


def split_conforming(spark: SparkSession, root: str) -> DataFrame:
    """Per message, whether it lands (no drift, known type) or is quarantined."""
    recs, catalog = _inputs(spark, root)
    return checked_records(recs, catalog).select(*MESSAGE_KEY, "schema_name", "conforming", "side")


def order_fields(spark: SparkSession, root: str) -> DataFrame:
    """Conforming records as positional rows, fields sorted by name."""
    recs, catalog = _inputs(spark, root)
    rows = C.with_fixed_rows(checked_records(recs, catalog)).where("conforming")
    return rows.select(*MESSAGE_KEY, F.col("event_type").alias("label"), "cells", "row_text")


def format_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows as quoted CSV next to the plain comma-joined text."""
    recs, catalog = _inputs(spark, root)
    rows = C.with_fixed_rows(checked_records(recs, catalog)).where("conforming")
    return rows.select(*MESSAGE_KEY, csv_line(F.col("cells")).alias("csv_line"), join_cells(F.col("cells"), FIXED_SEPARATOR).alias("plain_line"))


def schema_fields(catalog: DataFrame, schema_name: str) -> list[str]:
    """Declared field list of one schema, read from the catalog."""
    row = catalog.where(F.col("schema_name") == schema_name).select("fields").first()
    if row is None:
        raise KeyError(f"no schema named {schema_name!r}")
    return list(row.fields)


def typed_table(spark: SparkSession, root: str, schema_name: str = "App.Show") -> DataFrame:
    """Conforming records of one declared type as a table of named string columns."""
    recs, catalog = _inputs(spark, root)
    fields = schema_fields(catalog, schema_name)
    conforming = checked_records(recs, catalog).where(F.col("conforming") & (F.col("schema_name") == schema_name))
    return C.typed_table(conforming, fields, MESSAGE_KEY)


def typed_long(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Conforming records in long form: one row per message and declared field."""
    conforming = checked_records(recs, catalog).where("conforming")
    return conforming.select(
        "schema_name", *MESSAGE_KEY, F.posexplode("declared").alias("field_pos", "field_name"), "normalized"
    ).select("schema_name", *MESSAGE_KEY, "field_pos", "field_name", F.element_at("normalized", F.col("field_name")).alias("value"))


def export_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every declared schema except the fallback, in long form."""
    recs, catalog = _inputs(spark, root)
    return typed_long(recs, catalog).select("schema_name", *MESSAGE_KEY, "field_name", "value")


def route_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Conforming records per catalog route, with empty routes as zero."""
    recs, catalog = _inputs(spark, root)
    counts = checked_records(recs, catalog).where("conforming").groupBy("schema_name").agg(F.count(F.lit(1)).alias("records"))
    routes = catalog.where(F.col("match_rule") != C.RULE_OTHERWISE).select(
        "schema_name", P.fixed_label(F.col("event_type")).alias("label")
    )
    return routes.join(counts, "schema_name", "left").select(
        "schema_name", "label", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def clean_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct message under the fixed cleaner."""
    return _outcomes(spark, root).select(
        *MESSAGE_KEY, "outcome", "reason", "label", "window_start", "extra", "row_text", "message"
    )


def kafka_messages(spark: SparkSession, root: str, out_topic: str = "adlog-clean") -> DataFrame:
    """What the fixed cleaner publishes: one unkeyed message per readable record."""
    out = _outcomes(spark, root).where(F.col("outcome") != OUTCOME_REJECTED)
    return out.select(
        F.col("topic").alias("source_topic"),
        F.col("kafka_partition").alias("source_partition"),
        F.col("kafka_offset").alias("source_offset"),
        F.lit(out_topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("message").alias("value"),
    )


def first_per_group(df: DataFrame, group: str, order: list[str], n: int, buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, without sorting a whole group.

    For one row per group this is a min aggregate over a struct led by the
    ordering columns, which combines partially before the shuffle.  For more
    rows, each group is first cut to ``n`` rows per salt bucket, then the
    bucket winners are ranked.
    """
    if n == 1:
        others = [c for c in df.columns if c not in order and c != group]
        first = df.groupBy(group).agg(F.min(F.struct(*order, *others)).alias("_m"))
        return first.select(group, *[F.col(f"_m.{c}").alias(c) for c in [*order, *others]])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return cut.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= n).drop("_r")


def preview(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The first ``n`` published messages of each micro-batch."""
    out = _outcomes(spark, root).where(F.col("outcome") != OUTCOME_REJECTED)
    rows = out.select("batch_id", "arrival_ts", *MESSAGE_KEY, "message")
    first = first_per_group(rows, "batch_id", ["arrival_ts", *MESSAGE_KEY], n)
    return first.select("batch_id", *MESSAGE_KEY, "message")


def quarantined(outcomes: DataFrame, *more: str) -> DataFrame:
    """Quarantined records with their drift, as the quarantine sink writes them, and ``more`` columns."""
    out = outcomes.where(F.col("outcome") == OUTCOME_QUARANTINED)
    return out.select(
        *MESSAGE_KEY,
        "window_start",
        "label",
        F.map_filter("normalized", lambda k, v: k != F.lit(TYPE_KEY)).alias("fields"),
        "extra",
        *more,
    )


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    return quarantined(_outcomes(spark, root))


def conformance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed, quarantined and rejected counts per landing window and label."""
    out = _outcomes(spark, root)

    def count(o: str):
        return F.count(F.when(F.col("outcome") == o, 1)).alias(o)

    agg = out.groupBy("window_start", "label").agg(
        count(OUTCOME_LANDED), count(OUTCOME_QUARANTINED), count(OUTCOME_REJECTED), F.count(F.lit(1)).alias("total")
    )
    return agg.withColumn("landed_share", F.col("landed") / F.col("total"))


def replay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per micro-batch and outcome, each Kafka record counted once."""
    return _outcomes(spark, root).groupBy("batch_id", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def latest_event_date(spark: SparkSession, root: str) -> DataFrame:
    """Date each landed window by the latest client time of its records."""
    out = _outcomes(spark, root).where(F.col("outcome") == OUTCOME_LANDED)
    millis = ctime_millis(F.element_at("fields", F.lit("ctime")))
    agg = out.groupBy("label", "window_start").agg(F.max(millis).alias("_max_ms"))
    return agg.select(
        "label",
        "window_start",
        F.timestamp_millis("_max_ms").alias("max_ctime"),
        F.to_date(F.timestamp_millis("_max_ms")).alias("event_date"),
    )


def reprocess_quarantined(parsed: DataFrame, catalog: DataFrame, updated: DataFrame) -> DataFrame:
    """Re-check the records quarantined under ``catalog`` against ``updated``.

    Records that landed under the original catalog are not touched.  A
    quarantined record now conforming gets status 'landed' and its row under
    the updated schema; the rest stay quarantined with their remaining drift.
    """
    before = fixed_outcomes(parsed, catalog).where(F.col("outcome") == OUTCOME_QUARANTINED)
    again = C.with_fixed_rows(C.conform(C.lookup_schema(before.select(*parsed.columns), updated)))
    status = F.when(F.col("conforming"), F.lit("landed")).otherwise(F.lit("still_quarantined"))
    return again.select(
        *MESSAGE_KEY,
        P.fixed_label(F.col("event_type")).alias("label"),
        status.alias("status"),
        "extra",
        F.when(F.col("conforming"), F.col("row_text")).alias("row_text"),
    )


def reprocess_quarantine(spark: SparkSession, root: str, updated: DataFrame) -> DataFrame:
    """Quarantined messages of the fixed cleaner re-checked against an updated catalog."""
    return reprocess_quarantined(messages(spark, root), event_schemas(spark, root), updated)


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each quarantined message was quarantined: 'drift', 'unknown_type' or 'both'.

    Drift is a key outside the declared schema; an unknown type is a type
    value the catalog does not list.  Fixing the catalog helps the first,
    fixing the senders the second.
    """
    out = _outcomes(spark, root).where(F.col("outcome") == OUTCOME_QUARANTINED)
    drift = F.size("extra") > 0
    cause = F.when(~F.col("known") & drift, "both").when(~F.col("known"), "unknown_type").otherwise("drift")
    return out.select(*MESSAGE_KEY, "label", cause.alias("cause"), "extra")
