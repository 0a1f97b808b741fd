"""Nightly tables: every event type by client date, under its latest learned columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.defaults import TYPE_KEY
from sluice.functions.time import seconds_between
from sluice.operators import evolve as E
from sluice.operators.joins import lookup_join
from sluice.operators.parse import evolving_label, first_deliveries
from sluice.plans.evolving import learned_registry
from sluice.plans.reports import parsed_times
from sluice.plans.silver import messages, records
from sluice.session import path_exists, subfolders


def daily_rows(recs: DataFrame, registry: DataFrame, ahead_seconds: int = 300) -> DataFrame:
    """Records as cells under all columns that their type has learned, early records too.

    The date is the client's, or that of arrival where the client's clock is
    unreadable or more than ``ahead_seconds`` ahead.  A cell is null where the
    record lacks the key.
    """
    timed = parsed_times(recs)
    sound = seconds_between(F.col("event_ts"), F.col("arrival_ts")) <= ahead_seconds
    schemas = E.schemas_by_type(registry.where(F.col("column_name") != TYPE_KEY))
    joined = lookup_join(timed, schemas, ["event_type"], ["_schema_type"], null_safe=True)
    columns = F.coalesce(F.transform("_schema", lambda c: c["column_name"]), F.array().cast("array<string>"))
    return joined.withColumn("columns", columns).select(
        "log_id",
        "event_type",
        F.to_date(F.when(sound, F.col("event_ts")).otherwise(F.col("arrival_ts"))).alias("event_date"),
        "columns",
        F.transform("columns", lambda c: F.try_element_at(F.col("fields"), c)).alias("cells"),
    )


def daily_type_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every collector message once, as a row of its type's table."""
    recs = first_deliveries(messages(spark, root)).where(F.col("reason").isNull())
    return daily_rows(recs, learned_registry(records(spark, root)))


def clashing_columns(registry: DataFrame) -> DataFrame:
    """(event_type, names): learned columns of a type that are equal ignoring case, so one table cannot name them all."""
    named = registry.groupBy("event_type", F.lower("column_name").alias("lower")).agg(F.sort_array(F.collect_set("column_name")).alias("names"))
    return named.where(F.size("names") > 1).select("event_type", "names")


def write_daily_tables(rows: DataFrame, root: str) -> str:
    """Write all rows as a new version below ``root``: one folder per event type with one partition per date.

    A rerun replaces all earlier output, also for types and dates that have no
    rows any more, and readers see the old version until the new one is complete.
    Returns the new folder.
    """
    path = f"{root}/version={max(_versions(rows.sparkSession, root, complete=False), default=0) + 1}"
    labelled = rows.withColumn("label", evolving_label(F.col("event_type")))
    labelled.hint("rebalance", "label", "event_date").write.partitionBy("label", "event_date").parquet(path)
    return path


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    names = subfolders(spark, root) if path_exists(spark, root) else []
    found = [int(name.partition("=")[2]) for name in names if name.startswith("version=")]
    return [v for v in found if not complete or path_exists(spark, f"{root}/version={v}/_SUCCESS")]


def read_daily_tables(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest complete version."""
    return spark.read.parquet(f"{root}/version={max(_versions(spark, root))}")
