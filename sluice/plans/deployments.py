"""What each deployment's cleaner lands from the stored logs, by its own settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import parse as P
from sluice.plans.fixed import checked_records
from sluice.plans.silver import records
from sluice.sources.settings import load_settings, validate_settings
from sluice.sources.tables import event_schemas


#: Seconds from 1970 to the end of the year 9999.
LONGEST_WINDOW = 253_402_300_799


def sound_deployments(spark: SparkSession, root: str) -> DataFrame:
    """(deployment, source_topic, seconds, out_topic) per input topic of every deployment without settings problems.

    One whose windows would end after the year 9999 is left out.
    """
    named = lambda s: F.max(F.when(F.col("setting") == s, F.col("value")))
    settings = load_settings(spark, root).groupBy("deployment").agg(
        named("topics").alias("topics"), named("writeFileWindowLength").try_cast("bigint").alias("seconds"), named("topicForOutPut").alias("out_topic")
    )
    settings = settings.where(F.col("seconds") <= LONGEST_WINDOW)
    sound = settings.join(validate_settings(spark, root).select("deployment"), "deployment", "left_anti")
    topics = F.array_distinct(F.transform(F.split("topics", ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", "")))
    return sound.select("deployment", F.explode(topics).alias("source_topic"), "seconds", "out_topic")


def start_cleaners(spark: SparkSession, root: str, fixed: tuple[str, ...] = ("fixed-prod",)) -> DataFrame:
    """Messages that every sound deployment lands per label and window.

    The deployments named in ``fixed`` run the fixed cleaner, which lands only
    conforming records; all others run the evolving one.  A deployment whose
    settings have problems does not start and gives no rows.  The running form
    is ``sluice.streaming.deploy.start_cleaner``.
    """
    checked = checked_records(records(spark, root), event_schemas(spark, root)).select("topic", "arrival_ts", "event_type", "conforming")
    is_fixed = F.col("deployment").isin(*fixed)
    landed = checked.join(F.broadcast(sound_deployments(spark, root)), F.col("topic") == F.col("source_topic")).where(~is_fixed | F.col("conforming"))
    label = F.when(is_fixed, P.fixed_label(F.col("event_type"))).otherwise(P.evolving_label(F.col("event_type")))
    micros = F.unix_micros("arrival_ts")
    start = F.timestamp_micros(micros - F.pmod(micros, F.col("seconds") * F.lit(1_000_000).cast("bigint")))
    counts = landed.groupBy("deployment", label.alias("label"), start.alias("window_start"), "seconds", "out_topic").agg(F.count(F.lit(1)).alias("landed"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.col("seconds") * F.lit(1_000_000).cast("bigint"))
    return counts.select("deployment", "label", "window_start", end.alias("window_end"), "landed", "out_topic")
