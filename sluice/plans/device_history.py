"""Per-device reports: installs credited to clicks, and current device profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.defaults import MESSAGE_KEY
from sluice.operators.parse import first_deliveries
from sluice.plans.reports import parsed_times
from sluice.plans.silver import messages, records

#: The attributes that a device profile keeps.
PROFILE_FIELDS = ["model", "vendor", "release", "ver", "carrier", "imei", "mac"]


def _given(field: str, trimmed: bool = False) -> Column:
    """A field's text, or null where it is absent, empty or the text 'null'."""
    text = F.try_element_at("fields", F.lit(field))
    if trimmed:
        text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(~text.isin("", "null"), text)


def credit_installs(events: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Each install with the last click of the same device on the same ad.

    ``events`` has log_id, device, adid, time and is_install.  Events are
    ordered within short stretches of time only; between them travels the last
    click of each stretch, so a busy device is never sorted in one task.
    """
    click = F.when(~F.col("is_install"), F.struct("time", "log_id"))
    paired = events.dropna(subset=["device", "adid"]).withColumn("stretch", F.floor(F.unix_micros("time") / F.lit(bucket_seconds * 1_000_000)))
    pair = ["device", "adid"]
    # Clicks sort before installs of the same time, and the frame holds all ties.
    within = Window.partitionBy(*pair, "stretch").orderBy("time", "is_install")
    earlier = Window.partitionBy(*pair).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    installs = paired.withColumn("near", F.max(click).over(within)).where("is_install")
    before = paired.groupBy(*pair, "stretch").agg(F.max(click).alias("last")).select(*pair, "stretch", F.max("last").over(earlier).alias("before"))
    credited = installs.join(before, [*pair, "stretch"]).withColumn("click", F.coalesce("near", "before"))
    alone = events.where(F.col("is_install") & (F.col("device").isNull() | F.col("adid").isNull()))
    out = credited.select("log_id", *pair, "time", F.col("click.log_id").alias("click_log_id"), F.col("click.time").alias("click_time"))
    none = alone.select("log_id", *pair, "time", F.lit(None).cast("bigint").alias("click_log_id"), F.lit(None).cast("timestamp").alias("click_time"))
    return out.unionByName(none).withColumnsRenamed({"log_id": "install_log_id", "time": "install_time"})


def attribute_installs(spark: SparkSession, root: str) -> DataFrame:
    """Every app install with the click that earned it, the basis for paying ad sources."""
    recs = first_deliveries(messages(spark, root)).where(F.col("reason").isNull())
    recs = parsed_times(recs.where(F.col("event_type").isin("Collect.Install", "Collect.Click")))
    events = recs.select(
        "log_id",
        _given("androidID").alias("device"),
        _given("adid", trimmed=True).alias("adid"),
        F.coalesce("event_ts", "arrival_ts").alias("time"),
        (F.col("event_type") == "Collect.Install").alias("is_install"),
    )
    out = credit_installs(events)
    return out.select("install_log_id", "device", "adid", "install_time", "click_log_id", "click_time")


def profile_states(recs: DataFrame) -> DataFrame:
    """Per device, each attribute's latest value together with the message that gave it.

    States of the same device merge by taking the greatest, in any order and
    any number of times, so batches may come late or twice.
    """
    own = recs.withColumn("androidID", _given("androidID")).where(F.col("androidID").isNotNull())
    latest = [F.max(F.when(_given(f).isNotNull(), F.struct("arrival_ts", *MESSAGE_KEY, _given(f).alias("value")))).alias(f) for f in PROFILE_FIELDS]
    return own.groupBy("androidID").agg(*latest, F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"))


def merge_profiles(states: DataFrame) -> DataFrame:
    """One state per device from the states of any batches."""
    latest = [F.max(f).alias(f) for f in PROFILE_FIELDS]
    return states.groupBy("androidID").agg(*latest, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def profiles(states: DataFrame) -> DataFrame:
    """Readable profiles: the values without the messages that gave them."""
    return states.select("androidID", *[F.col(f"{f}.value").alias(f) for f in PROFILE_FIELDS], "first_seen", "last_seen")


def device_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profile of every device."""
    return profiles(profile_states(records(spark, root)))
