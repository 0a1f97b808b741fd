"""Traffic, timing and sampling reports over the log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.defaults import EVOLVING_PATH_PREFIX, MESSAGE_KEY, WINDOW_SECONDS
from sluice.functions.time import seconds_between, window_start
from sluice.operators import conform as C
from sluice.operators import parse as P
from sluice.operators.parse import first_deliveries
from sluice.operators.joins import lookup_join
from sluice.operators.sketches import heavy_hitters
from sluice.plans.fixed import checked_records
from sluice.plans.reports import parsed_times
from sluice.plans.silver import records
from sluice.session import materialize
from sluice.sources.tables import ad_logs, event_schemas

COLLECT_TYPES = {"Collect.Show": "shows", "Collect.Click": "clicks", "Collect.Download": "downloads", "Collect.Install": "installs"}


def _labelled(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    recs = records(spark, root)
    return recs.withColumn("label", P.evolving_label(F.col("event_type"))).withColumn(
        "window_start", window_start(F.col("arrival_ts"), seconds)
    )


def ingest_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic messages, each Kafka record once, with their ingest date."""
    raw = P.distinct_messages(ad_logs(spark, root))
    return raw.select(
        *MESSAGE_KEY, "log_id", "msg_key", "value", "arrival_ts", "batch_id", F.to_date("arrival_ts").alias("ingest_date")
    )


def kafka_source(spark: SparkSession, root: str, topics: str = "adlog-sdk") -> DataFrame:
    """Messages of the subscribed topics, as a Kafka consumer sees them."""
    wanted = [t.strip() for t in topics.split(",") if t.strip()]
    raw = P.distinct_messages(ad_logs(spark, root).where(F.col("topic").isin(wanted)))
    return raw.select(
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("msg_key").alias("key"),
        "value",
        F.col("arrival_ts").alias("timestamp"),
        "batch_id",
    )


def dedupe_logs(spark: SparkSession, root: str) -> DataFrame:
    """One copy per collector message: the earliest delivery, with the number of copies."""
    msgs = P.distinct_messages(ad_logs(spark, root))
    first = F.min(F.struct("arrival_ts", "topic", "kafka_partition", "kafka_offset", "msg_key", "value", "batch_id"))
    agg = msgs.groupBy("log_id").agg(first.alias("_k"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "log_id",
        "_k.topic",
        "_k.kafka_partition",
        "_k.kafka_offset",
        "_k.msg_key",
        "_k.value",
        "_k.arrival_ts",
        "_k.batch_id",
        "copies",
    )


def batch_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct messages, replays, bytes and arrival range per batch and topic."""
    raw = ad_logs(spark, root)
    per_msg = raw.groupBy("batch_id", "topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.coalesce(F.octet_length("value"), F.lit(0))).alias("_bytes"),
        F.min("arrival_ts").alias("_min"),
        F.max("arrival_ts").alias("_max"),
    )
    agg = per_msg.groupBy("batch_id", "topic").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bytes").alias("bytes"),
        F.min("_min").alias("min_arrival"),
        F.max("_max").alias("max_arrival"),
    )
    return agg.select(
        "batch_id", "topic", "rows", "messages", (F.col("rows") - F.col("messages")).alias("replayed"),
        F.col("bytes").cast("bigint").alias("bytes"), "min_arrival", "max_arrival",
    )


def offset_audit(spark: SparkSession, root: str, block: int = 100_000) -> DataFrame:
    """Unbroken offset ranges of every topic partition, with the number of offsets lost before each.

    Ranges are found within blocks of offsets first and joined where they
    touch, so no task orders a whole topic partition.
    """
    source = ["topic", "kafka_partition"]
    arrivals = [F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")]
    raw = ad_logs(spark, root).groupBy(*source, F.col("kafka_offset").alias("offset"))
    offsets = raw.agg(F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    in_block = Window.partitionBy(*source, "block").orderBy("offset")
    runs = offsets.withColumn("block", F.floor(F.col("offset") / block)).withColumn("run", F.col("offset") - F.row_number().over(in_block))
    pieces = runs.groupBy(*source, "block", "run").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), *arrivals)
    in_order = Window.partitionBy(*source).orderBy("first_offset")
    missing = F.col("first_offset") - F.lag("last_offset").over(in_order) - 1
    ranges = pieces.withColumn("missing", missing).withColumn("range", F.count(F.when(F.col("missing") > 0, 1)).over(in_order))
    return ranges.groupBy(*source, "range").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.max("last_offset") - F.min("first_offset") + 1).alias("messages"),
        F.max(F.when(F.col("missing") > 0, F.col("missing"))).alias("missing_before"),
        *arrivals,
    ).drop("range")


def hot_device_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` device keys with the most distinct collector messages."""
    raw = ad_logs(spark, root)
    total = raw.select(F.count_distinct("log_id")).scalar()
    keyed = raw.where(F.col("msg_key").isNotNull())
    per_key = keyed.select("msg_key", "log_id").distinct().groupBy("msg_key").agg(F.count(F.lit(1)).alias("messages"))
    top = per_key.orderBy(F.col("messages").desc(), F.col("msg_key").asc()).limit(k)
    parts = keyed.join(top.select("msg_key"), "msg_key", "left_semi").select("msg_key", "kafka_partition").distinct()
    parts = parts.groupBy("msg_key").agg(F.count(F.lit(1)).alias("partitions"))
    ranked = top.join(parts, "msg_key").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("msg_key").asc()))
    )
    return ranked.select("rank", "msg_key", "messages", (F.col("messages") / total).alias("share"), "partitions")


def ad_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Shows, clicks, downloads and installs per ad, with the click-through rate."""
    recs = first_deliveries(records(spark, root)).where(F.col("event_type").isin(list(COLLECT_TYPES)))
    adid = F.regexp_replace(F.try_element_at("fields", F.lit("adid")), r"^\s+|\s+$", "")
    ads = recs.select(adid.alias("adid"), "event_type").where(F.col("adid").isNotNull() & ~F.col("adid").isin("", "null"))
    agg = ads.groupBy("adid").agg(
        *[F.count(F.when(F.col("event_type") == t, 1)).alias(name) for t, name in COLLECT_TYPES.items()]
    )
    return agg.withColumn("ctr", F.when(F.col("shows") > 0, F.col("clicks") / F.col("shows")))


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct devices and late arrivals per client-time hour and label."""
    recs = parsed_times(first_deliveries(records(spark, root))).where(F.col("event_ts").isNotNull())
    android = F.try_element_at("fields", F.lit("androidID"))
    out = recs.select(
        F.date_trunc("hour", "event_ts").alias("hour"),
        P.evolving_label(F.col("event_type")).alias("label"),
        F.when(android != "", android).alias("_device"),
        (seconds_between(F.col("arrival_ts"), F.col("event_ts")) > 3600).alias("_late"),
    )
    return out.groupBy("hour", "label").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("_device").alias("devices"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
    )


def distinct_types(spark: SparkSession, root: str) -> DataFrame:
    """The labels present in each landing window."""
    pairs = _labelled(spark, root).select("window_start", "label").distinct()
    agg = pairs.groupBy("window_start").agg(F.sort_array(F.collect_list("label")).alias("labels"))
    return agg.withColumn("n_labels", F.size("labels"))


def tumbling_counts(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Messages per processing-time window and label, with the batches they came from."""
    recs = _labelled(spark, root, seconds)
    return recs.groupBy("window_start", "label").agg(
        F.count(F.lit(1)).alias("records"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
    )


def tumbling_window(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Non-overlapping landing windows of arrival time, per label."""
    out = tumbling_counts(spark, root, seconds)
    return out.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "label",
        "records",
        "first_batch",
        "last_batch",
    )


def landing_path(spark: SparkSession, root: str, prefix: str = EVOLVING_PATH_PREFIX, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Landing folder names per job, label and window, in the historical layout."""
    recs = records(spark, root).withColumn("window_start", window_start(F.col("arrival_ts"), seconds))
    fixed = checked_records(recs, event_schemas(spark, root)).where("conforming").select(
        F.lit("fixed").alias("job"), P.fixed_label(F.col("event_type")).alias("label"), "window_start"
    )
    evolving = recs.select(F.lit("evolving").alias("job"), P.evolving_label(F.col("event_type")).alias("label"), "window_start")
    windows = fixed.union(evolving).distinct()
    millis = F.unix_millis("window_start").cast("string")
    folder = F.translate("label", ".", "_")
    path = F.when(
        F.col("job") == "fixed",
        F.concat(folder, F.lit("/"), F.date_format("window_start", "yyyy-MM-dd"), F.lit("_"), millis),
    ).otherwise(
        F.concat(F.lit(prefix + "-userlog-"), folder, F.lit("/"), F.date_format("window_start", "yy-MM-dd-HH"), F.lit("-"), millis)
    )
    return windows.select("job", "label", "window_start", path.alias("path"))


def sliding_type_rates(spark: SparkSession, root: str, length: int = 600, slide: int = WINDOW_SECONDS) -> DataFrame:
    """Messages per label over sliding processing-time windows."""
    recs = _labelled(spark, root)
    win = F.window("arrival_ts", f"{length} seconds", f"{slide} seconds")
    agg = recs.groupBy(win.alias("w"), "label").agg(F.count(F.lit(1)).alias("messages"))
    return agg.select(F.col("w.start").alias("window_start"), "label", "messages", (F.col("messages") / length).alias("per_second"))


def volume_anomalies(spark: SparkSession, root: str, history: int = 12, threshold: float = 3.0, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Windows whose count for a label departs from its last ``history`` windows."""
    # Written once, as the last window, the first of each label and the filled grid all come from these few rows.
    counts = materialize(tumbling_counts(spark, root, seconds).select("window_start", "label", F.col("records").alias("count")), "counts")
    last = counts.select(F.max("window_start")).scalar()
    firsts = counts.groupBy("label").agg(F.min("window_start").alias("_first"))
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    grid = firsts.select("label", F.explode(F.sequence("_first", last, step)).alias("window_start"))
    filled = grid.join(counts, ["label", "window_start"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("label").orderBy("window_start")
    past = w.rowsBetween(-history, -1)
    stats = (
        filled.withColumn("_idx", F.row_number().over(w))
        .withColumn("mean", F.avg("count").over(past))
        .withColumn("sd", F.stddev_pop("count").over(past))
        .withColumn("_sum", F.sum("count").over(past))
        .withColumn("_squares", F.sum(F.col("count") * F.col("count")).over(past))
    )
    # Whole numbers on both sides, so that rounding decides no tie.
    apart = history * F.col("count") - F.col("_sum")
    spread = history * F.col("_squares") - F.col("_sum") * F.col("_sum")
    flagged = stats.where(
        (F.col("_idx") > history) & (spread > 0) & (apart * apart > threshold * threshold * spread)
    )
    return flagged.select("window_start", "label", "count", "mean", "sd", ((F.col("count") - F.col("mean")) / F.col("sd")).alias("z"))


def device_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each device key, split by more than ``gap_seconds`` of silence.

    Two phases keep a hot device from landing in one task: arrivals are
    first summarised per device and ``gap_seconds`` bucket with a plain
    aggregation (no gap inside a bucket can split a session, and partial
    aggregation combines a hot device's rows before the shuffle); then the
    bucket summaries of each device, at most one per bucket, are merged in
    time order wherever the silence between them is at most the gap.
    """
    recs = first_deliveries(records(spark, root).where(F.col("msg_key").isNotNull()))
    micros = F.unix_micros("arrival_ts")
    per_bucket = recs.groupBy("msg_key", F.floor(micros / F.lit(gap_seconds * 1_000_000)).alias("_bucket")).agg(
        F.min("arrival_ts").alias("_start"),
        F.max("arrival_ts").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.collect_set("event_type").alias("_types"),
    )
    w = Window.partitionBy("msg_key").orderBy("_start")
    prev_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = per_bucket.withColumn(
        "_new", F.when(prev_end.isNull() | (F.unix_micros("_start") - F.unix_micros(prev_end) > gap_seconds * 1_000_000), 1).otherwise(0)
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = opened.groupBy("msg_key", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").alias("messages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_types")))).alias("types"),
    )
    return sessions.select("msg_key", "session_start", "session_end", "messages", "types")


def approx_distinct_devices(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Messages and an HLL estimate of distinct device keys per arrival hour and label."""
    recs = _labelled(spark, root)
    agg = recs.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"), "label").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("msg_key", lg_k).alias("_sketch")
    )
    return agg.select("hour", "label", "messages", F.hll_sketch_estimate("_sketch").cast("double").alias("devices_est"))


def approx_value_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Length quantiles of declared fields' values per schema, with bounded memory."""
    recs = C.lookup_schema(records(spark, root), event_schemas(spark, root)).where(F.col("match_rule") == C.RULE_EQUALS)
    vals = recs.select("schema_name", "fields", F.explode("declared").alias("field_name")).select(
        "schema_name", "field_name", F.try_element_at("fields", F.col("field_name")).alias("_v")
    ).where(F.col("_v").isNotNull() & (F.col("_v") != ""))
    lengths = vals.select("schema_name", "field_name", F.char_length("_v").alias("_len"))
    agg = lengths.groupBy("schema_name", "field_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.max("_len").alias("max_len"),
        F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "schema_name", "field_name", "values", "max_len",
        F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_keys(spark: SparkSession, root: str, threshold: float = 0.01, k: int = 1000) -> DataFrame:
    """Device keys holding at least ``threshold`` of messages, from Misra-Gries summaries."""
    msgs = P.distinct_messages(ad_logs(spark, root).select(*MESSAGE_KEY, "msg_key").where(F.col("msg_key").isNotNull()))
    hits = heavy_hitters(msgs, "msg_key", k)
    floor_share = threshold - 1.0 / (k + 1)
    return hits.where(F.col("est") >= F.col("total") * floor_share).select(
        F.col("item").alias("msg_key"), F.col("est").alias("est_count"), (F.col("est") / F.col("total")).alias("share_est")
    )


def sample_by_type(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded stratified sample: each message with probability ``fraction``, at least one per label."""
    recs = records(spark, root).withColumn("label", P.evolving_label(F.col("event_type")))
    u = F.pmod(F.xxhash64(F.lit(seed), *MESSAGE_KEY), F.lit(1 << 53)) / float(1 << 53)
    scored = recs.select(*MESSAGE_KEY, "log_id", "label", "value", u.alias("_u"))
    chosen = scored.where(F.col("_u") < fraction).drop("_u")
    least = scored.groupBy("label").agg(F.min(F.struct("_u", *MESSAGE_KEY, "log_id", "value")).alias("_m")).select(
        *[F.col(f"_m.{c}").alias(c) for c in MESSAGE_KEY], F.col("_m.log_id").alias("log_id"), "label", F.col("_m.value").alias("value")
    )
    return chosen.unionByName(least).dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, "log_id", "label", "value")


def timely_records(recs: DataFrame, ahead_seconds: int = 300) -> DataFrame:
    """Records with a readable client time that is not far ahead of their arrival."""
    timed = parsed_times(recs).where(F.col("event_ts").isNotNull())
    return timed.where(seconds_between(F.col("event_ts"), F.col("arrival_ts")) <= ahead_seconds)


def event_time_counts(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS, delay_seconds: int = 600, ahead_seconds: int = 300) -> DataFrame:
    """Event-time window counts as a watermarked stream would emit them.

    The watermark for batch b is the greatest event time of the records of
    earlier batches minus ``delay_seconds``; a record whose window ends at
    or before it is dropped.  Per-batch maxima are few (one row per batch),
    so the running watermark is a small window over batches.
    """
    recs = timely_records(records(spark, root), ahead_seconds)
    per_batch = recs.groupBy("batch_id").agg(F.max("event_ts").alias("_bmax"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = materialize(
        per_batch.select(
            F.col("batch_id").alias("_wb"), (F.max("_bmax").over(earlier) - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("_mark")
        ),
        "watermarks",
    )
    joined = lookup_join(recs, marks, ["batch_id"], ["_wb"])
    start = window_start(F.col("event_ts"), seconds)
    end = start + F.expr(f"INTERVAL {seconds} SECONDS")
    kept = joined.where(F.col("_mark").isNull() | (end > F.col("_mark")))
    return kept.groupBy(start.alias("window_start"), P.evolving_label(F.col("event_type")).alias("label")).agg(
        F.count(F.lit(1)).alias("counted")
    )


def drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The first batch in which each declared type carried each undeclared field."""
    checked = checked_records(records(spark, root), event_schemas(spark, root)).where(F.col("match_rule") == C.RULE_EQUALS)
    extras = checked.select("event_type", "batch_id", "arrival_ts", "log_id", F.explode("extra").alias("field_key"))
    per_batch = extras.groupBy("event_type", "field_key", "batch_id").agg(
        F.min("arrival_ts").alias("alert_ts"), F.min("log_id").alias("example_log_id"), F.count(F.lit(1)).alias("records_in_batch")
    )
    first = per_batch.groupBy("event_type", "field_key").agg(
        F.min(F.struct("batch_id", "alert_ts", "example_log_id", "records_in_batch")).alias("_f")
    )
    return first.select(
        "event_type", "field_key", F.col("_f.batch_id").alias("alert_batch"), "_f.alert_ts", "_f.example_log_id", "_f.records_in_batch"
    )


# Reference SQL (DuckDB) for the reports that need no JSON parsing; the
# tables are views named after them.
INGEST_RAW_LOGS_SQL = """
SELECT topic, kafka_partition, kafka_offset, log_id, msg_key, value, arrival_ts, batch_id,
       CAST(timezone('UTC', arrival_ts) AS DATE) AS ingest_date
FROM (SELECT DISTINCT * FROM ad_logs)
"""

KAFKA_SOURCE_SQL = """
SELECT DISTINCT topic, kafka_partition AS "partition", kafka_offset AS "offset", msg_key AS "key",
       value, arrival_ts AS "timestamp", batch_id
FROM ad_logs WHERE topic IN ('adlog-sdk')
"""

DEDUPE_LOGS_SQL = """
WITH m AS (SELECT DISTINCT * FROM ad_logs),
r AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY arrival_ts, topic, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY log_id) AS copies
  FROM m)
SELECT log_id, topic, kafka_partition, kafka_offset, msg_key, value, arrival_ts, batch_id, copies FROM r WHERE rn = 1
"""

BATCH_THROUGHPUT_SQL = """
WITH per AS (
  SELECT batch_id, topic, kafka_partition, kafka_offset, count(*) AS n,
         max(coalesce(strlen(value), 0)) AS b, min(arrival_ts) AS mi, max(arrival_ts) AS ma
  FROM ad_logs GROUP BY batch_id, topic, kafka_partition, kafka_offset)
SELECT batch_id, topic, sum(n) AS "rows", count(*) AS messages, sum(n) - count(*) AS replayed,
       sum(b) AS bytes, min(mi) AS min_arrival, max(ma) AS max_arrival
FROM per GROUP BY batch_id, topic
"""

HOT_DEVICE_KEYS_SQL = """
WITH per AS (
  SELECT msg_key, count(DISTINCT log_id) AS messages, count(DISTINCT kafka_partition) AS partitions
  FROM ad_logs WHERE msg_key IS NOT NULL GROUP BY msg_key),
tot AS (SELECT count(DISTINCT log_id) AS n FROM ad_logs)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, msg_key) AS INTEGER) AS "rank", msg_key, messages,
       messages / n AS share, partitions
FROM per, tot ORDER BY messages DESC, msg_key LIMIT 10
"""
