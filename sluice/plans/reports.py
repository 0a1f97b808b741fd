"""Data-quality reports over the cleaned logs: drift, coverage, keys, values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.defaults import MESSAGE_KEY, TYPE_KEY
from sluice.functions.keys import is_valid_key
from sluice.functions.time import ctime_millis, seconds_between
from sluice.operators import conform as C
from sluice.operators import evolve as E
from sluice.operators import parse as P
from sluice.operators.parse import first_deliveries
from sluice.operators.joins import lookup_join
from sluice.operators.stats import exact_quantile
from sluice.plans.fixed import checked_records
from sluice.plans.silver import messages, records
from sluice.session import materialize
from sluice.sources.tables import event_schemas

# Plain decimal numbers: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Digits with at most one dot and at least one digit.
DECIMAL_TEXT = r"\A(?=[^.]*[0-9])[0-9]*\.?[0-9]*\z"


def declared_fields(catalog: DataFrame) -> DataFrame:
    """(event_type, field_name, position) of every equals-rule schema."""
    return catalog.where(F.col("match_rule") == C.RULE_EQUALS).select(
        "event_type", "schema_name", F.posexplode("fields").alias("field_pos", "field_name")
    )


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each readable message as two string maps: outer fields and arguments."""
    return records(spark, root).select(*MESSAGE_KEY, "outer", "args")


def flatten_args(spark: SparkSession, root: str) -> DataFrame:
    """Each readable message as one flat map, outer values winning."""
    recs = records(spark, root)
    return recs.select(*MESSAGE_KEY, "fields", F.size("fields").alias("n_fields"))


def tag_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Each readable message with its raw type and both display labels."""
    recs = P.tag_event_type(records(spark, root))
    return recs.select(*MESSAGE_KEY, "event_type", "fixed_label", "evolving_label")


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be parsed, with the reason and the raw line."""
    rejects = messages(spark, root).where(F.col("reason").isNotNull())
    return rejects.select(*MESSAGE_KEY, "log_id", "reason", F.col("value").alias("raw"), "arrival_ts", "batch_id")


def conflicting_fields(spark: SparkSession, root: str) -> DataFrame:
    """Keys given at both levels with different values."""
    return P.conflicting_fields(records(spark, root))


def catalog_learned_diff(spark: SparkSession, root: str) -> DataFrame:
    """Declared fields never learned and learned columns never declared, per declared type."""
    recs, catalog = records(spark, root), event_schemas(spark, root)
    declared = declared_fields(catalog).select("event_type", F.col("field_name").alias("column_name"), F.lit(True).alias("_d"))
    types = catalog.where(F.col("match_rule") == C.RULE_EQUALS).select(F.col("event_type").alias("_t"))
    learned = E.learn_registry(recs).where(F.col("column_name") != TYPE_KEY)
    learned = learned.join(F.broadcast(types), learned["event_type"] == types["_t"], "left_semi").select(
        "event_type", "column_name", "position", F.lit(True).alias("_l")
    )
    both = declared.join(learned, ["event_type", "column_name"], "full_outer")
    side = F.when(F.col("_d") & F.col("_l"), "both").when(F.col("_d"), "declared_only").otherwise("learned_only")
    return both.select("event_type", "column_name", side.alias("side"), F.col("position").cast("int").alias("position"))


def key_case_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Field names of one type that differ only by letter case."""
    recs = records(spark, root)
    pairs = recs.select(*MESSAGE_KEY, "event_type", F.explode(F.map_keys("fields")).alias("key"))
    folded = pairs.withColumn("folded", F.lower("key"))
    # Clashing names are few; find them on distinct (type, key) pairs first.
    candidates = materialize(
        folded.select("event_type", "folded", "key").distinct()
        .groupBy("event_type", "folded").agg(F.sort_array(F.collect_list("key")).alias("variants"))
        .where(F.size("variants") >= 2),
        "case-clashes",
    )
    names = candidates.select(F.col("event_type").alias("_t"), F.col("folded").alias("_f"))
    hit = lookup_join(folded, names, ["event_type", "folded"], ["_t", "_f"], how="inner", null_safe=True).drop("_t", "_f")
    per_msg = hit.groupBy(*MESSAGE_KEY, "event_type", "folded").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_msg.groupBy("event_type", "folded").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_n") >= 2, 1)).alias("both")
    )
    return candidates.join(counts, [candidates["event_type"].eqNullSafe(counts["event_type"]), candidates["folded"] == counts["folded"]]).select(
        candidates["event_type"], candidates["folded"], "variants", "records", "both"
    )


def landing_dir_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Labels that would share a landing folder once dots become underscores."""
    recs = records(spark, root)
    per_label = recs.groupBy(P.evolving_label(F.col("event_type")).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    per_folder = per_label.groupBy(F.translate("label", ".", "_").alias("folder")).agg(
        F.sort_array(F.collect_list("label")).alias("labels"), F.sum("n").alias("records")
    )
    return per_folder.where(F.size("labels") >= 2)


def invalid_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Field names kept out of learned schemas because they are not identifiers."""
    recs = records(spark, root)
    pairs = recs.select("event_type", "log_id", F.explode(F.map_keys("fields")).alias("field_key"))
    bad = pairs.where(~is_valid_key(F.col("field_key")))
    return bad.groupBy("event_type", "field_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("log_id").alias("example_log_id")
    )


def type_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Type values that match a declared type only after trimming and ignoring case."""
    recs, catalog = records(spark, root), event_schemas(spark, root)
    per_value = recs.where(F.col("event_type").isNotNull()).groupBy(F.col("event_type").alias("raw_do")).agg(
        F.count(F.lit(1)).alias("records")
    )
    types = catalog.where(F.col("match_rule") == C.RULE_EQUALS).select(
        F.col("event_type").alias("canonical"), F.lower("event_type").alias("_folded")
    )
    folded = F.lower(F.regexp_replace("raw_do", r"^\s+|\s+$", ""))
    joined = per_value.join(F.broadcast(types), folded == F.col("_folded"))
    return joined.where(F.col("raw_do") != F.col("canonical")).select("raw_do", "canonical", "records")


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Every undeclared field per schema: how often, when, and its case twin."""
    recs, catalog = records(spark, root), event_schemas(spark, root)
    checked = checked_records(recs, catalog)
    totals = checked.groupBy(F.col("schema_name").alias("_s")).agg(F.count(F.lit(1)).alias("_total"))
    extras = checked.select("schema_name", "declared", "arrival_ts", F.explode("extra").alias("field_key"))
    agg = extras.groupBy("schema_name", "field_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
        F.first("declared").alias("_declared"),
    )
    twin = F.try_element_at(F.filter("_declared", lambda d: F.lower(d) == F.lower(F.col("field_key"))), F.lit(1))
    out = agg.join(F.broadcast(totals), agg["schema_name"] == totals["_s"])
    return out.select(
        "schema_name",
        "field_key",
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
        "first_seen",
        "last_seen",
        is_valid_key(F.col("field_key")).alias("valid"),
        twin.alias("case_twin"),
    )


def field_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each declared field is present and non-empty, per schema."""
    recs, catalog = records(spark, root), event_schemas(spark, root)
    recs = C.lookup_schema(recs, catalog).where(F.col("match_rule") != C.RULE_OTHERWISE)
    per_field = recs.select("schema_name", "fields", F.explode("declared").alias("field_name")).select(
        "schema_name",
        "field_name",
        F.try_element_at("fields", F.col("field_name")).alias("_v"),
    )
    counts = per_field.groupBy("schema_name", "field_name").agg(
        F.count("_v").alias("present"), F.count(F.when(F.col("_v") != "", 1)).alias("filled")
    )
    totals = recs.groupBy("schema_name").agg(F.count(F.lit(1)).alias("records"))
    base = catalog.where(F.col("match_rule") != C.RULE_OTHERWISE).select(
        "schema_name", F.explode("fields").alias("field_name"), "required"
    )
    out = base.join(totals, "schema_name", "left").join(counts, ["schema_name", "field_name"], "left")
    n_records = F.coalesce("records", F.lit(0)).cast("bigint")
    filled = F.coalesce("filled", F.lit(0)).cast("bigint")
    return out.select(
        "schema_name",
        "field_name",
        F.array_contains("required", F.col("field_name")).alias("required"),
        n_records.alias("records"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        filled.alias("filled"),
        F.when(n_records > 0, filled / n_records).alias("fill_rate"),
    )


def value_type_inference(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest value type of each learned column, from all its non-empty values."""
    recs = records(spark, root)
    registry = E.learn_registry(recs).select("event_type", "column_name")
    cells = recs.select("event_type", F.explode("fields").alias("column_name", "v")).where(
        is_valid_key(F.col("column_name")) & ~F.col("v").isin("", "null")
    )
    per_value = cells.groupBy("event_type", "column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_value.groupBy("event_type", "column_name").agg(
        F.sum("_n").alias("values"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.bool_and(F.col("v").rlike(INTEGER_TEXT)).alias("_int"),
        F.bool_and(F.col("v").rlike(DECIMAL_TEXT)).alias("_dec"),
        F.bool_and(F.col("v").startswith("{") | F.col("v").startswith("[")).alias("_json"),
    )
    out = registry.join(agg, [registry["event_type"].eqNullSafe(agg["event_type"]), registry["column_name"] == agg["column_name"]], "left")
    inferred = (
        F.when(F.col("values").isNull(), "empty")
        .when(F.col("_int"), "integer")
        .when(F.col("_dec"), "decimal")
        .when(F.col("_json"), "json")
        .otherwise("string")
    )
    return out.select(
        registry["event_type"],
        registry["column_name"],
        inferred.alias("inferred"),
        F.coalesce("values", F.lit(0)).cast("bigint").alias("values"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def geo_validity(spark: SparkSession, root: str) -> DataFrame:
    """Classify carried coordinates per declared type that has lat and lng."""
    recs, catalog = records(spark, root), event_schemas(spark, root)
    recs = C.lookup_schema(recs, catalog).where(
        (F.col("match_rule") == C.RULE_EQUALS)
        & F.array_contains("declared", "lat")
        & F.array_contains("declared", "lng")
    )
    lat, lng = F.try_element_at("fields", F.lit("lat")), F.try_element_at("fields", F.lit("lng"))

    def missing(v):
        return v.isNull() | v.isin("", "null")

    def number(v):
        """A plain decimal; null if it is too large, and so out of range."""
        return v.try_cast("decimal(38,18)")

    status = (
        F.when(missing(lat) | missing(lng), "missing")
        .when(~lat.rlike(PLAIN_DECIMAL) | ~lng.rlike(PLAIN_DECIMAL), "unreadable")
        .when(
            number(lat).isNull() | number(lng).isNull() | (F.abs(number(lat)) > 90) | (F.abs(number(lng)) > 180),
            "out_of_range",
        )
        .when((number(lat) == 0) & (number(lng) == 0), "zero")
        .otherwise("ok")
    )
    return recs.groupBy("schema_name", status.alias("status")).agg(F.count(F.lit(1)).alias("records"))


def propose_catalog(spark: SparkSession, root: str, min_coverage: float = 0.05) -> DataFrame:
    """Field lists the stream supports per type, against what the catalog declares."""
    recs, catalog = records(spark, root), event_schemas(spark, root)
    msgs = first_deliveries(recs).where(F.col("event_type").isNotNull())
    totals = msgs.groupBy("event_type").agg(F.count(F.lit(1)).alias("_total"))
    keys = msgs.select("event_type", F.explode(F.map_keys("fields")).alias("field_name")).where(
        is_valid_key(F.col("field_name")) & (F.col("field_name") != TYPE_KEY)
    )
    carried = keys.groupBy("event_type", "field_name").agg(F.count(F.lit(1)).alias("_n"))
    declared = declared_fields(catalog).select("event_type", "field_name", F.lit(True).alias("declared"))
    present_declared = declared.join(totals.select("event_type"), "event_type", "left_semi")
    both = carried.join(present_declared, ["event_type", "field_name"], "full_outer").join(totals, "event_type")
    coverage = F.coalesce("_n", F.lit(0)) / F.col("_total")
    is_declared = F.coalesce("declared", F.lit(False))
    out = both.select("event_type", "field_name", coverage.alias("coverage"), is_declared.alias("declared"))
    action = F.when(F.col("coverage") < min_coverage, "review").when(F.col("declared"), "keep").otherwise("add")
    return out.where((F.col("coverage") >= min_coverage) | F.col("declared")).withColumn("action", action)


def parsed_times(recs: DataFrame) -> DataFrame:
    """Readable messages with their client time read as a timestamp."""
    ctime = F.try_element_at("fields", F.lit("ctime"))
    millis = ctime_millis(ctime)
    status = F.when(ctime.isNull() | (ctime == ""), "missing").when(millis.isNull(), "unreadable").otherwise("ok")
    return recs.withColumn("ctime_raw", ctime).withColumn("event_ts", F.timestamp_millis(millis)).withColumn("status", status)


def parse_ctime(spark: SparkSession, root: str) -> DataFrame:
    """Client time of each message as a UTC timestamp, with a readability flag."""
    out = parsed_times(records(spark, root))
    return out.select(
        *MESSAGE_KEY, "ctime_raw", "event_ts", "status", seconds_between(F.col("arrival_ts"), F.col("event_ts")).alias("skew_seconds")
    )


def event_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late events arrive after their client time, per label."""
    out = parsed_times(records(spark, root)).where(F.col("event_ts").isNotNull())
    late = out.select(
        P.evolving_label(F.col("event_type")).alias("label"),
        seconds_between(F.col("arrival_ts"), F.col("event_ts")).alias("lateness"),
    )
    agg = late.groupBy("label").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness") > 600, 1)).alias("late_10m"),
        F.count(F.when(F.col("lateness") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("lateness") < 0, 1)).alias("ahead"),
        F.max("lateness").alias("max_lateness"),
    )
    p99 = exact_quantile(late, ["label"], "lateness", 0.99).withColumnRenamed("lateness", "p99_lateness")
    return agg.join(p99, "label", "left")
