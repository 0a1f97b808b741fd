"""Parse raw log lines into string maps, reject what cannot be read, flatten.

A raw message carries one JSON object with outer fields (``ctime``, ``ip``)
and a nested container object (``uri_args``) with the request arguments.
Parsing keeps every value's written text: strings unescaped, numbers with
their digits, nested objects and arrays as compact JSON.  Messages that are
not one JSON object, lack the container, or hold a JSON null get a reason
instead of maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.defaults import (
    CONTAINER_KEY,
    EVOLVING_MISSING_LABEL,
    FIXED_MISSING_LABEL,
    MESSAGE_KEY,
    REASON_MALFORMED,
    REASON_MISSING_ARGS,
    REASON_NULL_VALUE,
    TYPE_KEY,
)
from sluice.functions.json import (
    NUMBER_MARK,
    STRICT,
    has_nested_values,
    has_null_value,
    last_wins,
    parse_as_element,
    parse_as_member,
    quote_bare_numbers,
    restore_nested,
    single_object,
    unmark_numbers,
)

MAP_OF_TEXT = "map<string,string>"


def _container_schema(container: str) -> str:
    return f"struct<`{container}`: {MAP_OF_TEXT}>"


def parse_logs(raw: DataFrame, container: str = CONTAINER_KEY, value_col: str = "value") -> DataFrame:
    """Add ``reason``, ``outer`` and ``args`` to every raw message.

    ``reason`` is null for a readable message, else ``malformed_json``,
    ``missing_args`` or ``null_value`` (the first that applies).  ``outer``
    holds the top-level entries except the container, ``args`` the container's
    entries; both are null for rejected messages.  All rows are kept, copies
    included, so the caller decides where to deduplicate.
    """
    value = F.col(value_col)
    # Marks tell numbers inside nested values from strings; other lines need none.
    nested = has_nested_values(value)
    marked = F.coalesce(nested & ~value.contains(NUMBER_MARK), F.lit(False))
    quoted = F.when(marked, quote_bare_numbers(value)).otherwise(quote_bare_numbers(value, mark=False))
    df = (
        raw.withColumn("_nested", nested)
        .withColumn("_marked", marked)
        .withColumn("_q", quoted)
        .withColumn("_member", parse_as_member(F.col("_q")))
        .withColumn("_element", parse_as_element(F.col("_q"), container))
        .withColumn("_outer_all", F.try_element_at(F.col("_member"), F.lit("x")))
        .withColumn("_args_all", F.try_element_at(F.col("_element"), F.lit(1))[container])
    )
    outer_all, args_all = F.col("_outer_all"), F.col("_args_all")
    # A JSON null is always written as the text null, so a line without that
    # text needs no scan of its values.
    may_hold_null = value.contains("null")
    reason = (
        F.when(value.isNull() | outer_all.isNull(), F.lit(REASON_MALFORMED))
        .when(~single_object(F.col("_member"), F.col("_element")), F.lit(REASON_MALFORMED))
        .when(~F.array_contains(F.map_keys(outer_all), container) | args_all.isNull(), F.lit(REASON_MISSING_ARGS))
        .when(may_hold_null & (has_null_value(outer_all) | has_null_value(args_all)), F.lit(REASON_NULL_VALUE))
    )
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    df = df.withColumn("_outer_last", F.map_filter(last_wins(outer_all), lambda k, v: k != F.lit(container)))
    df = df.withColumn("_args_last", last_wins(args_all))
    outer_plain = last_wins(F.from_json(value, MAP_OF_TEXT, STRICT))
    args_plain = last_wins(F.from_json(value, _container_schema(container), STRICT)[container])
    marked = F.col("_marked")
    # Only a line in which some number was quoted carries the mark.
    has_marks = F.col("_q").contains(NUMBER_MARK)

    def restore(quoted_map: Column, plain_map: Column) -> Column:
        return (
            F.when(marked & has_marks, unmark_numbers(quoted_map))
            .when(marked | ~F.col("_nested"), quoted_map)
            .otherwise(restore_nested(quoted_map, plain_map))
        )

    df = df.withColumn("outer", F.when(ok, restore(F.col("_outer_last"), outer_plain))).withColumn(
        "args", F.when(ok, restore(F.col("_args_last"), args_plain))
    )
    return df.drop("_member", "_element", "_outer_all", "_args_all", "_outer_last", "_args_last", "_nested", "_marked", "_q")


def merge_levels(outer: Column, args: Column) -> Column:
    """One flat map of both levels; the outer value wins on a shared key."""
    inner_only = F.map_filter(args, lambda k, v: ~F.array_contains(F.map_keys(outer), k))
    shared = F.arrays_overlap(F.map_keys(args), F.map_keys(outer))
    return F.map_concat(F.when(shared, inner_only).otherwise(args), outer)


def flatten_args(parsed: DataFrame) -> DataFrame:
    """Add ``fields``: the outer entries and the container entries in one map."""
    return parsed.withColumn("fields", F.when(F.col("reason").isNull(), merge_levels(F.col("outer"), F.col("args"))))


def event_type(fields: Column, type_key: str = TYPE_KEY) -> Column:
    """The raw type value as written; null when the record has no type key."""
    return F.try_element_at(fields, F.lit(type_key))


def fixed_label(event_type_col: Column) -> Column:
    """Label of the fixed cleaner: the type, or 'null' when absent or empty."""
    return F.when(event_type_col.isNull() | (event_type_col == ""), F.lit(FIXED_MISSING_LABEL)).otherwise(event_type_col)


def evolving_label(event_type_col: Column) -> Column:
    """Label of the evolving cleaner: the type, or 'NoType' when absent."""
    return F.coalesce(event_type_col, F.lit(EVOLVING_MISSING_LABEL))


def distinct_messages(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per Kafka record; rows equal in topic, partition and offset are copies."""
    return df.dropDuplicates(key or MESSAGE_KEY)


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per collector message: of a producer's retries, the one that arrived first.

    A message without an id has no retries that could be told from it.
    """
    nameless = F.when(F.col("log_id").isNull(), F.struct(*MESSAGE_KEY))
    order = Window.partitionBy("log_id", nameless).orderBy("arrival_ts", *MESSAGE_KEY)
    return df.withColumn("_delivery", F.row_number().over(order)).where("_delivery = 1").drop("_delivery")


def flattened_records(raw: DataFrame, container: str = CONTAINER_KEY, type_key: str = TYPE_KEY) -> DataFrame:
    """Readable messages with ``fields`` and raw ``event_type``, copies included."""
    flat = flatten_args(parse_logs(raw, container)).where(F.col("reason").isNull())
    return flat.withColumn("event_type", event_type(F.col("fields"), type_key))


def records(raw: DataFrame, container: str = CONTAINER_KEY, type_key: str = TYPE_KEY) -> DataFrame:
    """Distinct readable messages with ``fields`` and ``event_type``."""
    return distinct_messages(flattened_records(raw, container, type_key))


def tag_event_type(flat: DataFrame, type_key: str = TYPE_KEY) -> DataFrame:
    """Add ``event_type`` and the two display labels."""
    et = event_type(F.col("fields"), type_key)
    return (
        flat.withColumn("event_type", et)
        .withColumn("fixed_label", fixed_label(F.col("event_type")))
        .withColumn("evolving_label", evolving_label(F.col("event_type")))
    )


def reject_malformed(raw: DataFrame, container: str = CONTAINER_KEY) -> DataFrame:
    """Distinct messages that cannot be parsed, with the reason and raw line."""
    parsed = parse_logs(raw, container).where(F.col("reason").isNotNull())
    return distinct_messages(parsed).select(
        *MESSAGE_KEY, "log_id", "reason", F.col("value").alias("raw"), "arrival_ts", "batch_id"
    )


def conflicting_fields(parsed: DataFrame) -> DataFrame:
    """Keys given at both levels with different values: outer kept, inner dropped.

    ``parsed`` holds readable messages with their ``outer`` and ``args`` maps.
    """
    shared = parsed.select(
        *MESSAGE_KEY,
        F.explode(
            F.map_filter(
                F.col("outer"),
                lambda k, v: F.array_contains(F.map_keys(F.col("args")), k) & (v != F.element_at(F.col("args"), k)),
            )
        ).alias("field_key", "outer_value"),
        "args",
    )
    return shared.select(*MESSAGE_KEY, "field_key", "outer_value", F.element_at("args", F.col("field_key")).alias("inner_value"))
