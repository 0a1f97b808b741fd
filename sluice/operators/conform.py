"""The fixed cleaner's conformance: catalog lookup, drift, padding, split.

A record is matched to the declared schema whose event type equals its type
value exactly; a record without a type gets the ``absent`` schema and every
other type value the ``otherwise`` schema.  Declared fields the record lacks
are padded with ``'null'``, empty values become ``'null'``, and keys beyond
the declared ones are the record's drift.  A record lands only when it has no
drift and its type is known; everything else is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.defaults import FIXED_FILL, FIXED_SEPARATOR, TYPE_KEY
from sluice.functions.text import format_map_sorted, join_cells
from sluice.operators.joins import lookup_join

RULE_EQUALS = "equals"
RULE_ABSENT = "absent"
RULE_OTHERWISE = "otherwise"


def lookup_schema(records: DataFrame, catalog: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Attach ``schema_name``, ``match_rule``, ``declared``, ``required`` and ``known``.

    Two broadcast lookups, no shuffle of the records: first the exact type
    match, then the catalog's fallback row for records without a type
    (``absent``) or with an unlisted one (``otherwise``).
    """
    exact = catalog.where(F.col("match_rule") == RULE_EQUALS).select(
        F.col("event_type").alias("_cat_type"),
        F.col("schema_name").alias("_s1"),
        F.col("fields").alias("_f1"),
        F.col("required").alias("_r1"),
    )
    fallback = catalog.where(F.col("match_rule").isin(RULE_ABSENT, RULE_OTHERWISE)).select(
        F.col("match_rule").alias("_rule_c"),
        F.col("schema_name").alias("_s2"),
        F.col("fields").alias("_f2"),
        F.col("required").alias("_r2"),
    )
    j = lookup_join(records, exact, [type_col], ["_cat_type"])
    rule = (
        F.when(F.col("_s1").isNotNull(), F.lit(RULE_EQUALS))
        .when(F.col(type_col).isNull(), F.lit(RULE_ABSENT))
        .otherwise(F.lit(RULE_OTHERWISE))
    )
    j = j.withColumn("match_rule", rule)
    j = lookup_join(j, fallback, ["match_rule"], ["_rule_c"])
    empty = F.array().cast("array<string>")
    return (
        j.withColumn("schema_name", F.coalesce("_s1", "_s2"))
        .withColumn("declared", F.coalesce("_f1", "_f2", empty))
        .withColumn("required", F.coalesce("_r1", "_r2", empty))
        .withColumn("known", F.col("match_rule") != RULE_OTHERWISE)
        .drop("_cat_type", "_s1", "_f1", "_r1", "_rule_c", "_s2", "_f2", "_r2")
    )


def extra_keys(fields: Column, declared: Column, type_key: str = TYPE_KEY) -> Column:
    """Keys beyond the declared schema and the type key, sorted, no duplicates."""
    return F.sort_array(F.array_except(F.array_remove(F.map_keys(fields), type_key), declared))


def missing_keys(fields: Column, declared: Column) -> Column:
    """Declared fields the record lacks."""
    return F.array_except(declared, F.map_keys(fields))


def pad(fields: Column, declared: Column, fill: str = FIXED_FILL) -> Column:
    """The record plus every declared field it lacks, set to ``fill``."""
    missing = missing_keys(fields, declared)
    return F.map_concat(fields, F.map_from_arrays(missing, F.array_repeat(F.lit(fill), F.size(missing))))


def normalize_empty(fields: Column, fill: str = FIXED_FILL) -> Column:
    """Replace values that are exactly '' by ``fill``; nothing is trimmed."""
    return F.transform_values(fields, lambda k, v: F.when(v == "", F.lit(fill)).otherwise(v))


def count_empty(fields: Column) -> Column:
    return F.size(F.filter(F.map_values(fields), lambda v: v == ""))


def ordered_cells(fields: Column, type_key: str = TYPE_KEY) -> Column:
    """Values of all fields except the type key, ordered by field name."""
    entries = F.sort_array(F.map_entries(F.map_filter(fields, lambda k, v: k != F.lit(type_key))))
    return F.transform(entries, lambda e: e["value"])


def fixed_message(normalized: Column, label: Column, type_key: str = TYPE_KEY, sep: str = FIXED_SEPARATOR) -> Column:
    """Published text: every key with the type set to the label, name order."""
    with_label = F.map_concat(
        F.map_filter(normalized, lambda k, v: k != F.lit(type_key)), F.create_map(F.lit(type_key), label)
    )
    return format_map_sorted(with_label, sep)


def conform(with_schema: DataFrame, type_key: str = TYPE_KEY, fill: str = FIXED_FILL) -> DataFrame:
    """Add ``extra``, ``padded``, ``normalized``, ``conforming`` and ``side``."""
    fields, declared = F.col("fields"), F.col("declared")
    return (
        with_schema.withColumn("extra", extra_keys(fields, declared, type_key))
        .withColumn("padded", pad(fields, declared, fill))
        .withColumn("normalized", normalize_empty(F.col("padded"), fill))
        .withColumn("conforming", (F.size("extra") == 0) & F.col("known"))
        .withColumn("side", F.when(F.col("conforming"), F.lit("good")).otherwise(F.lit("quarantine")))
    )


def with_fixed_rows(conformed: DataFrame, type_key: str = TYPE_KEY, sep: str = FIXED_SEPARATOR) -> DataFrame:
    """Add ``cells`` and ``row_text``: the positional row of a record."""
    return conformed.withColumn("cells", ordered_cells(F.col("normalized"), type_key)).withColumn(
        "row_text", join_cells(F.col("cells"), sep)
    )


def case_clashes(names: list[str]) -> list[list[str]]:
    """Groups of names that are equal when letter case is ignored."""
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(n.lower(), []).append(n)
    return [sorted(g) for g in groups.values() if len(g) > 1]


def typed_table(conforming: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """One named string column per declared field, from ``normalized``.

    Names equal ignoring case cannot both be table columns, so they are
    refused with an error that lists them.
    """
    clashes = case_clashes(fields)
    if clashes:
        raise ValueError(f"declared fields clash ignoring case: {clashes}")
    return conforming.select(*keep, *[F.element_at("normalized", F.lit(f)).alias(f) for f in fields])
