"""The evolving cleaner's learned schemas: an append-only column list per type.

A type's columns are the valid keys its records carry.  Each column's
position is its rank by ``(first batch in which the type carried it, name in
character-code order)``, so the registry has a batch form that needs one
aggregation and one small window, and a stream form that appends each
batch's new keys after the known ones.  Both give the same positions.

Only distinct ``(type, key)`` pairs are shuffled; records never are, so a
type that carries a third of all records does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.defaults import CHANGE_MARKER, EVOLVING_SEPARATOR, TYPE_KEY
from sluice.functions.keys import is_valid_key
from sluice.functions.text import format_pairs, join_cells
from sluice.operators.joins import lookup_join
from sluice.operators.parse import evolving_label

REGISTRY_COLUMNS = ["event_type", "column_name", "first_batch", "position"]


def keyed_pairs(flat: DataFrame) -> DataFrame:
    """One row per record and key: ``event_type``, ``batch_id``, ``field_key``."""
    return flat.select("event_type", "batch_id", F.explode(F.map_keys("fields")).alias("field_key"))


def observed_keys(records: DataFrame) -> DataFrame:
    """Distinct keys per type and batch, with how many messages carried them."""
    return keyed_pairs(records).groupBy("event_type", "batch_id", "field_key").agg(F.count(F.lit(1)).alias("records"))


def first_seen(flat: DataFrame) -> DataFrame:
    """Least batch in which each type carried each valid key."""
    pairs = keyed_pairs(flat).where(is_valid_key(F.col("field_key")))
    return pairs.groupBy("event_type", F.col("field_key").alias("column_name")).agg(F.min("batch_id").alias("first_batch"))


def rank_columns(first: DataFrame, offset: DataFrame | None = None) -> DataFrame:
    """Position columns by (first_batch, name) within each type.

    ``offset`` (event_type, base) shifts a type's positions to follow
    columns it already has.  Also adds ``rank_in_batch``: the rank among the
    type's columns first seen in the same batch.
    """
    by_type = Window.partitionBy("event_type").orderBy("first_batch", "column_name")
    in_batch = Window.partitionBy("event_type", "first_batch").orderBy("column_name")
    ranked = first.withColumn("position", F.row_number().over(by_type)).withColumn(
        "rank_in_batch", F.row_number().over(in_batch)
    )
    if offset is not None:
        ranked = ranked.join(offset, ranked["event_type"].eqNullSafe(offset["_base_type"]), "left").withColumn(
            "position", (F.col("position") + F.coalesce(F.col("_base"), F.lit(0))).cast("int")
        ).drop("_base_type", "_base")
    return ranked


def learn_registry(flat: DataFrame) -> DataFrame:
    """Registry learned from an empty start: one row per (event_type, column_name)."""
    return rank_columns(first_seen(flat))


def stored_registry(state: DataFrame) -> DataFrame:
    """A stored registry with copies of a row collapsed."""
    return state.select(*REGISTRY_COLUMNS).dropDuplicates(["event_type", "column_name"])


def new_columns(flat: DataFrame, state: DataFrame) -> DataFrame:
    """Valid keys of each type not yet stored for it, with their first batch."""
    first = first_seen(flat)
    stored = stored_registry(state).select(F.col("event_type").alias("_st"), F.col("column_name").alias("_sc"))
    cond = first["event_type"].eqNullSafe(stored["_st"]) & (first["column_name"] == stored["_sc"])
    return first.join(stored, cond, "left_anti")


def resume_registry(flat: DataFrame, state: DataFrame) -> DataFrame:
    """Continue a stored registry: stored columns stay, new ones append in order."""
    stored = stored_registry(state)
    base = stored.groupBy(F.col("event_type").alias("_base_type")).agg(F.count(F.lit(1)).alias("_base"))
    added = rank_columns(new_columns(flat, state), base).select(*REGISTRY_COLUMNS)
    return stored.unionByName(added)


def schemas_by_type(registry: DataFrame) -> DataFrame:
    """One row per type with its columns as (position, column_name, first_batch) in order."""
    return registry.groupBy(F.col("event_type").alias("_schema_type")).agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "first_batch"))).alias("_schema")
    )


def columns_as_of(schema: Column, batch: Column) -> Column:
    """Names of the columns first seen at or before ``batch``, in position order."""
    return F.transform(F.filter(schema, lambda c: c["first_batch"] <= batch), lambda c: c["column_name"])


def file_headers(registry: DataFrame, sep: str = ",") -> DataFrame:
    """(label, file_header): the columns of each type's landed files, in order."""
    schemas = schemas_by_type(registry.where(F.col("column_name") != TYPE_KEY))
    return schemas.select(evolving_label(F.col("_schema_type")).alias("label"), F.array_join("_schema.column_name", sep).alias("file_header"))


def join_learned_schema(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach ``columns``: the record's type's schema as of its own batch.

    The per-type schema table has one row per type and is broadcast after a
    size check; untyped records match the untyped schema null-safely, and a
    type without valid keys gets an empty list.
    """
    joined = lookup_join(records, schemas_by_type(registry), ["event_type"], ["_schema_type"], null_safe=True)
    cols = F.coalesce(columns_as_of(F.col("_schema"), F.col("batch_id")), F.array().cast("array<string>"))
    return joined.withColumn("columns", cols).drop("_schema_type", "_schema")


def align(with_columns: DataFrame) -> DataFrame:
    """Add ``cells``: the record's value per column, '' when it lacks the key."""
    return with_columns.withColumn(
        "cells", F.transform("columns", lambda c: F.coalesce(F.try_element_at(F.col("fields"), c), F.lit("")))
    )


def drop_type_field(aligned: DataFrame, type_key: str = TYPE_KEY, sep: str = EVOLVING_SEPARATOR) -> DataFrame:
    """Add file columns and cells without the type key, the file row and the message."""
    pairs = F.zip_with("columns", "cells", lambda c, v: F.struct(c.alias("k"), v.alias("v")))
    file_pairs = F.filter(pairs, lambda p: p["k"] != F.lit(type_key))
    return (
        aligned.withColumn("file_columns", F.transform(file_pairs, lambda p: p["k"]))
        .withColumn("file_cells", F.transform(file_pairs, lambda p: p["v"]))
        .withColumn("row_text", join_cells(F.col("file_cells"), sep))
        .withColumn("message", format_pairs(F.col("columns"), F.col("cells"), sep))
    )


def schema_changes(registry: DataFrame, type_key: str = TYPE_KEY) -> DataFrame:
    """A change line per (batch, type) in which the type gained columns."""
    grew = registry.select("event_type", F.col("first_batch").alias("batch_id")).distinct()
    joined = grew.join(schemas_by_type(registry), grew["event_type"].eqNullSafe(F.col("_schema_type")))
    names = columns_as_of(F.col("_schema"), F.col("batch_id"))
    line = F.concat(
        evolving_label(F.col("event_type")), F.lit(CHANGE_MARKER), F.array_join(F.array_remove(names, type_key), ",")
    )
    return joined.select("batch_id", "event_type", line.alias("line"), F.size(names).alias("n_columns"))


def registry_at_batch(registry: DataFrame, batch: int, type_key: str = TYPE_KEY) -> DataFrame:
    """Each type's schema as it stood after ``batch``."""
    upto = registry.where(F.col("first_batch") <= batch)
    schemas = schemas_by_type(upto)
    names = F.transform("_schema", lambda c: c["column_name"])
    return schemas.select(
        F.col("_schema_type").alias("event_type"),
        evolving_label(F.col("_schema_type")).alias("label"),
        names.alias("columns"),
        F.array_join(F.array_remove(names, type_key), ",").alias("file_header"),
        F.size(names).alias("n_columns"),
    )


def registry_history(registry: DataFrame, first_records: DataFrame, batches: DataFrame, type_key: str = TYPE_KEY) -> DataFrame:
    """Each type's schema as of every batch since the type's first record.

    ``first_records`` has one row per type with the ``first`` batch that holds
    it; ``batches`` are all batches.  They are numbered without gaps, so a type
    names its batches by number instead of being compared with all of them.
    """
    numbered = batches.select("batch_id", F.row_number().over(Window.orderBy("batch_id")).alias("number"))
    last = numbered.agg(F.max("number").alias("last"))
    since = first_records.join(numbered, first_records["first"] == numbered["batch_id"]).select("event_type", "number")
    wanted = since.select("event_type", F.explode(F.sequence("number", F.lit(last.scalar()))).alias("number")).join(numbered, "number")
    joined = lookup_join(wanted, schemas_by_type(registry), ["event_type"], ["_schema_type"], null_safe=True)
    known = F.coalesce(columns_as_of(F.col("_schema"), F.col("batch_id")), F.array().cast("array<string>"))
    return joined.withColumn("columns", known).select(
        "event_type",
        "batch_id",
        evolving_label(F.col("event_type")).alias("label"),
        "columns",
        F.array_join(F.array_remove("columns", type_key), ",").alias("file_header"),
        F.size("columns").alias("n_columns"),
        F.coalesce(F.exists("_schema", lambda c: c["first_batch"] == F.col("batch_id")), F.lit(False)).alias("changed"),
    )


def split_landed_line(lines: DataFrame, registry: DataFrame, type_key: str = TYPE_KEY, sep: str = EVOLVING_SEPARATOR) -> DataFrame:
    """Name the cells of landed lines with the type's final file columns.

    A line shorter than the final schema was written under an earlier one,
    which is a prefix of it.  A line with more cells than columns had the
    separator inside a value and is returned whole with a null column.
    """
    file_schema = schemas_by_type(registry.where(F.col("column_name") != type_key)).select(
        evolving_label(F.col("_schema_type")).alias("_label"), F.transform("_schema", lambda c: c["column_name"]).alias("_names")
    )
    joined = lookup_join(lines, file_schema, ["label"], ["_label"])
    cells = F.split(F.col("line"), sep, -1)
    names = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    fits = F.size(cells) <= F.size(names)
    named = F.when(
        fits,
        F.zip_with(
            F.slice(names, 1, F.size(cells)), cells, lambda n, v: F.struct(n.alias("column_name"), v.alias("value"))
        ),
    ).otherwise(F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.col("line").alias("value"))))
    return joined.select("label", "window_start", "line", F.inline(named))

