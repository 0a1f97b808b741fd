"""Parsed messages as a written table: the input of every report and job.

Each raw line is parsed and flattened once and written as Parquet below the
cluster's checkpoint folder.  Reports read that table, so filters on parsed
columns reach the Parquet scan, and a lost executor costs a re-read instead of a
re-parse.  Within one session a later call parses only files that were added
since; if a file was replaced or removed, all are parsed anew.

Copies of a message are found from the message keys alone: raw lines are not
sorted, as only the few repeated keys are looked up for them.  Parsing is the
costly step, so lines of a table that is read in fewer parts than there are cores
are first dealt evenly to all tasks.  Any other table is parsed where it is read,
without a shuffle of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.defaults import MESSAGE_KEY
from sluice.operators import parse as P
from sluice.operators.joins import lookup_join
from sluice.session import materialize, path_exists, scratch_path
from sluice.sources.tables import ad_logs, read_files, table_files

#: Per application and folder: the state of the input files, and the folder with their list and parsed rows.
_WRITTEN: dict[tuple, tuple[tuple, str]] = {}
#: More new files than that are not listed one by one; all are parsed anew.
MOST_NEW_FILES = 10_000
_OTHER_KEY = [f"_{c}" for c in MESSAGE_KEY]


def _parsed(distinct: DataFrame) -> DataFrame:
    parsed = P.flatten_args(P.parse_logs(distinct))
    return parsed.withColumn("event_type", P.event_type(F.col("fields")))


def _spread(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """``lines`` of the table ``raw``, evenly over tasks if its parts would leave cores idle."""
    idle = raw.rdd.getNumPartitions() < raw.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(*MESSAGE_KEY) if idle else lines


def _without_repeats(parsed: DataFrame) -> DataFrame:
    """``args`` only where ``fields`` lacks some of it, so that most arguments are written once."""
    shared = F.arrays_overlap(F.map_keys("outer"), F.map_keys("args"))
    return parsed.withColumn("args", F.when(shared, F.col("args")))


def _written_rows(spark: SparkSession, path: str) -> DataFrame:
    """Parsed messages as written below ``path``, with all their ``args``."""
    rows = spark.read.parquet(f"{path}/rows")
    inner = F.map_filter("fields", lambda k, v: ~F.array_contains(F.map_keys("outer"), k))
    return rows.withColumn("args", F.coalesce("args", inner))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Distinct messages with reason, outer, args, fields and event_type."""
    return _parsed(P.distinct_messages(raw))


def single_copies(raw: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per message of a table read from Parquet files, without those that ``known`` already has."""
    columns = raw.columns
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = raw.select("*", place.alias("_place"))
    renamed = [F.col(c).alias(k) for c, k in zip(MESSAGE_KEY, _OTHER_KEY)]
    repeated = placed.groupBy(*renamed).agg(F.min("_place").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies")
    found = lookup_join(placed, materialize(repeated, "repeated"), MESSAGE_KEY, _OTHER_KEY, null_safe=True)
    found = found.where(F.col("_first").isNull() | (F.col("_first") == F.col("_place"))).select(*columns)
    if known is None:
        return found
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(MESSAGE_KEY, _OTHER_KEY)]
    seen = known.select(*renamed).join(raw.select(*MESSAGE_KEY).distinct(), same, "left_semi")
    return lookup_join(found, materialize(seen, "seen"), MESSAGE_KEY, _OTHER_KEY, "left_anti", null_safe=True)


def messages(spark: SparkSession, root: str) -> DataFrame:
    """All distinct messages of ``<root>/ad_logs``, rejected ones included, parsed."""
    name, files = (spark.sparkContext.applicationId, root), table_files(spark, root, "ad_logs")
    state = tuple(files.agg(F.coalesce(F.bit_xor("file"), F.lit(0)), F.count("file")).first())
    before, path = _WRITTEN.get(name, (None, ""))
    if before == state and path_exists(spark, path):
        return _written_rows(spark, path)
    raw, known = ad_logs(spark, root), None
    if before is not None and path_exists(spark, path):
        listed = spark.read.parquet(f"{path}/files")
        added = files.join(listed, "file", "left_anti")
        if listed.join(files, "file", "left_anti").isEmpty() and added.count() <= MOST_NEW_FILES:
            raw, known, files = read_files(raw, [r.path for r in added.collect()], root, "ad_logs"), spark.read.parquet(f"{path}/rows"), added
    if known is None:
        path = scratch_path(spark, "messages")
    rows = _without_repeats(_parsed(_spread(single_copies(raw, known), raw)))
    files = materialize(files.select("file"), "files")
    rows.write.mode("append").parquet(f"{path}/rows")
    files.write.mode("append").parquet(f"{path}/files")
    _WRITTEN[name] = state, path
    return _written_rows(spark, path)


def records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readable messages, parsed and flattened."""
    return messages(spark, root).where(F.col("reason").isNull())
