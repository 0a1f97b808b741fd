"""Lands each window of cleaned lines once: when the stream has passed its end.

Batches only stage their lines, by window and batch.  The first batch with a
message from after a window's end closes the window: it writes the window's text
folders from the lines staged so far and then lists them in the manifest, so a
reader of the manifest sees complete folders only.  Lines that come later go to
a folder of their own.  How far the stream has come is stored by batch, so after
a restart the same batches close the same windows, and a replay writes the same
files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.defaults import MESSAGE_KEY, WINDOW_SECONDS
from sluice.functions.time import window_start
from sluice.operators import conform as C
from sluice.session import path_exists, subfolders
from sluice.sinks import files

_STAGED = "topic string, kafka_partition int, kafka_offset bigint, label string, line string, window bigint, batch bigint"


def _write(rows: DataFrame, path: str, *by: str) -> None:
    rows.write.mode("overwrite").options(**files.DYNAMIC).partitionBy(*by).parquet(path)


def _stage(lines: DataFrame, root: str, batch: int) -> None:
    staged = lines.select(*MESSAGE_KEY, "label", "line", files.window_millis().alias("window"), F.lit(batch).cast("bigint").alias("batch"))
    _write(staged, f"{root}/staged", "window", "batch")


def _staged(spark: SparkSession, root: str, windows: list[int]) -> DataFrame:
    """Staged lines of some windows; only their folders are listed."""
    path = f"{root}/staged"
    return spark.read.schema(_STAGED).option("basePath", path).parquet(*(f"{path}/window={w}" for w in windows))


def _arrived_before(spark: SparkSession, root: str, batch: int) -> int | None:
    """The greatest arrival, in epoch milliseconds, of all batches before ``batch``."""
    path, previous = f"{root}/progress", f"{root}/progress/batch={batch - 1}"
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(previous) if path_exists(spark, previous) else spark.read.parquet(path).where(F.col("batch") < batch)
    return rows.agg(F.max("arrived")).first()[0]


def _close(spark: SparkSession, root: str, batch: int, after: int | None, upto: int, headers: DataFrame | None = None) -> None:
    """Write the windows that start after ``after`` and not after ``upto``, then list them."""
    staged = f"{root}/staged"
    found = [int(name.partition("=")[2]) for name in subfolders(spark, staged)] if path_exists(spark, staged) else []
    windows = [w for w in found if w <= upto and (after is None or w > after)]
    if not windows:
        return
    lines = _staged(spark, root, windows).where(F.col("batch") <= batch)
    files.land_text(lines.withColumn("window_start", F.timestamp_millis("window")), f"{root}/landed")
    listed = lines.groupBy("window", "label").agg(F.count("*").alias("records")).withColumn("close_batch", F.lit(batch).cast("bigint"))
    if headers is not None:
        listed = listed.join(headers, "label", "left")
    _write(listed, f"{root}/manifest", "close_batch")


def land_batch(lines: DataFrame, arrived: int | None, root: str, batch: int, seconds: int = WINDOW_SECONDS, headers: DataFrame | None = None) -> None:
    """Stage one batch's ``lines`` and land the windows that it closes.

    ``lines`` hold the message key, ``label``, ``window_start`` and ``line``;
    ``arrived`` is the greatest arrival of all the batch's messages in epoch
    milliseconds.  ``headers`` (label, file_header) name the columns of the files.
    """
    spark, length = lines.sparkSession, 1000 * seconds
    before = _arrived_before(spark, root, batch)
    now = max((a for a in (before, arrived) if a is not None), default=None)
    if now is None:
        return
    closed = None if before is None else before - length
    window = files.window_millis()
    _stage(lines if closed is None else lines.where(window > closed), root, batch)
    if closed is not None:
        late = lines.where(window <= closed)
        if not late.isEmpty():
            files.land_text(late, f"{root}/late", batch=batch)
    if closed is None or now - length > closed:
        _close(spark, root, batch, closed, now - length, headers)
    _write(spark.createDataFrame([(now, batch)], "arrived bigint, batch bigint"), f"{root}/progress", "batch")


def close_all(spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS, headers: DataFrame | None = None) -> None:
    """Land the windows that are still open, after the stream has stopped for good; what comes later is late."""
    if not path_exists(spark, f"{root}/progress"):
        return
    batch, arrived = spark.read.parquet(f"{root}/progress").agg(F.max("batch"), F.max("arrived")).first()
    upto = arrived // (1000 * seconds) * 1000 * seconds
    _close(spark, root, batch, arrived - 1000 * seconds, upto, headers)
    _write(spark.createDataFrame([(upto + 1000 * seconds, batch)], "arrived bigint, batch bigint"), f"{root}/progress", "batch")


def still_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records that no later catalog has released."""
    held = files.read_quarantine(spark, f"{root}/quarantine")
    if not path_exists(spark, f"{root}/staged"):
        return held
    released = spark.read.schema(_STAGED).parquet(f"{root}/staged").where("batch < 0").select(*MESSAGE_KEY)
    return held.join(released, MESSAGE_KEY, "left_anti")


def _merge(spark: SparkSession, root: str, release: int) -> None:
    """Write the closed windows anew that hold rows of a release, then record the release as merged."""
    staged = spark.read.schema(_STAGED).parquet(f"{root}/staged")
    touched = staged.where(F.col("batch") == release).select("window", "label").distinct()
    if path_exists(spark, f"{root}/manifest"):
        closed = spark.read.parquet(f"{root}/manifest").groupBy("window").agg(F.min("close_batch").alias("close_batch"))
        windows = [r.window for r in touched.join(closed, "window").select("window").distinct().collect()]
        if windows:
            lines = _staged(spark, root, windows).join(closed, "window").where("batch <= close_batch").join(touched, ["window", "label"], "left_semi")
            files.land_text(lines.withColumn("window_start", F.timestamp_millis("window")), f"{root}/landed")
    _write(spark.createDataFrame([(release,)], "release bigint").withColumn("n", F.lit(1)), f"{root}/merged", "release")


def release_quarantined(spark: SparkSession, root: str, catalog: DataFrame, seconds: int = WINDOW_SECONDS) -> int:
    """Move quarantined records that conform to ``catalog`` into the landed text; returns how many moved.

    Only the folders of their own labels and windows are written anew; records
    of open windows land when these close.  A message is released once, however
    often this runs, and a run that broke off is completed by the next one.
    """
    staged = f"{root}/staged"
    last = min(spark.read.schema(_STAGED).parquet(staged).agg(F.min("batch")).first()[0] or 0, 0) if path_exists(spark, staged) else 0
    if last < 0 and not path_exists(spark, f"{root}/merged/release={last}"):
        _merge(spark, root, last)
    held = files.distinct_quarantined(still_quarantined(spark, root))
    checked = C.with_fixed_rows(C.conform(C.lookup_schema(held, catalog))).where("conforming")
    lines = checked.select(*MESSAGE_KEY, "label", F.timestamp_millis("window").alias("window_start"), F.col("row_text").alias("line"))
    _stage(lines, root, last - 1)
    moved = spark.read.schema(_STAGED).parquet(staged).where(F.col("batch") == last - 1).count() if path_exists(spark, staged) else 0
    if moved:
        _merge(spark, root, last - 1)
    return moved
