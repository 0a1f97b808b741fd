"""Written intermediates and size-checked lookups shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import scratch_path

#: A lookup of at most this many rows of a few numbers may be copied to every task.
SMALL_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so a lost executor costs a read."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_field(schema: StructType, name: str, kind: str) -> StructType:
    """``schema`` with one more column; the given one stays as it is."""
    return StructType([*schema.fields, *StructType().add(name, kind).fields])


def free_prefix(df: DataFrame) -> str:
    """Underscores with which no column of ``df`` begins, for names of further columns."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the least node reachable over the links ``a``, ``b``.

    Every round takes the least label among a node's neighbours and then that
    label's own label, so chains shorten by half; labels are written each round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = written(both.where("a != b"), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("least"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "least").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("label").alias("next"))
        labels = written(step.join(jump, "step", "left").select("node", "old", F.least("step", F.coalesce("next", "step")).alias("label")), "labels")
        if labels.where("label != old").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
