"""The evolving cleaner's column registry, stored beside the stream checkpoint.

Rows are kept in Parquet partitioned by the batch that added them.  The
state seen by batch ``b`` is every row committed by an earlier batch, so a
replay of ``b`` recomputes the same additions and overwrites its own
partition: positions never move and nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.evolve import REGISTRY_COLUMNS
from sluice.session import path_exists

REGISTRY_SCHEMA = "event_type string, column_name string, first_batch bigint, position int, commit_batch bigint"
SEED_BATCH = -1


class RegistryStore:
    """Append-only registry table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.root)

    def state_before(self, batch: int) -> DataFrame:
        """Registry rows committed by batches before ``batch``."""
        return self._table().where(F.col("commit_batch") < batch).select(*REGISTRY_COLUMNS)

    def current(self) -> DataFrame:
        return self._table().select(*REGISTRY_COLUMNS)

    def commit(self, batch: int, additions: DataFrame) -> None:
        """Store ``additions`` as batch ``batch``'s rows, replacing an earlier try."""
        rows = additions.select(*REGISTRY_COLUMNS).withColumn("commit_batch", F.lit(batch).cast("bigint"))
        (
            rows.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("commit_batch")
            .parquet(self.root)
        )

    def seed(self, state: DataFrame) -> None:
        """Load a stored registry as the state before the first batch."""
        self.commit(SEED_BATCH, state.select(*REGISTRY_COLUMNS).dropDuplicates(["event_type", "column_name"]))
