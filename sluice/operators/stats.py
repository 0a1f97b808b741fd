"""Exact and approximate statistics that stay bounded on skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.operators.joins import lookup_join
from sluice.session import materialize


def exact_quantile(df: DataFrame, group: list[str], value: str, p: float, bucket_width: float = 1.0) -> DataFrame:
    """Smallest value L per group with at least ``p`` of the group's values <= L.

    Exact, without sorting a whole group in one task: values are first
    counted per coarse bucket, the bucket holding the target rank is found
    from running bucket counts, and only that bucket's distinct values are
    ranked.  Work per task is bounded by the number of distinct buckets and
    values, not by the group's row count.
    """
    v = F.col(value)
    keyed = df.select(*group, v.alias("_v")).where(F.col("_v").isNotNull()).withColumn(
        "_b", F.floor(F.col("_v") / F.lit(bucket_width))
    )
    buckets = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(*group).orderBy("_b")
    whole = Window.partitionBy(*group)
    ranked = (
        buckets.withColumn("_cum", F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("_n").over(whole))
        .withColumn("_k", F.ceil(F.col("_total") * F.lit(p)).cast("bigint"))
        .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
        .select(*group, "_b", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_r"))
    )
    targets = materialize(
        ranked.select(*[F.col(g).alias(f"_t_{g}") for g in group], F.col("_b").alias("_t_b"), "_r"), "quantile-targets"
    )
    inside = lookup_join(keyed, targets, [*group, "_b"], [*[f"_t_{g}" for g in group], "_t_b"], how="inner")
    inside = inside.groupBy(*group, "_r", "_v").agg(F.count(F.lit(1)).alias("_m"))
    by_value = Window.partitionBy(*group).orderBy("_v")
    hit = inside.withColumn("_c", F.sum("_m").over(by_value.rowsBetween(Window.unboundedPreceding, 0))).where(
        (F.col("_c") >= F.col("_r")) & (F.col("_c") - F.col("_m") < F.col("_r"))
    )
    return hit.select(*group, F.col("_v").alias(value))
