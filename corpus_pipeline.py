"""Prepares a corpus for training: documents of good quality, each once, without benchmark passages and personal data, mixed by source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import leaks, mixture, quality, queries, similar, surrogates
from sluice.llm.tables import free_prefix, written


def _key() -> Column:
    """Tells different texts apart that share an id or have none; keys with an id are less than those without."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("body"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, learned from all labels, rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = f"{free_prefix(docs)}score"
    return quality.score_quality(docs, model, score_col=score).where(F.col(score) >= queries.GOOD_QUALITY).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of every group of near duplicates; a document without an id stays if its group has none with one."""
    key = f"{free_prefix(docs)}key"
    keyed = docs.withColumn(key, _key())
    first = similar.link_similar(keyed, id_col=key).where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(first, key, "left_semi").drop(key).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    key = f"{free_prefix(docs)}key"
    keyed = docs.withColumn(key, _key())
    found = leaks.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key)
    leaked = written(found.select(key).distinct(), "leaked")
    return keyed.join(leaked, key, "left_anti").drop(key)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates of the same format."""
    count = f"{free_prefix(docs)}replaced"
    replaced = surrogates.replace_personal_data(docs, queries.surrogate_key(), count_col=count).drop(count)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the training mix takes; ``copies`` says how often each is to be read and replaces a column of that name."""
    return mixture.mix_sources(docs).where("taken > 0").withColumn("copies", (F.col("taken") / F.col("size")).cast("int"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
