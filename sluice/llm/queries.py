"""The corpus operators over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Every function takes the session and the folder, reads whole tables and
returns the operator's result in columns that are easy to compare and keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import importance, leaks, mixture, quality, ranking, repeats, search, secrets, similar, surrogates, tokens, urls

#: Longest rule wins; a rule holds for the host, its subdomains and all paths that begin like it.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Documents scoring below this are predicted to be of low quality.
GOOD_QUALITY = 0.3
#: Names the key of the surrogates; the same key gives the same surrogates again.
KEY_SETTING = "SURROGATE_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def surrogate_key() -> bytes:
    """The deployment's key from the environment, or a fixed one for trial runs."""
    return os.environ.get(KEY_SETTING, "trial").encode()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the least id among the documents it is linked with."""
    return similar.link_similar(_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, rule and verdict."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier, as a digest."""
    return repeats.digest(repeats.remove_repeats(_table(spark, folder, "documents")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of each document; its source stands for the owner."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live", "n_copied")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; every fifth one, by a checksum of its id, is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document by the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return tokens.count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), surrogate_key())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixture.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most relevant to the whole text of every fiftieth document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return search.search_top(docs, docs.where(F.col("doc_id") % 50 == 0))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document looks like the benchmark, and its rank among those drawn for that."""
    return importance.rank_by_importance(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the words of each benchmark item."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
