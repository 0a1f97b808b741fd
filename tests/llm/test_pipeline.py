"""The corpus pipeline: every stage's decisions hold in what it passes on."""

from __future__ import annotations

import corpus_pipeline
from sluice.llm.leaks import find_leaks
from sluice.llm.mixture import mix_sources


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), name)
        counts.append(docs.count())
        assert docs.columns == columns
    good, once, clean, replaced = counts[1:]
    assert counts[0] > good > once >= clean == replaced > counts[0] / 2
    assert find_leaks(docs, spark.read.parquet(f"{sf001}/benchmark.parquet")).isEmpty()
    mixed = corpus_pipeline.mix_by_source(spark, docs, sf001)
    planned = {r.doc_id: r for r in mix_sources(docs).collect()}
    rows = mixed.collect()
    assert len(planned) == replaced and {r.doc_id for r in rows} == {i for i, r in planned.items() if r.taken}
    assert len(rows) < replaced and mixed.columns[: len(columns)] == columns
    assert all(r.text == planned[r.doc_id].text and 1 <= r.copies <= 3 and r.copies * r["size"] == planned[r.doc_id].taken for r in rows)


def test_odd_rows(spark, sf001, data_root):
    rows = [(1, None, None, None, 0), (1, None, None, None, 0), (None, "", "en", "a", 0), (3, "some words of text", "en", "a", 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() <= 4 and stage(spark, docs.limit(0), sf001).count() == 0


def test_rows_that_share_an_id_are_judged_singly(spark, sf001):
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    words = [f"word{k}" for k in range(60)]
    clean, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(7, clean), (7, passage), (None, other), (None, passage)], schema)
    assert {tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()} == {(7, clean), (None, other)}
    docs = spark.createDataFrame([(1, clean), (2, near), (2, other), (None, near), (None, passage), (None, passage)], schema)
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_similar(spark, docs, sf001).collect()) == sorted([clean, other, passage])


def test_columns_with_clashing_names_stay(spark, sf001):
    docs = spark.createDataFrame([(1, "some words of text", "en", "a", 18, "k", 1.0, "r")], "doc_id long, text string, lang string, source string, n_chars int, _key string, _score double, _replaced string")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert [r[:8] for r in stage(spark, docs, sf001).collect()] == docs.collect()
