"""Rules against a plain reading of them, and the trees on addresses that the test makes up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sluice.llm.urls import UrlFilter, host_and_path, judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x=/#y", "http://a.org", "http://norg/x", "x://É.com/de/?a=1&b=2", "http://a.com/de/" + "9" * 50_000]
    pages = pages.union(spark.createDataFrame([(-i - 1, u) for i, u in enumerate(odd)], "page_id long, url string")).withColumn("verdict", F.lit("clash"))
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id])
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_trees_learn(spark):
    rng = random.Random(1)
    make = lambda bad: f"http://{'x' * rng.randint(3, 9)}{'-win-' + str(rng.randrange(10**6)) if bad else ''}.net/{'a/' * rng.randint(0, 3)}{'?p=1&q=2' if bad else ''}"
    rows = [(make(k % 3 == 0), int(k % 3 == 0)) for k in range(900)]
    frame = spark.createDataFrame(rows, "url string, label int")
    host, path = host_and_path(F.col("url"))
    scored = UrlFilter(frame.limit(600)).score(frame.select("url", "label", host.alias("host"), path.alias("path")))
    assert scored.where("blocked = label").count() > 880
