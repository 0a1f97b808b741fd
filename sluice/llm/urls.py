"""Judges page addresses by rules, and by boosted trees where no rule fits.

The trees see lexical features only: lengths, depth, share of digits, entropy,
parameter counts, and how often labelled addresses with the same host ending
were blocked.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import written

#: At most this many labelled addresses are learned from, chosen by a hash.
TRAINING_ROWS = 50_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "last_rate", "site_rate"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule, written as host and path, that fits the host or a parent of it, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, under = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + under)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _lexical(rows: DataFrame) -> DataFrame:
    """``rows`` with features of ``url``, ``host`` and ``path``, and the host's last part and last two parts."""
    url, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    share = lambda c: (n - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern))
    return rows.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "depth": count(F.col("path"), "/[^/]"), "digits": count(url, "[0-9]") / n,
        "entropy": entropy, "parameters": count(url, "[?&][^&#=]+="), "labels": count(F.col("host"), r"\."), "hyphens": count(F.col("host"), "-"),
        "last": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -2),
    })


def _rates(labelled: DataFrame, part: str) -> DataFrame:
    """How often labelled addresses with this host ending were blocked, drawn towards one half."""
    return labelled.groupBy(part).agg(((F.sum("label") + 5) / (F.count("label") + 10)).alias(f"{part}_rate"))


class UrlFilter:
    """Boosted trees learned from labelled addresses."""

    def __init__(self, labelled: DataFrame, rows: int = TRAINING_ROWS):
        """``labelled`` has ``url`` and ``label``, 1 for blocked.  If either label is missing, every address is as likely as not."""
        host, path = host_and_path(F.col("url"))
        known = labelled.where(F.col("label").isin(0, 1)).select("url", host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("label"))
        known = _lexical(known)
        self.rates = [written(_rates(known, part), "rates") for part in ("last", "site")]
        sample = written(self._vectors(known).orderBy(F.xxhash64("url"), "url").limit(rows).select("features", "label"), "labelled")
        self.model = None
        if sample.select("label").distinct().count() == 2:
            self.model = GBTClassifier(maxIter=12, maxDepth=4, seed=5, checkpointInterval=-1).fit(sample)

    def _vectors(self, rows: DataFrame) -> DataFrame:
        joined = reduce(lambda df, rate: df.join(rate, rate.columns[0], "left"), self.rates, rows).fillna(0.5, ["last_rate", "site_rate"])
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(joined)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows``, with ``url``, ``host`` and ``path``, and the trees' label ``blocked``."""
        if self.model is None:
            return rows.withColumn("blocked", F.lit(0.0))
        scored = self.model.setPredictionCol("blocked").transform(self._vectors(_lexical(rows)))
        return scored.select(*rows.columns, "blocked")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row; where no rule fits, trees learned from the ruled addresses decide.

    A null address has an empty host and path, and the trees judge it too.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = written(rows.select("*", rule.alias("rule"), verdict.alias("ruled")), "ruled")
    labelled = rows.where("rule is not null").select("url", (F.col("ruled") == "block").cast("int").alias("label"))
    scored = UrlFilter(labelled).score(rows)
    decided = F.coalesce("ruled", F.when(F.col("blocked") > 0, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", decided.alias("verdict"))
