"""Finds credentials in texts and tells live-looking ones from copied examples.

Patterns find assignments, access keys and hexadecimal keys, and other long
tokens as candidates.  Every candidate's hash is counted over the whole corpus
by the distinct texts and owners that hold it: an example from a manual turns up
in different texts of many owners, a live credential in those of one.  Copies of
a text elsewhere say nothing about its credentials, so they do not count.
Candidate tokens that belong to one owner join the findings.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import written

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: pattern, group that holds the value, least length of the value.
#: Runs that are matched whole have their least length in the pattern.
KINDS = {
    "assign": (_ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "token": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: A value with fewer different characters is a placeholder; a short one needs half its length.
LEAST_VARIETY = 8
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _matches(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans (start, rank, end, value) of the leftmost matches that do not overlap, in code points."""
    take = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    # The text between matches and the matches themselves give every offset.
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), take(0).alias("whole"), take(group).alias("value"))
    start = lambda done, x: done["at"] + F.length(x["before"])
    end = lambda done, x: start(done, x) + F.coalesce(F.length(x["whole"]), F.lit(0))

    def step(done: Column, x: Column) -> Column:
        span = F.struct(start(done, x).alias("start"), F.lit(rank).alias("rank"), end(done, x).alias("end"), x["value"].alias("value"))
        spans = F.when(F.length(x["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end(done, x).alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per document: n_assign, n_access, n_hex, n_live, n_copied, base_spans and spans.

    ``base_spans`` lists pattern findings, ``spans`` also the other tokens that
    belong to one owner.  A value belongs to one owner if some owner has every
    different text that holds it, whoever else has copies of these texts.
    ``n_live`` counts the values of one owner, ``n_copied`` the others.  A null
    text is empty; null owners count as one owner.  Rows with equal ids and
    texts get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.concat(*(_matches(F.col("text"), k, *KINDS[kind]) for k, kind in enumerate(KINDS)))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    hashed = F.transform(F.array_sort(spans), lambda s: F.struct(s["start"], s["rank"], s["end"], F.sha2(s["value"], 256).alias("hash"), (F.size(F.array_distinct(F.split(s["value"], ""))) >= F.least(F.lit(LEAST_VARIETY), F.length(s["value"]) / 2)).alias("varied")))
    rows = written(rows.select("id", "owner", F.xxhash64("text").alias("body"), hashed.alias("found")), "candidates")

    each = rows.where(F.size("found") > 0).select("id", "body", "owner", F.explode("found").alias("s")).select("id", "body", "owner", "s.*")
    places = each.select("hash", "body", "owner").distinct()
    most = places.groupBy("hash", "owner").count().groupBy("hash").agg(F.max("count").alias("most"))
    texts = each.select("hash", "body").distinct().groupBy("hash").agg(F.count("*").alias("texts"))
    known = each.join(most.join(texts, "hash").select("hash", (F.col("most") == F.col("texts")).alias("owned")), "hash")
    live = F.col("owned") & F.col("varied")
    judged = known.groupBy("id", "body").agg(
        F.collect_set(F.when(live & (F.col("rank") >= len(BASE)), F.struct("start", "rank", "end"))).alias("more"),
        F.countDistinct(F.when(live, F.col("hash"))).alias("n_live"),
        F.countDistinct(F.when(~F.col("owned"), F.col("hash"))).alias("n_copied"),
    )
    base = F.transform(F.filter("found", lambda s: s["rank"] < len(BASE)), lambda s: F.struct(s["start"], s["rank"], s["end"]))
    rows = rows.select(F.col("id").alias("doc"), F.col("body").alias("of"), base.alias("base"))
    both = rows.join(judged, F.col("doc").eqNullSafe(F.col("id")) & (F.col("of") == F.col("body")), "left")
    outside = F.filter(F.coalesce("more", F.array().cast("array<struct<start:int,rank:int,end:int>>")), lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    count = lambda k: F.size(F.filter("base", lambda s: s["rank"] == k)).cast("long")
    return both.select(
        F.col("doc").alias(id_col), *(count(k).alias(f"n_{kind}") for k, kind in enumerate(BASE)),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        _joined(F.col("base")).alias("base_spans"), _joined(F.array_sort(F.concat("base", outside))).alias("spans"),
    )
