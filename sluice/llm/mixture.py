"""Mixes overlapping sources to target weights by a min-cost flow.

Documents are summed up by the set of sources that they belong to.  A small
network then sends tokens from these sums to the sources' targets; reading a
document again costs more each time, so repeats are spread as evenly as the
targets allow.  The resulting rate of every sum becomes whole copies of its
documents plus one more copy for a seeded choice of them.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import free_prefix, written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a group are dealt into so many parts by a seeded hash, so no task orders a whole group.
PARTS = 4096


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], repeats: int = 3) -> dict[str | None, float]:
    """Each source's part of all tokens by weight; none above ``repeats`` times its size, the excess is shared again."""
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), dict.fromkeys(sizes, 0.0)
    while open_sources and (total := sum(weights[s] for s in open_sources)) > 0:
        full = {s for s in open_sources if left * weights[s] / total >= repeats * sizes[s]}
        for source in full or open_sources:
            targets[source] = float(repeats * sizes[source]) if full else left * weights[source] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_tokens(groups: dict[str, tuple[list[str | None], int]], targets: dict[str | None, float], repeats: int = 3) -> dict[str, float]:
    """Tokens to take from each group of documents, at least total cost of repetition.

    ``groups`` maps a name to its sources and size.  The k-th reading of a
    token costs k - 1.  Flow goes along cheapest paths, which may take back
    earlier flow, until no target can get more.
    """
    sent, taken = defaultdict(float), defaultdict(float)
    holders = defaultdict(list)
    for name, (sources, _) in groups.items():
        for source in sources:
            holders[source].append(name)
    slack = 1e-9 * (1 + sum(targets.values()))
    for goal in targets:
        need = targets[goal]
        while need > slack:
            # Cheapest way back from the goal: a group with room, or one that another source can give up.
            cost, back, frontier = {goal: 0}, {}, [goal]
            best = None
            while frontier:
                source = frontier.pop(0)
                for name in holders[source]:
                    size = groups[name][1]
                    room = repeats * size - taken[name]
                    if room > slack:
                        reading = int(taken[name] / size + 1e-9)
                        if best is None or reading < best[0]:
                            best = (reading, name, source)
                    for other in groups[name][0]:
                        if other not in cost and sent[name, other] > slack:
                            cost[other], back[other] = cost[source] + 1, (name, source)
                            frontier.append(other)
            if best is None:
                break
            reading, name, source = best
            amount = min(need, (reading + 1) * groups[name][1] - taken[name])
            at = source
            while at != goal:
                via, before = back[at]
                amount = min(amount, sent[via, at])
                at = before
            taken[name] += amount
            sent[name, source] += amount
            at = source
            while at != goal:
                via, before = back[at]
                sent[via, at] -= amount
                sent[via, before] += amount
                at = before
            need -= amount
    return {name: taken[name] for name in groups}


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", repeats: int = 3, seed: int = 17
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` in words; columns that already have these names are replaced.

    ``source_col`` holds one source or an array of them; a document of several
    sources shows the sums of their sizes and targets.  Without ``weights`` the
    sources, in code point order with null last, weigh 1, 2, 3, 1, 2, 3 and so
    on.  ``taken`` is a whole number of copies, at most ``repeats``, times the
    size.  Blank and null texts have size 0 and are never taken.  One row per
    set of sources comes to the driver, never one per document.
    """
    listed = docs.schema[source_col].dataType.typeName() == "array"
    sources = F.array_sort(F.array_distinct(source_col)) if listed else F.array(F.col(source_col).cast("string"))
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), id_col)
    part = F.shiftrightunsigned(draw, 64 - (PARTS.bit_length() - 1))
    # The number tells repeated rows apart; it is written, so it stays the same in every later read.
    place = F.struct(part.alias("part"), draw.alias("draw"), size.alias("size"), F.monotonically_increasing_id().alias("number"))
    sources = F.coalesce(sources, F.array(F.lit(None).cast("string")))
    own = free_prefix(docs)
    kept = written(docs.withColumns({f"{own}sources": sources, f"{own}key": F.to_json(sources), f"{own}place": place}).drop("size", "source_size", "target", "taken"), "sizes")
    rows = kept.select(F.col(f"{own}key").alias("key"), F.col(f"{own}sources").alias("sources"), F.col(f"{own}place").alias("place"), f"{own}place.part", f"{own}place.size")

    found = rows.groupBy("key").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    groups = {r.key: (r.sources, r["size"]) for r in found}
    sizes: dict[str | None, int] = defaultdict(int)
    for members, total in groups.values():
        for source in members:
            sizes[source] += total
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    sizes = {s: sizes[s] for s in names}
    weights = weights or {s: 1 + k % 3 for k, s in enumerate(names)}
    everything = sum(total for _, total in groups.values())
    targets = share_targets(sizes, {s: weights.get(s, 0) for s in names}, repeats)
    scale = min(1.0, everything / sum(targets.values())) if sum(targets.values()) else 0.0
    targets = {s: t * scale for s, t in targets.items()}
    taken = route_tokens(groups, targets, repeats)

    plan = [(key, sum(sizes[s] for s in members), float(sum(targets[s] for s in members)), *divmod(taken[key], total or 1)) for key, (members, total) in groups.items()]
    plan = docs.sparkSession.createDataFrame([(k, a, t, int(c), float(e)) for k, a, t, c, e in plan], "key string, source_size long, target double, copies long, extra double")
    sums = rows.groupBy("key", "part").agg(F.sum("size").alias("here"))
    before = sums.select("key", "part", (F.sum("here").over(Window.partitionBy("key").orderBy("part")) - F.col("here")).alias("before"))
    order = Window.partitionBy("key", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("key", "part", "size", "place").withColumn("upto", F.sum("size").over(order)).join(before, ["key", "part"]).join(F.broadcast(plan), "key")
    # Middles grow with the place, so the last place with one more copy decides for all: texts stay where they are.
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    last = placed.where((middle <= F.col("extra")) & (F.col("copies") < repeats)).groupBy("key").agg(F.max("place").alias("_last"))
    plan = plan.join(last, "key", "left").select(F.col("key").alias(f"{own}key"), "source_size", "target", F.col("copies").alias(f"{own}copies"), F.col("_last").alias(f"{own}last"))
    copies = F.col(f"{own}copies") + F.coalesce(F.col(f"{own}place") <= F.col(f"{own}last"), F.lit(False)).cast("long")
    size = F.col(f"{own}place.size")
    columns = [c for c in kept.columns if not c.startswith(own)]
    return kept.join(F.broadcast(plan), f"{own}key").select(*columns, size.alias("size"), "source_size", "target", (copies * size).alias("taken"))
