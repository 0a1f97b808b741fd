"""Targets, flow and the seeded choice of documents."""

from __future__ import annotations

import itertools
import random

from sluice.llm.mixture import mix_sources, route_tokens, share_targets


def test_targets_are_capped_and_shared_again():
    assert share_targets({"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}) == {"a": 75, "b": 75, "c": 150}
    got = share_targets({"a": 10, "b": 290, "c": 0}, {"a": 2, "b": 1, "c": 3})
    assert got == {"a": 30, "b": 270, "c": 0}
    assert share_targets({}, {}) == {}


def test_flow_gives_way_for_sources_without_other_documents():
    groups = {"ab": (["a", "b"], 100), "a": (["a"], 100)}
    assert route_tokens(groups, {"a": 100.0, "b": 100.0}) == {"ab": 100, "a": 100}
    assert route_tokens(groups, {"b": 100.0, "a": 100.0}) == {"ab": 100, "a": 100}
    assert route_tokens(groups, {"b": 900.0, "a": 0.0}) == {"ab": 300, "a": 0}


def cheapest(groups, targets):
    """(most tokens, least cost) over all ways to take whole tokens, by trying them all."""
    subsets = [set(s) for n in range(len(targets) + 1) for s in itertools.combinations(targets, n)]
    cost = lambda taken, size: sum(k // size for k in range(taken))
    best = (0, 0)
    for taken in itertools.product(*(range(3 * size + 1) for _, size in groups.values())):
        own = list(zip(taken, groups.values()))
        # Tokens fit if no set of sources must hold more than its targets.
        if all(sum(t for t, (sources, _) in own if set(sources) <= some) <= sum(targets[s] for s in some) for some in subsets):
            best = min(best, (-sum(taken), sum(cost(t, size) for t, (_, size) in own)))
    return -best[0], best[1]


def test_flow_has_least_cost():
    rng = random.Random(11)
    for _ in range(150):
        groups = {k: (rng.sample("abc", rng.randint(1, 3)), rng.randint(1, 3)) for k in range(rng.randint(1, 4))}
        targets = {s: rng.randint(0, 8) for s in "abc"}
        taken = route_tokens(groups, {s: float(t) for s, t in targets.items()})
        cost = sum(sum(max(0.0, taken[k] - n * size) for n in (1, 2)) for k, (_, size) in groups.items())
        most, least = cheapest(groups, targets)
        assert abs(sum(taken.values()) - most) < 1e-6 and abs(cost - least) < 1e-6


def test_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["hot"] * 8 + ["b", "c", None, "é"])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and got and sorted(got) == sorted(mix_sources(docs.repartition(3)).collect())
    by_source = {}
    of = {i: source for i, _, source in rows}
    for r in got:
        assert r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        total = by_source.setdefault(of[r.doc_id], [0, 0, r.target, r.source_size])
        total[0] += r.taken
        total[1] += r["size"]
    assert all(abs(taken - target) <= 60 and size == source for taken, size, target, source in by_source.values())
    assert abs(sum(t[2] for t in by_source.values()) - sum(t[1] for t in by_source.values())) < 1e-3


def test_overlapping_sources_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", ["x", "y"]), (1, "a b", ["y", "x"]), (None, None, None), (3, "", []), (4, "c d e", ["y"])], "doc_id long, text string, source array<string>")
    rows = mix_sources(docs).collect()
    assert len(rows) == 5 and sum(r.taken for r in rows) <= 9
    assert mix_sources(docs.limit(0)).count() == 0


def test_documents_keep_their_columns_and_repeated_rows_are_dealt_singly(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "en", -1)] * 90 + [(2, "c d", "y", "de", -1)] * 10, "doc_id long, text string, source string, lang string, size int")
    got = mix_sources(docs, {"x": 1, "y": 1}).collect()
    assert sorted((r.doc_id, r.text, r.source, r.lang, r["size"]) for r in got) == [(1, "a b", "x", "en", 2)] * 90 + [(2, "c d", "y", "de", 2)] * 10
    assert sum(r.taken for r in got if r.source == "x") == 140 and all(r.taken == 6 for r in got if r.source == "y")
