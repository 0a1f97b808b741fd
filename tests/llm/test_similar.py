"""The shingle join against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

from sluice.llm import similar
from sluice.llm.similar import link_similar


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = [shingle_set(text) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                label[max(root(i), root(j))] = min(root(i), root(j))
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc)
    known = {g: min((d for d in docs if d is not None), default=None) for g, docs in groups.items()}
    return sorted(((str(doc), len(sets[i]), known[root(i)]) for i, (doc, _) in enumerate(rows)), key=str)


def near_copies(seed, groups=12, copies=25):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(14)]
    rows = []
    for _ in range(groups):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(20, 120))]
        text[5:5] = passage if rng.random() < 0.6 else []
        for _ in range(rng.randint(1, copies)):
            rows.append(" ".join(text))
            if rng.random() < 0.7:  # drift on, so that chains of links arise
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


def check(spark, rows):
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((str(r.doc_id), r.n_shingles, r.component_id) for r in got), key=str) == all_pairs(rows)


def test_equals_all_pairs(spark):
    check(spark, near_copies(1) + [(doc + 10_000, text) for doc, text in near_copies(2, groups=4, copies=60)])


def test_odd_rows(spark):
    long = " ".join(f"z{k}" for k in range(30_000))
    check(spark, [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "a b c d e"), (None, "A b c d e"), (8, "É a b c d"), (8, "é a b c d"), (9, long), (10, long + " end"), (10, long + " end"), (None, "alone here")])


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([], "doc_id long, text string, id string, n int, sid int")
    assert link_similar(rows).count() == 0
    rows = spark.createDataFrame([(1, "a b", "x", 1, 1), (2, "a b", "y", 2, 2)], rows.schema)
    assert {(r.doc_id, r.component_id) for r in link_similar(rows).collect()} == {(1, 1), (2, 1)}


def test_compares_few_pairs_of_texts_that_are_alike_but_not_linked(spark, monkeypatch):
    rng, compared = random.Random(5), []

    def written(df, name, plain=similar.written):
        rows = plain(df, name)
        compared.extend([rows.count()] * (name == "pairs"))
        return rows

    monkeypatch.setattr(similar, "written", written)
    text, rows = [f"w{k}" for k in range(90)], []
    for k in range(1200):
        own = list(text)
        for place in rng.sample(range(90), 3):
            own[place] = f"x{rng.random()}"
        rows.append((k, " ".join(own)))
    check(spark, rows[:300])
    compared.clear()
    link_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(compared) < len(rows)
