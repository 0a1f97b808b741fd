"""Repeat removal against a look at every string of made-up texts."""

from __future__ import annotations

import random

from sluice.llm import repeats


def plain(rows, length):
    seen, texts = {}, [((1 << 63) - 1 if doc is None else doc, (text or "").encode()) for doc, text in rows]
    for doc, data in texts:
        for i in range(len(data) - length + 1):
            key = data[i : i + length]
            seen[key] = min(seen.get(key, (doc, i)), (doc, i))
    out = []
    for (doc, data), (own, _) in zip(texts, rows):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] < (doc, i):
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((str(own), bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs))
    return sorted(out)


def check(spark, rows, length):
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=length).collect()
    assert sorted((str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in got) == plain(rows, length)


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    passages = [text(rng.randint(15, 90)) for _ in range(12)]
    rows = ["".join(rng.choice([text(rng.randint(0, 40)), rng.choice(passages), rng.choice(passages)[3:]]) for _ in range(rng.randint(0, 8))) for _ in range(120)]
    return list(enumerate(rows + rows[:10] + ["ab" * 200, "é" * 150, "x" * 99], 5))


def test_equals_all_strings(spark, monkeypatch):
    check(spark, made_up(1), 20)
    monkeypatch.setattr(repeats, "FREQUENT", 3)
    check(spark, made_up(2), 21)


def test_odd_rows(spark):
    long = " ".join(str(k) for k in range(20_000))
    check(spark, [(1, None), (2, ""), (3, "x" * 100), (3, "x" * 100), (4, "x" * 300), (None, "a" + "x" * 100), (7, long), (8, long[5:])], 100)
    empty = spark.createDataFrame([], "doc_id long, text string, kept int")
    assert repeats.digest(repeats.remove_repeats(empty)).count() == 0
