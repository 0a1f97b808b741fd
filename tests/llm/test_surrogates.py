"""Surrogates keep format, distinctness and coreference.  All personal data here is made up for the test."""

from __future__ import annotations

import re

from sluice.llm.surrogates import GIVEN, PATTERNS, Permutation, Replacer, collisions, replace_personal_data

KEY = b"a made-up key"


def test_permutation_has_no_fixed_points():
    permute = Permutation(KEY)
    for size in (2, 3, 10, 257, 1000):
        moved = [permute(k, size, "x") for k in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_types_and_formats():
    replacer = Replacer(KEY)
    values = {"email": "Ann.lee42@mail3.example.com", "card": "4111 1111 1111 1111", "phone": "(555) 234-9876", "social": "123-45-6789", "address": "10.200.3.77"}
    shape = lambda text: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))
    for kind, value in values.items():
        text, n = replacer(f"to {value}, and {value}.")
        new = text[3 : 3 + len(value)]
        assert n == 2 and text == f"to {new}, and {new}." and new != value and shape(new) == shape(value) and PATTERNS[kind].fullmatch(new)
    digits = [int(c) for c in replacer.surrogate("card", values["card"]) if c.isdigit()]
    assert sum(sum(divmod(2 * d, 10)) if k % 2 == 0 else d for k, d in enumerate(digits)) % 10 == 0
    assert replacer.surrogate("phone", "555-234-9876") == replacer.surrogate("phone", "(555) 234-9876").replace("(", "").replace(") ", "-")


def test_names_keep_gender_ending_script_and_coreference():
    text, n = Replacer(KEY)("Mrs. Maria Lopez met Госпожа Анна. Later Lopez left.")
    name, last = re.match(r"Mrs\. (\w+) (\w+) met", text).groups()
    assert n == 3 and name[-1] == "a" and name != "Maria" and f"Later {last} left." in text and re.search(r"Госпожа (\w+)\.", text)[1] in set(GIVEN[9].split()) - {"Анна"}


GIVEN_NAMES = "Anna John Laura Pierre Sabine Carlos Lucía Ольга Дмитрий Ελένη".split()
NUMBERS = ["+33 1 23 45 67 89", "+49 30 1234567", "+44 20 7946 0958", "+1 (202) 555-0143", "5551234567", "555.234.9876", "3782 822463 10005", "4111111111111111", "6304000000000000004"]


def test_finds_nine_of_ten_entities():
    sentences = [f"yesterday {name} {last} called." for name in GIVEN_NAMES for last in ("Lee", "Okafor", "Wrzesniewski")]
    sentences += [f"{title} {name} called." for title, name in (("Mr.", "王小明"), ("Frau", "Özdemir"), ("Dr.", "דוד"), ("Mme.", "Nguyen"), ("My name is", "Tariq Aziz"))]
    sentences += ["昨天王小明先生来了", *(f"call or charge {n} now" for n in NUMBERS)]
    replacer = Replacer(KEY)
    found = [replacer(text) for text in sentences]
    assert all((new != text) == (n > 0) for text, (new, n) in zip(sentences, found))
    assert sum(n > 0 for _, n in found) >= 0.9 * len(sentences)
    assert len({new for new, _ in found}) == len(found)


def test_leaves_other_numbers_and_words_alone():
    for text in ("On 2026-11-02 18:00 we sold 1793642400 of 12345678901234 units, 3.14159 each", "Summer in Paris. Anna slept", "version 10.2.3 of A4 paper, +5 points", "№ 1234567"):
        assert Replacer(KEY)(text) == (text, 0)


def test_common_names_stay_readable_and_keep_their_gender():
    replacer = Replacer(KEY)
    for line in GIVEN:
        names = line.split()
        assert sorted(replacer.surrogate("name", n) for n in names) == sorted(names) and all(replacer.surrogate("name", n) != n for n in names)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert collisions(docs, KEY).count() == 0
    rows = replace_personal_data(docs, KEY).join(docs.select("doc_id", docs.text.alias("old")), "doc_id").collect()
    assert sum(r.n_replaced for r in rows) > 0 and all((r.text == r.old) == (r.n_replaced == 0) for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a@b.co " * 20_000, "x")], "doc_id long, text string, n_replaced string")
    assert [(r.text is None, r.n_replaced) for r in replace_personal_data(docs, KEY).collect()] == [(True, 0), (False, 0), (False, 20_000)]
    assert replace_personal_data(docs.limit(0), KEY).count() == 0
