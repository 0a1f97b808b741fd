"""Token counts against the tokenizers library's own encoding."""

from __future__ import annotations

import os

from tokenizers import Tokenizer
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import ByteLevel

from sluice.llm import tokens


def test_counts_equal_encoding(spark, sf001, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = [None, "", " ", "  a  b \n\n c", "it's <|endoftext|> here<|endoftext|>", "日本語 👍🏽 text", "x" * 5000, "a b " * 20_000]
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    texts = odd + [r.text for r in documents.select("text").collect()]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    for r in tokens.count_tokens(rows, path).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_long_texts_are_cut_between_words(monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(tokens, "CUT", 7)
    text = "it's  two   gaps \n and 'll more, words 12 345 \t end  "
    assert tokens.PieceCounter(library)(text) == len(library.encode(text).ids)
    assert "".join(tokens._parts(text)) == text and len(list(tokens._parts(text))) > 3


class Recorded:
    """A pre-tokenizer that keeps the texts it was given."""

    def __init__(self, inner):
        self.inner, self.texts = inner, []

    def pre_tokenize_str(self, text):
        self.texts.append(text)
        return self.inner.pre_tokenize_str(text)


def test_each_word_is_cut_once():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counter = tokens.PieceCounter(library)
    counter.pre_tokenizer = cut = Recorded(library.pre_tokenizer)
    for text in ("so it goes, it goes", "so it goes on and on"):
        assert counter(text) == len(library.encode(text).ids)
    assert sorted(cut.texts) == sorted([" it", " goes,", " goes", " on", " and", "so", "so"])


def test_words_between_odd_spaces_and_unknown_words(monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(tokens, "KNOWN", 3)
    counter = tokens.PieceCounter(library)
    for c in "\t\n\x0b\x1c\x85\xa0\u0301\u180e\u200b\u2003\u2028\u3000\ufeff's1,":
        for text in (f"a {c}b{c} c {c} d", f"{c} {c}  {c}", "word" * 30 + f" {c}" + "word" * 30):
            assert counter(text) == len(library.encode(text).ids), repr(text)


def test_a_pattern_that_joins_words_is_kept():
    """Words are not cut on their own when pre-tokens may reach across spaces."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    text = "the words of the text"
    assert tokens.PieceCounter(library)(text) == len(library.encode(text).ids)
    library.pre_tokenizer, library.normalizer = ByteLevel(add_prefix_space=False), Replace("s o", "so")
    assert tokens.PieceCounter(library)(text) == len(library.encode(text).ids)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None), (None, "a")], "doc_id long, text string")
    counted = [tuple(r) for r in tokens.count_tokens(rows, path).collect()]
    assert sorted(counted, key=str) == sorted([(1, 3, 2, False), (1, 3, 2, False), (1, 0, 0, False), (None, 1, 1, False)], key=str)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert tokens.count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
