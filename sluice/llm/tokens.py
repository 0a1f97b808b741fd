"""Token counts of whole texts without building token id lists.

A tokenizer file first cuts a text into pre-tokens and then splits each
pre-token on its own.  So the number of pieces is worked out once per distinct
pre-token and joined to every document's pre-token frequencies.  Cutting into
pre-tokens costs most, so where words can be cut on their own, each distinct word
is cut once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Texts are cut between words after so many characters, which bounds memory for very long ones.
CUT = 1 << 20
#: A task forgets its piece counts beyond so many distinct words and pre-tokens and counts anew.
KNOWN = 1 << 19
#: Longer words, such as whole texts of a script without spaces, are not remembered.
LONGEST_WORD = 40
#: A single space between words.  It starts with the space, which ``re`` finds faster than a look behind.
_GAP = re.compile(r" (?<=\S )(?=\S)")


def _parts(text: str) -> Iterator[str]:
    """The text in parts that tokenize independently: cut before a single space between words."""
    start = 0
    while len(text) - start > CUT and (gap := _GAP.search(text, start + CUT)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


class PieceCounter:
    """Counts tokens as ``tokenizer`` does, special strings in the text included."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Every read of these attributes makes a new wrapper, which costs more than splitting a pre-token.
        self.normalizer, self.pre_tokenizer, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.tokenizer, self.pieces, self.words = tokenizer, {}, {}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        # These pre-tokens never reach across a single space between words; a normalizer or another pattern might.
        self.by_word = self.normalizer is None and isinstance(self.pre_tokenizer, ByteLevel) and self.pre_tokenizer.use_regex

    def __call__(self, text: str) -> int:
        return sum(map(self._part, _parts(text)))

    def _part(self, text: str) -> int:
        if self.pre_tokenizer is None or any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if len(self.pieces) + len(self.words) > KNOWN:
            self.pieces.clear()
            self.words.clear()
        if not self.by_word:
            return self._cut(text if self.normalizer is None else self.normalizer.normalize_str(text))
        first, *others = _GAP.split(text)
        total = self._cut(first)
        for word, n in Counter(others).items():
            pieces = self.words.get(word)
            if pieces is None:
                pieces = self._cut(f" {word}")
                if len(word) <= LONGEST_WORD:
                    self.words[word] = pieces
            total += n * pieces
        return total

    def _cut(self, text: str) -> int:
        """Pieces of a text by its pre-tokens."""
        total = 0
        for token, _ in self.pre_tokenizer.pre_tokenize_str(text):
            if token not in self.pieces:
                self.pieces[token] = len(self.model.tokenize(token))
            total += self.pieces[token]
        return total


@lru_cache(2)
def _counter(definition: str) -> PieceCounter:
    return PieceCounter(Tokenizer.from_str(definition))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row, null texts counting as empty.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the caller can read;
    its content travels with the tasks.  No begin, end or padding tokens count.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file).to_str())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(definition.value)
        for batch in batches:
            tokens = [count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(counts, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
