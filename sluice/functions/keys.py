"""Predicates and orderings on field names."""

from __future__ import annotations

from pyspark.sql import Column

from sluice.defaults import VALID_KEY_CLASS


def is_valid_key(key: Column, char_class: str = VALID_KEY_CLASS) -> Column:
    """True when the whole key, first to last character, is in ``char_class``.

    ``\\A`` and ``\\z`` anchor at the true ends; ``$`` would also accept a
    key that ends in a newline.
    """
    return key.rlike(r"\A" + char_class + r"+\z")
