"""Strict JSON parsing of log lines into string maps, built from Spark functions.

Spark's ``from_json`` is lenient where the cleaners must be strict and lossy
where they must keep text.  The expressions here close those gaps without
leaving the JVM:

* bare numbers are quoted before parsing, with a private-use marker after the
  opening quote, so ``39.90410`` keeps its digits (``from_json`` would return
  ``39.9041``); the marker is stripped from top-level values and the quotes
  are taken off again inside nested objects and arrays, whose text stays
  compact JSON in written order;
* a line that already holds the marker character is quoted without it, and
  its nested values come from an unquoted parse instead;
* a line must be exactly one JSON object: single quotes, ``NaN`` and text
  after the closing brace are refused.  Text after the object is caught by
  parsing the line wrapped as an object member and as an array element;
  the same two parses give the top-level and the container maps;
* a key repeated inside one object keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal.  Its runs of plain characters are atomic groups, so
# long values cannot backtrack; Java scans these faster than possessive runs.
STRING_LITERAL = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
BETWEEN_STRINGS = r'(?>[^"0-9-]*)'

# Everything up to the next bare number (strings skipped whole), then the
# number itself in JSON grammar.  Replacing with $1"$2" quotes every bare
# number of a document and leaves strings alone.
BARE_NUMBER = (
    r'\G(' + BETWEEN_STRINGS + r'(?:' + STRING_LITERAL + BETWEEN_STRINGS + r')*+)'
    r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
)

# Marks a quoted bare number: U+E000, a private-use character.
NUMBER_MARK = "\ue000"
MARKED_NUMBER = '"' + NUMBER_MARK + r'(-?[0-9][0-9.eE+-]*+)"'

# Parser options that make from_json refuse what JSON does not allow.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

def quote_bare_numbers(text: Column, mark: bool = True) -> Column:
    """Turn every bare JSON number into a string holding its written text.

    With ``mark`` the string starts with ``NUMBER_MARK`` so that
    ``unmark_numbers`` can tell it from a string written as such.
    """
    return F.regexp_replace(text, BARE_NUMBER, '$1"' + (NUMBER_MARK if mark else "") + '$2"')


def unmark_numbers(m: Column) -> Column:
    """Give marked numbers of a parsed map back their bare written text."""

    def restore(v: Column) -> Column:
        return (
            F.when(v.startswith(NUMBER_MARK), F.substring(v, 2, 1 << 30))
            .when(v.contains(NUMBER_MARK), F.regexp_replace(v, MARKED_NUMBER, "$1"))
            .otherwise(v)
        )

    return F.transform_values(m, lambda k, v: restore(v))


def has_nested_values(text: Column) -> Column:
    """False only when a line with a container object has no object or array inside its two levels."""
    return text.contains("[") | (F.substring_index(text, "{", 3) != text)


def parse_as_member(text: Column) -> Column:
    """Parse ``text`` as the only value of a wrapping object.

    Returns ``map<string, map<string,string>>``: one entry ``x`` holding the
    line's top-level entries (repeated keys kept) when the line is an object
    followed by nothing but blanks or by text that does not start with ``,``
    or ``}``; null when the line is not an object or text after it starts
    with ``}``; more than one entry when text after it starts with ``,``.
    """
    return F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "map<string,map<string,string>>", STRICT)


def parse_as_element(text: Column, container: str) -> Column:
    """Parse ``text`` as the only element of a wrapping array.

    Returns ``array<struct<container: map<string,string>>>``.  Text after the
    line's object makes the array null or longer than one element unless it
    starts with ``]``; the container field is null when it is missing or not
    an object.
    """
    schema = f"array<struct<`{container}`: map<string,string>>>"
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, STRICT)


def single_object(as_member: Column, as_element: Column) -> Column:
    """True when the line is one JSON object with only blanks around it.

    After the first object, the wrapping object's parser stops only at
    ``}`` and the wrapping array's only at ``]``, so no trailing text leaves
    both wrappers with exactly one entry.
    """
    return F.coalesce((F.size(as_member) == 1) & (F.size(as_element) == 1), F.lit(False))


def last_wins(m: Column) -> Column:
    """Drop earlier copies of a repeated map key, keeping its last value."""
    keys = F.map_keys(m)
    entries = F.map_entries(m)
    n = F.size(entries)
    deduped = F.map_from_entries(
        F.filter(
            entries,
            lambda e, i: ~F.exists(F.slice(entries, i + 2, n - i - 1), lambda later: later["key"] == e["key"]),
        )
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(deduped)


def has_null_value(m: Column) -> Column:
    """True when some entry of the map holds JSON null."""
    return F.exists(F.map_values(m), lambda v: v.isNull())


def restore_nested(quoted: Column, plain: Column) -> Column:
    """Take object and array values from the unquoted parse of the same object.

    ``quoted`` came from a document whose numbers were quoted, which also
    quoted the numbers inside nested values; ``plain`` parsed the original
    text, whose nested values keep their numbers.  Values that do not start
    like an object or array are equal in both or better in ``quoted``.
    """
    def nested(v: Column) -> Column:
        return v.startswith("{") | v.startswith("[")

    return F.when(
        F.exists(F.map_values(quoted), nested),
        F.transform_values(quoted, lambda k, v: F.when(nested(v), F.element_at(plain, k)).otherwise(v)),
    ).otherwise(quoted)
