"""Plain-Python versions of the parsing rules, used to check the Spark operators.

They process rows one at a time on the test machine, so they only serve to
verify results on small inputs.
"""

from __future__ import annotations

import json
import re

CONTAINER = "uri_args"


class _Number(str):
    """The written text of a bare JSON number."""


class _Reject(Exception):
    pass


def _refuse_constant(name):
    raise _Reject(name)


def _load(text):
    return json.loads(
        text,
        object_pairs_hook=lambda pairs: ("obj", pairs),
        parse_float=_Number,
        parse_int=_Number,
        parse_constant=_refuse_constant,
    )


def _dump(node) -> str:
    if isinstance(node, tuple) and node[0] == "obj":
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v) for k, v in node[1]) + "}"
    if isinstance(node, list):
        return "[" + ",".join(_dump(v) for v in node) + "]"
    if isinstance(node, _Number):
        return str(node)
    if node is True:
        return "true"
    if node is False:
        return "false"
    if node is None:
        return "null"
    return json.dumps(node, ensure_ascii=False)


def _text(node):
    if isinstance(node, (tuple, list)):
        return _dump(node)
    if node is True:
        return "true"
    if node is False:
        return "false"
    return str(node)


def _is_obj(node) -> bool:
    return isinstance(node, tuple) and node[0] == "obj"


def parse(value):
    """Return (reason, outer, args) for one raw line."""
    if value is None:
        return "malformed_json", None, None
    try:
        doc = _load(value)
    except (ValueError, _Reject):
        return "malformed_json", None, None
    if not _is_obj(doc):
        return "malformed_json", None, None
    pairs = doc[1]
    last = dict(pairs)
    if CONTAINER not in last or not _is_obj(last[CONTAINER]):
        return "missing_args", None, None
    inner = last[CONTAINER][1]
    if any(v is None for _, v in pairs) or any(v is None for _, v in inner):
        return "null_value", None, None
    outer = {k: _text(v) for k, v in pairs if k != CONTAINER}
    args = {k: _text(v) for k, v in inner}
    return None, outer, args


def flatten(outer, args):
    merged = dict(args)
    merged.update(outer)
    return merged


VALID_KEY = re.compile(r"[0-9a-zA-Z_-]+")


def valid_key(key: str) -> bool:
    return VALID_KEY.fullmatch(key) is not None
