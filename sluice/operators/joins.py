"""Joins of a large record stream to a small lookup table.

A lookup side (catalog, learned registry) is broadcast only after its row
count is checked.  Beyond the limit both sides are shuffled by the key, and
adaptive execution splits the tasks of a hot key (one event type can carry a
third of all records).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


_CHECKED: dict[tuple, bool] = {}


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``small`` has at most ``limit`` rows (one counting job).

    The answer for a side read from files is reused for the same plan over
    the same files within the session.
    """
    files = small.inputFiles()
    key = None
    if files:
        plan = small._jdf.queryExecution().analyzed().semanticHash()
        names = hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()
        key = (small.sparkSession.sparkContext.applicationId, plan, names, limit)
        if key in _CHECKED:
            return _CHECKED[key]
    fits = small.limit(limit + 1).count() <= limit
    if key is not None:
        _CHECKED[key] = fits
    return fits


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    how: str = "left",
    null_safe: bool = False,
    limit: int = BROADCAST_ROW_LIMIT,
    small_enough: bool | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on pairwise keys; broadcast when it is small.

    ``small_keys`` must not share names with columns of ``big``.  With
    ``null_safe`` a null key matches a null key.  ``small_enough`` passes a
    size check already made for a side of known size.
    """

    def cond(left: DataFrame, right: DataFrame):
        parts = []
        for bk, sk in zip(big_keys, small_keys):
            parts.append(left[bk].eqNullSafe(right[sk]) if null_safe else left[bk] == right[sk])
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out

    if small_enough if small_enough is not None else fits_broadcast(small, limit):
        side = F.broadcast(small)
        return big.join(side, cond(big, side), how)
    return big.join(small, cond(big, small), how)
