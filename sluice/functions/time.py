"""Client times and landing windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first millisecond that no date of four-digit years reaches.
AFTER_LAST_YEAR = 253_402_300_800_000
# Seconds since the epoch with at most three decimals, nothing else.
CTIME_PATTERN = r"\A[0-9]+(\.[0-9]{1,3})?\z"


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def ctime_millis(ctime: Column) -> Column:
    """Epoch milliseconds of a client time text; null when it cannot be read or lies after the year 9999."""
    readable = ctime.rlike(CTIME_PATTERN)
    millis = (F.when(readable, ctime).try_cast("decimal(24,3)") * 1000).try_cast("bigint")
    return F.when(millis < AFTER_LAST_YEAR, millis)


def ctime_to_timestamp(ctime: Column) -> Column:
    """Client time text as a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(ctime_millis(ctime))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
