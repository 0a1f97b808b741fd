"""Vectorised hashing of words, shingles and byte strings in Arrow text columns.

All hashes are polynomials over a table of random byte values modulo 2**64,
so the hash of any byte range follows from two prefix sums.  They depend only
on the bytes hashed: every task and every run gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are hashed in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RATIO = 0x9E3779B97F4A7C15
_RATIO_INVERSE = pow(_RATIO, -1, 1 << 64)
_powers = {_RATIO: np.ones(1, np.uint64), _RATIO_INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
#: Bytes outside ASCII letters, digits and other alphabets' letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of runs of rows; a null is an empty text."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, ends[row : stop + 1] - ends[row], whole[ends[row] : ends[stop]]
        row = stop


def prefix_sums(data: np.ndarray, table: np.ndarray = _BYTES) -> np.ndarray:
    """Sums from which ``range_hash`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _power(_RATIO, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of bytes [start, end), the same wherever the bytes stand."""
    return mix((sums[end] - sums[start]) * _power(_RATIO_INVERSE, len(sums))[start])


def spans(offsets: np.ndarray, data: np.ndarray, outside: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ``outside``, and each row's first run (with one end more)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~outside[data]
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    before[0] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def words(offsets: np.ndarray, data: np.ndarray, letters_only: bool = False, outside: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first word (with one end more).

    Words are runs of bytes other than space and control white space, or than
    those ``outside``, A-Z read as a-z.  With ``letters_only`` ASCII punctuation
    is ignored.
    """
    if letters_only:
        kept = ~_PUNCTUATION[data]
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        data = data[kept]
    start, end, first = spans(offsets, data, outside)
    return range_hash(prefix_sums(data, _FOLDED), start, end) if len(start) else np.zeros(0, np.uint64), first


def counted_words(column: pa.Array, outside: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, words per row, and (row, word, times) for the distinct words of each."""
    for row, offsets, data in chunks(column):
        found, first = words(offsets, data, outside=outside)
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        order = np.lexsort((found, of))
        found, of = found[order], of[order]
        new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (of[1:] != of[:-1])])[: len(found)])
        yield row, np.diff(first), of[new], found[new], np.diff(np.append(new, len(found)))


def sequence_hash(hashes: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive words from each start."""
    total = np.full(len(start), length, np.uint64)
    for k in range(length):
        total = total * np.uint64(_RATIO) + hashes[start + k]
    return mix(total)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order and each row's first one (with one end more).

    A row with fewer than ``size`` words has one shingle, its whole sequence; one without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(ends[-1], np.uint64)
    full = n >= size
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - first[:-1], counts)
    long = np.repeat(full, counts)
    out[long] = sequence_hash(hashes, at[long], size)
    for length in range(1, size):
        rows = np.flatnonzero(n == length)
        out[ends[rows]] = sequence_hash(hashes, first[rows], length)
    return out, ends
