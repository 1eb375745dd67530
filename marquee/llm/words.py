"""Words of many texts at once, as numpy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Those are single bytes in UTF-8,
so the bytes of an Arrow string column are cut into words without decoding
them, and every word gets a 64-bit hash that is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Every byte of a slice takes some forty bytes of arrays.
SLICE_BYTES = 1 << 18

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a one-to-one mapping)."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _BASE)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, kept for the process."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        factors = np.full(max(length, SLICE_BYTES + 1), base, _U)
        factors[0] = 1
        table = _powers[int(base)] = np.cumprod(factors, dtype=_U)
    return table


@dataclass
class Words:
    """The words of texts ``first`` to ``first + len(bounds) - 2`` of a column:
    text t has the words from ``bounds[t]`` up to ``bounds[t + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return offsets, data


def words_of(column: pa.Array, lower: bool = False, separator: np.ndarray = SEPARATOR) -> Iterator[Words]:
    """Cut a string column into words, some ``SLICE_BYTES`` of text at a time
    (a longer text is a slice of its own). ``lower`` hashes A-Z as a-z;
    ``separator`` marks the bytes that stand between words."""
    if not len(column):
        return
    offsets, data = column_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _cut(first, offsets[first:last + 1] - offsets[first],
                   data[offsets[first]:offsets[last]], lower, separator)
        first = last


def _cut(first: int, offsets: np.ndarray, data: np.ndarray, lower: bool,
         separator: np.ndarray) -> Words:
    inside = ~separator[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(len(data) + 1, _U)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    np.cumsum(values * _power_table(_BASE, len(data))[:len(data)], dtype=_U, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words, in order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, _U)
    total = np.full(count, _U(length), _U)
    for k in range(length):
        total = total * _BASE + hashes[k:k + count]
    return mix(total)
