"""Vectorised word splitting and hashing of Arrow text columns.

Workers read the UTF-8 bytes of a whole slice of rows at once, so the cost per
word is a few array steps and no Python object is made for a word.  Words are
maximal runs of bytes of a given class.  All classes used here are defined on
ASCII, so splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _byte_table(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


#: Runs of anything but ASCII white space.
SPACED = _byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Runs of ASCII letters and digits and of everything beyond ASCII, after lower-casing A-Z.
ALPHANUMERIC = _byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= SLICE_BYTES + 1:
            _powers[name] = table
    return table


@dataclass
class Words:
    """Words of a slice of rows: row number, byte range in ``data`` and hash of each."""

    data: np.ndarray
    row_bounds: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray | None

    @property
    def rows(self) -> int:
        return len(self.row_bounds) - 1

    def per_row(self) -> np.ndarray:
        """Number of words of each row."""
        return np.bincount(self.row, minlength=self.rows)

    def firsts(self) -> np.ndarray:
        """Index of each row's first word, and the number of all words at the end."""
        return np.concatenate([[0], np.cumsum(self.per_row())])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row bounds in the bytes); null reads as empty.

    A slice holds at most ``limit`` bytes unless a single text is longer.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, raw[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def split_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray = SPACED,
                lower: bool = True, hashed: bool = True) -> Words:
    """Words of the rows whose texts lie one behind the other in ``data``."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edge = inside[1:] != inside[:-1]
    # A row's end also ends a word.
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    marks = np.flatnonzero(edge)
    if len(joined):
        marks = np.sort(np.concatenate([marks, joined, joined]))
    start, end = marks[0::2], marks[1::2]
    row = np.searchsorted(bounds, start, "right") - 1
    value = None
    if hashed:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table("up", _MULTIPLIER, len(data) + 1)[:len(data)],
                  out=sums[1:])
        value = mix((sums[end] - sums[start]) * _power_table("down", _INVERSE, len(data) + 1)[start])
    return Words(data, bounds, row, start, end, value)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``size`` words; a shorter row with words is one run."""
    counts = words.per_row()
    firsts = words.firsts()
    total = len(words.hash)
    width = max(total - size + 1, 0)
    value = np.zeros(width, np.uint64)
    for k in range(size):
        value = mix(value + words.hash[k:k + width] + np.uint64(k + 1))
    whole = words.row[:width] == words.row[size - 1:] if width else np.zeros(0, bool)
    rows, value = words.row[:width][whole], value[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] = mix(extra[has] + words.hash[firsts[short[has]] + k] + np.uint64(k + 1))
        extra = mix(extra ^ counts[short].astype(np.uint64))
        rows, value = np.concatenate([rows, short]), np.concatenate([value, extra])
    return rows, value
