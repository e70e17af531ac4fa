"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a run of characters other than blank and the control characters 9 to 13.
In UTF-8 those bytes never occur inside a longer character, so words are found and
hashed on the raw bytes of a whole slice of rows, without a Python loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are processed in slices of about this many bytes (one longer text makes its own slice)."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX1
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX2
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * _BASE)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_IS_MARK = _IS_SPACE.copy()
_IS_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class WordSlice:
    """Words of the rows ``first`` to ``first + rows`` of a column."""

    first: int
    rows: int
    data: np.ndarray
    """Raw bytes of the slice."""
    starts: np.ndarray
    ends: np.ndarray
    """Byte bounds of each word in ``data``."""
    hashes: np.ndarray
    """A 64-bit hash of each word."""
    bounds: np.ndarray
    """Row i owns words ``bounds[i]`` to ``bounds[i + 1]``."""


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def _powers(base: np.uint64, name: str, n: int) -> np.ndarray:
    """The first powers of an odd number modulo 2^64, kept for the next slice."""
    if name not in _tables or len(_tables[name]) < n:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _tables[name] = np.multiply.accumulate(out)
    return _tables[name]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, for hashes of any part from one prefix sum."""
    return _powers(_BASE, "up", n)[:n], _powers(_INVERSE, "down", n)[:n]


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row; nulls count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def word_slices(texts: pa.Array, lower: bool = False, marks: bool = True) -> Iterator[WordSlice]:
    """Slices of a text column with the bounds and hashes of their words. ``lower`` folds A-Z
    before hashing; without ``marks``, ASCII punctuation separates words as blanks do."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    data, offsets = column_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first] : offsets[last]]
        yield _words(first, last - first, part, offsets[first : last + 1] - offsets[first], lower, marks)
        first = last


def _words(first: int, rows: int, data: np.ndarray, offsets: np.ndarray, lower: bool, marks: bool) -> WordSlice:
    n = len(data)
    inside = ~(_IS_SPACE if marks else _IS_MARK)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1]
    row_starts = row_starts[row_starts < n]
    begins[row_starts] = inside[row_starts]  # a word never runs over a row's end
    stops = np.zeros(n + 1, bool)
    stops[1:n] = inside[:-1] & ~inside[1:]
    if n:
        stops[n] = inside[-1]
        cuts = row_starts[row_starts > 0]
        stops[cuts] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    # Polynomial hash of every word from one prefix sum over the slice, modulo 2^64.
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, "up", n)[:n], out=prefix[1:])
    shift = _powers(_INVERSE, "down", n + 1)[starts]  # brings every word back to power zero
    hashes = mix64((prefix[ends] - prefix[starts]) * shift + (ends - starts).astype(np.uint64))
    return WordSlice(first, rows, data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that start at each word (too late starts are left out)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, size):
        out *= _BASE
        out += words[j : j + n]
    return mix64(out)
