"""Minimal perfect hashing of whole numbers: n keys get the places 0 to n - 1, without gaps."""

from __future__ import annotations

import numpy as np

from eventlens.llm.words import mix64

Places = tuple[np.ndarray, np.ndarray, list[int], np.ndarray]
"""Bits of all levels in words, ones before each word, the first bit of each level, and the key of each place."""


def build(keys: np.ndarray) -> Places:
    """Places for distinct keys. On each level, keys that meet no other set a bit; the others go on to the next."""
    keys = np.asarray(keys, np.int64)
    left, levels, words = keys, [0], []
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        at = _spot(left, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        levels.append(levels[-1] + size)
        left = left[~alone[at]]
    bits = np.concatenate([*words, np.zeros(1, np.uint64)])
    ones = np.bitwise_count(bits).astype(np.int64)
    before = np.cumsum(ones) - ones
    places = bits, before, levels, np.zeros(0, np.int64)
    held = np.empty(len(keys), np.int64)
    held[_find(places, keys)] = keys
    return bits, before, levels, held


def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def _find(places: Places, keys: np.ndarray) -> np.ndarray:
    bits, before, levels, _ = places
    out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for level, (first, end) in enumerate(zip(levels, levels[1:]), 1):
        at = first + _spot(keys[open_], level, end - first)
        word, place = bits[at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> place) & np.uint64(1) == 1
        below = word & ((np.uint64(1) << place) - np.uint64(1))
        out[open_[hit]] = (before[at >> 6] + np.bitwise_count(below))[hit]
        open_ = open_[~hit]
    return out


def find(places: Places, keys: np.ndarray) -> np.ndarray:
    """The place of each key; -1 for keys that were not among those built from."""
    keys = np.asarray(keys, np.int64)
    at = _find(places, keys)
    found = np.flatnonzero(at >= 0)
    at[found[places[3][at[found]] != keys[found]]] = -1
    return at
