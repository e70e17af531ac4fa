"""A compressed full-text index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Symbols as one packed bit vector for each bit, with counts before every 64 bits.
    ``place`` follows positions and their symbols down all levels."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        size = len(symbols)
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -size % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, size - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of the sequence leads for a symbol. Two results of one symbol
        differ by the number of times that it occurs between the two positions."""
        for bit, packed, before, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Finds, for every run of ``window`` words of the given texts, the interval of suffixes
    that begin with it, by backward search."""

    def __init__(self, texts: list[np.ndarray], window: int) -> None:
        self.window = window
        ends = np.cumsum([len(t) + 1 for t in texts])
        _, ids = np.unique(np.concatenate(texts), return_inverse=True)
        self.symbols = np.zeros(ends[-1], np.int64)  # 0 ends each text
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        self.symbols[inside] = ids + 1
        self.text_of = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        self.last = ends - 2
        self.lengths = np.array([len(t) for t in texts])

        # Suffixes are sorted by ever longer beginnings, until these exceed the window.
        n = len(self.symbols)
        rank, reach, ranks = self.symbols, 1, {1: self.symbols}
        while True:
            key = rank * (n + 2)
            key[: n - reach] += rank[reach:] + 1
            order = np.argsort(key, kind="stable")
            new = np.empty(n, np.int64)
            new[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            rank, reach = new, 2 * reach
            ranks[reach] = rank
            if reach > window:
                break
        self.suffixes = order
        self.tree = WaveletMatrix(self.symbols[order - 1])
        counts = np.bincount(self.symbols)
        every = np.arange(len(counts))
        # What turns a place in the tree into the interval of suffixes that start with the symbol.
        self.shift = np.cumsum(counts) - counts - self.tree.place(every, np.zeros(len(counts), np.int64))
        half = max(r for r in ranks if r <= window)
        part = ranks[half]
        pair = part[order], part[np.minimum(order + window - half, n - 1)]
        fresh = np.ones(n, bool)
        fresh[1:] = (pair[0][1:] != pair[0][:-1]) | (pair[1][1:] != pair[1][:-1])
        self.begins = np.flatnonzero(fresh)  # where the first ``window`` words change
        self.group = np.cumsum(fresh) - 1

    def least(self, values: np.ndarray) -> list[np.ndarray]:
        """For each window of each text, the least of ``values`` (one for each text) among all
        texts in which it occurs."""
        lowest = np.minimum.reduceat(values[self.text_of[self.suffixes]], self.begins)
        ends = np.append(self.begins[1:], len(self.suffixes))
        out = [np.empty(max(0, n - self.window + 1), np.int64) for n in self.lengths]
        flat = np.zeros(int(sum(map(len, out))), np.int64)
        starts = np.cumsum([0, *map(len, out)])
        active = np.flatnonzero(self.lengths >= self.window)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(self.symbols), np.int64)
        for step in range(int(self.lengths.max(initial=0))):
            on = self.lengths[active] > step
            active, low, high = active[on], low[on], high[on]
            c = self.symbols[self.last[active] - step]
            low, high = self.tree.place(c, low) + self.shift[c], self.tree.place(c, high) + self.shift[c]
            if step >= self.window - 1:
                group = self.group[low]  # drops the word that the longer match has at its end
                low, high = self.begins[group], ends[group]
                flat[starts[active] + self.lengths[active] - 1 - step] = lowest[group]
        return [flat[a:b] for a, b in zip(starts[:-1], starts[1:])]
