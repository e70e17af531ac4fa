"""Lists of different lengths held in one flat array, and numbers for strings."""

from __future__ import annotations

from collections.abc import Hashable

import numpy as np


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of the lists of these sizes begins in the flat array."""
    return np.cumsum(sizes) - sizes


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The lists ``flat[start : start + size]`` one after the other."""
    return flat[np.repeat(starts - starts_of(sizes), sizes) + np.arange(int(sizes.sum()))]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each list; an empty list sums to zero."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: Hashable) -> int:
        self[key] = number = len(self)
        return number
