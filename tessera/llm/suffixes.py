"""Suffix sorting by difference cover."""

from __future__ import annotations

import numpy as np


def _as_one(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """One number for each triple of numbers below 2**31, in the triples' order."""
    bits = int(max(second.max(initial=0), third.max(initial=0))).bit_length()
    if int(first.max(initial=0)).bit_length() + 2 * bits > 63:
        return np.unique(first << 32 | second, return_inverse=True)[1] << 32 | third
    return (first << bits | second) << bits | third


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth``
    symbols (positive numbers below 2**31; the end of the text comes before them).

    The suffixes that start at positions 1 and 2 modulo 3 are named by their first
    three symbols.  Unless that settles their order, they are the suffixes of a text
    of names, two thirds as long, and are sorted as such.  Any other suffix is one
    symbol and a suffix that has its rank by now; binary search merges these in.
    """
    n = len(symbols)
    s = np.zeros(n + 3, np.int64)
    s[:n] = symbols
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)])
    triples = _as_one(s[sample], s[sample + 1], s[np.minimum(sample + 2, n + 2)])
    order = np.argsort(triples)
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if depth > 3 and names.max(initial=0) < len(names):
        order = suffix_order(names, -(-depth // 3))
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)
    sample = sample[order]
    sample = sample[sample < n]
    others = np.arange(0, n, 3)
    others = others[np.argsort(s[others] << 32 | rank[others + 1])]

    # How many of each kind of sampled suffix come before each other one: the ranks
    # one symbol on decide for the first kind, two symbols on for the second.
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    both = np.concatenate([second, others])
    keys = _as_one(s[both], s[both + 1], rank[both + 2])
    before = [np.searchsorted(s[first] << 32 | rank[first + 1], s[others] << 32 | rank[others + 1]),
              np.searchsorted(keys[:len(second)], keys[len(second):])]
    # Suffixes that agree in their first ``depth`` symbols may have ranks in any order.
    place = sum(map(np.maximum.accumulate, before)) + np.arange(len(others))
    merged = np.empty(n, np.int64)
    is_other = np.zeros(n, bool)
    is_other[place] = True
    merged[is_other], merged[~is_other] = others, sample
    return merged
