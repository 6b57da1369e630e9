"""Suffix arrays in numpy by the difference-cover method."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (positive integers) in order.

    Suffixes that start at two of every three places are sorted by triples; the triples' names
    form a shorter string, whose suffixes are sorted the same way as long as names repeat. The
    remaining suffixes follow from one symbol and the rank of the suffix after it, and are merged
    in. Up to two million symbols, the keys fit in 64 bits.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, np.zeros(3, symbols.dtype)]).astype(np.uint64)
    base = s.max() + np.uint64(1)
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # a last triple of padding keeps the halves apart
    sample = np.concatenate([one, two])
    triples = (s[sample] * base + s[sample + 1]) * base + s[sample + 2]
    order = np.argsort(triples, kind="stable")
    new = np.concatenate([[True], triples[order][1:] != triples[order][:-1]])
    if not new.all():
        names = np.empty(len(sample), np.int64)
        names[order] = np.cumsum(new)
        order = suffix_array(names)
    ranked = sample[order]

    rank = np.zeros(n + 3, np.uint64)
    rank[ranked] = np.arange(1, len(ranked) + 1, dtype=np.uint64)
    ranked = ranked[ranked < n]
    size = np.uint64(len(sample) + 2)
    after_one = lambda i: s[i] * size + rank[i + 1]
    after_two = lambda i: (s[i] * base + s[i + 1]) * size + rank[i + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(after_one(rest), kind="stable")]
    first, second = ranked[ranked % 3 == 1], ranked[ranked % 3 == 2]
    places = np.arange(len(rest)) + np.searchsorted(after_one(first), after_one(rest)) + np.searchsorted(after_two(second), after_two(rest))
    merged = np.empty(n, np.int64)
    free = np.ones(n, bool)
    free[places] = False
    merged[places], merged[free] = rest, ranked
    return merged
