"""Edit distances of many pairs of texts at once.

A column of the distance table is kept as bits that tell where it rises and where it
falls (Myers 1999), so a numpy operation moves 64 characters of every pair on.
"""

from __future__ import annotations

import numpy as np

#: 64-bit words of columns that are worked on together.
_WORDS_AT_ONCE = 4096


def _positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid end to end: the text of each character, and its place there."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _distances(short: list[np.ndarray], long: list[np.ndarray], words: int) -> np.ndarray:
    """Distances of pairs whose shorter texts, none empty, fill `words` words; the longest partners come first."""
    n, one = len(short), np.uint64(1)
    sizes, long_sizes = (np.fromiter(map(len, texts), np.int64, n) for texts in (short, long))
    letters, codes = np.unique(np.concatenate(short + long), return_inverse=True)
    pair, place = _positions(sizes)
    # Where each letter stands in the shorter text of each pair.
    found = np.zeros(words * len(letters) * n, np.uint64)
    np.bitwise_or.at(found, ((place >> 6) * len(letters) + codes[:len(pair)]) * n + pair, one << (place & 63).astype(np.uint64))
    found = found.reshape(words, -1)
    of, at = _positions(long_sizes)
    read = np.zeros((long_sizes[0], n), np.int64)
    read[at, of] = codes[len(pair):] * n + of
    left = n - np.searchsorted(long_sizes[::-1], np.arange(long_sizes[0]), side="right")

    rises, falls = np.full((words, n), ~np.uint64(0)), np.zeros((words, n), np.uint64)
    last, distance = ((sizes - 1) & 63).astype(np.uint64), sizes.copy()
    for letter, k in zip(read, left.tolist()):
        up, down = np.ones(k, np.uint64), np.zeros(k, np.uint64)
        for word in range(words):
            same, rise, fall = found[word].take(letter[:k]), rises[word, :k], falls[word, :k]
            kept = same | fall
            same |= down
            across = (((same & rise) + rise) ^ rise) | same
            higher, lower = fall | ~(across | rise), rise & across
            if word == words - 1:
                distance[:k] += (higher >> last[:k] & one).astype(np.int64) - (lower >> last[:k] & one).astype(np.int64)
            next_up, next_down = higher >> np.uint64(63), lower >> np.uint64(63)
            higher, lower = higher << one | up, lower << one | down
            rises[word, :k], falls[word, :k] = lower | ~(kept | higher), higher & kept
            up, down = next_up, next_down
    return distance


def edit_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """The edit distance of each pair, in characters."""
    codes = [sorted((np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in pair), key=len) for pair in pairs]
    found = np.fromiter((len(long) for _, long in codes), np.int64, len(codes))
    words = np.fromiter((-(-len(short) // 64) for short, _ in codes), np.int64, len(codes))
    order = np.lexsort((-found, words))
    for size in np.unique(words[words > 0]).tolist():
        own, step = order[words[order] == size], max(1, _WORDS_AT_ONCE // size)
        for first in range(0, len(own), step):
            some = own[first:first + step]
            found[some] = _distances([codes[i][0] for i in some], [codes[i][1] for i in some], size)
    return found
