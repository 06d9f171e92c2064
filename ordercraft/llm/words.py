"""Vectorised words and word shingles of many texts at once.

Texts are joined into one byte buffer, so that splitting, lower-casing and
hashing run as numpy operations over all of them instead of per word. A word is
a run of characters other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BUFFER_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)[_LOWER]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_MULTIPLIER, _BUFFER_BYTES)
_INVERSE_POWERS = _powers(_INVERSE, _BUFFER_BYTES)


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= _BUFFER_BYTES:
        return _POWERS, _INVERSE_POWERS
    return _powers(_MULTIPLIER, count), _powers(_INVERSE, count)


def in_buffers(sizes: np.ndarray, limit: int = _BUFFER_BYTES, most: int = 1 << 30) -> list[tuple[int, int]]:
    """Cut consecutive texts into ranges of at most `limit` bytes and `most` texts; a longer text is a range of its own."""
    ranges, first, total = [], 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and (total + size + 1 > limit or i - first == most):
            ranges.append((first, i))
            first, total = i, 0
        total += size + 1
    if first < len(sizes):
        ranges.append((first, len(sizes)))
    return ranges


def parts_of(batch: pa.RecordBatch, column: str, limit: int = _BUFFER_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `limit` bytes in a column, so that memory does not grow with the batch."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    for first, last in in_buffers(sizes, limit):
        yield batch.slice(first, last - first)


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each stretch of `codes` from a start to its end, by default the next start; none may be empty."""
    powers, inverse = _power_tables(len(codes))
    sums = np.cumsum((codes + np.uint64(1)) * powers[: len(codes)])
    ends = np.append(starts[1:], len(codes)) if ends is None else ends
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * inverse[starts]) + (ends - starts).astype(np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of every text, and where each text's words start (one entry more than texts)."""
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    powers, inverse = _power_tables(len(buffer))
    space = _IS_SPACE[buffer]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    sums = np.cumsum(_BYTE_CODES[buffer] * powers[: len(buffer)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * inverse[starts])
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    return hashes, np.concatenate(([0], np.searchsorted(starts, text_ends)))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `size` words.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    found = []
    for first, last in in_buffers(np.fromiter(map(len, texts), np.int64, len(texts))):
        hashes, at = word_hashes(texts[first:last])
        rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k in range(size):
            rolled = rolled * _MULTIPLIER + hashes[k : len(hashes) - size + 1 + k]
        rolled = mix(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                found.append(np.unique(rolled[a : b - size + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = mix(np.array([whole ^ h]))[0]
                found.append(np.array([whole]))
            else:
                found.append(np.zeros(0, np.uint64))
    return found
