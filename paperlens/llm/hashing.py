"""Vectorised 64-bit hashing of words, word shingles and byte windows.

A byte string b0 b1 ... hashes to sum(T[b_i] * P**i) modulo 2**64, where T maps
bytes to fixed random numbers and P is odd and so has an inverse.  The hash
of any substring then follows from two prefix sums, which numpy computes for
millions of bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: White space that separates words: space and the control characters tab to carriage return.
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_WORDS_AT_ONCE = 1 << 17
_BYTES_AT_ONCE = 1 << 18
_POWERS_KEPT = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit output (the splitmix finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= _POWERS_KEPT:
            _powers[base] = have
    return have[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`between` takes the hash of any substring."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def windows(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every substring of ``size`` bytes, by start."""
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    sums = prefix_sums(data)
    n = len(data) - size + 1
    return mix((sums[size:] - sums[:n]) * powers(_INVERSE, n))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` and the index at which each text's words start.

    Words are runs of anything but white space, with A-Z lower-cased.  The
    second array has one entry more than there are texts.  A null text has no
    words.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(b) + 1 for b in encoded], out=offsets[1:])
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    space = _SPACES[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    out = np.empty(len(starts), dtype=np.uint64)
    for a in range(0, len(starts), _WORDS_AT_ONCE):
        s, e = starts[a : a + _WORDS_AT_ONCE], ends[a : a + _WORDS_AT_ONCE]
        sums = prefix_sums(_LOWER[data[s[0] : e[-1]]])
        out[a : a + len(s)] = between(sums, s - s[0], e - s[0])
    return out, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter, none if it is empty."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total + np.uint64(size))


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` of some hundred thousand characters each, to bound the memory of one step."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= _BYTES_AT_ONCE:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word shingles."""
    for a, b in text_groups(texts):
        words, at = word_hashes(texts[a:b])
        for i in range(b - a):
            yield np.unique(shingles(words[at[i] : at[i + 1]], size))
