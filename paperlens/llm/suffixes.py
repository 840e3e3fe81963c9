"""Suffix arrays by induced sorting, and permuted common prefixes.

Follows SA-IS (Nong, Zhang and Chan, 2009): positions are classified by
whether their suffix is smaller or larger than the next; the substrings
between leftmost-smaller positions are sorted and named; the string of names
is sorted recursively if names repeat; and the order of all suffixes is
induced from that in two linear scans.  At the byte level a scan handles all
suffixes with the same first byte at once in numpy.

Texts are UTF-8, in which the byte values from 248 on never occur; one of them
separates texts and one ends each substring's name.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xF8


def classify(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each suffix is smaller than the next, the leftmost-smaller positions); the last symbol is the least."""
    step = np.sign(np.diff(s.astype(np.int64)))
    # Equal neighbours take the type of the next position that differs.
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]
    smaller = np.append(np.append(step, 1)[following] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    return smaller, leftmost


def _names(s: np.ndarray, leftmost: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of each substring from one leftmost-smaller position to the next, and the number of ranks."""
    width = 1 if s.dtype == np.uint8 else 4
    data = s.tobytes() if width == 1 else s.astype(">u4").tobytes()
    ends = [*((leftmost[1:] + 1) * width).tolist(), len(data)]
    # The mark sorts a substring after those that go on with a smaller symbol.
    parts = [data[a:b] + b"\xff" for a, b in zip((leftmost * width).tolist(), ends)]
    rank = {part: i for i, part in enumerate(sorted(set(parts)))}
    return np.fromiter(map(rank.__getitem__, parts), np.int64, len(parts)), len(rank)


def _induce_bytes(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order; one step per first byte."""
    symbols = np.flatnonzero(np.bincount(s, minlength=256))
    seeds = {c: leftmost[s[leftmost] == c] for c in symbols}

    def scan(order, kind: bool, own_first: dict) -> dict:
        arriving = {c: [] for c in symbols}
        for c in order:
            found = wave = np.concatenate(arriving[c] or [leftmost[:0]])
            waves = [found]
            while len(wave):
                wave = wave[wave > 0] - 1
                wave = wave[(s[wave] == c) & (smaller[wave] == kind)]
                waves.append(wave)
            arriving[c] = np.concatenate(waves)
            sources = np.concatenate([arriving[c], own_first[c]])
            before = sources[sources > 0] - 1
            before = before[(smaller[before] == kind) & (s[before] != c)]
            first = s[before]
            by_symbol = np.argsort(first, kind="stable")
            before, first = before[by_symbol], first[by_symbol]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(before, cuts) if len(before) else []:
                arriving[s[part[0]]].append(part)
        return arriving

    larger = scan(symbols, False, seeds)
    rest = scan(symbols[::-1], True, {c: x[::-1] for c, x in larger.items()})
    rest[s[-1]] = np.array([len(s) - 1])
    return np.concatenate([x for c in symbols for x in (larger[c], rest[c][::-1])])


def _induce_names(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The same for many different symbols, one step per suffix."""
    n, count = len(s), np.bincount(s)
    stops = np.cumsum(count)
    text, kind, out = s.tolist(), smaller.tolist(), [-1] * n
    tail = stops.tolist()
    for i in reversed(leftmost.tolist()):
        c = text[i]
        tail[c] -= 1
        out[tail[c]] = i
    head = (stops - count).tolist()
    for j in range(n):
        i = out[j] - 1
        if i >= 0 and not kind[i]:
            c = text[i]
            out[head[c]] = i
            head[c] += 1
    tail = stops.tolist()
    tail[text[-1]] -= 1  # the last suffix is the first of all
    for j in range(n - 1, -1, -1):
        i = out[j] - 1
        if i >= 0 and kind[i]:
            c = text[i]
            tail[c] -= 1
            out[tail[c]] = i
    return np.array(out)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  The last symbol must be the least and occur once."""
    if len(s) < 2:
        return np.arange(len(s))
    smaller, leftmost = classify(s)
    names, count = _names(s, leftmost)
    order = np.argsort(names) if count == len(names) else suffix_array(names)
    induce = _induce_bytes if s.dtype == np.uint8 else _induce_names
    return induce(s, smaller, leftmost[order])


def common_prefixes(s: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in order.

    Where the bytes before both suffixes agree the value is one less than at
    the position before (Karkkainen, Manzini and Puglisi, 2009), so only the
    other positions are compared, eight bytes at a time.
    """
    n = len(s)
    before = np.empty(n, dtype=np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = n
    padded = np.concatenate([s, np.arange(16, dtype=np.uint8)]).astype(np.uint64)
    eight = np.zeros(n + 8, dtype=np.uint64)
    for k in range(8):
        eight |= padded[k : k + n + 8] << np.uint64(8 * k)
    previous = np.concatenate([[256], s]).astype(np.int64)
    compared = np.flatnonzero((previous[:n] != np.concatenate([previous, [257]])[before]) | (before == n) | (before == 0))
    length = np.zeros(len(compared), dtype=np.int64)
    live = np.flatnonzero(before[compared] < n)
    a, b = compared[live], before[compared[live]]
    while len(live):
        differ = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
        equal = differ == 0
        lowest = differ & (~differ + np.uint64(1))
        length[live] += np.where(equal, 8, (np.log2(np.maximum(lowest, 1).astype(np.float64)) // 8).astype(np.int64))
        live, a, b = live[equal], a[equal] + 8, b[equal] + 8
    last = np.zeros(n, dtype=np.int64)
    last[compared] = np.arange(len(compared))
    last = np.maximum.accumulate(last)
    return np.maximum(length[last] - (np.arange(n) - compared[last]), 0)


def repeated_starts(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text, which of its substrings of ``size`` bytes also start elsewhere in these texts."""
    joined = np.frombuffer(bytes([SEPARATOR]).join(texts), np.uint8) + np.uint8(1)
    s = np.append(joined, np.uint8(0))
    suffixes = suffix_array(s)
    shared = common_prefixes(s, suffixes)[suffixes] >= size
    marked = np.zeros(len(s), dtype=bool)
    marked[suffixes[shared]] = True
    marked[suffixes[np.flatnonzero(shared) - 1]] = True
    out, at = [], 0
    for text in texts:
        out.append(marked[at : at + max(0, len(text) - size + 1)])
        at += len(text) + 1
    return out
