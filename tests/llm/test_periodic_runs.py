"""Periodic runs against a version that lays every document on itself at every lag."""

from __future__ import annotations

import random

from paperlens.llm.periodic_runs import WORD, collapse_runs, find_runs

DOCS = "doc_id long, text string, runs string, length long"


def all_runs(words, least_words=6, least_periods=4):
    out, n = [], len(words)
    for q in range(1, n // least_periods + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            size = i - start + q
            smaller = any(all(words[x] == words[x + p] for x in range(start, start + size - p)) for p in range(1, q))
            if i > start and size >= max(least_words, least_periods * q) and not smaller:
                out.append((start, size, q))
            i += i == start
    return sorted(out, key=lambda r: (r[0], r[2]))


def some_words(rng):
    n = rng.randrange(90)
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(n)]
    for _ in range(rng.randrange(3) if n else 0):
        a, b = sorted((rng.randrange(n), rng.randrange(n)))
        p = 1 + (b - a) // rng.randrange(3, 11)
        words[a:b] = [words[a + i % p] for i in range(b - a)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(7)
    documents = [[], [1], [1] * 5, [1] * 6, [1, 2] * 4, [1, 2] * 3, *(some_words(rng) for _ in range(800))]
    for least_words, least_periods in ((6, 4), (1, 3), (20, 4), (6, 6)):
        found = find_runs(documents, least_words, least_periods)
        assert found == [all_runs(d, least_words, least_periods) for d in documents]
    assert find_runs([]) == []


def test_collapsed_texts(spark):
    rng = random.Random(8)
    # Made-up texts; those of several runs overlap.
    texts = [None, "", " \t\n", "one", "  x", "ha " * 50_000, *(" ".join(f"w{w}é" for w in some_words(rng)) for _ in range(120))]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "a  b\n" * 9, None, None)]
    got = collapse_runs(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert len(got) == len(rows)
    want = []
    for doc_id, text, _, length in rows:
        words = WORD.findall(text or "")
        runs = [(0, len(words), 1)] if doc_id == 5 else all_runs(words)
        gone = {i for start, size, q in runs for i in range(start + q, start + size)}
        want.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), runs, length))
    key = lambda r: (r[0] is None, r[0])
    assert sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs], r["length"]) for r in got), key=key) == sorted(want, key=key)
    none = collapse_runs(spark.createDataFrame([], DOCS))
    assert none.columns == ["doc_id", "length", "text", "runs"] and none.count() == 0
