"""Importance resampling against sums over plain n-gram lists and the standard library's CRC-32."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from paperlens.llm.importance_resampling import crc32_spans, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank long, part string"


def ngrams(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i : i + k])) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain(rows, target, percent, least):
    raw, wanted = Counter(), Counter()
    for r in rows:
        raw.update(ngrams(r[1])[1])
    for t in target:
        wanted.update(ngrams(t)[1])
    s, t = sum(raw.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((raw[b] + 1) * (t + 10000)))) for b in range(10000)]
    out = []
    for r in rows:
        n, found = ngrams(r[1])
        h = int(hashlib.sha256(f"42:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([r[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    fit = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, r in enumerate(fit[: len(fit) * percent // 100], 1):
        r[4] = place
    return Counter(tuple(r[:5]) for r in out)


def test_checksums_of_spans():
    data = np.random.default_rng(3).integers(0, 256, 70_000).astype(np.uint8)
    starts = np.arange(0, 60_000, 97)
    ends = starts + np.resize([1, 2, 4, 127, 128, 129, 256, 257, 9_999], len(starts))
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert crc32_spans(data, starts, ends).tolist() == want
    assert len(crc32_spans(data, starts[:0], ends[:0])) == 0


def test_resampling_equals_plain_sums(spark):
    rng = random.Random(4)
    # Made-up texts, with signs between words, words longer than the table of positions, and letters beyond ASCII.
    vocabulary = ["alpha", "Beta", "g4mma", "ÉTÉ", "straße", "x" * 300, "日本", "mid-dot", "n0"]
    prose = lambda n: rng.choice([" ", "  ", "\n", "_"]).join(rng.choice(vocabulary) for _ in range(n))
    texts = [None, "", "--- !", "one", prose(3000), *(prose(rng.randrange(60)) for _ in range(150))]
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[4], None, None, "y")]
    target = [prose(40), None, "", "alpha alpha"]
    for wanted in (target, []):
        got = resample(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame([(t,) for t in wanted], "text string"), percent=30)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert Counter(tuple(r) for r in got.collect()) == plain(rows, wanted, 30, 20)
    assert resample(spark.createDataFrame([], DOCS), spark.createDataFrame([], DOCS)).count() == 0
