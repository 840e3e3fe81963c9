"""Similar sets are found without shuffling what no other set holds."""

from __future__ import annotations

import random
from itertools import combinations

from paperlens.operators import similarity


def test_similar_pairs_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    sets = {f"k{i:02}": set(rng.sample(range(i * 1000, i * 1000 + 400), rng.randint(1, 40))) | {-1, -2} for i in range(20)}
    for i in range(20):  # copies with some elements of their own
        sets[f"a{i:02}"] = set(list(sets[f"k{i:02}"])[: 1 + i * 3]) | {10**6 + i}
    rows = [(k, h) for k, s in sets.items() for h in s] * 2 + [(None, -1), (None, -2)]
    written = {}
    plain = similarity.materialise
    monkeypatch.setattr(similarity, "materialise", lambda df, job: written.setdefault(job, plain(df, job)))
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2)}
    want = {p: s for p, s in want.items() if s >= 0.8}
    got = similarity.similar_pairs(spark.createDataFrame(rows, "k string, h long"), "k").collect()
    assert want and {(r.a, r.b): r.similarity for r in got} == want and len(got) == len(want)
    # Elements of one set alone are left out of what is compared.
    owners = lambda h: sum(h in s for s in sets.values())
    assert all(owners(r.h) > 1 for r in written["similarity/prefix"].collect())
