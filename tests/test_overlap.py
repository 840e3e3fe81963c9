"""The most similar sets against comparing every pair of sets."""

from __future__ import annotations

import random

import pytest

from paperlens.operators.overlap import most_similar_sets


def all_pairs(sets, k):
    out = set()
    for a, x in sets.items():
        near = {b: len(x & y) / len(x | y) for b, y in sets.items() if a != b and x & y}
        for b, s in near.items():
            rank = 1 + sum(other > s for other in near.values())
            if rank <= k:
                out.add((a, b, len(x & sets[b]), round(s, 12), rank))
    return out


@pytest.mark.parametrize("common", [3, 1000])
def test_common_elements_lose_no_partner(spark, common):
    rng = random.Random(2)
    # Elements 0 to 4 are in very many sets; some sets hold nothing else.
    sets = {f"s{i}": set(rng.choices(range(60), k=rng.randrange(9))) | set(rng.choices(range(5), k=rng.randrange(3))) for i in range(90)}
    rows = [(a, str(e)) for a, x in sets.items() for e in x]
    rows += rows[:20] + [("s1", None), (None, "3")]
    got = most_similar_sets(spark.createDataFrame(rows, "name string, item string"), "name", "item", 4, common).collect()
    assert {(r.name, r.other, r.shared, round(r.similarity, 12), r["rank"]) for r in got} == all_pairs(sets, 4)
    assert len(got) == len(all_pairs(sets, 4))
