"""Author identities and record linkage equal a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from conftest import data_dir
from paperlens.operators.linkage import link_records, pattern_counts
from paperlens.plans.identities import author_identities
from paperlens.sources import tables


def likelihood(pattern, rates):
    out = 1.0
    for value, rate in zip(pattern, rates):
        out *= 1 if value == 0 else rate if value == 2 else 1 - rate
    return out


def entities(records, probability=0.9):
    """``records`` maps id to (owner, block, values); every pair is compared."""
    patterns = {}
    for a, b in combinations(sorted(records), 2):
        (owner, block, x), (other, its_block, y) = records[a], records[b]
        if owner != other and block == its_block:
            patterns[a, b] = tuple(0 if p is None or q is None else 1 + (p == q) for p, q in zip(x, y))
    counts = Counter(patterns.values())
    entity = {i: i for i in records}
    if not counts:
        return entity, counts
    fields = range(len(next(iter(counts))))
    share, match, other = 0.5, [0.9 for _ in fields], [0.1 for _ in fields]
    moved = 1.0
    while moved > 1e-13:
        chance = {}
        for p in counts:
            yes, no = share * likelihood(p, match), (1 - share) * likelihood(p, other)
            chance[p] = yes / (yes + no)
        before = [share, *match, *other]
        share = sum(n * chance[p] for p, n in counts.items()) / counts.total()
        for f in fields:
            for rates, weight in ((match, lambda p: chance[p]), (other, lambda p: 1 - chance[p])):
                compared = sum(n * weight(p) for p, n in counts.items() if p[f])
                if compared:
                    rates[f] = sum(n * weight(p) for p, n in counts.items() if p[f] == 2) / compared
        moved = max(abs(x - y) for x, y in zip(before, [share, *match, *other]))

    def root(i):
        while entity[i] != i:
            i = entity[i]
        return i

    for (a, b), p in patterns.items():
        if chance[p] >= probability:
            a, b = sorted((root(a), root(b)))
            entity[b] = a
    return {i: root(i) for i in records}, counts


@pytest.mark.parametrize("seed,probability", [(1, 0.5), (7, 0.2), (2, 0.5)])
def test_linkage_equals_comparing_all_pairs(spark, seed, probability):
    """Made-up records with few values, few owners and many gaps, so that every kind of pattern
    occurs; with the first two seeds, equal values of one field speak against a match."""
    rng = random.Random(seed)
    records = {}
    for i in range(160):
        person = rng.randrange(12)
        values = [None if rng.random() < 0.35 else str(person if rng.random() < 0.8 else rng.randrange(12)) for _ in range(3)]
        records[i] = (str(rng.randrange(25)), str(person % 4), (*values[:2], values[2] and str(int(values[2]) % 2)))
    want, counts = entities(records, probability)
    rows = spark.createDataFrame([(i, o, b, *v) for i, (o, b, v) in records.items()], "id long, owner string, block string, x string, y string, z string")
    has = "int(x is not null) + 2 * int(y is not null) + 4 * int(z is not null) as has"
    assert pattern_counts(rows.selectExpr("*", has), ["x", "y", "z"]) == counts
    assert {r.id: r.entity for r in link_records(rows, ["x", "y", "z"], probability).collect()} == want


def test_linkage_of_no_records(spark):
    rows = spark.createDataFrame([], "id long, owner string, block string, x string")
    assert link_records(rows, ["x"]).collect() == []


def key(text):
    return (text or "").strip().lower() or None


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_author_identities_equal_comparing_all_listings(spark, folder):
    papers = {}
    for r in tables.papers(spark, f"{data_dir()}/{folder}").select("paper_id", "source_file", "metadata.authors").collect():
        papers[r.paper_id] = min(papers.get(r.paper_id, r), r, key=lambda r: r.source_file)
    records, names = {}, {}
    for paper_id, paper in papers.items():
        for i, a in enumerate(paper.authors or []):
            if a and key(a.first) and key(a.last):
                first, place = key(a.first), a.affiliation
                names[paper_id, i] = (a.first, a.last)
                records[paper_id, i] = (
                    paper_id,
                    (key(a.last), first[0]),
                    (
                        first if len(first.replace(".", "")) > 1 else None,
                        (key(a.middle[0]) or "")[:1] or None if a.middle else None,
                        key(a.email),
                        key(place and place.institution),
                        key(place and place.country),
                    ),
                )
    want, _ = entities(records)
    got = author_identities(spark, f"{data_dir()}/{folder}")
    assert got.columns == ["paper_id", "position", "first_name", "last_name", "person_id"]
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r.paper_id, r.position): (r.first_name, r.last_name, r.person_id) for r in rows} == {
        i: (*names[i], f"{entity[0]}:{entity[1]}") for i, entity in want.items()
    }


def test_records_are_not_broadcast_to_their_hubs(spark, scratch_dir):
    from paperlens.operators.linkage import _hub_links

    records = spark.createDataFrame([(i, i, "b", 1, "x") for i in range(9)], "id long, owner long, block string, has int, f string")
    links = _hub_links(records, ["f"], [(1, 1)], scratch_dir)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {r.src for r in links.collect()} == set(range(9))
