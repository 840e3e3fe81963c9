"""Bursts against trying every course of states; schema changes against plain Python sets."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import pytest

from paperlens.plans.bursts import bursts_by_entry, find_bursts
from paperlens.plans.schema_drift import schema_changes


def every_course(hits, papers):
    p, n = sum(hits) / sum(papers), len(hits)
    log = lambda k, x: 0 if k == 0 else k * math.log(x) if x > 0 else -math.inf
    cost = lambda r, d, q: -(log(r, q) + log(d - r, 1 - q))
    best = (math.inf,)
    for states in itertools.product((0, 1), repeat=n):
        total = sum(cost(r, d, min(1, 2 * p) if s else p) for r, d, s in zip(hits, papers, states))
        total += math.log(n) * sum(s and not b for b, s in zip((0, *states), states))
        best = min(best, (round(total, 9), sum(states), states))
    return best[2]


def test_cheapest_course():
    rng = random.Random(9)
    cases = [([1], [1]), ([0, 3], [5, 3]), ([0, 0, 9, 8, 0, 1], [10] * 6)]
    for _ in range(150):
        papers = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        cases.append(([min(d, int(d * rng.choice([0, 0.1, 0.2, 0.9]) + rng.random())) for d in papers], papers))
    for hits, papers in cases:
        if not sum(hits):
            assert find_bursts(hits, papers) == []
            continue
        states = every_course(hits, papers)
        covered = {w for a, b, _ in find_bursts(hits, papers) for w in range(a, b + 1)}
        assert covered == {w for w, s in enumerate(states) if s}, (hits, papers)


def test_planted_burst_is_found(spark):
    weeks = [dt.date(2020, 3, 13) + dt.timedelta(weeks=w) for w in range(20) if w != 4]
    papers = [(f"{w}-{i}", w) for w in weeks for i in range(10)]
    # Entry 1 is in one paper a week and in eight from week 8 to 10; entry 2 is in one a week.
    mentions = [(f"{w}-{i}", e) for k, w in enumerate(weeks) for e in (1, 2) for i in range(8 if e == 1 and 8 <= k <= 10 else 1)]
    found = bursts_by_entry(spark.createDataFrame(papers, "paper_id string, week date"), spark.createDataFrame(mentions, "paper_id string, entry_id long")).collect()
    assert [(r.entry_id, r.first_week, r.last_week, r.papers) for r in found] == [(1, weeks[8], weeks[10], 24)]
    assert found[0].strength == pytest.approx(3 * (8 * math.log(2) + 2 * math.log((1 - 80 / 190) / (1 - 40 / 190))))


def test_schema_changes(spark):
    # Made-up documents of three releases; a repeated name counts with each value.
    documents = [
        (3, '{"a": 1, "b": [{"c": "x"}, {"c": null}], "d": null}'),
        (3, '{"a": "1", "b": []}'),
        (1, '{"a": 1, "e": {"f": true}}'),
        (8, '{"a": 2.5, "a": "z", "b": [{"c": 1, "g.h": [[0]]}]}'),
        (8, "{}"),
    ]
    rows = [(dt.date(2021, 1, day), text) for day, text in documents]
    got = schema_changes(spark.createDataFrame(rows, "release date, document string")).collect()
    assert {(r.release.day, r.field, r.change, tuple(r.types_before), tuple(r.types_after)) for r in got} == {
        (3, "a", "retyped", ("number",), ("number", "string")),
        (3, "b", "new", (), ("array",)),
        (3, "b[]", "new", (), ("object",)),
        (3, "b[].c", "new", (), ("string",)),
        (3, "e", "lost", ("object",), ()),
        (3, "e.f", "lost", ("boolean",), ()),
        (8, "b[].c", "retyped", ("string",), ("number",)),
        (8, "b[].g.h", "new", (), ("array",)),
        (8, "b[].g.h[]", "new", (), ("array",)),
        (8, "b[].g.h[][]", "new", (), ("number",)),
    }
    assert all(json.loads(text) is not None for _, text in documents)
