"""Bursts: periods in which papers discuss a term much more than usual.

Each week is either normal or part of a burst (two-state automaton of Kleinberg,
2003).  A state costs the less, the better its rate explains how many of the
week's papers mention the term, and entering a burst costs extra, so that a
burst has to pay off.  The cheapest sequence of states gives the bursts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.dates import publish_date, publish_precision, week_start
from paperlens.plans.catalogue import current_records
from paperlens.plans.links import paper_record
from paperlens.plans.mentions import paper_entry_mentions
from paperlens.session import materialise
from paperlens.sources import tables

FIRST_WEEK = "2020-03-13"
BURSTS_DDL = "entry_id bigint, first_week date, last_week date, papers bigint, strength double"


def _cost(hits: int, papers: int, rate: float) -> float:
    def times_log(n: int, x: float) -> float:
        return 0.0 if n == 0 else n * math.log(x) if x > 0 else -math.inf

    return -(times_log(hits, rate) + times_log(papers - hits, 1 - rate))


def _cheaper(a: tuple[float, int], b: tuple[float, int]) -> bool:
    """Whether a course ``(cost, burst weeks)`` beats another; costs that differ by rounding only are equal."""
    return a[1] < b[1] if math.isclose(a[0], b[0], rel_tol=1e-12, abs_tol=1e-9) else a[0] < b[0]


def find_bursts(hits: Sequence[int], papers: Sequence[int]) -> list[tuple[int, int, float]]:
    """Bursts ``(first, last, strength)`` in weeks of ``papers``, ``hits`` of which mention the term.

    In a burst the rate is twice the overall one.  Of equally cheap courses, the
    one with the fewest burst weeks holds.  ``strength`` is what the burst saves.
    """
    if not sum(hits):
        return []
    usual = sum(hits) / sum(papers)
    costs = [(_cost(r, d, usual), _cost(r, d, min(1.0, 2 * usual))) for r, d in zip(hits, papers)]
    entering = math.log(len(costs))
    normal, burst = (0.0, 0), (math.inf, 0)
    came_from = []
    for calm, high in costs:
        start = (normal[0] + entering, normal[1])
        came_from.append((_cheaper(burst, normal), not _cheaper(start, burst)))
        best = burst if came_from[-1][0] else normal
        stay = burst if came_from[-1][1] else start
        normal, burst = (best[0] + calm, best[1]), (stay[0] + high, stay[1] + 1)
    states, state = [], _cheaper(burst, normal)
    for before in reversed(came_from):
        states.append(state)
        state = before[state]
    states.reverse()
    out: list[tuple[int, int, float]] = []
    for week, high in enumerate(states):
        if high:
            saved = costs[week][0] - costs[week][1]
            if out and out[-1][1] == week - 1:
                out[-1] = (out[-1][0], week, out[-1][2] + saved)
            else:
                out.append((week, week, saved))
    return out


def bursts_by_entry(papers: DataFrame, mentions: DataFrame) -> DataFrame:
    """The bursts of each entry, from ``papers`` (``paper_id, week``) and ``mentions`` (``paper_id, entry_id``), each without repeats.

    Only weeks that have papers count.  What is gathered is one number a week,
    and one number a week and entry.
    """
    weeks = [(r.week, r.n) for r in papers.groupBy("week").agg(F.count(F.lit(1)).alias("n")).orderBy("week").collect()]
    place: dict[date, int] = {week: i for i, (week, _) in enumerate(weeks)}
    totals = [n for _, n in weeks]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        hits = [0] * len(totals)
        for week, n in zip(group["week"], group["n"]):
            hits[place[week]] = int(n)
        found = [
            (int(group["entry_id"].iloc[0]), weeks[a][0], weeks[b][0], sum(hits[a : b + 1]), strength) for a, b, strength in find_bursts(hits, totals)
        ]
        return pd.DataFrame(found, columns=["entry_id", "first_week", "last_week", "papers", "strength"])

    counts = mentions.join(papers, "paper_id").groupBy("entry_id", "week").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("entry_id").applyInPandas(run, BURSTS_DDL)


def mention_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which papers published then discuss a vocabulary entry much more than usual.

    Papers whose record has no full publication day are left out.
    """
    current = current_records(tables.catalogue(spark, tables_dir))
    exact = current.withColumn("day", F.when(publish_precision("publish_time") == "day", publish_date("publish_time")))
    dated = paper_record(exact, ("day",)).filter("day is not null").select("paper_id", week_start("day", FIRST_WEEK).alias("week"))
    dated = materialise(dated.join(tables.papers(spark, tables_dir).select("paper_id"), "paper_id", "left_semi"), "bursts/papers")
    found = bursts_by_entry(dated, paper_entry_mentions(spark, tables_dir).select("paper_id", "entry_id").distinct())
    return found.join(tables.lexicon(spark, tables_dir).select("entry_id", "term"), "entry_id").select(
        "entry_id", "first_week", "last_week", "term", "papers", "strength"
    )
