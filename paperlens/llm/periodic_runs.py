"""Periodic runs of words: stretches that repeat a few words over and over.

A run of period q is a stretch in which words q apart are equal, so it matches
itself when laid q words further on.  Runs are found by seed and extend on
these diagonals.  A run of at least m periods overlaps itself by (m - 1) * q
words; the periods from 2**j to 2**(j+1) so share the guaranteed overlap of
(m - 1) * 2**j words.  All word sequences of that length are indexed, and each is
paired with its next occurrence in the same document: inside a run that
occurrence is exactly one smallest period away, so one pair for each
occurrence finds every run.  Pairs are extended along their diagonal both
ways, and a table of how far each lag is covered skips pairs of runs already
found.

Sequences are numbered exactly, from pairs of the shorter sequences they
consist of, and those that occur once in a document leave the index, so
that ordinary prose costs little more than one sort of its words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paperlens.llm.hashing import text_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS_DDL = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ROWS_AT_ONCE = 1000


def _equal_ahead(ids: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on; a separator ends every document."""
    done, size = 0, 32
    while True:
        ahead = ids[b + done : b + done + size]
        apart = ids[a + done : a + done + len(ahead)] != ahead
        first = int(apart.argmax())
        if apart[first]:
            return done + first
        done += size
        size *= 2


def find_runs(documents: list[list[int]], least_words: int = 6, least_periods: int = 4) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each document, given as word numbers, in order of start and period.

    ``period`` is the smallest one.  A run has at least ``least_words`` words
    and ``least_periods`` (3 or more) periods, and no neighbouring word continues it.
    """
    sizes = np.array([len(d) for d in documents], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes  # one separator before each document and one at the end
    ids = -np.arange(1, int(sizes.sum()) + len(sizes) + 2, dtype=np.int64)  # separators are all different
    document = np.full(len(ids), -1, dtype=np.int64)
    for i, (at, words) in enumerate(zip(starts.tolist(), documents)):
        ids[at : at + len(words)] = words
        document[at : at + len(words)] = i
    backwards = ids[::-1]
    out: list[list[tuple[int, int, int]]] = [[] for _ in documents]

    at = np.flatnonzero(document >= 0)
    name = np.where(document >= 0, ids, -1)  # of the sequence that starts here; -1 if it is not in the index
    length, low = 1, 1
    while len(at):
        overlap = (least_periods - 1) * low
        while length < overlap and len(at):
            step = min(length, overlap - length)
            at = at[name[at + step] >= 0]
            pairs = (name[at] << 32) | name[at + step]
            order = np.argsort(pairs, kind="stable")
            pairs, at = pairs[order], at[order]
            same = np.zeros(len(at) + 1, dtype=bool)
            same[1:-1] = (pairs[1:] == pairs[:-1]) & (document[at[1:]] == document[at[:-1]])
            number = np.cumsum(np.concatenate([[0], pairs[1:] != pairs[:-1]])) if len(at) else at
            again = same[1:] | same[:-1]
            name = np.full(len(ids), -1, dtype=np.int64)
            name[at[again]] = number[again]
            at = np.sort(at[again])
            length += step
        order = np.argsort(name[at], kind="stable")
        seeds = at[order]
        lags = seeds[1:] - seeds[:-1]
        paired = (name[seeds[1:]] == name[seeds[:-1]]) & (document[seeds[1:]] == document[seeds[:-1]])
        paired &= (lags >= low) & (lags < 2 * low)
        seeds, lags = seeds[:-1][paired], lags[paired]
        order = np.lexsort((seeds, lags))
        seeds, lags = seeds[order], lags[order]
        if len(seeds):  # neighbours on one diagonal belong to one run
            first = np.concatenate([[True], (seeds[1:] != seeds[:-1] + 1) | (lags[1:] != lags[:-1])])
            seeds, lags = seeds[first], lags[first]
        covered: dict[int, int] = {}
        for seed, lag in zip(seeds.tolist(), lags.tolist()):
            if seed < covered.get(lag, 0):
                continue
            end = seed + _equal_ahead(ids, seed, seed + lag)
            covered[lag] = end
            start = seed - _equal_ahead(backwards, len(ids) - seed - lag, len(ids) - seed)
            if end - start + lag >= max(least_words, least_periods * lag):
                i = int(document[seed])
                out[i].append((start - int(starts[i]), end - start + lag, lag))
        low *= 2
    for runs in out:
        runs.sort(key=lambda r: (r[0], r[2]))
    return out


def _described(texts: list[str | None], least_words: int, least_periods: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs and the collapsed text of each text."""
    for a, b in text_groups(texts):
        words = [WORD.findall(t) if t else [] for t in texts[a:b]]
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        for own, runs in zip(words, find_runs([[numbers[w] for w in own] for own in words], least_words, least_periods)):
            if runs:
                kept = np.ones(len(own), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                own = [own[i] for i in np.flatnonzero(kept).tolist()]
            yield runs, " ".join(own)


def collapse_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Replace the column ``text`` by the text without its periodic repeats, and add ``runs``.

    Words are separated by white space.  ``runs`` lists each document's runs as
    ``(start, length, period)``, counted in words from 0, by start and then
    period.  Of every run the first period stays; words that any run repeats
    are dropped, and the rest is joined by single spaces.  A null text counts
    as empty.  Other columns stay; an input column named ``runs`` is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "runs")]
    plain = docs.select(*kept, "text")
    schema = T.StructType([*plain.drop("text").schema, *T.StructType.fromDDL(f"text string, runs {RUNS_DDL}")])
    run_type = pa.list_(pa.struct([(f, pa.int64()) for f in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(a, _ROWS_AT_ONCE)
                found = list(_described(batch.column(len(kept)).to_pylist(), least_words, least_periods))
                runs = [[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i) for i in range(len(kept))], pa.array([t for _, t in found], pa.string()), pa.array(runs, run_type)],
                    names=[*kept, "text", "runs"],
                )

    return plain.mapInArrow(run, schema)
