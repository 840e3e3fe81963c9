"""Rankings of past runs equal an intake and a ranking of each run's own landings."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paperlens.functions.dates import utc_date
from paperlens.plans.backfill import RANKINGS_DDL, ranking_backfill, rankings_by_run, run_dates
from paperlens.plans.intake import ingest_paper_files
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.sources import tables


def rankings(spark, files, lexicon, scratch):
    """Every run by itself: rows as ranking_backfill returns them."""
    want = set()
    for run in run_dates(files):
        landed = files.filter(utc_date("landed_at") <= F.lit(run))
        found = tagged_paragraphs(ingest_paper_files(landed, f"{scratch}/{run}"), lexicon)
        counts = Counter(tuple(r) for r in found.select("entry_id", "lexicon", "category", "subcategory", "term").collect())
        for entry, n in counts.items():
            want.add((run, *entry, n, 1 + sum(m > n for e, m in counts.items() if e[1] == entry[1])))
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_each_run_by_itself(spark, scratch_dir, folder):
    tables_dir = f"{data_dir()}/{folder}"
    lexicon = tables.lexicon(spark, tables_dir).filter("term is null or lexicon <> 'disease' or term <> 'Varex-21'")
    got = [tuple(r) for r in ranking_backfill(spark, tables_dir, out=f"{scratch_dir}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == rankings(spark, tables.paper_files(spark, tables_dir), lexicon, scratch_dir)
    files = lambda: {f: n for f, n in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch_dir}/out/run_date=*").select("path", "modificationTime").collect()}
    before = files()
    assert {tuple(r) for r in ranking_backfill(spark, tables_dir, out=f"{scratch_dir}/out").collect()} == set(got)
    assert files() == before


def test_a_path_counts_as_it_stood_at_each_run(spark, scratch_dir):
    """Made-up landings: replaced within a day, between runs, after the last run, emptied, repeated, and in a folder without a date."""
    start = datetime(2020, 3, 6, tzinfo=timezone.utc)
    document = lambda *texts: '{"paper_id": "p", "body_text": [%s]}' % ", ".join(f'{{"text": "{t}"}}' for t in texts)
    rows = [
        ("landing/2020-03-06/a.json", 0, document("fever", "haze")),
        ("landing/2020-03-06/a.json", 0, document("fever", "haze")),
        ("landing/2020-03-06/a.json", 0.5, document("fever")),
        ("landing/2020-03-06/a.json", 7.999, document("fever and haze", "haze")),
        ("landing/2020-03-13/b.jsonl", 6, document("haze") + "\n\nnot json\n" + document("fever")),
        ("landing/2020-03-13/b.jsonl", 8, ""),
        ("landing/2020-03-20/c.json", 14.999, document("haze")),
        ("landing/2020-03-20/d.json", 15, document("haze")),
        ("landing/other/e.json", 10, document("fever", "fever")),
    ]
    files = spark.createDataFrame([(p, start + timedelta(days=d), c) for p, d, c in rows], "file_path string, landed_at timestamp, content string")
    lexicon = spark.createDataFrame(
        [(1, "disease", "c", None, "Fever"), (2, "disease", "c", None, "haze"), (3, "effect", "c", "s", "haze")],
        "entry_id long, lexicon string, category string, subcategory string, term string",
    )
    got = rankings_by_run(files, lexicon, f"{scratch_dir}/scratch").collect()
    assert {tuple(r) for r in got} == rankings(spark, files, lexicon, scratch_dir)
    assert {(r.run_date.day, r.entry_id): (r.occurrences, r["rank"]) for r in got} == {
        (6, 1): (1, 1),
        (13, 1): (2, 2), (13, 2): (3, 1), (13, 3): (3, 1),
        (20, 1): (3, 1), (20, 2): (3, 1), (20, 3): (3, 1),
    }
    assert rankings_by_run(files.limit(0), lexicon, f"{scratch_dir}/none").schema.simpleString() == spark.createDataFrame([], RANKINGS_DDL).schema.simpleString()
