"""Streaming intake: restarts neither lose nor repeat rows, replaced files
retract their earlier counts, and the final state equals batch intake."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from paperlens.plans import intake
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.sources import tables
from paperlens.streaming import current_disease_counts, current_documents, landing_stream, run_intake_stream

SCHEMA = pa.schema([("file_path", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")), ("content", pa.string())])


def write_landing(folder: str, name: str, rows) -> None:
    """Drop one Parquet file of landing records into the landing folder."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(
        [{"file_path": p, "landed_at": t, "content": c} for p, t, c in rows], schema=SCHEMA
    )
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    os.replace(tmp, os.path.join(folder, name))


def doc_keys(df):
    return Counter((r["file_path"], r["line"], r["paper_id"]) for r in df.collect())


def test_restart_resumes_without_loss_or_repeats(spark, sf001, scratch_dir):
    rows = sorted((tuple(r) for r in tables.paper_files(spark, sf001).collect()), key=lambda r: r[1])
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3 : 2 * len(rows) // 3], rows[2 * len(rows) // 3 :]]
    lex = tables.lexicon(spark, sf001, "disease")
    write_landing(landing, "part-0.parquet", thirds[0])
    run_intake_stream(spark, landing_stream(spark, landing, max_files_per_trigger=1), state, lex)
    for i, chunk in enumerate(thirds[1:], start=1):
        write_landing(landing, f"part-{i}.parquet", chunk)
    run_intake_stream(spark, landing_stream(spark, landing, max_files_per_trigger=1), state, lex)
    # A run with nothing new changes nothing.
    run_intake_stream(spark, landing_stream(spark, landing, max_files_per_trigger=1), state, lex)

    batch = intake.ingest_paper_files(tables.paper_files(spark, sf001), f"{scratch_dir}/batch")
    streamed = current_documents(spark, state)
    assert doc_keys(streamed) == doc_keys(batch)

    expected = Counter()
    for r in tagged_paragraphs(batch, lex, keep=("file_path",)).collect():
        expected[(r["term"], r["category"])] += 1
    counts = current_disease_counts(spark, state).groupBy("disease", "category").sum("occurrences").collect()
    assert Counter({(r[0], r[1]): r[2] for r in counts}) == expected


def test_replaced_file_retracts_its_counts(spark, sf001, scratch_dir):
    # Made-up landings: one path lands twice, the second time without the term.
    t0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    first = json.dumps({"paper_id": "x1", "body_text": [{"text": "VRS and Varex-21"}, {"text": "VRS again"}]})
    second = json.dumps({"paper_id": "x1", "body_text": [{"text": "Varex-21 only"}]})
    other = json.dumps({"paper_id": "x2", "body_text": [{"text": "vrs"}]})
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    lex = tables.lexicon(spark, sf001, "disease")
    write_landing(landing, "a.parquet", [("landing/2021-03-01/x1.json", t0, first), ("landing/2021-03-05/x2.json", t0, other)])
    run_intake_stream(spark, landing_stream(spark, landing), state, lex)
    write_landing(landing, "b.parquet", [("landing/2021-03-01/x1.json", t0 + dt.timedelta(days=9), second)])
    run_intake_stream(spark, landing_stream(spark, landing), state, lex)
    counts = {
        r["disease"]: r["occurrences"]
        for r in current_disease_counts(spark, state).groupBy("disease").sum("occurrences").withColumnRenamed(
            "sum(occurrences)", "occurrences"
        ).collect()
    }
    assert counts == {"Varex-21": 1, "VRS": 1}
    docs = {(r["file_path"], r["paper_id"]) for r in current_documents(spark, state).collect()}
    assert docs == {("landing/2021-03-01/x1.json", "x1"), ("landing/2021-03-05/x2.json", "x2")}


def test_windowed_counts_follow_folder_dates(spark, sf001):
    from paperlens.streaming import windowed_disease_counts

    got = windowed_disease_counts(spark, sf001).collect()
    assert got, "expected mentions in landed files"
    origin = dt.date(2020, 3, 13)
    for r in got:
        assert (r["window_start"] - origin).days % 7 == 0


def test_streaming_ingest_equals_batch_on_odd_tables(spark, odd, scratch_dir):
    from paperlens.streaming import streaming_paper_ingest

    streamed = streaming_paper_ingest(spark, odd, state_root=f"{scratch_dir}/state")
    batch = intake.paper_file_ingest(spark, odd, out=f"{scratch_dir}/batch")
    assert doc_keys(streamed) == doc_keys(batch)


def test_windowed_counts_equal_batch_grouping(spark, sf001, scratch_dir):
    from paperlens.streaming import windowed_disease_counts

    batch = intake.ingest_paper_files(tables.paper_files(spark, sf001), f"{scratch_dir}/batch")
    origin = dt.date(2020, 3, 13)
    expected = Counter()
    for r in tagged_paragraphs(batch, tables.lexicon(spark, sf001, "disease"), keep=("file_path",)).collect():
        folder = dt.date.fromisoformat(r["file_path"].split("/")[1])
        start = origin + dt.timedelta(days=7 * ((folder - origin).days // 7))
        expected[(start, r["term"], r["category"])] += 1
    got = windowed_disease_counts(spark, sf001, state_root=f"{scratch_dir}/state").collect()
    assert {(r["window_start"], r["disease"], r["category"]): r["occurrences"] for r in got} == dict(expected)
