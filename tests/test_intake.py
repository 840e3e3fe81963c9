"""Landed-file intake: validation reasons, latest landings, bronze records,
corpus upserts and incremental re-tagging, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paperlens.plans import intake
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.sources import tables
from paperlens.sources.intake import classify, intake_state, split_documents

FILES_DDL = "file_path string, landed_at timestamp, content string"
T0 = dt.datetime(2021, 1, 1, 12, 0, 0)


def landing(path, content, minutes=0):
    return (path, T0 + dt.timedelta(minutes=minutes), content)


# Made-up landed files, one per validation outcome.
FILES = [
    landing("landing/2021-01-01/ok.json", json.dumps({"paper_id": "p1", "body_text": [{"text": "a"}], "extra": 1})),
    landing("landing/2021-01-01/absent.json", json.dumps({"paper_id": "p2"})),
    landing("landing/2021-01-01/null_body.json", json.dumps({"paper_id": "p3", "body_text": None})),
    landing("landing/2021-01-01/empty.json", "  \n "),
    landing("landing/2021-01-01/truncated.json", '{"paper_id": "p4", "body_text": ['),
    landing("landing/2021-01-01/array.json", '[{"paper_id": "p5"}]'),
    landing("landing/2021-01-01/number_id.json", '{"paper_id": 7}'),
    landing("landing/2021-01-01/empty_id.json", '{"paper_id": ""}'),
    landing("landing/2021-01-01/no_id.json", '{"body_text": []}'),
    landing("landing/2021-01-01/string_body.json", '{"paper_id": "p6", "body_text": "text"}'),
    landing("landing/2021-01-01/null_item.json", '{"paper_id": "p7", "body_text": [null]}'),
    landing("landing/2021-01-01/lines.jsonl", '{"paper_id": "p8"}\n\n{"paper_id": 9}\n[1]\n{"paper_id": "p9"}\n'),
    landing("landing/2021-01-01/replaced.json", json.dumps({"paper_id": "old"}), 0),
    landing("landing/2021-01-01/replaced.json", json.dumps({"paper_id": "new"}), 5),
    landing("landing/2021-01-01/replaced.json", json.dumps({"paper_id": "new"}), 5),
]

EXPECTED_REASONS = {
    ("landing/2021-01-01/ok.json", None): None,
    ("landing/2021-01-01/absent.json", None): None,
    ("landing/2021-01-01/null_body.json", None): None,
    ("landing/2021-01-01/empty.json", None): "empty",
    ("landing/2021-01-01/truncated.json", None): "not_json",
    ("landing/2021-01-01/array.json", None): "not_object",
    ("landing/2021-01-01/number_id.json", None): "no_paper_id",
    ("landing/2021-01-01/empty_id.json", None): "no_paper_id",
    ("landing/2021-01-01/no_id.json", None): "no_paper_id",
    ("landing/2021-01-01/string_body.json", None): "bad_body_text",
    ("landing/2021-01-01/null_item.json", None): "bad_body_text",
    ("landing/2021-01-01/lines.jsonl", 1): None,
    ("landing/2021-01-01/lines.jsonl", 3): "no_paper_id",
    ("landing/2021-01-01/lines.jsonl", 4): "not_object",
    ("landing/2021-01-01/lines.jsonl", 5): None,
    ("landing/2021-01-01/replaced.json", None): None,
}


def python_intake(rows):
    """Plain Python statement of the intake rules: {(path, line): (reason, doc)}."""
    latest = {}
    for path, at, content in rows:
        if path not in latest or at > latest[path][0]:
            latest[path] = (at, content)
    out = {}
    for path, (at, content) in latest.items():
        if path.endswith(".jsonl"):
            docs = [(i + 1, line) for i, line in enumerate(content.split("\n")) if line.strip()]
        else:
            docs = [(None, content)]
        for line, text in docs:
            out[(path, line)] = python_reason(text)
    return out


def python_reason(text):
    if not text.strip():
        return ("empty", None)
    try:
        doc = json.loads(text)
    except ValueError:
        return ("not_json", None)
    if not isinstance(doc, dict):
        return ("not_object", None)
    pid = doc.get("paper_id")
    if not isinstance(pid, str) or pid == "":
        return ("no_paper_id", None)
    body = doc.get("body_text")
    if body is not None and not (isinstance(body, list) and all(isinstance(p, dict) for p in body)):
        return ("bad_body_text", None)
    return (None, doc)


def test_validation_reasons(spark):
    df = spark.createDataFrame(FILES, FILES_DDL)
    got = {(r["file_path"], r["line"]): r["reason"] for r in classify(split_documents(intake_state(df))).collect()}
    assert got == EXPECTED_REASONS
    assert {k: v[0] for k, v in python_intake(FILES).items()} == EXPECTED_REASONS


def test_ingest_keeps_latest_landing_and_unknown_fields(spark, scratch_dir):
    df = spark.createDataFrame(FILES, FILES_DDL)
    docs = intake.ingest_paper_files(df, scratch_dir, n=2)
    got = {(r["file_path"], r["line"]): r["paper_id"] for r in docs.collect()}
    assert got[("landing/2021-01-01/replaced.json", None)] == "new"
    assert got[("landing/2021-01-01/lines.jsonl", 5)] == "p9"
    assert len(got) == sum(1 for v in EXPECTED_REASONS.values() if v is None)
    raw = spark.read.json(f"{scratch_dir}/documents")
    assert "extra" in raw.columns
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert len(quarantine) == sum(1 for v in EXPECTED_REASONS.values() if v is not None)


def test_ingest_matches_python_on_tables(spark, sf001, odd, scratch_dir):
    for i, tables_dir in enumerate((sf001, odd)):
        files = tables.paper_files(spark, tables_dir)
        expected = python_intake([tuple(r) for r in files.collect()])
        docs = intake.ingest_paper_files(files, f"{scratch_dir}/{i}")
        got = {(r["file_path"], r["line"]): r for r in docs.collect()}
        valid = {k: v[1] for k, v in expected.items() if v[0] is None}
        assert set(got) == set(valid)
        for key, doc in valid.items():
            row = got[key]
            assert row["paper_id"] == doc["paper_id"]
            texts = [p.get("text") for p in (doc.get("body_text") or [])]
            assert [p["text"] for p in (row["body_text"] or [])] == texts
        quarantined = Counter(r["reason"] for r in spark.read.parquet(f"{scratch_dir}/{i}/quarantine").collect())
        assert quarantined == Counter(v[0] for v in expected.values() if v[0] is not None)


def test_corpus_upsert_rules_and_idempotence(spark, sf001, scratch_dir):
    files = tables.paper_files(spark, sf001)
    papers = tables.papers(spark, sf001)
    landed = intake.ingest_paper_files(files, scratch_dir)
    merged = intake.upsert_corpus(papers, landed)
    rows = {r["paper_id"]: r for r in merged.collect()}
    landed_rows = landed.collect()
    best = {}
    for r in landed_rows:
        k = (r["landed_at"], r["file_path"], -(r["line"] or 0))
        if r["paper_id"] not in best or k > best[r["paper_id"]][0]:
            best[r["paper_id"]] = (k, r)
    for pid, (_, r) in best.items():
        assert rows[pid]["source_file"] == r["file_path"]
    paper_ids = {r["paper_id"] for r in papers.select("paper_id").collect()}
    assert set(rows) == paper_ids | set(best)
    for pid in paper_ids - set(best):
        assert rows[pid]["source_file"] == min(
            r["source_file"] for r in papers.filter(papers.paper_id == pid).select("source_file").collect()
        )
    again = intake.upsert_corpus(merged, landed)
    assert Counter(tuple(r) for r in again.select("paper_id", "source_file").collect()) == Counter(
        tuple(r) for r in merged.select("paper_id", "source_file").collect()
    )


def test_late_file_report_counts_days(spark):
    # Made-up landings: on time, two days late (recorded twice), and late by a few minutes past midnight.
    rows = [
        ("landing/2021-01-01/a.json", dt.datetime(2021, 1, 1, 23, 0), "{}"),
        ("landing/2021-01-01/b.json", dt.datetime(2021, 1, 3, 1, 0), "{}"),
        ("landing/2021-01-01/b.json", dt.datetime(2021, 1, 3, 1, 0), "{}"),
        ("landing/2021-01-01/c.json", dt.datetime(2021, 1, 2, 0, 5), "{}"),
    ]
    df = spark.createDataFrame(rows, FILES_DDL)
    got = {(r["file_path"], r["days_late"]) for r in intake.late_landings(df).collect()}
    assert got == {("landing/2021-01-01/b.json", 2), ("landing/2021-01-01/c.json", 1)}


@pytest.mark.parametrize("n", [1, 3])
def test_bronze_documents_in_n_parts(spark, sf001, scratch_dir, n):
    intake.paper_file_ingest(spark, sf001, out=scratch_dir, n=n)
    parts = [f for f in spark.read.text(f"{scratch_dir}/documents").inputFiles()]
    assert len(parts) <= n


def test_catalogue_merge_is_idempotent(spark, odd):
    from paperlens.plans import catalogue

    raw = tables.catalogue(spark, odd)
    current = catalogue.current_records(raw)
    again = catalogue.merge_releases(current, raw)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in current.collect())
    assert current.select("cord_uid").distinct().count() == current.count()


def test_intake_quarantine_matches_python(spark, odd, sf001, scratch_dir):
    for i, tables_dir in enumerate((odd, sf001)):
        expected = {
            k: v[0] for k, v in python_intake([tuple(r) for r in tables.paper_files(spark, tables_dir).collect()]).items()
            if v[0] is not None
        }
        got = intake.intake_quarantine(spark, tables_dir, out=f"{scratch_dir}/{i}").collect()
        assert {(r["file_path"], r["line"]): r["reason"] for r in got} == expected
        assert len(got) == len(expected)


def test_record_history_rerun_changes_nothing(spark, odd, scratch_dir):
    from paperlens.plans import catalogue

    first = catalogue.catalogue_record_history(spark, odd, out=f"{scratch_dir}/h").collect()
    again = catalogue.catalogue_record_history(spark, odd, out=f"{scratch_dir}/h").collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    current = [r for r in first if r["is_current"]]
    assert len(current) == len({r["cord_uid"] for r in first})
