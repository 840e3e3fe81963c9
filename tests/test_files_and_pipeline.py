"""Sources and sinks round-trip values; snapshots accumulate; the daily
refresh writes every layer and its gold ranking agrees with the jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from paperlens.plans import catalogue, intake, mentions, pipeline
from paperlens.plans.mentions import mention_table, tagged_paragraphs
from paperlens.sources import tables
from paperlens.sources.files import scan_csv_strings, sink_csv, sink_snapshot, snapshot_path


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up values: line breaks, quotes, edge spaces, commas, empty and null.
    rows = [
        ("a", 'say "hi"\nthen go', "  padded  ", ""),
        ("b", None, "x,y", "\\"),
        ("c", "\r\nCR", "", None),
        ("d", "Ünïcode – dash", '"', '""'),
        ("e", "\\N", "\\\\N", "\\n"),
    ]
    df = spark.createDataFrame(rows, "k string, v1 string, v2 string, v3 string")
    path = f"{scratch_dir}/csv"
    sink_csv(df, path, 2)
    sink_csv(df, path, 2)  # a rerun replaces the earlier output
    back = scan_csv_strings(spark, path, df.schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) <= 2


def test_csv_rows_are_single_lines_and_split_among_tasks(spark, scratch_dir):
    # Made-up values: line breaks next to backslashes and letters that stand for them.
    values = ["\\n\n\\\r\\r", "\\b\\", "\r\n", "n\\\nb", None, ""] * 50
    df = spark.createDataFrame([(v, "x" * 40) for v in values], "v string, w string")
    path = sink_csv(df, f"{scratch_dir}/csv", 1)
    (part,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(f"{path}/{part}", newline="") as fh:
        assert len(fh.read().splitlines()) == len(values) + 1
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        back = scan_csv_strings(spark, path, df.schema)
        assert back.rdd.getNumPartitions() > 3
        assert Counter(r.v for r in back.collect()) == Counter(values)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_catalogue_with_many_splits_lands_in_three_parts(spark, odd, scratch_dir):
    raw = tables.catalogue(spark, odd)
    path = catalogue.sink_catalogue(raw.repartition(12), f"{scratch_dir}/csv", 3)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    back = scan_csv_strings(spark, path, tables.CATALOGUE_SCHEMA)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in raw.select(*tables.CATALOGUE_COLUMNS).collect())


def test_abstract_words_are_not_gathered_per_record(spark, odd):
    plan = catalogue.abstract_word_count(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(grouped) == 2 and "cord_uid" not in grouped[0], plan


def test_catalogue_ingest_in_three_parts(spark, odd, scratch_dir):
    back = catalogue.catalogue_ingest(spark, odd, out=scratch_dir)
    raw = tables.catalogue(spark, odd)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in raw.collect())
    assert len([f for f in os.listdir(scratch_dir) if f.endswith(".csv")]) == 3


def test_snapshots_accumulate(spark, sf001, scratch_dir):
    prefix = f"{scratch_dir}/gold/common_consequences"
    t1 = dt.datetime(2024, 5, 1, 6, 30, 0)
    t2 = dt.datetime(2024, 5, 2, 6, 30, 0)
    first = mentions.consequence_ranking_snapshot(spark, sf001, prefix=prefix, at=t1).collect()
    second = mentions.consequence_ranking_snapshot(spark, sf001, prefix=prefix, at=t2).collect()
    assert first == second
    assert os.path.isdir(snapshot_path(prefix, t1)) and os.path.isdir(snapshot_path(prefix, t2))
    assert snapshot_path(prefix, t1).endswith("_timestamp_2024-05-01_06-30-00")
    sink_snapshot(spark.createDataFrame([(1,)], "x int"), prefix, t1)  # what a failed run left
    assert mentions.consequence_ranking_snapshot(spark, sf001, prefix=prefix, at=t1).collect() == first
    counts = [r["occurrences"] for r in first]
    assert counts == sorted(counts, reverse=True)


def test_daily_refresh_layers_and_rerun(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/lake"
    t1 = dt.datetime(2024, 1, 1, 0, 0, 0)
    ranking = pipeline.daily_corpus_refresh(spark, sf001, root=root, at=t1).collect()
    for name in (
        "bronze/metadata", "bronze/json_data/documents", "bronze/json_data/quarantine",
        "silver/authors", "silver/publications", "silver/diseases", "silver/interventions",
        "silver/coronavirus", "silver/consequences", "gold/analysis/prolific_author",
        "gold/analysis/common_disease", "gold/analysis/common_interventions", "gold/analysis/common_coronavirus",
    ):
        assert os.path.exists(f"{root}/{name}/_SUCCESS"), name
    assert os.path.isdir(snapshot_path(f"{root}/gold/analysis/common_consequences", t1))

    # The gold ranking equals tagging the ingested documents directly.
    docs = intake.ingest_paper_files(tables.paper_files(spark, sf001), f"{scratch_dir}/check")
    direct = mention_table(tagged_paragraphs(docs, tables.lexicon(spark, sf001, "disease")), "disease")
    expected = Counter()
    for r in direct.filter(F.col("disease") != mentions.PANDEMIC_LABEL).collect():
        expected[(r["disease"], r["category"])] += 1
    assert {(r["disease"], r["category"]): r["occurrences"] for r in ranking} == dict(expected)
    assert [r["occurrences"] for r in ranking] == sorted((r["occurrences"] for r in ranking), reverse=True)

    t2 = dt.datetime(2024, 1, 2, 0, 0, 0)
    again = pipeline.daily_corpus_refresh(spark, sf001, root=root, at=t2).collect()
    assert again == ranking
    snaps = [d for d in os.listdir(f"{root}/gold/analysis") if d.startswith("common_consequences_timestamp_")]
    assert len(snaps) == 2


def test_refresh_from_raw_files(spark, sf001, scratch_dir):
    import json

    from paperlens.sources.vocabularies import builtin_lexicon

    # Made-up raw inputs: a catalogue CSV and a folder of paper JSON files.
    docs = f"{scratch_dir}/docs"
    os.makedirs(docs)
    papers_in = [
        {"paper_id": "a1", "metadata": {"authors": [{"first": "Jane", "last": "Doe"}]},
         "body_text": [{"text": "SARS-CoV-2 patients with asthma."}, {"text": "Quarantine followed."}]},
        {"paper_id": "a2", "metadata": {"authors": []}, "body_text": [{"text": "Asthma, ASTHMA and asthma"}]},
    ]
    for i, doc in enumerate(papers_in):
        with open(f"{docs}/p{i}.json", "w") as fh:
            json.dump(doc, fh, indent=2)
    with open(f"{docs}/broken.json", "w") as fh:
        fh.write('{"paper_id": "a3", "body_text": [')
    csv_path = f"{scratch_dir}/metadata.csv"
    with open(csv_path, "w") as fh:
        fh.write('cord_uid,title,abstract,publish_time,authors\n')
        fh.write('u1,"A title","An ""abstract""\nwith a line break",2020-03-01,"Doe, Jane; Roe, Rick"\n')
        fh.write('u1,"A title","An ""abstract""\nwith a line break",2020-03-01,"Doe, Jane; Roe, Rick"\n')
    root = f"{scratch_dir}/lake"
    written = pipeline.refresh_from_files(spark, csv_path, docs, builtin_lexicon(spark), root, label="COVID-19")
    ranking = {(r["disease"], r["occurrences"]) for r in spark.read.parquet(written["gold/common_disease"]).collect()}
    assert ranking == {("Asthma", 2), ("SARS", 1)}, ranking
    authors = {tuple(r) for r in spark.read.parquet(written["gold/prolific_author"]).collect()}
    assert authors == {("Doe", 1), ("Jane; Roe", 1), ("Rick", 1)}
    quarantined = spark.read.parquet(written["bronze/quarantine"]).collect()
    assert [r["reason"] for r in quarantined] == ["not_json"]


def test_json_lines_round_trip_in_three_parts(spark, odd, scratch_dir):
    from paperlens.plans import papers

    back = papers.paper_json_lines_round_trip(spark, odd, out=scratch_dir)
    assert back.count() == tables.papers(spark, odd).count()
    assert len([f for f in os.listdir(scratch_dir) if f.endswith(".json")]) == 3
