"""Inputs at the edge of what jobs accept; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paperlens.functions.dates import publish_precision
from paperlens.functions.text import word_tokens
from paperlens.operators.graph import connected_components
from paperlens.plans.intake import ingest_paper_files
from paperlens.plans.refresh import row_fingerprints
from paperlens.sources.intake import classify
from paperlens.streaming.intake_stream import IntakeBatchWriter, current_documents, streaming_paper_ingest


@pytest.mark.parametrize("tail", ['{"paper_id": "b"}', " text", "}", ', {"paper_id": "b"}', "] x", "\n"])
def test_only_one_document_and_nothing_else_is_json(spark, tail):
    rows = spark.createDataFrame([('{"paper_id": "a", "body_text": []}' + tail,)], "document string")
    assert classify(rows).first()["reason"] == (None if tail == "\n" else "not_json")


def test_a_repeated_name_is_json_and_its_last_value_counts(spark, scratch_dir):
    content = '{"paper_id": "a", "x": 1, "x": {"y": 2, "y": 3}, "paper_id": "b"}'
    files = spark.createDataFrame([("landing/2020-04-03/a.json", dt.datetime(2020, 4, 3), content)], "file_path string, landed_at timestamp, content string")
    assert [r.paper_id for r in ingest_paper_files(files, scratch_dir).collect()] == ["b"]
    assert '"x":{"y":3}' in spark.read.text(f"{scratch_dir}/documents").first()[0]


def test_components_equal_union_find(spark):
    graphs = [[(1, 4), (4, 3), (3, 5), (5, 2)], [(0, 5), (1, 5), (1, 6), (2, 6)]]
    rng = random.Random(1)
    graphs += [[(rng.randrange(50), rng.randrange(50)) for _ in range(40)]]
    for edges in graphs:
        least = list(range(50))
        for _ in range(50):
            for a, b in edges:
                least[a] = least[b] = min(least[a], least[b])
        nodes = spark.range(50).toDF("node")
        frame = spark.createDataFrame(edges, "src long, dst long").repartition(4)
        assert {r.node: r.component for r in connected_components(nodes, frame).collect()} == dict(enumerate(least))


def landing(path, day, paper):
    return (path, dt.datetime(2020, 4, day), f'{{"paper_id": "{paper}", "body_text": []}}')


def test_stream_counts_a_landing_once_and_reads_folders_of_parts(spark, scratch_dir):
    schema = "file_path string, landed_at timestamp, content string"
    rows = [landing("landing/2020-04-03/a.json", 3, "a"), landing("landing/2020-04-03/b.json", 3, "b")]
    write = IntakeBatchWriter(f"{scratch_dir}/state", None)
    write(spark.createDataFrame(rows, schema), 0)
    write(spark.createDataFrame(rows[:1], schema), 1)
    assert sorted(r.paper_id for r in current_documents(spark, f"{scratch_dir}/state").collect()) == ["a", "b"]
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{scratch_dir}/paper_files.parquet")
    assert sorted(r.paper_id for r in streaming_paper_ingest(spark, scratch_dir).collect()) == ["a", "b"]


def test_exact_values(spark):
    row = spark.createDataFrame([("2020-03\n", "Α.Σ. ΑΣ")], "day string, text string")
    got = row.select(publish_precision("day").alias("precision"), word_tokens("text").alias("words")).first()
    assert got.precision is None and got.words == ["α", "σ", "ας"]


def test_a_dropped_null_paragraph_changes_the_fingerprint(spark):
    schema = "paper_id string, body_text array<struct<text: string>>"
    rows = spark.createDataFrame([("a", [(None,), ("x",)]), ("a", [("x",)])], schema)
    assert row_fingerprints(rows).select(F.countDistinct("fingerprint")).first()[0] == 2
