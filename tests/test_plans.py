"""Plan shapes the jobs rely on at scale, read from ``explain()``."""

from __future__ import annotations

from paperlens.plans import catalogue, papers, words
from paperlens.sources import tables


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_current_catalogue_is_an_aggregate(spark, sf001, capsys):
    plan = plan_of(catalogue.current_records(tables.catalogue(spark, sf001)), capsys)
    assert "Window" not in plan
    assert "partial_min" in plan


def test_author_scans_read_only_used_fields(spark, sf001, capsys):
    plan = plan_of(papers.paper_authors_of(tables.papers(spark, sf001)), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("affiliation" not in line and "email" not in line for line in read)


def test_paragraph_scans_read_only_text(spark, sf001, capsys):
    from paperlens.operators.flatten import paragraphs

    plan = plan_of(paragraphs(tables.papers(spark, sf001), keep=()), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("cite_refs" not in line and "metadata" not in line for line in read)


def test_inverted_index_shuffles_once_and_lists_each_paper_once(spark, scratch_dir, capsys):
    # Made-up papers: repeated rows, one id with two texts, a row without an id, and null and empty texts.
    rows = [
        ("a", ["Fever fever", None, "cough, FEVER"]),
        ("a", ["Fever fever", None, "cough, FEVER"]),
        ("a", ["haze"]),
        ("b", ["co", "ugh fever"]),
        ("b", ["\u039f\u03a3 \u0130x", "\u03c2"]),
        (None, ["haze"]),
        ("c", None),
        ("d", []),
        ("e", ["", " ", None]),
    ]
    data = [(i, "f", None, None, [(t, None, None) for t in texts] if texts is not None else None, None) for i, texts in rows]
    spark.createDataFrame(data, tables.PAPERS_DDL).repartition(16).write.parquet(f"{scratch_dir}/papers.parquet")
    index = words.inverted_index(spark, scratch_dir)
    assert plan_of(index, capsys).count("Exchange hashpartitioning") == 1
    assert {r.word: (r.papers, r.paper_count) for r in index.collect()} == {
        "fever": (["a", "b"], 2), "cough": (["a"], 1), "haze": (["a"], 2), "co": (["b"], 1), "ugh": (["b"], 1),
        "\u03bf\u03c2": (["b"], 1), "i\u0307x": (["b"], 1), "\u03c2": (["b"], 1),
    }
