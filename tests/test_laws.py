"""Laws the jobs promise, and checks of the jobs without a fixed result."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from paperlens.operators.flatten import paragraphs
from paperlens.plans import catalogue, mentions, words
from paperlens.sources import tables


def texts_of(spark, tables_dir):
    return [r["text"] for r in paragraphs(tables.papers(spark, tables_dir), keep=()).collect()]


def test_term_search_ignores_case_of_query(spark, sf001):
    lower = mentions.paragraph_term_search(spark, sf001, q="cordon rest").collect()
    upper = mentions.paragraph_term_search(spark, sf001, q="CORDON Rest").collect()
    assert sorted(map(tuple, lower)) == sorted(map(tuple, upper))
    assert lower


def test_word_count_sums_to_spaces_plus_one(spark, odd):
    texts = [t for t in texts_of(spark, odd) if t is not None]
    total = mentions.word_count(spark, odd).agg(F.sum("count")).first()[0]
    assert total == sum(t.count(" ") + 1 for t in texts)


def test_bigram_count_sums_to_words_minus_one(spark, sf001):
    counts = words.bigram_count(spark, sf001).agg(F.sum("count")).first()[0]
    pattern = re.compile(r"[^\W_]+")
    expected = 0
    for t in texts_of(spark, sf001):
        if t:
            n = len(pattern.findall(t))
            expected += max(n - 1, 0)
    assert counts == expected


def test_rollup_subtotals_add_up(spark, sf001):
    rows = mentions.intervention_rollup(spark, sf001).collect()
    leaves = [r for r in rows if r["keyword"] is not None]
    subs = {(r["category"], r["subcategory"]): r["occurrences"] for r in rows if r["keyword"] is None and r["subcategory"] is not None}
    cats = {r["category"]: r["occurrences"] for r in rows if r["subcategory"] is None and r["category"] is not None}
    total = [r["occurrences"] for r in rows if r["category"] is None]
    for key, value in subs.items():
        assert value == sum(r["occurrences"] for r in leaves if (r["category"], r["subcategory"]) == key)
    for key, value in cats.items():
        assert value == sum(v for (c, _), v in subs.items() if c == key)
    assert total == [sum(cats.values())]


def test_typed_scan_infers_types(spark, sf001, scratch_dir):
    typed = catalogue.catalogue_typed_scan(spark, sf001, out=scratch_dir)
    assert typed.count() == tables.catalogue(spark, sf001).count()
    kinds = dict(typed.dtypes)
    assert kinds["cord_uid"] == "string"
    assert any(t != "string" for t in kinds.values())


def test_topic_clusters_cover_papers(spark, sf001):
    got = words.topic_clusters(spark, sf001, k=4).collect()
    with_words = {
        r["paper_id"]
        for r in paragraphs(tables.papers(spark, sf001)).collect()
        if re.search(r"[^\W_]", r["text"] or "")
    }
    assert with_words and {r["paper_id"] for r in got if r["topic"] is not None} == with_words
    assert {r["paper_id"] for r in got} == {r["paper_id"] for r in tables.papers(spark, sf001).select("paper_id").collect()}
    assert len({r["paper_id"] for r in got}) == len(got)
    assert {r["topic"] for r in got} <= {None, *range(4)}
    assert all(r["top_terms"] if r["topic"] is not None else r["top_terms"] is None for r in got)


def test_topic_clusters_use_words_of_one_paper(spark, scratch_dir):
    # Made-up papers: each has a word of its own, the last two have no words.
    texts = [["shared zebra zebra zebra"], ["shared violin violin violin"], ["shared copper copper copper"], ["--"], []]
    rows = [(str(i), [(t,) for t in body]) for i, body in enumerate(texts)]
    spark.createDataFrame(rows, "paper_id string, body_text array<struct<text: string>>").write.parquet(f"{scratch_dir}/papers.parquet")
    got = {r["paper_id"]: (r["topic"], r["top_terms"]) for r in words.topic_clusters(spark, scratch_dir, k=3).collect()}
    assert [got[str(i)][1] for i in range(5)] == [["zebra"], ["violin"], ["copper"], None, None]
    assert {got[str(i)][0] for i in range(3)} == {0, 1, 2} and got["3"][0] is got["4"][0] is None


def test_recognised_entities_match_gazetteer(spark, sf001):
    import regex

    terms = [r["term"] for r in tables.lexicon(spark, sf001, "disease").collect() if r["term"] and r["term"].strip()]
    alternatives = "|".join(regex.escape(t) for t in sorted(set(terms), key=lambda t: (-len(t), t)))
    pattern = regex.compile(rf"(?<![\p{{L}}\p{{Nd}}_])(?:{alternatives})(?![\p{{L}}\p{{Nd}}_])", regex.IGNORECASE)
    expected = {m.group(0) for t in texts_of(spark, sf001) if t for m in pattern.finditer(t)}
    got = {r["disease"] for r in words.recognised_disease_entities(spark, sf001).collect()}
    assert got == expected and got


def test_word_count_of_any_text_column(spark):
    from paperlens.operators.ranking import sum_by_key

    # Made-up sentences: repeated words, case, punctuation, double and trailing spaces.
    rows = [("Hello world Hello",), ("hello  Hello. ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "line string")
    got = {r["word"]: r["count"] for r in mentions.word_count_of(df, "line").collect()}
    assert got == {"Hello": 2, "world": 1, "hello": 1, "": 3, "Hello.": 1}
    pairs = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v long")
    assert {r["k"]: r["v"] for r in sum_by_key(pairs, "k", "v").collect()} == {"a": 4, "b": 2}


def test_publish_date_rules(spark):
    import datetime as dt

    from paperlens.functions.dates import publish_date, publish_precision

    # Made-up publish_time values covering each rule.
    values = ["2020-03-01", "2020-02-30", "2020-02", "2020-13", "2020", " 2020", "2020-1", "Spring 2020", "n.d.", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = {r["p"]: (r["d"], r["k"]) for r in df.select("p", publish_date("p").alias("d"), publish_precision("p").alias("k")).collect()}
    assert got["2020-03-01"] == (dt.date(2020, 3, 1), "day")
    assert got["2020-02"] == (dt.date(2020, 2, 1), "month")
    assert got["2020"] == (dt.date(2020, 1, 1), "year")
    for bad in ("2020-02-30", "2020-13", " 2020", "2020-1", "Spring 2020", "n.d.", None):
        assert got[bad] == (None, None), bad


def test_source_breakdown_covers_records(spark, odd):
    from paperlens.functions.text import is_blank

    total = catalogue.source_breakdown(spark, odd).agg(F.sum("records")).first()[0]
    with_sources = catalogue.current_records(tables.catalogue(spark, odd)).filter(~is_blank("source_x")).count()
    assert total >= with_sources > 0


def test_license_shares_sum_to_one(spark, odd):
    total = catalogue.license_breakdown(spark, odd).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9
