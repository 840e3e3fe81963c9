"""Tagging semantics: substring matching, multiplicity, strategies and bounds.

All paragraphs and vocabulary entries here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paperlens.operators import tagging
from paperlens.operators.tagging import tag_terms, validate_lexicon
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.sources import tables

LEXICON_DDL = "entry_id bigint, lexicon string, category string, subcategory string, term string"

# Made-up vocabulary: nested terms, a term under two categories, a null and a
# blank term, accents and apostrophes.
ENTRIES = [
    (0, "disease", "Resp", None, "Varex-21"),
    (1, "disease", "Resp", None, "VRS"),
    (2, "disease", "Heart", None, "Hollins arrhythmia"),
    (3, "strain", "Beta", None, "VRX"),
    (4, "strain", "Beta", None, "VRX-1"),
    (5, "strain", "Human", None, "VRX-1"),
    (6, "effect", "Nerve", None, "Ménard–Okoye syndrome"),
    (7, "disease", "Auto", None, "Halvorsen's disease"),
    (8, "intervention", "Public", "Hygiene", None),
    (9, "intervention", "Public", "Hygiene", "   "),
    (10, "disease", "Other", None, "AWN"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(ENTRIES, LEXICON_DDL)


def model(texts, entries):
    """Plain Python statement of the matching rule."""
    out = Counter()
    for i, text in enumerate(texts):
        if not text:
            continue
        low = text.lower()
        for e in entries:
            term = e[4]
            if term is None or not term.strip():
                continue
            if term.lower() in low:
                out[(i, e[0])] += 1
    return out


def tag(spark, lexicon, texts, strategy="join"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = tag_terms(df, lexicon, "text", keep=["i"], strategy=strategy).collect()
    return Counter((r["i"], r["entry_id"]) for r in rows)


def test_edge_cases(spark, lexicon):
    texts = [
        "vrs, VRS and Vrs",  # repeats count once
        "vrs, VRS and Vrs",  # the same paragraph again counts again
        "the cawnter and virusses",  # no word boundaries: AWN inside a word
        "VRX-1 spread",  # nested terms and a term under two categories
        "MÉNARD–OKOYE SYNDROME",  # upper-case accents still match
        "Menard–Okoye syndrome",  # stripped accent does not
        "Halvorsen’s disease",  # curly apostrophe does not
        "Hollins\narrhythmia",  # line break inside does not
        "Hollins arrhythmia",  # no-break space inside does not
        "",
        None,
    ]
    got = tag(spark, lexicon, texts)
    assert got == model(texts, ENTRIES)
    assert got[(0, 1)] == 1 and got[(1, 1)] == 1
    assert got[(2, 10)] == 1
    assert {k for k in got if k[0] == 3} == {(3, 3), (3, 4), (3, 5)}
    assert (4, 6) in got and (5, 6) not in got
    assert not any(k[0] in (6, 7, 8, 9, 10) for k in got)


def test_null_and_blank_terms_never_match(spark, lexicon):
    got = tag(spark, lexicon, ["   anything at all   "])
    assert not any(k[1] in (8, 9) for k in got)


def test_strategies_agree_on_edge_cases(spark, lexicon):
    texts = ["VRX-1 and vrs", "ménard–okoye syndrome; AWN", "", None, "nothing"]
    assert tag(spark, lexicon, texts, "automaton") == tag(spark, lexicon, texts, "join")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="vrsxVRSX-1 awnAWNé", max_size=30) | st.none(), min_size=1, max_size=12))
def test_matches_substring_model(spark, lexicon, texts):
    assert tag(spark, lexicon, texts) == model(texts, ENTRIES)


def test_chunked_vocabulary_gives_same_rows(spark, lexicon, monkeypatch):
    texts = ["VRX-1 and vrs", "AWN with Hollins arrhythmia", "Varex-21"]
    whole = tag(spark, lexicon, texts)
    monkeypatch.setattr(tagging, "MAX_BROADCAST_ENTRIES", 3)
    assert tag(spark, lexicon, texts) == whole


def test_strategies_agree_on_corpus(spark, sf001):
    papers = tables.papers(spark, sf001)
    lex = tables.lexicon(spark, sf001)
    cols = ["paper_id", "paragraph_index", "entry_id"]

    def bag(strategy):
        rows = tagged_paragraphs(papers, lex, keep=("paper_id",), strategy=strategy).select(*cols).collect()
        return Counter(tuple(r) for r in rows)

    assert bag("join") == bag("automaton")


def test_join_plan_broadcasts_and_stays_in_jvm(spark, sf001, capsys):
    tagged = tagged_paragraphs(tables.papers(spark, sf001), tables.lexicon(spark, sf001, "disease"), strategy="join")
    tagged.explain()
    plan = capsys.readouterr().out
    assert "BroadcastNestedLoopJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonMapInArrow" not in plan


def test_auto_strategy_follows_vocabulary_size(spark, lexicon, capsys):
    df = spark.createDataFrame([(0, "VRS")], "i int, text string")
    tag_terms(df, lexicon, "text", keep=["i"]).explain()
    assert "BroadcastNestedLoopJoin" in capsys.readouterr().out  # 9 usable entries
    big = spark.createDataFrame(
        [(i, "disease", "C", None, f"term{i}") for i in range(tagging.AUTOMATON_MIN_ENTRIES + 1)], LEXICON_DDL
    )
    tag_terms(df, big, "text", keep=["i"]).explain()
    assert "MapInArrow" in capsys.readouterr().out


def test_lexicon_validation(spark):
    # Made-up entries: a null term, a blank term, and a case-insensitive duplicate.
    entries = [
        (0, "disease", "A", None, "Term"),
        (1, "disease", "A", None, "term"),
        (2, "disease", "B", None, "term"),
        (3, "disease", "A", None, None),
        (4, "disease", "A", None, " \t"),
        (5, "strain", "A", None, "Term"),
    ]
    df = spark.createDataFrame(entries, LEXICON_DDL)
    got = {(r["entry_id"], r["problem"]) for r in validate_lexicon(df).collect()}
    assert got == {(0, "duplicate_entry"), (1, "duplicate_entry"), (3, "null_term"), (4, "blank_term")}


def test_builtin_vocabularies(spark):
    from paperlens.sources.vocabularies import builtin_entries, builtin_lexicon

    entries = builtin_entries()
    assert Counter(e[1] for e in entries) == {"disease": 59, "strain": 35, "effect": 54, "intervention": 40}
    assert [e[0] for e in entries] == list(range(188))
    # Made-up paragraphs exercising nested terms, double listings and no word bounds.
    texts = ["SARS-CoV-2 spread", "quarantine", "primers in the archive", "vaccination"]
    got = tag(spark, builtin_lexicon(spark), texts)
    terms = {i: sorted(entries[e][4] for (j, e) in got if j == i) for i in range(len(texts))}
    assert terms[0] == ["SARS", "SARS", "SARS-CoV", "SARS-CoV-2"]
    assert terms[1] == ["quarantine", "quarantine"]
    assert terms[2] == ["HIV", "MERS", "MERS"]
    assert terms[3] == ["vaccination"]
