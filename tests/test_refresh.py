"""Mentions kept between runs equal full tagging, and only changed papers are tagged again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from paperlens.plans import intake, refresh
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.plans.refresh import refresh_mentions
from paperlens.sources import tables

PAPERS = "paper_id string, body_text array<struct<text: string>>"
ENTRIES = "entry_id long, lexicon string, category string, subcategory string, term string"


def test_incremental_refresh_equals_full_tagging(spark, sf001, scratch_dir):
    got = refresh.incremental_mention_refresh(spark, sf001, out=scratch_dir)
    landed = spark.read.json(f"{scratch_dir}/intake/documents")
    assert landed.count() > 0
    corpus = intake.upsert_corpus(intake.current_corpus(tables.papers(spark, sf001)), intake.ingest_paper_files(
        tables.paper_files(spark, sf001), f"{scratch_dir}/check"))
    full = tagged_paragraphs(corpus, tables.lexicon(spark, sf001), keep=("paper_id",))
    cols = ["paper_id", "paragraph_index", "entry_id"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in full.select(*cols).collect())


def papers(spark, texts):
    return spark.createDataFrame([(i, [(t,) for t in own] if own is not None else None) for i, own in texts.items()], PAPERS)


def found(run):
    return Counter((r.paper_id, r.paragraph_index, r.entry_id) for r in run.mentions.collect())


def expected(texts, terms):
    return Counter(
        (i, k, e) for i, own in texts.items() for k, t in enumerate(own or []) for e, term in terms.items() if t and term.lower() in t.lower()
    )


def test_runs_share_their_mentions(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(refresh, "MAX_FOLDERS", 3)
    terms = {1: "Fever", 2: "ever", 3: "haze"}
    lexicon = lambda: spark.createDataFrame([(i, "disease", "c", None, t) for i, t in terms.items()], ENTRIES)
    # Made-up texts; every step lists how many papers it has to tag.
    texts = {"a": ["fever, fever", None, "haze"], "b": None, "c": [], "d": ["FEVER"]}
    steps = [({}, 4), ({}, 0), ({"e": ["haze"], "a": ["haze"]}, 2), ({"d": ["haze", "fever"]}, 1), ({"f": [None]}, 1), ({"g": ["never"]}, 1), ({}, 0)]
    for number, (changes, tagged) in enumerate(steps):
        texts |= changes
        run = refresh_mentions(papers(spark, texts), lexicon(), scratch_dir)
        assert (run.number, run.tagged) == (number, tagged)
        assert found(run) == expected(texts, terms)
    del texts["e"]
    run = refresh_mentions(papers(spark, texts), lexicon(), scratch_dir)
    assert run.tagged == 0 and found(run) == expected(texts, terms)
    terms[4] = "ze"
    run = refresh_mentions(papers(spark, texts), lexicon(), scratch_dir)
    assert run.tagged == len(texts) and found(run) == expected(texts, terms)
    run = refresh_mentions(papers(spark, {}), lexicon(), scratch_dir)
    assert run.tagged == 0 and not found(run)


def test_change_report_equals_full_recounts(spark, sf001, odd, scratch_dir):
    for i, tables_dir in enumerate((sf001, odd)):
        lexicon = tables.lexicon(spark, tables_dir)
        entries = {r.entry_id: r for r in lexicon.collect()}
        corpora = [
            intake.current_corpus(tables.papers(spark, tables_dir)),
            intake.paper_corpus_upsert(spark, tables_dir, out=f"{scratch_dir}/{i}"),
        ]
        counts = [Counter(r.entry_id for r in tagged_paragraphs(c, lexicon).select("entry_id").collect()) for c in corpora]

        def rank(entry, count):
            return 1 + sum(n > count[entry] for e, n in count.items() if entries[e].lexicon == entries[entry].lexicon) if count[entry] else None

        want = {(*entries[e], counts[0][e], counts[1][e], rank(e, counts[0]), rank(e, counts[1])) for e in counts[0] | counts[1]}
        state = f"{scratch_dir}/state{i}"
        got = refresh.refresh_change_report(spark, tables_dir, state).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
        log = refresh.finished_runs(spark, state)
        assert 0 < log[1].tagged < log[0].tagged


def test_refresh_tags_only_new_papers_on_later_days(spark, sf001, scratch_dir):
    first = refresh.incremental_mention_refresh(spark, sf001, out=f"{scratch_dir}/1", state=f"{scratch_dir}/state")
    again = refresh.incremental_mention_refresh(spark, sf001, out=f"{scratch_dir}/2", state=f"{scratch_dir}/state")
    assert [r.tagged for r in refresh.finished_runs(spark, f"{scratch_dir}/state")][2:] == [0]
    assert again.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*again.columns))).first() == first.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*first.columns))).first()


def test_first_refresh_reads_the_parsed_papers_once(spark, sf0001, scratch_dir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    papers = tables.papers(spark, sf0001)
    monkeypatch.setattr(tables, "papers", lambda *_: papers.mapInArrow(counted, papers.schema))
    refresh.incremental_mention_refresh(spark, sf0001, out=scratch_dir).count()
    assert read.value == papers.count()


def test_refresh_of_papers_without_an_id(spark, scratch_dir):
    # Made-up texts; mentions are kept by paper_id, so a paper without one has none.
    corpus = papers(spark, {"a": ["fever"], None: ["fever"]})
    lexicon = spark.createDataFrame([(1, "disease", "c", None, "fever")], ENTRIES)
    for tagged in (2, 1):
        run = refresh_mentions(corpus, lexicon, scratch_dir)
        assert run.tagged == tagged and found(run) == Counter([("a", 0, 1)])
