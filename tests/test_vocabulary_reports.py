"""The built-in vocabulary ranking and section densities against plain Python over the sample tables."""

from __future__ import annotations

from collections import Counter

from paperlens.plans import mentions
from paperlens.sources.vocabularies import builtin_entries


def test_builtin_vocabulary_ranking(spark, sf001):
    papers = spark.read.parquet(f"{sf001}/archive_papers.parquet").collect()
    texts = [p.text.lower() for r in papers for p in r.body_text or [] if p.text]
    want = []
    for _, lexicon, category, subcategory, term in builtin_entries():
        n = sum(term.lower() in t for t in texts)
        if n and (lexicon, term) != ("disease", "COVID-19"):
            want.append((lexicon, category, subcategory, term, n))
    want.sort(key=lambda r: (r[0], -r[4], r[1], r[2] or "", r[3]))
    assert [tuple(r) for r in mentions.builtin_vocabulary_ranking(spark, sf001).collect()] == want


def test_section_density(spark, sf001):
    papers = spark.read.parquet(f"{sf001}/papers.parquet").collect()
    entries = [(r.lexicon, r.term.lower()) for r in spark.read.parquet(f"{sf001}/lexicon.parquet").collect() if r.term and r.term.strip()]
    words, found = Counter(), Counter()
    for p in (p for r in papers for p in r.body_text or []):
        section = None if p.section is None else p.section.strip().lower()
        words[section] += len((p.text or "").split())
        for lexicon, term in entries:
            found[section, lexicon] += p.text is not None and term in p.text.lower()
    got = {(r.section, r.lexicon): (r.words, r.mentions) for r in mentions.paper_section_mention_density(spark, sf001).collect()}
    names = {lexicon for lexicon, _ in entries}
    assert got == {(s, n): (words[s], found[s, n]) for s in words for n in names}
