"""Misspelt mentions against the edit distance of every substring."""

from __future__ import annotations

import random

from paperlens.operators import tagging
from paperlens.plans.mentions import all_lexicon_mentions
from paperlens.plans.spelling import misspelt_term_mentions, tag_misspelt

ENTRIES = "entry_id long, lexicon string, category string, subcategory string, term string"


def edits(term, text, min_length):
    """0, 1 or None, by the cheapest match of the term with any substring."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(term, 1):
        before, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (c != d)))
    best = min(row)
    return best if best == 0 or (best == 1 and len(term) >= min_length) else None


def test_one_edit_equals_edit_distance(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abÉ x") for _ in range(n))
    terms = [*(word(rng.randrange(1, 12)) for _ in range(40)), None, "", " ", "aaaaaaaa", "ababab"]
    texts = [None, "", "a", *(word(rng.randrange(40)) for _ in range(150))]
    texts += [t[:k] + rng.choice(["", "Q", t[k : k + 1] + "q"]) + t[k + 1 :] for t in terms[:40] for k in range(len(t))]
    lexicon = spark.createDataFrame([(i, "disease", "c", None, t) for i, t in enumerate(terms)], ENTRIES)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    want = {
        (i, e, n) for i, text in enumerate(texts) if text for e, term in enumerate(terms)
        if term and term.strip() and (n := edits(term.lower(), text.lower(), 6)) is not None
    }
    for most in (50_000, 10):  # whole, and in parts
        monkeypatch.setattr(tagging, "MAX_BROADCAST_ENTRIES", most)
        got = tag_misspelt(rows, lexicon).collect()
        assert {(r.id, r.entry_id, r.edits) for r in got} == want and len(got) == len(want)


def test_exact_mentions_are_those_of_plain_tagging(spark, odd):
    got = misspelt_term_mentions(spark, odd).collect()
    exact = {(r.paper_id, r.paragraph_index, r.entry_id) for r in got if r.edits == 0}
    assert exact == {(r.paper_id, r.paragraph_index, r.entry_id) for r in all_lexicon_mentions(spark, odd).collect()}
    assert len({(r.source_file, r.paragraph_index, r.entry_id) for r in got}) == len(got)
