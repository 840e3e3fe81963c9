"""Terms hidden from the vocabulary come back as suggestions for it."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paperlens.plans.suggestions import mined_phrases, phrase_occurrences, suggested_terms

# Made-up terms and sentences; each vocabulary has contexts of its own.
DISEASES = ["marsh fever", "tin lung", "pale gout", "grey cough", "orbel", "sand palsy"]
TREATMENTS = ["norvane", "salt bath", "deep rest", "velmine", "cold wrap", "mint steam"]
ABOUT_DISEASES = ["patients suffering from {} were admitted", "deaths caused by {} rose sharply", "symptoms of {} include pain"]
ABOUT_TREATMENTS = ["patients treated with {} daily recovered", "doses of {} were doubled", "therapy using {} helped many"]


def test_hidden_terms_are_suggested(spark):
    rng = random.Random(3)
    filler = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "ve", "zo") for b in ("ran", "sel", "tor", "vim", "xed")]
    texts = []
    for terms, about in ((DISEASES, ABOUT_DISEASES), (TREATMENTS, ABOUT_TREATMENTS)):
        for term in terms * 12:
            texts.append(" ".join([*rng.choices(filler, k=12), rng.choice(about).format(term), *rng.choices(filler, k=12)]))
    papers = spark.createDataFrame([(str(i), [(t,), (None,), (texts[0],)]) for i, t in enumerate(texts)], "paper_id string, body_text array<struct<text: string>>")
    listed = [("disease", t) for t in DISEASES[:4]] + [("intervention", t.upper()) for t in TREATMENTS[:4]] + [("disease", None)]
    lexicon = spark.createDataFrame([(i, name, "c", None, t) for i, (name, t) in enumerate(listed)], "entry_id long, lexicon string, category string, subcategory string, term string")
    got = suggested_terms(papers, lexicon, k=6).collect()
    found = {name: {r.phrase for r in got if r.lexicon == name} for name in ("disease", "intervention")}
    hidden = {"disease": set(DISEASES[4:]), "intervention": set(TREATMENTS[4:])}
    assert sum(len(found[name] & hidden[name]) for name in hidden) >= 3, found
    assert not {r.phrase for r in got} & {t for _, t in listed if t}
    assert suggested_terms(papers.limit(0), lexicon).count() == 0


def test_runs_left_out_are_not_needed(spark):
    rng = random.Random(5)
    common = ["the", "of", "in"]
    words = [*common * 4, "loss", "smell", "taste", "early", "onset"]
    lines = [[*rng.choices(words, k=9), "loss", "of", "smell", *rng.choices(words, k=9), "early", "onset"] for _ in range(60)]
    texts = spark.createDataFrame([(x,) for x in lines], "words array<string>")
    counted = lambda runs: runs.groupBy("phrase", "size").agg(F.count(F.lit(1)).alias("n"))
    every, fewer = phrase_occurrences(texts), phrase_occurrences(texts, common, parts=True)
    want = {tuple(r) for r in mined_phrases(counted(every), common, 5).collect()}
    assert {tuple(r) for r in mined_phrases(counted(fewer), common, 5).collect()} == want
    assert {"loss of smell", "early onset"} <= {phrase for phrase, _, _ in want}
    assert fewer.count() < 0.7 * every.count()
    assert {r.phrase for r in phrase_occurrences(texts, common).collect()} >= {phrase for phrase, _, _ in want}


def test_terms_of_common_words_keep_their_contexts(spark):
    # Made-up sentences; the listed term is in nearly every text, so it is a common word as well.
    rng = random.Random(7)
    filler = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "ve", "zo") for b in ("ran", "sel", "tor", "vim", "xed") for c in "aeio"]
    texts = [" ".join(["patients with", "fever" if i % 12 else "orbel", "were admitted", *rng.choices(filler, k=9)]) for i in range(100)]
    papers = spark.createDataFrame([(str(i), [(t,)]) for i, t in enumerate(texts)], "paper_id string, body_text array<struct<text: string>>")
    lexicon = spark.createDataFrame([(1, "disease", "c", None, "fever")], "entry_id long, lexicon string, category string, subcategory string, term string")
    assert "orbel" in {r.phrase for r in suggested_terms(papers, lexicon).collect()}
