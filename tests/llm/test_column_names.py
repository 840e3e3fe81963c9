"""Input columns that are named like an operator's own columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from paperlens.llm.fingerprints import with_fingerprints
from paperlens.llm.repeated_passages import strip_repeats, without_repeats
from paperlens.llm.source_mixing import mix_sources

PASSAGE = " ".join(f"word{i}" for i in range(80))
#: Made-up texts; the first two share a passage.
ROWS = [(1, f"one {PASSAGE}", "en"), (2, f"two {PASSAGE}", "en"), (3, "short", None), (4, None, "de")]


def named(spark, *names):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return docs.withColumns({n: F.lit(f"own {n}") for n in names})


def values(rows, *columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def test_fingerprints_replace_a_column_of_that_name(spark):
    plain = with_fingerprints(named(spark), {"text": "fingerprint"})
    clashing = with_fingerprints(named(spark, "Fingerprint"), {"text": "fingerprint"})
    assert clashing.columns == plain.columns
    assert values(clashing.collect(), *plain.columns) == values(plain.collect(), *plain.columns)


def test_mix_replaces_its_own_columns_only(spark):
    plain = mix_sources(named(spark), {"lang": F.col("lang")})
    clashing = mix_sources(named(spark, "tokens", "copies", "whole", "bucket"), {"lang": F.col("lang")})
    assert clashing.columns == ["doc_id", "text", "lang", "whole", "bucket", "tokens", "copies"]
    rows = clashing.collect()
    assert values(rows, *plain.columns) == values(plain.collect(), *plain.columns)
    assert {(r.whole, r.bucket) for r in rows} == {("own whole", "own bucket")}


def test_repeats_leave_other_columns_alone(spark):
    names = ("text_id", "n_bytes", "kept", "spans")
    plain, docs = strip_repeats(named(spark)), named(spark, *names)
    cut = strip_repeats(docs)
    assert cut.columns == docs.columns
    rows = cut.collect()
    assert values(rows, *plain.columns) == values(plain.collect(), *plain.columns)
    assert {tuple(r[n] for n in names) for r in rows} == {tuple(f"own {n}" for n in names)}
    full = without_repeats(docs)
    assert full.columns == ["doc_id", "lang", "text_id", "kept", "n_bytes", "n_removed", "spans"]
    assert {r.text_id for r in full.collect()} == {"own text_id"}
    assert {r.doc_id: r.n_removed > 400 for r in full.collect()} == {1: True, 2: True, 3: False, 4: False}
