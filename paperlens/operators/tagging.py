"""Tagging text against a categorised vocabulary.

An entry of the vocabulary matches a text when its term, lower-cased, occurs
as a substring of the text lower-cased.  There are no word boundaries and no
other folding: ``MRV`` matches inside ``primrvs``, nested terms all fire, and a
term listed under two categories gives two rows.  A (text, entry) pair is
reported once however often the term occurs.  Null or empty texts and entries
whose term is null or blank give nothing.

Two physical strategies give identical rows:

``join``
    A broadcast nested-loop join of the texts with the vocabulary on
    ``lower(text).contains(lower(term))``.  It stays in the JVM, needs no
    shuffle, and streams the large side.  Cost grows with text size times the
    number of entries: every text is scanned once per entry.

``automaton``
    An Aho-Corasick automaton (Aho and Corasick, 1975) over the lower-cased
    terms, run per Arrow batch with ``mapInArrow``.  It scans each text once
    whatever the vocabulary size; it needs ``pyahocorasick`` on the executors.
    Lower-casing stays in the JVM on both sides, so both strategies apply the
    same case mapping.

``auto`` (default) picks the automaton for vocabularies of more than
``AUTOMATON_MIN_ENTRIES`` entries when ``pyahocorasick`` can be imported, and
the join otherwise.  Measured on the same machine with 129 entries, the
automaton was 1.5 times faster on 7 MB of text and 3.5 times faster on 71 MB;
the join's cost grows with entries times bytes, so the gap widens with data.

The vocabulary is broadcast only after its size is proven small: at most
``MAX_BROADCAST_ENTRIES`` entries and ``MAX_BROADCAST_BYTES`` of term text.
A larger vocabulary is cut into chunks that each satisfy the bound and the
texts are tagged once per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlens.functions.text import is_blank

ENTRY_COLUMNS = ("entry_id", "lexicon", "category", "subcategory", "term")
MAX_BROADCAST_ENTRIES = 50_000
AUTOMATON_MIN_ENTRIES = 16
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_NEEDLE = "_needle"
_LOWER_TEXT = "_lower_text"


def usable_entries(lexicon: DataFrame) -> DataFrame:
    """Entries that can be matched: term neither null nor blank."""
    return lexicon.filter(~is_blank("term"))


def _needles(lexicon: DataFrame) -> DataFrame:
    return usable_entries(lexicon).select(
        *[F.col(c) for c in ENTRY_COLUMNS], F.lower(F.col("term")).alias(_NEEDLE)
    )


def collect_small(df: DataFrame, max_rows: int, max_bytes: int, text_col: str) -> list[Row] | None:
    """Rows of ``df`` if it has at most ``max_rows`` rows and ``max_bytes`` of
    ``text_col``; otherwise None.  Never pulls more than ``max_rows + 1`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    size = sum(len((r[text_col] or "").encode("utf-8")) for r in rows)
    return rows if size <= max_bytes else None


def tag_terms(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """One row per (input row, matching entry).

    Output columns: ``keep`` (default: every input column) followed by
    ``entry_id, lexicon, category, subcategory, term``.
    """
    keep = list(df.columns) if keep is None else list(keep)
    entries = _needles(lexicon)
    texts = df.select(*[F.col(c) for c in keep], F.lower(F.col(text_col)).alias(_LOWER_TEXT)).filter(
        F.col(_LOWER_TEXT).isNotNull() & (F.col(_LOWER_TEXT) != "")
    )
    rows = collect_small(entries, MAX_BROADCAST_ENTRIES, MAX_BROADCAST_BYTES, _NEEDLE)
    if strategy == "auto":
        strategy = "automaton" if (rows is None or len(rows) > AUTOMATON_MIN_ENTRIES) and _have_automaton() else "join"
    if rows is not None:
        # Size proven: broadcast the (re-read, tiny) vocabulary itself.
        return _tag_small(texts, entries, rows, keep, strategy)
    return _tag_chunked(texts, entries, keep, strategy)


def _have_automaton() -> bool:
    import importlib.util

    return importlib.util.find_spec("ahocorasick") is not None


def _tag_small(texts: DataFrame, small: DataFrame, rows: list[Row], keep: list[str], strategy: str) -> DataFrame:
    if strategy == "join":
        joined = texts.join(F.broadcast(small), F.col(_LOWER_TEXT).contains(F.col(_NEEDLE)), "inner")
        return joined.select(*[F.col(c) for c in keep], *[F.col(c) for c in ENTRY_COLUMNS])
    if strategy == "automaton":
        return _tag_automaton(texts, small, rows, keep)
    raise ValueError(f"unknown tagging strategy {strategy!r}")


def bounded_chunks(entries: DataFrame, text_col: str = _NEEDLE) -> list[DataFrame]:
    """``entries`` cut into parts that each satisfy the broadcast bound.

    Entries are spread by a hash of their id.  Chunk sizes are counted (a small
    aggregate) and the number of chunks doubled until every one fits, or holds
    a single entry that is larger than the bound by itself.
    """
    size = [F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(text_col)).alias("b")]
    fits = lambda r: r["n"] <= 1 or (r["n"] <= MAX_BROADCAST_ENTRIES and (r["b"] or 0) <= MAX_BROADCAST_BYTES)
    whole = entries.agg(*size).first()
    if fits(whole):
        return [entries]
    n_chunks = math.ceil(max(whole["n"] / MAX_BROADCAST_ENTRIES, whole["b"] / MAX_BROADCAST_BYTES)) * 2
    while True:
        keyed = entries.withColumn("_chunk", F.pmod(F.xxhash64("entry_id"), F.lit(n_chunks)))
        sizes = keyed.groupBy("_chunk").agg(*size).collect()
        if all(map(fits, sizes)):
            return [keyed.filter(F.col("_chunk") == r["_chunk"]).drop("_chunk") for r in sizes]
        n_chunks *= 2


def _tag_chunked(texts: DataFrame, entries: DataFrame, keep: list[str], strategy: str) -> DataFrame:
    """Tag with a vocabulary too large to broadcast whole: once for each part of it."""
    parts = [
        _tag_small(texts, chunk, chunk.collect() if strategy == "automaton" else [], keep, strategy)
        for chunk in bounded_chunks(entries)
    ]
    return reduce(DataFrame.unionByName, parts)


def _tag_automaton(texts: DataFrame, small: DataFrame, rows: list[Row], keep: list[str]) -> DataFrame:
    needles = [(int(r["entry_id"]), r[_NEEDLE]) for r in rows]
    in_schema = texts.schema
    out_schema = T.StructType(
        [in_schema[c] for c in keep] + [T.StructField("entry_id", T.LongType(), False)]
    )
    matcher = _automaton_matcher(needles, keep)
    pairs = texts.mapInArrow(matcher, out_schema)
    labels = small.select(*[F.col(c) for c in ENTRY_COLUMNS])
    return pairs.join(F.broadcast(labels), "entry_id").select(
        *[F.col(c) for c in keep], *[F.col(c) for c in ENTRY_COLUMNS]
    )


def _automaton_matcher(needles: list[tuple[int, str]], keep: list[str]):
    """A ``mapInArrow`` function; the automaton is built once per task."""

    def run(batches: Iterable) -> Iterator:
        import ahocorasick
        import pyarrow as pa

        ids_by_needle: dict[str, list[int]] = {}
        for entry_id, needle in needles:
            ids_by_needle.setdefault(needle, []).append(entry_id)
        automaton = ahocorasick.Automaton()
        for needle, ids in ids_by_needle.items():
            automaton.add_word(needle, tuple(ids))
        automaton.make_automaton()
        have_words = len(ids_by_needle) > 0
        for batch in batches:
            texts = batch.column(_LOWER_TEXT).to_pylist()
            row_index: list[int] = []
            entry_ids: list[int] = []
            if have_words:
                for i, text in enumerate(texts):
                    found: set[int] = set()
                    for _, ids in automaton.iter(text):
                        found.update(ids)
                    for entry_id in found:
                        row_index.append(i)
                        entry_ids.append(entry_id)
            take = pa.array(row_index, type=pa.int64())
            columns = [batch.column(c).take(take) for c in keep]
            columns.append(pa.array(entry_ids, type=pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "entry_id"])

    return run


def validate_lexicon(lexicon: DataFrame) -> DataFrame:
    """Entries that cannot be used or are duplicated, one row per problem.

    ``null_term``: term is null.  ``blank_term``: term is empty or white space.
    ``duplicate_entry``: another entry has the same lexicon, category and
    subcategory (nulls equal) and the same term ignoring case.
    """
    from pyspark.sql import Window

    null_term = lexicon.filter(F.col("term").isNull()).select("entry_id", F.lit("null_term").alias("problem"))
    blank_term = lexicon.filter(F.col("term").isNotNull() & is_blank("term")).select(
        "entry_id", F.lit("blank_term").alias("problem")
    )
    same = Window.partitionBy("lexicon", "category", "subcategory", F.lower("term"))
    dup = (
        lexicon.filter(F.col("term").isNotNull())
        .withColumn("_n", F.count(F.lit(1)).over(same))
        .filter(F.col("_n") > 1)
        .select("entry_id", F.lit("duplicate_entry").alias("problem"))
    )
    return null_term.unionByName(blank_term).unionByName(dup)


def first_match_pattern(terms: Sequence[str]) -> str:
    """Java regex for the leftmost whole-word, case-sensitive match of any term.

    Word characters are Unicode letters, digits and underscore.  At one
    position the earliest term in ``terms`` wins, as regex alternation does.
    """
    from paperlens.functions.text import java_regex_literal

    word = r"[\p{L}\p{Nd}_]"
    alternatives = "|".join(java_regex_literal(t) for t in terms)
    return rf"(?<!{word})(?:{alternatives})(?!{word})"
