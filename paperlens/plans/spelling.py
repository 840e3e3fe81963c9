"""Vocabulary mentions that hold one wrong, missing or extra character.

A term with one edit keeps one of its halves intact.  An automaton over all terms
and halves finds these in one pass over each text, and only where a half occurs is
the rest of its term compared with the text next to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlens.operators.flatten import paragraphs
from paperlens.operators.tagging import bounded_chunks, usable_entries
from paperlens.plans.references import each_file_once
from paperlens.sources import tables


def one_edit_ahead(text: str, at: int, rest: str) -> bool:
    """Whether some substring of ``text`` that starts at ``at`` is ``rest`` but for one edit at most."""
    same = 0
    while same < len(rest) and text[at + same : at + same + 1] == rest[same]:
        same += 1
    if same == len(rest):
        return True
    wrong = at + same
    return (
        text.startswith(rest[same + 1 :], wrong)  # a character is missing
        or (wrong < len(text) and text.startswith(rest[same + 1 :], wrong + 1))  # another one stands there
        or text.startswith(rest[same:], wrong + 1)  # there is an extra one
    )


def _finder(terms: dict[str, list[int]], min_length: int):
    """A function from a lower-cased text to ``{entry_id: edits}``."""
    import ahocorasick

    marks: dict[str, list[tuple[str, int]]] = {}
    for term in terms:
        marks.setdefault(term, []).append((term, 0))
        if len(term) >= max(2, min_length):
            marks.setdefault(term[: len(term) // 2], []).append((term, 1))
            marks.setdefault(term[len(term) // 2 :], []).append((term, 2))
    automaton = ahocorasick.Automaton()
    for mark, uses in marks.items():
        automaton.add_word(mark, (len(mark), uses))
    automaton.make_automaton()

    def find(text: str) -> dict[int, int]:
        found: dict[str, int] = {}
        backwards = None
        for last, (size, uses) in automaton.iter(text) if marks else ():
            for term, part in uses:
                if part == 0:
                    found[term] = 0
                elif term in found:
                    continue
                elif part == 1:
                    if one_edit_ahead(text, last + 1, term[size:]):
                        found[term] = 1
                else:
                    backwards = backwards or text[::-1]
                    if one_edit_ahead(backwards, len(text) - 1 - last + size, term[: len(term) - size][::-1]):
                        found[term] = 1
        return {entry: edits for term, edits in found.items() for entry in terms[term]}

    return find


def tag_misspelt(texts: DataFrame, lexicon: DataFrame, min_length: int = 6) -> DataFrame:
    """Rows of ``texts`` without their ``text``, one for each entry that the text mentions, with ``entry_id`` and ``edits``.

    ``edits`` is 0 where the term occurs as it is, else 1.  Terms shorter than
    ``min_length`` characters match only as they are.  Case does not matter.
    Null and empty texts and null and blank terms match nothing.
    """
    kept = [c for c in texts.columns if c != "text"]
    lowered = texts.select(*kept, F.lower("text").alias("text")).filter("text <> ''")
    schema = T.StructType([*lowered.drop("text").schema, *T.StructType.fromDDL("entry_id bigint, edits int")])
    needles = usable_entries(lexicon).select("entry_id", F.lower("term").alias("needle"))

    def tagged(chunk: DataFrame) -> DataFrame:
        terms: dict[str, list[int]] = {}
        for r in chunk.collect():
            terms.setdefault(r.needle, []).append(r.entry_id)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = _finder(terms, min_length)
            for batch in batches:
                found = [(i, e, n) for i, t in enumerate(batch.column(len(kept)).to_pylist()) for e, n in find(t).items()]
                rows = batch.take(pa.array([i for i, _, _ in found], pa.int64()))
                ids, edits = pa.array([e for _, e, _ in found], pa.int64()), pa.array([n for _, _, n in found], pa.int32())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], ids, edits], names=[*kept, "entry_id", "edits"])

        return lowered.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(tagged, bounded_chunks(needles, "needle")))


def misspelt_term_mentions(spark: SparkSession, tables_dir: str, min_length: int = 6) -> DataFrame:
    """Every paragraph and vocabulary entry it mentions, also with one character wrong; each parsed file counts once."""
    papers = each_file_once(tables.papers(spark, tables_dir), "paper_id", F.transform("body_text", lambda p: F.struct(p.text.alias("text"))).alias("body_text"))
    lexicon = tables.lexicon(spark, tables_dir)
    found = tag_misspelt(paragraphs(papers, keep=("source_file", "paper_id")), lexicon, min_length)
    return found.join(lexicon.select("entry_id", "lexicon", "term"), "entry_id").select(
        "source_file", "paragraph_index", "entry_id", "paper_id", "lexicon", "term", "edits"
    )
