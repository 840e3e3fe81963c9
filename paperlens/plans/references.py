"""What papers cite: references resolved to catalogue records, and papers related by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import doi_key, word_tokens
from paperlens.operators.overlap import most_similar_sets
from paperlens.plans.catalogue import current_records
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.plans.sql_fragments import CURRENT_CATALOGUE_CTE, PARAGRAPHS_CTE, mentions_cte, strip_sql, words_sql
from paperlens.session import materialise
from paperlens.sources import tables


def title_key(title: Column | str) -> Column:
    """A title's words in order, so that case, punctuation and spacing do not matter; null without words."""
    words = F.array_join(word_tokens(title), " ")
    return F.when(words != "", words)


def each_file_once(papers: DataFrame, *columns: Column | str) -> DataFrame:
    """``source_file`` and ``columns`` of each parsed file, however many rows repeat it."""
    return papers.select("source_file", *columns).dropDuplicates(["source_file"])


def _with_record(entries: DataFrame, records: DataFrame, key: str, name: str) -> DataFrame:
    """Add the smallest cord_uid among ``records`` with the entry's ``key`` as column ``name``.

    Entries without a key get one of their own that no record has, so that they
    spread over all tasks.  The records are written first: adaptive execution can
    then split a key that very many entries cite.
    """
    known = records.filter(F.col(key).isNotNull()).groupBy(F.concat(F.lit("="), key).alias("_key")).agg(F.min("cord_uid").alias(name))
    known = materialise(known, "references/keys")
    own = F.coalesce(F.concat(F.lit("="), key), F.concat(F.lit("-"), "source_file"))
    return entries.withColumn("_key", own).join(known, "_key", "left").drop("_key", key)


def resolved_references(papers: DataFrame, records: DataFrame) -> DataFrame:
    """Every bibliography entry with the catalogue record it cites.

    An entry cites the record with its DOI, or else the one with its title; of
    several, that with the smallest cord_uid.  Entries that match nothing stay,
    without ``cord_uid`` and ``matched_by``.  ``records`` are current catalogue records.
    """
    listed = F.arrays_zip(*[F.col(f"bib_entries.{c}").alias(c) for c in ("ref_id", "title", "doi")])
    files = each_file_once(papers, "paper_id", listed.alias("entries"))
    entries = files.select("source_file", "paper_id", F.posexplode("entries").alias("position", "e")).select(
        "source_file", "position", "paper_id", "e.ref_id", doi_key("e.doi").alias("doi"), title_key("e.title").alias("title")
    )
    records = records.select("cord_uid", doi_key("doi").alias("doi"), title_key("title").alias("title"))
    by_doi = _with_record(entries, records, "doi", "by_doi")
    both = _with_record(by_doi.withColumn("title", F.when(F.col("by_doi").isNull(), F.col("title"))), records, "title", "by_title")
    return both.select(
        "source_file", "position", "paper_id", "ref_id",
        F.coalesce("by_doi", "by_title").alias("cord_uid"),
        F.when(F.col("by_doi").isNotNull(), "doi").when(F.col("by_title").isNotNull(), "title").alias("matched_by"),
    )


def reference_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bibliography entries of the parsed papers with the current record each one cites."""
    records = materialise(current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", "doi", "title"), "references/records")
    return resolved_references(tables.papers(spark, tables_dir), records)


def cited_for_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary entries mentioned in the paragraphs that cite each record.

    A paragraph counts once for a record, however often it cites it.
    ``share`` is the part of the record's citing paragraphs that mention the entry.
    """
    papers = tables.papers(spark, tables_dir)
    resolved = reference_resolution(spark, tables_dir).filter("cord_uid is not null and ref_id is not null")
    refs = resolved.select("source_file", "ref_id", "cord_uid").distinct()
    marks = each_file_once(papers, F.col("body_text.cite_refs").alias("refs")).select("source_file", F.posexplode("refs").alias("paragraph_index", "refs"))
    cites = marks.select("source_file", "paragraph_index", F.explode("refs").alias("ref_id")).join(refs, ["source_file", "ref_id"])
    cites = materialise(cites.select("source_file", "paragraph_index", "cord_uid").distinct(), "references/citing_paragraphs")
    texts = each_file_once(papers, F.transform("body_text", lambda p: F.struct(p.text.alias("text"))).alias("body_text"))
    tagged = tagged_paragraphs(texts, tables.lexicon(spark, tables_dir), keep=("source_file",))
    citing = cites.groupBy("cord_uid").agg(F.count(F.lit(1)).alias("citing_paragraphs"))
    shared = cites.join(tagged, ["source_file", "paragraph_index"]).groupBy("cord_uid", "entry_id", "lexicon", "term").agg(F.count(F.lit(1)).alias("paragraphs"))
    return shared.join(citing, "cord_uid").select(
        "cord_uid", "entry_id", "lexicon", "term", "paragraphs", "citing_paragraphs", (F.col("paragraphs") / F.col("citing_paragraphs")).alias("share")
    )


def related_papers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each paper the ``k`` papers whose references overlap most with its own, ties kept."""
    cited = tables.papers(spark, tables_dir).select("paper_id", F.explode("bib_entries.doi").alias("doi")).select("paper_id", doi_key("doi").alias("doi"))
    near = most_similar_sets(cited, "paper_id", "doi", k)
    return near.select("paper_id", F.col("other").alias("related_paper_id"), F.col("shared").alias("shared_references"), "similarity", "rank")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

_DOI = f"nullif(lower({strip_sql('doi')}), '')"
_TITLE = f"nullif(array_to_string({words_sql('title')}, ' '), '')"

_RESOLVED = f"""files AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file) AS n FROM papers) WHERE n = 1),
entries AS (
  SELECT source_file, paper_id, position, e.ref_id AS ref_id, e.doi AS doi, e.title AS title FROM (
    SELECT source_file, paper_id, unnest(bib_entries) AS e, generate_subscripts(bib_entries, 1) - 1 AS position FROM files)),
by_doi AS (SELECT {_DOI} AS key, min(cord_uid) AS uid FROM current_catalogue GROUP BY key),
by_title AS (SELECT {_TITLE} AS key, min(cord_uid) AS uid FROM current_catalogue GROUP BY key),
resolved AS (
  SELECT source_file, position::INT AS position, paper_id, ref_id, coalesce(d.uid, t.uid) AS cord_uid,
         CASE WHEN d.uid IS NOT NULL THEN 'doi' WHEN t.uid IS NOT NULL THEN 'title' END AS matched_by
  FROM entries LEFT JOIN by_doi d ON d.key = {_DOI} LEFT JOIN by_title t ON t.key = {_TITLE})"""

REFERENCE_RESOLUTION_SQL = f"WITH {CURRENT_CATALOGUE_CTE}, {_RESOLVED} SELECT * FROM resolved"

CITED_FOR_TERMS_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RESOLVED}, {PARAGRAPHS_CTE.replace("AS row_id, * FROM papers", "AS row_id, * FROM files")}, {mentions_cte()},
marks AS (
  SELECT source_file, i AS paragraph_index, unnest(refs) AS ref_id FROM (
    SELECT source_file, p.cite_refs AS refs, i FROM (
      SELECT source_file, unnest(body_text) AS p, generate_subscripts(body_text, 1) - 1 AS i FROM files))),
cites AS (SELECT DISTINCT source_file, paragraph_index, cord_uid FROM marks JOIN resolved USING (source_file, ref_id) WHERE cord_uid IS NOT NULL),
citing AS (SELECT cord_uid, count(*) AS citing_paragraphs FROM cites GROUP BY cord_uid),
shared AS (SELECT cord_uid, entry_id, lexicon, term, count(*) AS paragraphs FROM cites JOIN mentions USING (source_file, paragraph_index) GROUP BY ALL)
SELECT shared.*, citing_paragraphs, paragraphs / citing_paragraphs AS share FROM shared JOIN citing USING (cord_uid)"""

RELATED_PAPERS_SQL = f"""
WITH refs AS (SELECT DISTINCT paper_id, {_DOI} AS doi FROM (SELECT paper_id, unnest(bib_entries).doi AS doi FROM papers) WHERE {_DOI} IS NOT NULL),
sizes AS (SELECT paper_id, count(*) AS n FROM refs GROUP BY paper_id),
pairs AS (SELECT a.paper_id, b.paper_id AS related_paper_id, count(*) AS shared_references
          FROM refs a JOIN refs b ON a.doi = b.doi AND a.paper_id <> b.paper_id GROUP BY ALL),
scored AS (SELECT p.*, shared_references / (a.n + b.n - shared_references) AS similarity
           FROM pairs p JOIN sizes a ON a.paper_id = p.paper_id JOIN sizes b ON b.paper_id = related_paper_id)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY paper_id ORDER BY similarity DESC) AS rank FROM scored) WHERE rank <= 10"""

REFERENCE_SQL = {
    "reference_resolution": REFERENCE_RESOLUTION_SQL,
    "cited_for_terms": CITED_FOR_TERMS_SQL,
    "related_papers": RELATED_PAPERS_SQL,
}
