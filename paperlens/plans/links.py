"""Jobs that join the catalogue with the parsed papers.

A catalogue record names its paper documents in ``sha`` (``;``-separated).
Papers are linked to the current record whose ids include them (the
smallest cord_uid when several do).  Mention counts are aggregated per paper
*before* they meet the catalogue, so the join moves one row per paper and
label rather than one per mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.dates import publish_year
from paperlens.functions.text import doi_key, normal_key, paper_ids, split_trimmed
from paperlens.plans.catalogue import current_records
from paperlens.operators.tagging import tag_terms
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.plans.sql_fragments import CURRENT_CATALOGUE_CTE, PARAGRAPHS_CTE, mentions_cte, sha_ids_sql, strip_sql
from paperlens.sources import tables


def record_papers(current: DataFrame) -> DataFrame:
    """Distinct (cord_uid, paper_id) pairs named by current records."""
    return current.select("cord_uid", F.explode(paper_ids("sha")).alias("paper_id")).distinct()


def paper_record(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each linked paper_id with its record (the smallest cord_uid naming it)
    and that record's ``carry`` columns, from one pass over the records."""
    named = current.select("cord_uid", *carry, F.explode(paper_ids("sha")).alias("paper_id"))
    best = named.groupBy("paper_id").agg(F.min(F.struct("cord_uid", *carry)).alias("_r"))
    return best.select("paper_id", *[F.col(f"_r.{c}").alias(c) for c in ("cord_uid", *carry)])


def catalogue_paper_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current (cord_uid, paper_id) links with ``found`` when papers holds the id."""
    links = record_papers(current_records(tables.catalogue(spark, tables_dir)))
    known = tables.papers(spark, tables_dir).select("paper_id").distinct().withColumn("found", F.lit(True))
    return links.join(known, "paper_id", "left").select(
        "cord_uid", "paper_id", F.coalesce("found", F.lit(False)).alias("found")
    )


def unparsed_catalogue_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records with no parsed paper: ``no_sha`` or ``missing_parse``."""
    cur = current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", paper_ids("sha").alias("ids"))
    known = tables.papers(spark, tables_dir).select("paper_id").distinct()
    found = (
        cur.select("cord_uid", F.explode("ids").alias("paper_id"))
        .join(known, "paper_id", "left_semi")
        .select("cord_uid")
        .distinct()
    )
    missing = cur.join(found, "cord_uid", "left_anti")
    return missing.select(
        "cord_uid", F.when(F.size("ids") == 0, F.lit("no_sha")).otherwise(F.lit("missing_parse")).alias("reason")
    )


def uncatalogued_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper ids no catalogue row (any release) names, with their row counts."""
    named = tables.catalogue(spark, tables_dir).select(F.explode(paper_ids("sha")).alias("paper_id")).distinct()
    counts = tables.papers(spark, tables_dir).groupBy("paper_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(named, "paper_id", "left_anti")


def _disease_mentions_per_paper(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tagged_paragraphs(
        tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir, "disease"), keep=("paper_id",)
    )
    return tagged.groupBy("paper_id", F.col("term").alias("disease"), "category").agg(F.count(F.lit(1)).alias("n"))


def disease_ranking_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease mentions per publication year of the linked current record."""
    cur = current_records(tables.catalogue(spark, tables_dir)).withColumn("year", publish_year("publish_time"))
    years = paper_record(cur, ("year",)).filter(F.col("year").isNotNull())
    joined = _disease_mentions_per_paper(spark, tables_dir).join(years, "paper_id")
    return joined.groupBy(F.col("year").cast("int").alias("year"), "disease", "category").agg(
        F.sum("n").cast("long").alias("occurrences")
    )


def disease_ranking_by_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease mentions per journal of the linked current record (null is a group)."""
    cur = current_records(tables.catalogue(spark, tables_dir))
    journals = paper_record(cur, ("journal",))
    joined = _disease_mentions_per_paper(spark, tables_dir).join(journals, "paper_id")
    return joined.groupBy("journal", "disease", "category").agg(F.sum("n").cast("long").alias("occurrences"))


def citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current record: distinct paper ids with a reference to its DOI."""
    cur = current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", doi_key("doi").alias("doi")).filter(
        F.col("doi").isNotNull()
    )
    cites = (
        tables.papers(spark, tables_dir)
        .select("paper_id", F.explode("bib_entries.doi").alias("doi"))
        .select("paper_id", doi_key("doi").alias("doi"))
        .filter(F.col("doi").isNotNull())
        .distinct()
    )
    # A record has one DOI, so papers are counted before the join, not after it.
    counted = cites.groupBy("doi").agg(F.count("paper_id").alias("citing_papers"))
    return cur.join(counted, "doi").select("cord_uid", "citing_papers")


def catalogue_paper_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each found link: title agreement and the two author counts."""
    cur = current_records(tables.catalogue(spark, tables_dir))
    links = record_papers(cur)
    papers = tables.papers(spark, tables_dir).select(
        "paper_id",
        "source_file",
        F.col("metadata.title").alias("paper_title"),
        F.coalesce(F.array_size("metadata.authors"), F.lit(0)).alias("paper_authors"),
    )
    first = papers.groupBy("paper_id").agg(F.min_by(F.struct("paper_title", "paper_authors"), "source_file").alias("p"))
    records = cur.select(
        "cord_uid",
        normal_key("title").alias("cat_title"),
        F.coalesce(F.array_size(split_trimmed("authors", ";")), F.lit(0)).alias("catalogue_authors"),
    )
    joined = links.join(first, "paper_id").join(records, "cord_uid")
    pt = normal_key("p.paper_title")
    ct = F.col("cat_title")
    return joined.select(
        "cord_uid",
        "paper_id",
        F.when(ct.isNull() | (ct == "") | pt.isNull() | (pt == ""), F.lit(None).cast("boolean")).otherwise(ct == pt).alias(
            "title_match"
        ),
        F.col("catalogue_authors").cast("long").alias("catalogue_authors"),
        F.col("p.paper_authors").cast("long").alias("paper_authors"),
    )


def disease_ranking_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease mentions per release in which the linked record first appeared.

    Follows how the literature added in each weekly release talks about each
    disease.  Mentions are counted per paper first, then joined to the
    record's first release.
    """
    catalogue = tables.catalogue(spark, tables_dir)
    cur = current_records(catalogue)
    first_release = catalogue.groupBy("cord_uid").agg(
        F.min(F.try_to_date(F.col("release"), "yyyy-MM-dd")).alias("first_release")
    )
    linked = paper_record(cur).join(first_release, "cord_uid")
    joined = _disease_mentions_per_paper(spark, tables_dir).join(linked, "paper_id")
    return joined.groupBy("first_release", "disease", "category").agg(F.sum("n").cast("long").alias("occurrences"))


def abstract_disease_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease mentions in the abstracts of current catalogue records.

    One row per (record, matching disease entry), with the record id; the
    same matching rule as body paragraphs, so the two can be compared.
    """
    cur = current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", "abstract")
    tagged = tag_terms(cur, tables.lexicon(spark, tables_dir, "disease"), "abstract", keep=["cord_uid"])
    return tagged.select("cord_uid", F.col("term").alias("disease"), "category")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

_RECORD_PAPERS = f"""record_papers AS (
  SELECT DISTINCT cord_uid, unnest({sha_ids_sql()}) AS paper_id FROM current_catalogue)"""
_PAPER_RECORD = """paper_record AS (SELECT paper_id, min(cord_uid) AS cord_uid FROM record_papers GROUP BY paper_id)"""
_DOI = f"lower({strip_sql('doi')})"

CATALOGUE_PAPER_LINKS_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RECORD_PAPERS}
SELECT cord_uid, paper_id, paper_id IN (SELECT paper_id FROM papers) AS found FROM record_papers"""

UNPARSED_CATALOGUE_RECORDS_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RECORD_PAPERS},
found AS (SELECT DISTINCT cord_uid FROM record_papers WHERE paper_id IN (SELECT paper_id FROM papers))
SELECT cord_uid, CASE WHEN len({sha_ids_sql()}) = 0 OR sha IS NULL THEN 'no_sha' ELSE 'missing_parse' END AS reason
FROM current_catalogue WHERE cord_uid NOT IN (SELECT cord_uid FROM found)"""

UNCATALOGUED_PAPERS_SQL = f"""
WITH named AS (SELECT DISTINCT unnest({sha_ids_sql()}) AS paper_id FROM catalogue)
SELECT paper_id, count(*) AS rows FROM papers WHERE paper_id NOT IN (SELECT paper_id FROM named WHERE paper_id IS NOT NULL)
GROUP BY paper_id"""

CITATION_COUNTS_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE},
refs AS (SELECT DISTINCT paper_id, lower({strip_sql('b.doi')}) AS doi
         FROM (SELECT paper_id, unnest(bib_entries) AS b FROM papers) WHERE b.doi IS NOT NULL AND {strip_sql('b.doi')} <> ''),
dois AS (SELECT cord_uid, {_DOI} AS doi FROM current_catalogue WHERE doi IS NOT NULL AND {strip_sql('doi')} <> '')
SELECT cord_uid, count(DISTINCT paper_id) AS citing_papers FROM refs JOIN dois USING (doi) GROUP BY cord_uid"""

_YEAR = (
    "CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(publish_time, '%Y-%m-%d') IS NOT NULL THEN CAST(left(publish_time, 4) AS INT) "
    "WHEN regexp_full_match(publish_time, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(left(publish_time, 4) AS INT) "
    "WHEN regexp_full_match(publish_time, '[0-9]{4}') THEN CAST(publish_time AS INT) END"
)

DISEASE_RANKING_BY_YEAR_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RECORD_PAPERS}, {_PAPER_RECORD}, {PARAGRAPHS_CTE}, {mentions_cte("lexicon = 'disease'")}
SELECT {_YEAR} AS year, m.term AS disease, m.category, count(*) AS occurrences
FROM mentions m JOIN paper_record pr USING (paper_id) JOIN current_catalogue c ON c.cord_uid = pr.cord_uid
WHERE {_YEAR} IS NOT NULL GROUP BY ALL"""

DISEASE_RANKING_BY_JOURNAL_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RECORD_PAPERS}, {_PAPER_RECORD}, {PARAGRAPHS_CTE}, {mentions_cte("lexicon = 'disease'")}
SELECT c.journal, m.term AS disease, m.category, count(*) AS occurrences
FROM mentions m JOIN paper_record pr USING (paper_id) JOIN current_catalogue c ON c.cord_uid = pr.cord_uid
GROUP BY ALL"""

CATALOGUE_PAPER_CONSISTENCY_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RECORD_PAPERS},
first_rows AS (
  SELECT paper_id, metadata.title AS paper_title, coalesce(len(metadata.authors), 0) AS paper_authors FROM (
    SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY source_file) AS rn FROM papers) WHERE rn = 1)
SELECT r.cord_uid, r.paper_id,
       CASE WHEN c.title IS NULL OR {strip_sql('c.title')} = '' OR f.paper_title IS NULL OR {strip_sql('f.paper_title')} = '' THEN NULL
            ELSE lower({strip_sql('c.title')}) = lower({strip_sql('f.paper_title')}) END AS title_match,
       coalesce(len({sha_ids_sql('c.authors')}), 0) AS catalogue_authors, f.paper_authors
FROM record_papers r JOIN first_rows f USING (paper_id) JOIN current_catalogue c ON c.cord_uid = r.cord_uid"""

DISEASE_RANKING_BY_RELEASE_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}, {_RECORD_PAPERS}, {_PAPER_RECORD}, {PARAGRAPHS_CTE}, {mentions_cte("lexicon = 'disease'")},
first_release AS (SELECT cord_uid, min(try_cast(release AS DATE)) AS first_release FROM catalogue GROUP BY cord_uid)
SELECT f.first_release, m.term AS disease, m.category, count(*) AS occurrences
FROM mentions m JOIN paper_record pr USING (paper_id) JOIN first_release f ON f.cord_uid = pr.cord_uid
GROUP BY ALL"""

ABSTRACT_DISEASE_MENTIONS_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE},
usable AS (SELECT * FROM lexicon WHERE lexicon = 'disease' AND term IS NOT NULL AND {strip_sql('term')} <> '')
SELECT c.cord_uid, l.term AS disease, l.category
FROM current_catalogue c JOIN usable l ON contains(lower(c.abstract), lower(l.term))
WHERE c.abstract IS NOT NULL AND c.abstract <> ''"""

REFERENCE_SQL = {
    "disease_ranking_by_release": DISEASE_RANKING_BY_RELEASE_SQL,
    "abstract_disease_mentions": ABSTRACT_DISEASE_MENTIONS_SQL,
    "catalogue_paper_links": CATALOGUE_PAPER_LINKS_SQL,
    "unparsed_catalogue_records": UNPARSED_CATALOGUE_RECORDS_SQL,
    "uncatalogued_papers": UNCATALOGUED_PAPERS_SQL,
    "citation_counts": CITATION_COUNTS_SQL,
    "disease_ranking_by_year": DISEASE_RANKING_BY_YEAR_SQL,
    "disease_ranking_by_journal": DISEASE_RANKING_BY_JOURNAL_SQL,
    "catalogue_paper_consistency": CATALOGUE_PAPER_CONSISTENCY_SQL,
}
