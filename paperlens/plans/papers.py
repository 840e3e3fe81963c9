"""Paper jobs: flattening, authors, affiliations, sections and paragraphs.

Papers are nested rows; jobs select only the nested fields they use (so the
Parquet scan reads just those), explode with the non-outer generators, and
aggregate with map-side combining.  One author and one institution are far
more frequent than the rest; distinct counts for them go through Spark's
two-phase distinct aggregation, which spreads the hot key's values over the
cluster before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import is_blank, normal_key, strip_space
from paperlens.operators.flatten import authors, paragraphs
from paperlens.operators.ranking import count_by
from paperlens.operators.records import distinct_rows
from paperlens.plans.common import land
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.plans.sql_fragments import PARAGRAPHS_CTE, mentions_cte, strip_sql
from paperlens.session import run_folder
from paperlens.sources import tables
from paperlens.sources.files import scan_json_documents, sink_json_lines
from paperlens.sources.tables import PAPERS_DDL


def paper_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per body paragraph with its 0-based position, section and text."""
    return paragraphs(
        tables.papers(spark, tables_dir), keep=("paper_id", "source_file"), fields=("section", "text")
    ).select("paper_id", "source_file", "paragraph_index", "section", "text")


def paper_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed author with position and affiliation institution and country."""
    rows = authors(tables.papers(spark, tables_dir), keep=("paper_id", "source_file"), with_position=True)
    return rows.select(
        "paper_id",
        "source_file",
        F.col("position").cast("int").alias("position"),
        "first",
        "middle",
        "last",
        "suffix",
        "email",
        F.col("affiliation.institution").alias("institution"),
        F.col("affiliation.country").alias("country"),
    )


def paper_authors_of(papers: DataFrame) -> DataFrame:
    """Distinct (first_name, last_name) exactly as stored; nulls compare equal."""
    return distinct_rows(
        authors(papers, keep=(), fields=("first", "last")).select(
            F.col("first").alias("first_name"), F.col("last").alias("last_name")
        )
    )


def paper_authors(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Silver table of distinct author names found in the parsed papers."""
    return land(spark, paper_authors_of(tables.papers(spark, tables_dir)), "silver/authors", out, fmt)


def normalised_names(papers: DataFrame, keep=("paper_id",), with_affiliation: bool = False) -> DataFrame:
    """Author names trimmed and lower-cased; null first is empty; blank last skipped."""
    fields = ("first", "last", "affiliation") if with_affiliation else ("first", "last")
    rows = authors(papers, keep=keep, fields=fields)
    return rows.filter(~is_blank("last")).select(
        *keep,
        normal_key("last").alias("last_name"),
        F.coalesce(normal_key("first"), F.lit("")).alias("first_name"),
        *(["affiliation"] if with_affiliation else []),
    )


def author_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct papers per normalised author name, most prolific first."""
    names = normalised_names(tables.papers(spark, tables_dir)).select("paper_id", "first_name", "last_name").distinct()
    counts = count_by(names, ["first_name", "last_name"], "papers")
    return counts.orderBy(F.col("papers").desc(), "last_name", "first_name")


def _affiliation_ranking(papers: DataFrame, field: str) -> DataFrame:
    rows = authors(papers, keep=("paper_id",), fields=("affiliation",)).filter(F.col("affiliation").isNotNull())
    keyed = rows.select("paper_id", strip_space(F.col(f"affiliation.{field}")).alias(field)).filter(
        F.col(field).isNotNull() & (F.col(field) != "")
    )
    ranked = keyed.groupBy(field).agg(
        F.countDistinct("paper_id").alias("papers"), F.count(F.lit(1)).alias("authorships")
    )
    return ranked.orderBy(F.col("papers").desc(), F.col(field).asc())


def institution_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institutions by distinct papers with an author there, and authorships."""
    return _affiliation_ranking(tables.papers(spark, tables_dir), "institution")


def country_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries by distinct papers with an author there, and authorships."""
    return _affiliation_ranking(tables.papers(spark, tables_dir), "country")


def author_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First names spelt several ways under one surname and initial."""
    rows = authors(tables.papers(spark, tables_dir), keep=("paper_id",), fields=("first", "last")).filter(
        ~is_blank("first") & ~is_blank("last")
    )
    keyed = rows.select(
        "paper_id",
        normal_key("last").alias("last_key"),
        F.lower(F.substring(strip_space("first"), 1, 1)).alias("initial"),
        strip_space("first").alias("spelling"),
    )
    grouped = keyed.groupBy("last_key", "initial").agg(
        F.sort_array(F.collect_set("spelling")).alias("variants"), F.countDistinct("paper_id").alias("papers")
    )
    return grouped.filter(F.size("variants") >= 2)


def approx_distinct_authors(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct author names per affiliation country (HLL sketches).

    Uses Spark's DataSketches HLL aggregate with 2^``lg_config_k`` buckets:
    relative standard error about 1.04 / 2^(lg_config_k / 2), 0.4% at the
    default, so an estimate strays beyond 2% of the truth with negligible
    probability; small groups are counted exactly.  Sketches are merged
    map-side and kept as one binary buffer, so a hot country costs one small
    sketch per partition.
    """
    names = normalised_names(tables.papers(spark, tables_dir), with_affiliation=True)
    country = strip_space(F.col("affiliation.country"))
    keyed = names.select(
        F.when(country != "", country).alias("country"),
        F.concat_ws("\u0000", "last_name", "first_name").alias("name"),
    )
    sketch = F.hll_sketch_agg("name", lg_config_k)
    return keyed.groupBy("country").agg(F.hll_sketch_estimate(sketch).cast("double").alias("authors"))


def paragraph_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 of paragraph length in code points.

    ``percentile_approx`` returns lengths that occur in the data with rank
    error about 1/``accuracy``; its sketches merge map-side.
    """
    qs = [0.5, 0.9, 0.99]
    lengths = paragraphs(tables.papers(spark, tables_dir), keep=()).filter(F.col("text").isNotNull()).select(
        F.length("text").alias("n")
    )
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("q"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("q").alias("length"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.length").cast("long").alias("length"))


def section_paragraph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs and distinct papers per normalised section name (null kept)."""
    paras = paragraphs(tables.papers(spark, tables_dir), keep=("paper_id",), fields=("section",))
    keyed = paras.select("paper_id", normal_key("section").alias("section"))
    return keyed.groupBy("section").agg(
        F.count(F.lit(1)).alias("paragraphs"), F.countDistinct("paper_id").alias("papers")
    )


def duplicate_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph texts found in at least two distinct papers (boilerplate).

    Texts are grouped by a 64-bit hash together with the text itself, so the
    shuffle key is cheap while the comparison stays exact.
    """
    paras = paragraphs(tables.papers(spark, tables_dir), keep=("paper_id",)).filter(
        F.col("text").isNotNull() & (F.col("text") != "")
    )
    per_paper = paras.groupBy(F.xxhash64("text").alias("h"), "text", "paper_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_paper.groupBy("h", "text").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("n").cast("long").alias("occurrences")
    )
    return grouped.filter(F.col("papers") >= 2).select("text", "papers", "occurrences")


def paper_json_lines_round_trip(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 3) -> DataFrame:
    """Write the papers as JSON Lines (nesting kept) in ``n`` parts and read them back."""
    path = out or run_folder(spark, "bronze/json_data")
    sink_json_lines(tables.papers(spark, tables_dir), path, n)
    return scan_json_documents(spark, path, PAPERS_DDL)


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of normalised author names and the number of paper ids they share.

    Names are de-duplicated per paper id first; pairs are then formed inside
    each paper (the output itself is the set of such pairs).
    """
    names = normalised_names(tables.papers(spark, tables_dir)).select("paper_id", "last_name", "first_name").distinct()
    a = names.select("paper_id", F.col("last_name").alias("last_a"), F.col("first_name").alias("first_a"))
    b = names.select("paper_id", F.col("last_name").alias("last_b"), F.col("first_name").alias("first_b"))
    pairs = a.join(b, "paper_id").filter(F.struct("last_a", "first_a") < F.struct("last_b", "first_b"))
    return pairs.groupBy("last_a", "first_a", "last_b", "first_b").agg(F.count(F.lit(1)).alias("papers"))


def author_disease_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author (as stored) and disease: mention rows from the papers rows listing them.

    Mentions are first counted per (author list, disease) -- rows with the
    same list merge there -- and only then spread over the list's authors.
    """
    papers = tables.papers(spark, tables_dir).withColumn(
        "author_list",
        F.array_distinct(F.transform("metadata.authors", lambda a: F.struct(a["first"].alias("first_name"), a["last"].alias("last_name")))),
    ).filter(F.size("author_list") > 0)
    tagged = tagged_paragraphs(papers, tables.lexicon(spark, tables_dir, "disease"), keep=("author_list",))
    per_list = tagged.groupBy("author_list", F.col("term").alias("disease"), "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    spread = per_list.select(F.explode("author_list").alias("a"), "disease", "category", "n")
    return spread.groupBy(
        F.col("a.first_name").alias("first_name"), F.col("a.last_name").alias("last_name"), "disease", "category"
    ).agg(F.sum("n").cast("long").alias("mentions"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

_AUTHOR_ROWS = """author_rows AS (
  SELECT paper_id, source_file, a.first AS first, a.last AS last, a.affiliation AS affiliation, position
  FROM (SELECT paper_id, source_file, unnest(metadata.authors) AS a,
               generate_subscripts(metadata.authors, 1) - 1 AS position FROM papers))"""

_NAMES = f"""names AS (
  SELECT paper_id, lower({strip_sql('last')}) AS last_name, coalesce(lower({strip_sql('first')}), '') AS first_name, affiliation
  FROM author_rows WHERE last IS NOT NULL AND {strip_sql('last')} <> '')"""

PAPER_AUTHORS_SQL = f"WITH {_AUTHOR_ROWS} SELECT DISTINCT first AS first_name, last AS last_name FROM author_rows"

PAPER_PARAGRAPHS_SQL = f"WITH {PARAGRAPHS_CTE} SELECT paper_id, source_file, paragraph_index::INT, section, text FROM paragraphs"

PAPER_AUTHORSHIPS_SQL = """
SELECT paper_id, source_file, (generate_subscripts(metadata.authors, 1) - 1)::INT AS position,
       unnest(metadata.authors).first AS first, unnest(metadata.authors).middle AS middle,
       unnest(metadata.authors).last AS last, unnest(metadata.authors).suffix AS suffix,
       unnest(metadata.authors).email AS email,
       unnest(metadata.authors).affiliation.institution AS institution,
       unnest(metadata.authors).affiliation.country AS country
FROM papers"""

SECTION_PARAGRAPH_COUNTS_SQL = f"""
WITH {PARAGRAPHS_CTE}
SELECT lower({strip_sql('section')}) AS section, count(*) AS paragraphs, count(DISTINCT paper_id) AS papers
FROM paragraphs GROUP BY 1"""

DUPLICATE_PARAGRAPHS_SQL = f"""
WITH {PARAGRAPHS_CTE}
SELECT text, count(DISTINCT paper_id) AS papers, count(*) AS occurrences
FROM paragraphs WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(DISTINCT paper_id) >= 2"""

AUTHOR_PAPER_COUNTS_SQL = f"""
WITH {_AUTHOR_ROWS}, {_NAMES}
SELECT first_name, last_name, count(DISTINCT paper_id) AS papers FROM names GROUP BY ALL
ORDER BY papers DESC, last_name, first_name"""

def _affiliation_ranking_sql(field: str) -> str:
    return f"""
WITH {_AUTHOR_ROWS},
keyed AS (SELECT paper_id, {strip_sql(f'affiliation.{field}')} AS {field} FROM author_rows WHERE affiliation IS NOT NULL)
SELECT {field}, count(DISTINCT paper_id) AS papers, count(*) AS authorships FROM keyed
WHERE {field} IS NOT NULL AND {field} <> '' GROUP BY {field} ORDER BY papers DESC, {field}"""


INSTITUTION_RANKING_SQL = _affiliation_ranking_sql("institution")
COUNTRY_RANKING_SQL = _affiliation_ranking_sql("country")

AUTHOR_NAME_VARIANTS_SQL = f"""
WITH {_AUTHOR_ROWS},
keyed AS (
  SELECT paper_id, lower({strip_sql('last')}) AS last_key, lower(left({strip_sql('first')}, 1)) AS initial,
         {strip_sql('first')} AS spelling
  FROM author_rows
  WHERE first IS NOT NULL AND {strip_sql('first')} <> '' AND last IS NOT NULL AND {strip_sql('last')} <> '')
SELECT last_key, initial, list_sort(list(DISTINCT spelling)) AS variants, count(DISTINCT paper_id) AS papers
FROM keyed GROUP BY ALL HAVING count(DISTINCT spelling) >= 2"""

COAUTHOR_PAIRS_SQL = f"""
WITH {_AUTHOR_ROWS}, {_NAMES},
n AS (SELECT DISTINCT paper_id, last_name, first_name FROM names)
SELECT a.last_name AS last_a, a.first_name AS first_a, b.last_name AS last_b, b.first_name AS first_b,
       count(DISTINCT a.paper_id) AS papers
FROM n a JOIN n b ON a.paper_id = b.paper_id
 AND (a.last_name < b.last_name OR (a.last_name = b.last_name AND a.first_name < b.first_name))
GROUP BY ALL"""

AUTHOR_DISEASE_PROFILE_SQL = f"""
WITH {PARAGRAPHS_CTE}, {mentions_cte("lexicon = 'disease'")},
row_authors AS (
  SELECT DISTINCT row_id, a.first AS first_name, a.last AS last_name
  FROM (SELECT row_number() OVER () AS row_id, unnest(metadata.authors) AS a FROM papers))
SELECT ra.first_name, ra.last_name, m.term AS disease, m.category, count(*) AS mentions
FROM mentions m JOIN row_authors ra ON m.row_id = ra.row_id
GROUP BY ALL"""

PAPER_JSON_LINES_ROUND_TRIP_SQL = "SELECT * FROM papers"

REFERENCE_SQL = {
    "paper_authors": PAPER_AUTHORS_SQL,
    "paper_paragraphs": PAPER_PARAGRAPHS_SQL,
    "paper_authorships": PAPER_AUTHORSHIPS_SQL,
    "section_paragraph_counts": SECTION_PARAGRAPH_COUNTS_SQL,
    "duplicate_paragraphs": DUPLICATE_PARAGRAPHS_SQL,
    "author_paper_counts": AUTHOR_PAPER_COUNTS_SQL,
    "institution_ranking": INSTITUTION_RANKING_SQL,
    "country_ranking": COUNTRY_RANKING_SQL,
    "author_name_variants": AUTHOR_NAME_VARIANTS_SQL,
    "coauthor_pairs": COAUTHOR_PAIRS_SQL,
    "author_disease_profile": AUTHOR_DISEASE_PROFILE_SQL,
    "paper_json_lines_round_trip": PAPER_JSON_LINES_ROUND_TRIP_SQL,
}
