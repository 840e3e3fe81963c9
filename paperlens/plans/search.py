"""Ranked full-text search over the parsed papers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import word_tokens
from paperlens.plans.sql_fragments import words_sql
from paperlens.session import materialise
from paperlens.sources import tables

K1 = 1.2
B = 0.75


def query_words(spark: SparkSession, q: str) -> list[str]:
    """The distinct words of a query, sorted, split and lower-cased as texts are."""
    return sorted(set(spark.range(1).select(word_tokens(F.lit(q)).alias("w")).first().w))


def word_statistics(papers: DataFrame, words: list[str]) -> DataFrame:
    """One row per paper_id: ``title, length`` in words, and ``found``, how often each of ``words`` occurs.

    Texts are counted where they are read; only these few numbers are
    shuffled.  Of several rows of a paper, the one with the smallest source_file counts.
    """
    text = F.concat_ws("\n", "metadata.title", "abstract.text", "body_text.text")
    rows = papers.select("paper_id", "source_file", F.col("metadata.title").alias("title"), word_tokens(text).alias("words"))
    hits = rows.select(
        "paper_id", "source_file", "title", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(words)).alias("hits")
    )
    found = F.array(*[F.size("hits") - F.size(F.array_remove("hits", q)) for q in words]).cast("array<int>")
    one = hits.groupBy("paper_id").agg(F.min(F.struct("source_file", "title", "length", found.alias("found"))).alias("r"))
    return one.select("paper_id", "r.title", "r.length", "r.found")


def ranked_papers(papers: DataFrame, q: str) -> DataFrame:
    """Papers holding any word of ``q`` with their BM25 relevance, best first, then by paper_id.

    Rare words weigh more than common ones, repeats add less and less, and long
    papers need more of them.  Case and order of the words of ``q`` do not matter, nor do repeats.
    """
    words = query_words(papers.sparkSession, q)
    counted = materialise(word_statistics(papers, words), "search")
    holding = [F.count(F.when(F.col("found")[i] > 0, 1)) for i in range(len(words))]
    n, mean, *having = counted.agg(F.count(F.lit(1)), F.avg("length"), *holding).first()
    score = F.lit(0.0)
    for i, holders in enumerate(having):
        f = F.col("found")[i]
        weight = math.log(1 + (n - holders + 0.5) / (holders + 0.5))
        score += F.when(f > 0, weight * (K1 + 1) * f / (f + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))).otherwise(0.0)
    hits = counted.filter(F.exists("found", lambda f: f > 0))
    return hits.select("paper_id", "title", score.alias("score")).orderBy(F.desc("score"), "paper_id")


def ranked_paper_search(spark: SparkSession, tables_dir: str, q: str = "severe varex inoculation") -> DataFrame:
    """All parsed papers that hold a word of ``q``, by relevance."""
    return ranked_papers(tables.papers(spark, tables_dir), q)


# ------------------------------------------------------------ reference SQL
# A DuckDB statement of what the job returns for its default query, used by the tests.

RANKED_PAPER_SEARCH_SQL = f"""
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY source_file) AS rn FROM papers) WHERE rn = 1),
texts AS (
  SELECT paper_id, metadata.title AS text FROM one
  UNION ALL SELECT paper_id, a.text FROM (SELECT paper_id, unnest(abstract) AS a FROM one)
  UNION ALL SELECT paper_id, b.text FROM (SELECT paper_id, unnest(body_text) AS b FROM one)),
words AS (SELECT paper_id, unnest({words_sql('text')}) AS word FROM texts WHERE text IS NOT NULL),
lengths AS (SELECT paper_id, count(word) AS length FROM one LEFT JOIN words USING (paper_id) GROUP BY paper_id),
total AS (SELECT count(*) AS n, avg(length) AS mean FROM lengths),
found AS (SELECT paper_id, word, count(*) AS f FROM words WHERE word IN ('severe', 'varex', 'inoculation') GROUP BY ALL),
holders AS (SELECT word, count(*) AS h FROM found GROUP BY word)
SELECT paper_id, any_value(one.metadata.title) AS title,
       sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
FROM found JOIN holders USING (word) JOIN lengths USING (paper_id) JOIN one USING (paper_id), total
GROUP BY paper_id"""

REFERENCE_SQL = {"ranked_paper_search": RANKED_PAPER_SEARCH_SQL}
