"""Word-level jobs over paragraph text: n-grams, an inverted index, topics,
near-duplicate papers and entity recognition.

A word is a maximal run of Unicode letters and digits, lower-cased.  Words
are extracted inside the JVM (``regexp_extract_all``); only topic modelling
uses Spark ML and only entity recognition runs Python, per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.functions.text import word_tokens
from paperlens.operators.flatten import paragraphs
from paperlens.operators.similarity import shingle_rows, similar_pairs
from paperlens.operators.tagging import bounded_chunks, usable_entries
from paperlens.plans.sql_fragments import PARAGRAPHS_CTE, words_sql
from paperlens.session import materialise
from paperlens.sources import tables


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs within paragraphs, counted over all body text."""
    words = paragraphs(tables.papers(spark, tables_dir), keep=()).select(word_tokens("text").alias("w"))
    shifted = F.slice(F.col("w"), 2, F.greatest(F.size("w") - 1, F.lit(0)))
    pairs = words.filter(F.size("w") >= 2).select(F.explode(F.arrays_zip(F.col("w").alias("first_word"), shifted.alias("second_word"))).alias("p"))
    kept = pairs.filter(F.col("p.second_word").isNotNull()).select("p.first_word", "p.second_word")
    return kept.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word to the sorted distinct paper ids whose paragraphs contain it.

    The paragraphs of a row are joined to one text, so that each word leaves it
    once, however many paragraphs use it.  (word, paper) pairs are then shuffled
    once, by word; the sets that gather them drop the repeats of papers that come
    in several rows.  A word's list is part of the output, so it is as long as the
    number of papers using the word.
    """
    papers = tables.papers(spark, tables_dir)
    text = F.array_join("body_text.text", "\n")  # leaves out null texts
    whole = papers.select("paper_id", F.array(F.struct(text.alias("text"))).alias("body_text"))
    words = paragraphs(whole, keep=("paper_id",)).select("paper_id", F.explode(F.array_distinct(word_tokens("text"))).alias("word"))
    lists = words.repartition("word").groupBy("word").agg(
        F.array_sort(F.collect_set("paper_id")).alias("papers"), F.max(F.col("paper_id").isNull().cast("long")).alias("nameless")
    )
    # Papers without an id are not listed and count as one.
    return lists.select("word", "papers", (F.size("papers") + F.col("nameless")).alias("paper_count"))


def paper_shingles(papers: DataFrame) -> DataFrame:
    """(paper_id, shingle hash) over all rows and paragraphs of each paper, which may repeat.

    Each paper's text is brought together first, as it is shorter than its shingles.
    """
    paras = paragraphs(papers, keep=("paper_id",)).select("paper_id", "text").repartition("paper_id")
    words = paras.select("paper_id", word_tokens("text").alias("w"))
    return shingle_rows(words, "paper_id", "w")


def near_duplicate_papers(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different paper ids whose word-trigram sets have Jaccard >= ``threshold``."""
    sets = paper_shingles(tables.papers(spark, tables_dir))
    pairs = similar_pairs(sets, "paper_id", threshold)
    return pairs.select(F.col("a").alias("paper_a"), F.col("b").alias("paper_b"), "similarity")


def topic_clusters(spark: SparkSession, tables_dir: str, k: int = 8, features: int = 1 << 18, top_terms: int = 8, seed: int = 7) -> DataFrame:
    """Group papers into ``k`` topics by k-means over TF-IDF of their body words.

    Output: ``paper_id, topic`` and the topic's ``top_terms``, the words with
    the greatest TF-IDF over its papers, each paper counting alike.  Words of
    all rows of a paper are pooled.  Every word counts, hashed to one of
    ``features`` places; papers without words have a null topic and no terms.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover

    papers = tables.papers(spark, tables_dir)
    words = paragraphs(papers, keep=("paper_id",)).select("paper_id", F.explode(word_tokens("text")).alias("w"))
    every = words.unionByName(papers.select("paper_id", F.lit(None).cast("string").alias("w")))
    docs = materialise(every.groupBy("paper_id").agg(F.collect_list("w").alias("words")), "topic_clusters")
    wordless = docs.filter(F.size("words") == 0).select(
        "paper_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("array<string>").alias("top_terms")
    )
    docs = docs.filter(F.size("words") > 0)
    n_docs = docs.count()
    if not n_docs:
        return wordless
    docs = StopWordsRemover(inputCol="words", outputCol="kept").transform(docs)
    tf = HashingTF(inputCol="kept", outputCol="tf", numFeatures=features).transform(docs)
    tfidf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    normed = Normalizer(inputCol="tfidf", outputCol="features").transform(tfidf)
    model = KMeans(k=max(1, min(k, n_docs)), seed=seed, featuresCol="features", predictionCol="topic").fit(normed)
    assigned = materialise(model.transform(normed).select("paper_id", F.col("topic").cast("int").alias("topic"), "kept"), "topic_clusters")
    terms = _topic_terms(assigned, n_docs, top_terms)
    named = assigned.select("paper_id", "topic").join(F.broadcast(terms), "topic", "left")
    return named.select("paper_id", "topic", F.coalesce("top_terms", F.array().cast("array<string>")).alias("top_terms")).unionByName(wordless)


def _topic_terms(assigned: DataFrame, n_docs: int, top_terms: int) -> DataFrame:
    """The heaviest words of each topic, counted over the ``kept`` words of its papers."""
    words = assigned.select("paper_id", "topic", (1 / F.size("kept")).alias("part"), F.explode("kept").alias("word"))
    by_paper = words.groupBy("paper_id", "topic", "word").agg(F.sum("part").alias("part"))
    by_topic = by_paper.groupBy("topic", "word").agg(F.sum("part").alias("part"), F.count(F.lit(1)).alias("papers"))
    rarity = F.log((n_docs + 1) / (F.sum("papers").over(Window.partitionBy("word")) + 1))
    heaviest = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    ranked = by_topic.withColumn("weight", F.col("part") * rarity).filter("weight > 0").withColumn("rank", F.row_number().over(heaviest))
    best = ranked.filter(F.col("rank") <= top_terms).groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("best"))
    return best.select("topic", F.col("best.word").alias("top_terms"))


# ---------------------------------------------------------------- entities

def gazetteer_factory(terms: Iterable[str], label: str = "DISEASE") -> Callable[[], Callable]:
    """A factory of small deterministic recognisers: whole-word, case-insensitive
    matches of a term list (longest first), labelled ``label``, reported as
    spelled in the text.

    Any factory returning ``recognise(text) -> iterable of (entity, label)``
    can take its place.  Everything the recogniser needs is inside the
    returned closure, so executors need nothing but the ``regex`` module.
    """
    ordered = sorted({t for t in terms if t and t.strip()}, key=lambda t: (-len(t), t))

    def factory():
        import regex

        alternatives = "|".join(regex.escape(t) for t in ordered) or r"(?!)"
        pattern = regex.compile(rf"(?<![\p{{L}}\p{{Nd}}_])(?:{alternatives})(?![\p{{L}}\p{{Nd}}_])", regex.IGNORECASE)

        def recognise(text: str):
            return [(m.group(0), label) for m in pattern.finditer(text)]

        return recognise

    return factory


def distinct_entities(paragraph_texts: DataFrame, recogniser_factory: Callable[[], Callable], label: str = "DISEASE", text_col: str = "text") -> DataFrame:
    """Distinct entity strings a recogniser labels ``label`` in a text column.

    The recogniser is built once per task from ``recogniser_factory`` and
    applied per Arrow batch with ``mapInPandas``; de-duplication is a Spark
    aggregation with map-side combining.
    """

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        recognise = recogniser_factory()
        for pdf in batches:
            found = []
            for text in pdf[text_col]:
                if text:
                    found.extend(e for e, lab in recognise(text) if lab == label)
            yield pd.DataFrame({"disease": pd.Series(found, dtype="object")})

    entities = paragraph_texts.select(text_col).mapInPandas(run, "disease string")
    return entities.distinct()


def recognised_disease_entities(spark: SparkSession, tables_dir: str, recogniser_factory: Callable[[], Callable] | None = None) -> DataFrame:
    """Distinct disease names a recogniser finds in paper paragraphs.

    Without a recogniser, a gazetteer over the disease vocabulary's terms is
    used; a vocabulary too large for one gazetteer is searched part by part.
    """
    paras = paragraphs(tables.papers(spark, tables_dir), keep=())
    if recogniser_factory is not None:
        return distinct_entities(paras, recogniser_factory)
    terms = usable_entries(tables.lexicon(spark, tables_dir, "disease")).select("entry_id", "term")
    gazetteers = [gazetteer_factory([r["term"] for r in part.collect()]) for part in bounded_chunks(terms, "term")]
    return reduce(DataFrame.unionByName, [distinct_entities(paras, g) for g in gazetteers]).distinct()


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

BIGRAM_COUNT_SQL = f"""
WITH {PARAGRAPHS_CTE},
w AS (SELECT {words_sql('text')} AS w FROM paragraphs WHERE text IS NOT NULL)
SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS count
FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w WHERE len(w) >= 2)
GROUP BY ALL"""

INVERTED_INDEX_SQL = f"""
WITH {PARAGRAPHS_CTE},
pairs AS (SELECT DISTINCT unnest({words_sql('text')}) AS word, paper_id FROM paragraphs WHERE text IS NOT NULL)
SELECT word, list_sort(list(paper_id)) AS papers, count(*) AS paper_count FROM pairs GROUP BY word"""

# Exhaustive pairwise Jaccard over word-trigram sets (fine for test-sized data).
NEAR_DUPLICATE_PAPERS_SQL = f"""
WITH {PARAGRAPHS_CTE},
w AS (SELECT paper_id, {words_sql('text')} AS w FROM paragraphs WHERE text IS NOT NULL),
sh AS (SELECT DISTINCT paper_id, w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] AS s
       FROM (SELECT paper_id, w, unnest(range(1, len(w) - 1)) AS i FROM w WHERE len(w) >= 3)),
sizes AS (SELECT paper_id, count(*) AS n FROM sh GROUP BY paper_id),
inter AS (SELECT a.paper_id AS paper_a, b.paper_id AS paper_b, count(*) AS k
          FROM sh a JOIN sh b ON a.s = b.s AND a.paper_id < b.paper_id GROUP BY ALL)
SELECT paper_a, paper_b, k / (sa.n + sb.n - k) AS similarity
FROM inter JOIN sizes sa ON sa.paper_id = paper_a JOIN sizes sb ON sb.paper_id = paper_b
WHERE k / (sa.n + sb.n - k) >= 0.8"""

REFERENCE_SQL = {
    "bigram_count": BIGRAM_COUNT_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "near_duplicate_papers": NEAR_DUPLICATE_PAPERS_SQL,
}
