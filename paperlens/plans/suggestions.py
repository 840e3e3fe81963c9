"""Suggestions for the vocabulary: phrases that papers use as they use its terms.

Phrases are mined first: one to three words that recur, hold together, and are
not just a part of a longer phrase.  Each phrase is then described by the
words next to it and, for every vocabulary, compared with the words next to that
vocabulary's terms.  Counts over all paragraphs do the work; each text counts
once, so boilerplate does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.functions.text import word_tokens
from paperlens.operators.flatten import paragraphs
from paperlens.operators.tagging import usable_entries
from paperlens.session import materialise_at, run_folder
from paperlens.sources import tables

LONGEST = 3
#: Words in more than this share of the texts neither begin nor end a phrase.
COMMON_SHARE = 0.1
#: A phrase makes up at least this share of the occurrences of its rarer part.
COHESION = 0.5
#: So many context words describe each vocabulary, which bounds what is broadcast.
PROFILE_WORDS = 5_000
#: Up to so many phrases are broadcast to the texts; more are joined by a shuffle.
MAX_BROADCAST_PHRASES = 500_000


def phrase_occurrences(texts: DataFrame, common: Sequence[str] = (), parts: bool = False) -> DataFrame:
    """Every run of one to ``LONGEST`` words of the column ``words``: ``phrase, size`` and the words ``before`` and ``after`` it.

    Runs that begin or end with a word of ``common`` are left out; with
    ``parts``, those that another run can have as its part stay.
    """
    at = texts.select("words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("i"))
    word = lambda i: F.try_element_at("words", i)
    near = at.select(F.when(F.col("i") > 1, word(F.col("i") - 1)).alias("before"), *[word(F.col("i") + k).alias(f"w{k}") for k in range(LONGEST + 1)])

    def needed(n: int) -> Column:
        there = F.col(f"w{n - 1}").isNotNull()
        if not common:
            return there
        first, last = F.col("w0").isin(common), F.col(f"w{n - 1}").isin(common)
        return there & ~(first & last if parts and n < LONGEST else first | last)

    runs = [
        F.when(needed(n), F.struct(F.concat_ws(" ", *[f"w{k}" for k in range(n)]).alias("phrase"), F.lit(n).alias("size"), F.col(f"w{n}").alias("after")))
        for n in range(1, LONGEST + 1)
    ]
    return near.select("before", F.explode(F.array_compact(F.array(*runs))).alias("r")).select("r.phrase", "r.size", "before", "r.after")


def _part(phrase: Column, first: bool) -> Column:
    """A phrase without its last word (``first``) or without its first one."""
    return F.regexp_replace(phrase, r" [^ ]+$" if first else r"^[^ ]+ ", "")


def mined_phrases(counts: DataFrame, common: list[str], least: int) -> DataFrame:
    """Phrases ``(phrase, size, n)`` that occur ``least`` times, hold together and are no mere part of a longer one."""
    plain = ~F.substring_index("phrase", " ", 1).isin(common) & ~F.substring_index("phrase", " ", -1).isin(common)
    frequent = counts.filter(F.col("n") >= least)
    parts = frequent.select(F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    halves = frequent.filter("size > 1").select("phrase", "size", "n", F.explode(F.array(_part(F.col("phrase"), True), _part(F.col("phrase"), False))).alias("part"))
    measured = halves.join(parts, "part").groupBy("phrase", "size", "n").agg(F.min("of_part").alias("rarer"))
    whole = measured.filter((F.col("n") >= COHESION * F.col("rarer"))).filter(plain).select("phrase", "size", "n")
    candidates = whole.unionByName(frequent.filter("size = 1").filter(plain).select("phrase", "size", "n"))
    # A part that mostly occurs inside one longer phrase is left to that phrase.
    covering = whole.select("n", F.explode(F.array(_part(F.col("phrase"), True), _part(F.col("phrase"), False))).alias("phrase"))
    covering = covering.groupBy("phrase").agg(F.max("n").alias("inside"))
    return candidates.join(covering, "phrase", "left").filter("inside is null or inside < 0.8 * n").drop("inside")


def suggested_terms(papers: DataFrame, lexicon: DataFrame, k: int = 100, least: int = 5) -> DataFrame:
    """For each vocabulary the ``k`` new phrases used most like its terms.

    Rows ``(lexicon, rank, phrase, occurrences, similarity, score)``.
    ``similarity`` is the cosine between the words around the phrase and those
    around the vocabulary's terms, each word weighed by how much commoner it is
    there than elsewhere.  It grows with the number of occurrences, so ``score``
    divides it by the mean of about equally frequent phrases; it is multiplied by
    the phrase's number of words, as longer phrases that hold together are likelier terms.  Terms already listed in any vocabulary are left out, as are phrases that
    occur fewer than ``least`` times.
    """
    spark = papers.sparkSession
    root = run_folder(spark, "suggestions")
    texts = paragraphs(papers, keep=()).select("text").distinct().select(word_tokens("text").alias("words")).filter(F.size("words") > 0)
    texts = materialise_at(texts, f"{root}/texts")
    total = texts.count()
    # Few words can be in a tenth of all texts.
    spread = texts.select(F.explode(F.array_distinct("words")).alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    common = [r.w for r in spread.filter(F.col("n") > max(least, COMMON_SHARE * total)).collect()]
    counts = phrase_occurrences(texts, common, parts=True).groupBy("phrase", "size").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    counts = materialise_at(counts, f"{root}/counts")
    terms = usable_entries(lexicon).select("lexicon", F.array_join(word_tokens("term"), " ").alias("phrase")).filter("phrase <> ''").distinct()
    phrases = mined_phrases(counts, common, least).select("phrase").unionByName(terms.select("phrase")).distinct()
    phrases = materialise_at(phrases, f"{root}/phrases")
    if phrases.count() <= MAX_BROADCAST_PHRASES:  # then only their own occurrences are shuffled
        phrases = F.broadcast(phrases)

    sides = F.array(F.concat(F.lit("<"), "before"), F.concat(F.lit(">"), "after"))
    ends = terms.select(F.explode(F.array(F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1))).alias("w"))
    of_terms = {r.w for r in ends.filter(F.col("w").isin(common)).distinct().collect()}
    around = phrase_occurrences(texts, [w for w in common if w not in of_terms]).join(phrases, "phrase").select("phrase", F.explode(F.array_compact(sides)).alias("context"))
    pairs = materialise_at(around.groupBy("phrase", "context").agg(F.count(F.lit(1)).alias("n")), f"{root}/contexts")
    everywhere = materialise_at(pairs.groupBy("context").agg(F.sum("n").alias("of_context")), f"{root}/context_counts")
    sizes = pairs.groupBy("phrase").agg(F.sum("n").alias("of_phrase"))
    mass = pairs.agg(F.sum("n")).first()[0] or 1
    surplus = lambda n, of_one, of_other: F.greatest(F.log(F.col(n) * mass / (F.col(of_one) * F.col(of_other))), F.lit(0.0))

    known = pairs.join(terms, "phrase").groupBy("lexicon", "context").agg(F.sum("n").alias("n"))
    known = known.withColumn("of_lexicon", F.sum("n").over(Window.partitionBy("lexicon"))).join(everywhere, "context")
    known = known.withColumn("typical", surplus("n", "of_lexicon", "of_context"))
    heaviest = Window.partitionBy("lexicon").orderBy(F.desc(F.col("typical") * F.col("n")), "context")
    profile = known.filter("typical > 0").withColumn("place", F.row_number().over(heaviest)).filter(F.col("place") <= PROFILE_WORDS)
    profile = materialise_at(profile.select("lexicon", "context", "typical"), f"{root}/profiles")
    lengths = profile.groupBy("lexicon").agg(F.sqrt(F.sum(F.pow("typical", F.lit(2)))).alias("profile_length"))

    weighed = pairs.join(terms.select("phrase").distinct(), "phrase", "left_anti").join(sizes, "phrase").join(everywhere, "context")
    weighed = weighed.withColumn("weight", surplus("n", "of_phrase", "of_context"))
    own = weighed.groupBy("phrase").agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("length"))
    alike = weighed.join(F.broadcast(profile), "context").groupBy("phrase", "lexicon").agg(F.sum(F.col("weight") * F.col("typical")).alias("product"))
    scored = alike.join(own, "phrase").join(F.broadcast(lengths), "lexicon").filter("length > 0")
    scored = scored.select("lexicon", "phrase", (F.col("product") / (F.col("length") * F.col("profile_length"))).alias("similarity"))
    as_frequent = Window.partitionBy("lexicon", F.floor(F.log2("n")))
    relative = F.col("similarity") / F.avg("similarity").over(as_frequent) * F.col("size")
    best = Window.partitionBy("lexicon").orderBy(F.desc("score"), "phrase")
    ranked = scored.filter("similarity > 0").join(counts, "phrase").withColumn("score", relative).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("lexicon", "rank", "phrase", F.col("n").alias("occurrences"), "similarity", "score")


def vocabulary_suggestions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """New terms for each vocabulary, found in the parsed papers."""
    return suggested_terms(tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir), k)
