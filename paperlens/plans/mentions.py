"""Vocabulary mentions in paper paragraphs, and the reports built on them.

A paragraph is one element of ``papers.body_text``, from every papers row:
repeated rows and repeated paper ids count again.  A mention is one
(paragraph, vocabulary entry) pair for which the entry's term, lower-cased,
is a substring of the paragraph text lower-cased (see
:mod:`paperlens.operators.tagging`).  Mention tables are bags without a key:
their repeats are the data.

Every job here reads the papers once, explodes paragraphs with only the
columns it needs, tags them with a broadcast vocabulary, and aggregates
before any shuffle.  Rankings sort only the aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import normal_key, split_words
from paperlens.operators.flatten import paragraphs
from paperlens.operators.ranking import count_by, exclude_value, top_k_with_ties
from paperlens.operators.tagging import ENTRY_COLUMNS, first_match_pattern, tag_terms
from paperlens.plans.common import land
from paperlens.plans.sql_fragments import PARAGRAPHS_CTE, mentions_cte, strip_sql
from paperlens.session import run_folder
from paperlens.sources import tables
from paperlens.sources.files import read_back, sink_snapshot
from paperlens.sources.vocabularies import builtin_lexicon

PANDEMIC_LABEL = "Varex-21"

# How each vocabulary's mention table names the entry's labels.
MENTION_LABELS = {
    "disease": (("term", "disease"), ("category", "category")),
    "intervention": (("category", "category"), ("subcategory", "subcategory"), ("term", "keyword")),
    "strain": (("category", "category"), ("term", "strain")),
    "effect": (("category", "category"), ("term", "effect")),
}


def tagged_paragraphs(
    papers: DataFrame,
    lexicon: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = ("text",),
    row_id: bool = False,
    strategy: str = "auto",
) -> DataFrame:
    """Mention rows: ``keep`` (+ ``row_id``), ``paragraph_index``, other ``fields``, entry columns.

    ``row_id`` numbers the papers rows so paragraphs of exact repeated rows
    stay distinguishable.
    """
    source = papers.withColumn("row_id", F.monotonically_increasing_id()) if row_id else papers
    keep_cols = [*keep, *(["row_id"] if row_id else [])]
    paras = paragraphs(source, keep=keep_cols, fields=fields)
    carried = [*keep_cols, "paragraph_index", *[f for f in fields if f != "text"]]
    return tag_terms(paras, lexicon, "text", keep=carried, strategy=strategy)


def mention_table(mentions: DataFrame, lexicon_name: str) -> DataFrame:
    """Project mention rows onto a vocabulary's label columns."""
    return mentions.select(*[F.col(src).alias(dst) for src, dst in MENTION_LABELS[lexicon_name]])


def mentions_of(spark: SparkSession, tables_dir: str, lexicon_name: str, strategy: str = "auto") -> DataFrame:
    papers = tables.papers(spark, tables_dir)
    lex = tables.lexicon(spark, tables_dir, lexicon_name)
    return mention_table(tagged_paragraphs(papers, lex, strategy=strategy), lexicon_name)


def _mentions_job(spark, tables_dir, lexicon_name, job, out, fmt, strategy) -> DataFrame:
    return land(spark, mentions_of(spark, tables_dir, lexicon_name, strategy), job, out, fmt)


def disease_mentions(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet", strategy: str = "auto") -> DataFrame:
    """Silver table: one ``(disease, category)`` row per paragraph and matching disease entry."""
    return _mentions_job(spark, tables_dir, "disease", "silver/diseases", out, fmt, strategy)


def intervention_mentions(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet", strategy: str = "auto") -> DataFrame:
    """Silver table: ``(category, subcategory, keyword)`` per paragraph and matching intervention."""
    return _mentions_job(spark, tables_dir, "intervention", "silver/interventions", out, fmt, strategy)


def strain_mentions(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet", strategy: str = "auto") -> DataFrame:
    """Silver table: ``(category, strain)`` per paragraph and matching strain entry."""
    return _mentions_job(spark, tables_dir, "strain", "silver/strains", out, fmt, strategy)


def consequence_mentions(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet", strategy: str = "auto") -> DataFrame:
    """Silver table: ``(category, effect)`` per paragraph and matching health consequence."""
    return _mentions_job(spark, tables_dir, "effect", "silver/consequences", out, fmt, strategy)


# ---------------------------------------------------------------- rankings

DISEASE_RANK_KEYS = ("disease", "category")
INTERVENTION_RANK_KEYS = ("category", "subcategory", "keyword")
STRAIN_RANK_KEYS = ("category", "strain")
CONSEQUENCE_RANK_KEYS = ("category", "effect")


def rank_mentions(mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` + ``occurrences`` (mention rows), no zero rows."""
    return count_by(mentions, keys, "occurrences")


def ranking_order(keys: Sequence[str]):
    return [F.col("occurrences").desc(), *[F.col(k).asc() for k in keys]]


def disease_ranking_of(mentions: DataFrame, label: str | None = PANDEMIC_LABEL) -> DataFrame:
    kept = mentions if label is None else exclude_value(mentions, "disease", label)
    return rank_mentions(kept, DISEASE_RANK_KEYS)


def disease_ranking(
    spark: SparkSession,
    tables_dir: str,
    label: str = PANDEMIC_LABEL,
    out: str | None = None,
    fmt: str = "parquet",
    strategy: str = "auto",
) -> DataFrame:
    """Gold ranking of diseases by mentions, leaving out the label ``label``.

    The exclusion is exact and case-sensitive and applies to mention rows
    only: other diseases in the same paragraphs still count.  Since only the
    entry's own rows go, the entry is dropped from the vocabulary before
    tagging, which spares the scan that work.
    """
    lex = tables.lexicon(spark, tables_dir, "disease").filter(F.col("term").isNull() | (F.col("term") != F.lit(label)))
    mentions = mention_table(tagged_paragraphs(tables.papers(spark, tables_dir), lex, strategy=strategy), "disease")
    ranking = rank_mentions(mentions, DISEASE_RANK_KEYS)
    # One row per vocabulary entry at most: the vocabulary's size is proven
    # small before tagging, so the ranking is sorted in one partition.
    return land(spark, ranking, "gold/common_disease", out, fmt, ranking_order(DISEASE_RANK_KEYS), bounded=True)


def intervention_ranking(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Gold ranking of (category, subcategory, keyword) by mentions; no subtotals."""
    ranking = rank_mentions(mentions_of(spark, tables_dir, "intervention"), INTERVENTION_RANK_KEYS)
    return land(spark, ranking, "gold/common_interventions", out, fmt, ranking_order(INTERVENTION_RANK_KEYS), bounded=True)


def strain_ranking(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Gold ranking of (category, strain) by mentions; nested terms each count."""
    ranking = rank_mentions(mentions_of(spark, tables_dir, "strain"), STRAIN_RANK_KEYS)
    return land(spark, ranking, "gold/common_strains", out, fmt, ranking_order(STRAIN_RANK_KEYS), bounded=True)


def consequence_snapshot(ranking: DataFrame, prefix: str, at: datetime, fmt: str = "csv") -> DataFrame:
    """Write a ranking under ``<prefix>_timestamp_<at>`` and read it back in order."""
    spark = ranking.sparkSession
    order = ranking_order(CONSEQUENCE_RANK_KEYS)
    # At most one row per vocabulary entry: sorted in one partition.
    path = sink_snapshot(ranking.repartition(1).sortWithinPartitions(*order), prefix, at, fmt)
    return read_back(spark, path, ranking.schema, fmt).coalesce(1).sortWithinPartitions(*order)


def consequence_ranking_snapshot(
    spark: SparkSession,
    tables_dir: str,
    prefix: str | None = None,
    at: datetime | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Rank health consequences and keep this run's ranking as its own snapshot.

    The snapshot goes to ``prefix + '_timestamp_' + at`` formatted as
    ``YYYY-MM-DD_HH-MM-SS``; a run at another time adds a new snapshot and
    earlier snapshots are never touched.
    """
    prefix = prefix or run_folder(spark, "gold") + "/common_consequences"
    at = at or datetime.now(timezone.utc)
    ranking = rank_mentions(mentions_of(spark, tables_dir, "effect"), CONSEQUENCE_RANK_KEYS)
    return consequence_snapshot(ranking, prefix, at, fmt)


def intervention_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervention mentions per keyword, subcategory, category and overall.

    Subtotal rows carry null in the rolled-up columns; each subtotal equals
    the sum of the rows below it.
    """
    mentions = mentions_of(spark, tables_dir, "intervention")
    return mentions.rollup(*INTERVENTION_RANK_KEYS).agg(F.count(F.lit(1)).alias("occurrences"))


def strain_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per strain category: mentions, strains seen, and strains listed."""
    lex = tables.lexicon(spark, tables_dir, "strain")
    listed = lex.groupBy("category").agg(F.countDistinct("term").alias("strains_listed"))
    seen = mentions_of(spark, tables_dir, "strain").groupBy("category").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("strain").alias("strains_seen")
    )
    return listed.join(seen, "category", "left").select(
        "category",
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
        F.coalesce("strains_seen", F.lit(0)).alias("strains_seen"),
        "strains_listed",
    )


# -------------------------------------------------------- all vocabularies

def all_lexicon_mentions(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Every paragraph tagged against all vocabularies in one scan, with ids."""
    tagged = tagged_paragraphs(
        tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir), keep=("paper_id",), strategy=strategy
    )
    return tagged.select("paper_id", "paragraph_index", *ENTRY_COLUMNS)


def paper_entry_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper_id and entry: the number of matching paragraphs (over all its rows)."""
    tagged = tagged_paragraphs(tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir), keep=("paper_id",))
    return tagged.groupBy("paper_id", "entry_id", "lexicon", "term").agg(F.count(F.lit(1)).alias("paragraphs"))


def top_terms_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per vocabulary category, the entries ranked at most ``k`` by mentions (ties kept)."""
    tagged = tagged_paragraphs(tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir))
    per_entry = tagged.groupBy("lexicon", "category", "entry_id", "term").agg(F.count(F.lit(1)).alias("mentions"))
    top = top_k_with_ties(per_entry, ["lexicon", "category"], "mentions", k)
    return top.select("lexicon", "category", "entry_id", "term", "mentions", F.col("rank").cast("int").alias("rank"))


def unmatched_lexicon_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries no paragraph mentions (entries with a null or blank term included)."""
    lex = tables.lexicon(spark, tables_dir)
    matched = tagged_paragraphs(tables.papers(spark, tables_dir), lex).select("entry_id").distinct()
    return lex.join(matched, "entry_id", "left_anti").select(*ENTRY_COLUMNS)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary: all paragraphs, those matching at least one entry, and the share."""
    papers = tables.papers(spark, tables_dir)
    lex = tables.lexicon(spark, tables_dir)
    # The number of paragraphs is one number, computed first.
    total = papers.agg(F.sum(F.coalesce(F.array_size("body_text"), F.lit(0)))).first()[0] or 0
    tagged = tagged_paragraphs(papers, lex, row_id=True)
    matched = (
        tagged.select("lexicon", "row_id", "paragraph_index").distinct().groupBy("lexicon").agg(F.count(F.lit(1)).alias("matched"))
    )
    names = lex.select("lexicon").distinct()
    m = F.coalesce("matched", F.lit(0)).cast("long")
    return names.join(matched, "lexicon", "left").select(
        "lexicon",
        F.lit(total).cast("long").alias("paragraphs"),
        m.alias("matched"),
        (m / F.lit(total) if total else F.lit(None).cast("double")).alias("share"),
    )


def disease_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct disease entries matching a common paragraph, with counts.

    Matches are gathered per paragraph (at most one per entry, so a list is
    bounded by the vocabulary size) and paired there; one shuffle on the
    paragraph id, no self-join.
    """
    tagged = tagged_paragraphs(
        tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir, "disease"), row_id=True
    )
    per_paragraph = (
        tagged.groupBy("row_id", "paragraph_index")
        .agg(F.array_sort(F.collect_list(F.struct("entry_id", "term"))).alias("e"))
        .filter(F.size("e") > 1)
    )
    pairs = per_paragraph.select(
        F.explode(
            F.flatten(
                F.transform(
                    "e",
                    lambda x, i: F.transform(
                        F.slice(F.col("e"), i + 2, F.size("e")), lambda y: F.struct(x.alias("a"), y.alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.a.entry_id").alias("entry_a"),
        F.col("p.b.entry_id").alias("entry_b"),
        F.col("p.a.term").alias("term_a"),
        F.col("p.b.term").alias("term_b"),
    ).agg(F.count(F.lit(1)).alias("paragraphs"))


def disease_mentions_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease mentions per normalised section name (trimmed, lower-cased)."""
    tagged = tagged_paragraphs(
        tables.papers(spark, tables_dir), tables.lexicon(spark, tables_dir, "disease"), fields=("text", "section")
    )
    keyed = tagged.select(normal_key("section").alias("section"), F.col("term").alias("disease"), "category")
    return count_by(keyed, ["section", "disease", "category"], "occurrences")


def paper_mention_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper file: words, mentions of all vocabularies, and mentions per 1000 words.

    Rows sharing a source_file are copies and count once.  Rather than
    shuffling whole rows to drop copies, every measure is summed over all
    rows and divided by the number of copies, so only per-file numbers move.
    """
    from paperlens.functions.text import count_non_space_runs

    papers = tables.papers(spark, tables_dir)
    files = papers.groupBy("source_file").agg(F.count(F.lit(1)).alias("copies"), F.min("paper_id").alias("paper_id"))
    paras = paragraphs(papers, keep=("source_file",))
    words = paras.groupBy("source_file").agg(F.sum(count_non_space_runs("text")).alias("_words"))
    mentions = tag_terms(paras, tables.lexicon(spark, tables_dir), "text", keep=["source_file"]).groupBy(
        "source_file"
    ).agg(F.count(F.lit(1)).alias("_mentions"))
    joined = files.join(words, "source_file", "left").join(mentions, "source_file", "left")
    w = (F.coalesce("_words", F.lit(0)) / F.col("copies")).cast("long")
    m = (F.coalesce("_mentions", F.lit(0)) / F.col("copies")).cast("long")
    return joined.select(
        "source_file",
        "paper_id",
        w.alias("words"),
        m.alias("mentions"),
        F.when(w > 0, F.lit(1000.0) * m / w).alias("per_thousand_words"),
    )


def distinct_regex_disease_matches(spark: SparkSession, tables_dir: str, first_id: int = 0, last_id: int = 5) -> DataFrame:
    """Distinct first whole-word, case-sensitive matches of the leading disease terms.

    The terms are the disease entries with ids ``first_id..last_id`` in id
    order (a handful, read to the Spark driver to build one pattern).  A paragraph's
    match is the leftmost one; at one place the earliest term wins.
    """
    lex = tables.lexicon(spark, tables_dir, "disease").filter(
        F.col("entry_id").between(first_id, last_id) & F.col("term").isNotNull() & (F.col("term") != "")
    )
    # Entry ids are unique, so the id range bounds what is read.
    terms = [r["term"] for r in lex.orderBy("entry_id").collect()]
    paras = paragraphs(tables.papers(spark, tables_dir), keep=())
    if not terms:
        return paras.select(F.col("text").alias("disease")).filter(F.lit(False))
    found = paras.select(F.regexp_extract("text", first_match_pattern(terms), 0).alias("disease"))
    return found.filter(F.col("disease").isNotNull() & (F.col("disease") != "")).distinct()


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word frequencies over all paragraph texts, split at single spaces."""
    paras = paragraphs(tables.papers(spark, tables_dir), keep=())
    words = paras.select(F.explode(split_words("text")).alias("word"))
    return count_by(words, ["word"], "count")


def word_count_of(df: DataFrame, text_col: str) -> DataFrame:
    """Word frequencies of any text column (split at single spaces)."""
    return count_by(df.select(F.explode(split_words(text_col)).alias("word")), ["word"], "count")


def paragraph_term_search(spark: SparkSession, tables_dir: str, q: str = "cordon rest") -> DataFrame:
    """Paragraphs whose text contains ``q``, ignoring case (no word bounds)."""
    paras = paragraphs(tables.papers(spark, tables_dir), keep=("paper_id", "source_file"))
    needle = F.lower(F.lit(q))
    hits = paras.filter(F.col("text").isNotNull() & (F.col("text") != "") & F.lower("text").contains(needle))
    return hits.select("paper_id", "source_file", "paragraph_index", "text")


def lexicon_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary entries that cannot be used (null or blank term) or are duplicated."""
    from paperlens.operators.tagging import validate_lexicon

    return validate_lexicon(tables.lexicon(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

def _mentions_sql(lexicon_name: str | None, select: str) -> str:
    where = "TRUE" if lexicon_name is None else f"lexicon = '{lexicon_name}'"
    return f"WITH {PARAGRAPHS_CTE}, {mentions_cte(where)} {select}"


DISEASE_MENTIONS_SQL = _mentions_sql("disease", "SELECT term AS disease, category FROM mentions")
INTERVENTION_MENTIONS_SQL = _mentions_sql("intervention", "SELECT category, subcategory, term AS keyword FROM mentions")
STRAIN_MENTIONS_SQL = _mentions_sql("strain", "SELECT category, term AS strain FROM mentions")
CONSEQUENCE_MENTIONS_SQL = _mentions_sql("effect", "SELECT category, term AS effect FROM mentions")

DISEASE_RANKING_SQL = _mentions_sql(
    "disease",
    f"SELECT term AS disease, category, count(*) AS occurrences FROM mentions WHERE term <> '{PANDEMIC_LABEL}' "
    "GROUP BY ALL ORDER BY occurrences DESC, disease, category",
)
INTERVENTION_RANKING_SQL = _mentions_sql(
    "intervention",
    "SELECT category, subcategory, term AS keyword, count(*) AS occurrences FROM mentions "
    "GROUP BY ALL ORDER BY occurrences DESC, category, subcategory, keyword",
)
STRAIN_RANKING_SQL = _mentions_sql(
    "strain",
    "SELECT category, term AS strain, count(*) AS occurrences FROM mentions GROUP BY ALL ORDER BY occurrences DESC, category, strain",
)
CONSEQUENCE_RANKING_SNAPSHOT_SQL = _mentions_sql(
    "effect",
    "SELECT category, term AS effect, count(*) AS occurrences FROM mentions GROUP BY ALL ORDER BY occurrences DESC, category, effect",
)
INTERVENTION_ROLLUP_SQL = _mentions_sql(
    "intervention",
    "SELECT category, subcategory, term AS keyword, count(*) AS occurrences FROM mentions "
    "GROUP BY ROLLUP (category, subcategory, term)",
)
STRAIN_CATEGORY_TOTALS_SQL = _mentions_sql(
    "strain",
    """, listed AS (SELECT category, count(DISTINCT term) AS strains_listed FROM lexicon WHERE lexicon = 'strain' GROUP BY category),
seen AS (SELECT category, count(*) AS mentions, count(DISTINCT term) AS strains_seen FROM mentions GROUP BY category)
SELECT l.category, coalesce(s.mentions, 0) AS mentions, coalesce(s.strains_seen, 0) AS strains_seen, l.strains_listed
FROM listed l LEFT JOIN seen s USING (category)""",
).replace(" , listed AS", ", listed AS")
TOP_TERMS_PER_CATEGORY_SQL = _mentions_sql(
    None,
    """, per_entry AS (SELECT lexicon, category, entry_id, term, count(*) AS mentions FROM mentions GROUP BY ALL),
ranked AS (SELECT *, (rank() OVER (PARTITION BY lexicon, category ORDER BY mentions DESC))::INT AS rank FROM per_entry)
SELECT lexicon, category, entry_id, term, mentions, rank FROM ranked WHERE rank <= 3""",
).replace(" , per_entry AS", ", per_entry AS")
ALL_LEXICON_MENTIONS_SQL = _mentions_sql(
    None, "SELECT paper_id, paragraph_index::INT, entry_id, lexicon, category, subcategory, term FROM mentions"
)
PAPER_ENTRY_MENTIONS_SQL = _mentions_sql(
    None, "SELECT paper_id, entry_id, lexicon, term, count(*) AS paragraphs FROM mentions GROUP BY ALL"
)
UNMATCHED_LEXICON_ENTRIES_SQL = _mentions_sql(
    None,
    "SELECT entry_id, lexicon, category, subcategory, term FROM lexicon "
    "WHERE entry_id NOT IN (SELECT entry_id FROM mentions)",
)
LEXICON_COVERAGE_SQL = _mentions_sql(
    None,
    """, total AS (SELECT count(*) AS paragraphs FROM paragraphs),
matched AS (SELECT lexicon, count(DISTINCT (row_id, paragraph_index)) AS matched FROM mentions GROUP BY lexicon)
SELECT n.lexicon, t.paragraphs, coalesce(m.matched, 0) AS matched,
       CASE WHEN t.paragraphs > 0 THEN coalesce(m.matched, 0) / t.paragraphs END AS share
FROM (SELECT DISTINCT lexicon FROM lexicon) n CROSS JOIN total t LEFT JOIN matched m USING (lexicon)""",
).replace(" , total AS", ", total AS")
DISEASE_COOCCURRENCE_SQL = _mentions_sql(
    "disease",
    """SELECT a.entry_id AS entry_a, b.entry_id AS entry_b, a.term AS term_a, b.term AS term_b, count(*) AS paragraphs
FROM mentions a JOIN mentions b ON a.row_id = b.row_id AND a.paragraph_index = b.paragraph_index AND a.entry_id < b.entry_id
GROUP BY ALL""",
)
DISEASE_MENTIONS_BY_SECTION_SQL = _mentions_sql(
    "disease",
    f"SELECT lower({strip_sql('section')}) AS section, term AS disease, category, count(*) AS occurrences FROM mentions GROUP BY ALL",
)
PARAGRAPH_TERM_SEARCH_SQL = f"""
WITH {PARAGRAPHS_CTE}
SELECT paper_id, source_file, paragraph_index::INT, text FROM paragraphs
WHERE text IS NOT NULL AND text <> '' AND contains(lower(text), lower('cordon rest'))"""
LEXICON_VALIDATION_SQL = f"""
SELECT entry_id, 'null_term' AS problem FROM lexicon WHERE term IS NULL
UNION ALL
SELECT entry_id, 'blank_term' FROM lexicon WHERE term IS NOT NULL AND {strip_sql('term')} = ''
UNION ALL
SELECT entry_id, 'duplicate_entry' FROM (
  SELECT entry_id, count(*) OVER (PARTITION BY lexicon, category, subcategory, lower(term)) AS n
  FROM lexicon WHERE term IS NOT NULL) WHERE n > 1"""
WORD_COUNT_SQL = f"""
WITH {PARAGRAPHS_CTE}
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM paragraphs WHERE text IS NOT NULL)
GROUP BY word"""
DISTINCT_REGEX_DISEASE_MATCHES_SQL = f"""
WITH {PARAGRAPHS_CTE},
terms AS (SELECT string_agg(regexp_escape(term), '|' ORDER BY entry_id) AS alt FROM lexicon
          WHERE lexicon = 'disease' AND entry_id BETWEEN 0 AND 5 AND term IS NOT NULL AND term <> '')
SELECT DISTINCT m AS disease FROM (
  SELECT regexp_extract(text, '(?:^|[^\\p{{L}}\\p{{Nd}}_])(' || alt || ')(?:[^\\p{{L}}\\p{{Nd}}_]|$)', 1) AS m
  FROM paragraphs, terms WHERE text IS NOT NULL)
WHERE m <> ''"""
# Runs of characters outside Unicode White_Space, as an RE2 class.
_NON_SPACE_RUN = (
    "[^\\t\\n\\v\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)
PAPER_MENTION_DENSITY_SQL = f"""
WITH {PARAGRAPHS_CTE}, {mentions_cte()},
files AS (SELECT DISTINCT source_file, paper_id FROM papers),
one_row AS (SELECT min(row_id) AS row_id, source_file FROM paragraphs GROUP BY source_file),
w AS (SELECT g.source_file, sum(len(regexp_extract_all(g.text, '{_NON_SPACE_RUN}'))) AS words
      FROM paragraphs g JOIN one_row o ON g.row_id = o.row_id GROUP BY g.source_file),
m AS (SELECT m.source_file, count(*) AS mentions FROM mentions m JOIN one_row o ON m.row_id = o.row_id GROUP BY m.source_file)
SELECT f.source_file, f.paper_id, coalesce(w.words, 0) AS words, coalesce(m.mentions, 0) AS mentions,
       CASE WHEN coalesce(w.words, 0) > 0 THEN 1000.0 * coalesce(m.mentions, 0) / w.words END AS per_thousand_words
FROM files f LEFT JOIN w USING (source_file) LEFT JOIN m USING (source_file)"""

REFERENCE_SQL = {
    "disease_mentions": DISEASE_MENTIONS_SQL,
    "intervention_mentions": INTERVENTION_MENTIONS_SQL,
    "strain_mentions": STRAIN_MENTIONS_SQL,
    "consequence_mentions": CONSEQUENCE_MENTIONS_SQL,
    "disease_ranking": DISEASE_RANKING_SQL,
    "intervention_ranking": INTERVENTION_RANKING_SQL,
    "strain_ranking": STRAIN_RANKING_SQL,
    "consequence_ranking_snapshot": CONSEQUENCE_RANKING_SNAPSHOT_SQL,
    "intervention_rollup": INTERVENTION_ROLLUP_SQL,
    "strain_category_totals": STRAIN_CATEGORY_TOTALS_SQL,
    "top_terms_per_category": TOP_TERMS_PER_CATEGORY_SQL,
    "all_lexicon_mentions": ALL_LEXICON_MENTIONS_SQL,
    "paper_entry_mentions": PAPER_ENTRY_MENTIONS_SQL,
    "unmatched_lexicon_entries": UNMATCHED_LEXICON_ENTRIES_SQL,
    "lexicon_coverage": LEXICON_COVERAGE_SQL,
    "disease_cooccurrence": DISEASE_COOCCURRENCE_SQL,
    "disease_mentions_by_section": DISEASE_MENTIONS_BY_SECTION_SQL,
    "paragraph_term_search": PARAGRAPH_TERM_SEARCH_SQL,
    "lexicon_validation": LEXICON_VALIDATION_SQL,
    "word_count": WORD_COUNT_SQL,
    "distinct_regex_disease_matches": DISTINCT_REGEX_DISEASE_MATCHES_SQL,
    "paper_mention_density": PAPER_MENTION_DENSITY_SQL,
}


BUILTIN_LABEL = "COVID-19"
VOCABULARY_RANK_KEYS = ("lexicon", "category", "subcategory", "term")


def builtin_vocabulary_ranking(
    spark: SparkSession, tables_dir: str, label: str = BUILTIN_LABEL, out: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Gold ranking of all four built-in vocabularies over the archive corpus, which uses ordinary medical terms.

    The disease entry ``label`` is left out; a strain of that name stays.
    """
    entries = builtin_lexicon(spark).filter((F.col("lexicon") != "disease") | (F.col("term") != F.lit(label)))
    archive = tables.read_table(spark, tables_dir, "archive_papers")
    ranking = count_by(tagged_paragraphs(archive, entries), list(VOCABULARY_RANK_KEYS), "occurrences")
    order = [F.asc("lexicon"), F.desc("occurrences"), F.asc("category"), F.asc("subcategory"), F.asc("term")]
    return land(spark, ranking, "gold/builtin_vocabularies", out, fmt, order, bounded=True)


def paper_section_mention_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per thousand words for each normalised section name and vocabulary, zeros included."""
    from paperlens.functions.text import count_non_space_runs

    papers = tables.papers(spark, tables_dir)
    lex = tables.lexicon(spark, tables_dir)
    section = normal_key("section").alias("section")
    words = (
        papers.select(F.explode("body_text").alias("p"))
        .select(normal_key("p.section").alias("section"), count_non_space_runs("p.text").alias("n"))
        .groupBy("section")
        .agg(F.sum("n").alias("words"))
    )
    tagged = tagged_paragraphs(papers, lex, fields=("text", "section")).select(section, "lexicon")
    found = count_by(tagged, ["section", "lexicon"], "mentions").withColumnRenamed("section", "_section")
    # The vocabularies' names are as few as the vocabularies.
    names = sorted(r[0] for r in lex.select("lexicon").distinct().collect() if r[0] is not None)
    every = words.withColumn("lexicon", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")))
    mentions = F.coalesce("mentions", F.lit(0)).cast("long")
    joined = every.join(
        found.withColumnRenamed("lexicon", "_lexicon"),
        F.col("section").eqNullSafe(F.col("_section")) & (F.col("lexicon") == F.col("_lexicon")),
        "left",
    )
    return joined.select(
        "section",
        "lexicon",
        F.col("words").cast("long").alias("words"),
        mentions.alias("mentions"),
        F.when(F.col("words") > 0, F.lit(1000.0) * mentions / F.col("words")).alias("per_thousand_words"),
    )
