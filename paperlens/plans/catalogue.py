"""Catalogue jobs: landing, current and historical views, profiles and rankings.

The catalogue holds one row per record per weekly release, every column
text.  A record (``cord_uid``) appears in one to three releases and a later
release may revise it.  The *current* catalogue keeps each record's row from
its latest release; when that release holds several rows for the record, the
first row in column order (by code point, nulls first) stands.

Jobs shuffle on ``cord_uid`` at most once for the current view and aggregate
before any further shuffle; skewed values (one journal holds a tenth of the
rows) are counted with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.dates import publish_date, publish_precision
from paperlens.functions.text import (
    COMMA_LIST,
    SEMICOLON_LIST,
    doi_key,
    is_blank,
    split_list,
    split_trimmed,
    strip_space,
    word_tokens,
)
from paperlens.operators.ranking import count_by
from paperlens.operators.records import changed, distinct_rows, duplicate_rows, first_per_key, version_history, with_previous
from paperlens.plans.common import land
from paperlens.plans.sql_fragments import CURRENT_CATALOGUE_CTE, RELEASE_ROWS_CTE, sha_ids_sql, strip_sql, words_sql
from paperlens.session import run_folder
from paperlens.sources import tables
from paperlens.sources.files import scan_csv_inferred, scan_csv_strings, sink_csv
from paperlens.sources.tables import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA

VERSIONED_COLUMNS = tuple(c for c in CATALOGUE_COLUMNS if c not in ("cord_uid", "release"))
PUBLICATION_COLUMNS = ("cord_uid", "title", "abstract", "publish_time", "authors")


def release_order(release: F.Column) -> F.Column:
    """Sort key putting later releases first (unparseable releases last)."""
    return F.coalesce(-F.unix_date(F.try_to_date(release, "yyyy-MM-dd")), F.lit(1 << 30))


def current_records(catalogue: DataFrame) -> DataFrame:
    """One row per cord_uid from its latest release (ties: first in column order)."""
    return first_per_key(catalogue.select(*CATALOGUE_COLUMNS), ["cord_uid"], [release_order(F.col("release"))])


def merge_releases(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert catalogue rows into a current table by cord_uid; idempotent."""
    return current_records(current.select(*CATALOGUE_COLUMNS).unionByName(incoming.select(*CATALOGUE_COLUMNS)))


def catalogue_latest_records(
    spark: SparkSession, tables_dir: str, current: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """The current catalogue, merged by cord_uid into ``current`` (empty by default) and written."""
    incoming = tables.catalogue(spark, tables_dir)
    base = current if current is not None else spark.createDataFrame([], CATALOGUE_SCHEMA)
    return land(spark, merge_releases(base, incoming), "silver/catalogue_current", out)


def per_release_rows(catalogue: DataFrame) -> DataFrame:
    """One row per (cord_uid, release): the first in column order."""
    return first_per_key(catalogue.select(*CATALOGUE_COLUMNS), ["cord_uid", "release"])


def catalogue_record_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every version of each record with the release span it was valid for."""
    rows = per_release_rows(tables.catalogue(spark, tables_dir)).withColumn(
        "release", F.try_to_date(F.col("release"), "yyyy-MM-dd")
    )
    history = version_history(rows, "cord_uid", "release", VERSIONED_COLUMNS)
    return land(spark, history, "silver/catalogue_history", out)


def release_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release: records new, changed, or unchanged against their previous appearance."""
    rows = per_release_rows(tables.catalogue(spark, tables_dir)).withColumn(
        "release", F.try_to_date(F.col("release"), "yyyy-MM-dd")
    )
    flagged = with_previous(rows, "cord_uid", "release", VERSIONED_COLUMNS)
    is_new = F.col("_prev_release").isNull()
    is_changed = ~is_new & changed(VERSIONED_COLUMNS)
    return flagged.groupBy("release").agg(
        F.sum(F.when(is_new, 1).otherwise(0)).cast("long").alias("new_records"),
        F.sum(F.when(is_changed, 1).otherwise(0)).cast("long").alias("changed_records"),
        F.sum(F.when(~is_new & ~is_changed, 1).otherwise(0)).cast("long").alias("unchanged_records"),
    )


def catalogue_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copies."""
    return duplicate_rows(tables.catalogue(spark, tables_dir).select(*CATALOGUE_COLUMNS), "copies")


def catalogue_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows, nulls, blank values, and distinct non-null values.

    The table is unpivoted to (column, value) and counted per value first, so
    the per-column distinct counts come from one aggregation with map-side
    combining instead of fourteen separate distinct aggregates.
    """
    cat = tables.catalogue(spark, tables_dir).select(*CATALOGUE_COLUMNS)
    long = cat.unpivot([], list(CATALOGUE_COLUMNS), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.col("value").isNotNull() & is_blank("value"), F.col("n")).otherwise(0)).cast("long").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def publish_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct publish_time (null included): parsed date, precision, rows.

    Values are counted first and parsed after, so each distinct value is
    parsed once.
    """
    counts = count_by(tables.catalogue(spark, tables_dir), ["publish_time"], "rows")
    return counts.select(
        "publish_time",
        publish_date("publish_time").alias("publish_date"),
        publish_precision("publish_time").alias("precision"),
        "rows",
    )


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(tables.catalogue(spark, tables_dir))


def publications_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records per publication month (day or month precision only)."""
    cur = current(spark, tables_dir)
    dated = cur.select(publish_date("publish_time").alias("d"), publish_precision("publish_time").alias("p"))
    months = dated.filter(F.col("p").isin("day", "month")).select(F.trunc("d", "month").alias("month"))
    return count_by(months, ["month"], "publications")


def journal_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals by number of current records; null is one group, sorted last."""
    counts = count_by(current(spark, tables_dir), ["journal"], "records")
    return counts.orderBy(F.col("records").desc(), F.col("journal").asc_nulls_last())


def source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records per source, splitting the ';'-separated source list."""
    sources = current(spark, tables_dir).select(
        "cord_uid", F.explode(F.array_distinct(split_trimmed("source_x", ";"))).alias("source")
    )
    return count_by(sources, ["source"], "records")


def license_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current records under each licence (null is one group)."""
    counts = count_by(current(spark, tables_dir), ["license"], "records")
    # The total is one number; it is computed first and attached as a literal.
    total = counts.agg(F.sum("records")).first()[0] or 0
    share = (F.col("records") / F.lit(total)) if total else F.lit(None).cast("double")
    return counts.select("license", "records", share.alias("share"))


def doi_shared_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs (trimmed, lower-cased) claimed by more than one cord_uid across all rows."""
    pairs = tables.catalogue(spark, tables_dir).select(doi_key("doi").alias("doi"), "cord_uid").filter(
        F.col("doi").isNotNull()
    ).distinct()
    grouped = pairs.groupBy("doi").agg(
        F.sort_array(F.collect_list("cord_uid")).alias("cord_uids"), F.count(F.lit(1)).alias("records")
    )
    return grouped.filter(F.col("records") > 1)


def distinct_author_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comma-separated author pieces over all catalogue rows."""
    pieces = tables.catalogue(spark, tables_dir).select(F.explode(split_list("authors", COMMA_LIST)).alias("author"))
    return pieces.distinct()


def publication_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records' author lists as ordered rows with last and first names."""
    cur = current(spark, tables_dir)
    rows = cur.select("cord_uid", F.posexplode(split_trimmed("authors", ";")).alias("_pos", "author"))
    has_comma = F.instr("author", ",") > 0
    return rows.select(
        "cord_uid",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "author",
        F.when(has_comma, strip_space(F.substring_index("author", ",", 1))).otherwise(F.col("author")).alias("last_name"),
        F.when(has_comma, strip_space(F.expr("substr(author, instr(author, ',') + 1)"))).alias("first_name"),
    )


def publications_of(catalogue: DataFrame) -> DataFrame:
    """Distinct five-column publications, renamed with the ``publication_`` prefix."""
    return distinct_rows(catalogue.select(*[F.col(c).alias(f"publication_{c}") for c in PUBLICATION_COLUMNS]))


def publications(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Silver table of distinct publications (values exactly as stored)."""
    return land(spark, publications_of(tables.catalogue(spark, tables_dir)), "silver/publications", out, fmt)


def author_ranking_of(publications: DataFrame, pattern: str) -> DataFrame:
    """Pieces of ``publication_authors`` split at ``pattern``, counted over publications."""
    pieces = publications.select(F.explode(split_list("publication_authors", pattern)).alias("author"))
    return count_by(pieces, ["author"], "publication_count")


def author_fragment_ranking(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Gold ranking of comma-separated author pieces over distinct publications."""
    ranking = author_ranking_of(publications_of(tables.catalogue(spark, tables_dir)), COMMA_LIST)
    order = [F.col("publication_count").desc(), F.col("author").asc()]
    return land(spark, ranking, "gold/prolific_author", out, fmt, order)


def author_name_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole author names (split at semicolons) by the publications listing them."""
    ranking = author_ranking_of(publications_of(tables.catalogue(spark, tables_dir)), SEMICOLON_LIST)
    return ranking.orderBy(F.col("publication_count").desc(), F.col("author").asc())


def abstract_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies in current abstracts, and how many records hold each word.

    Each abstract's words are sorted, so that a word's first occurrence there
    differs from the word before it.  One aggregation by word then gives both
    counts, and no task holds every (record, word) pair.
    """
    words = current(spark, tables_dir).select(F.array_sort(word_tokens("abstract")).alias("w"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))))
    pairs = words.filter(F.size("w") > 0).select(F.explode(F.arrays_zip(F.col("w").alias("word"), before.alias("before"))).alias("p"))
    return pairs.groupBy("p.word").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(~F.col("p.word").eqNullSafe(F.col("p.before"))).alias("records")
    )


def sink_catalogue(catalogue: DataFrame, path: str, n: int) -> str:
    """Replace ``path`` with the catalogue's rows as CSV in ``n`` parts.

    A table with many splits is written straight from them, several to a part:
    its compressed columns are smaller than shuffled rows.
    """
    rows = catalogue.select(*CATALOGUE_COLUMNS)
    if rows.rdd.getNumPartitions() >= 2 * n:
        return sink_csv(rows.coalesce(n), path)
    return sink_csv(rows, path, n)


def catalogue_ingest(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 3) -> DataFrame:
    """Land the raw catalogue as bronze CSV in ``n`` parts and read it back.

    Every row (repeats and conflicts included) and every column stays text,
    byte for byte: line breaks, quotes, edge spaces, empty strings and nulls
    survive.  A rerun replaces the earlier output.
    """
    path = out or run_folder(spark, "bronze/metadata")
    sink_catalogue(tables.catalogue(spark, tables_dir), path, n)
    return scan_csv_strings(spark, path, CATALOGUE_SCHEMA)


def catalogue_typed_scan(spark: SparkSession, tables_dir: str, out: str | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """The catalogue landed as CSV and read back with types inferred from the values."""
    path = out or run_folder(spark, "bronze/metadata_typed")
    sink_catalogue(tables.catalogue(spark, tables_dir), path, 3)
    return scan_csv_inferred(spark, path, sampling_ratio)


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

_ALL = ", ".join(CATALOGUE_COLUMNS)
_VERSIONED = ", ".join(VERSIONED_COLUMNS)
_DAY = "regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(publish_time, '%Y-%m-%d') IS NOT NULL"
_MONTH = "regexp_full_match(publish_time, '[0-9]{4}-(0[1-9]|1[0-2])')"
_YEAR = "regexp_full_match(publish_time, '[0-9]{4}')"
_PUBLISH_DATE = (
    f"CASE WHEN {_DAY} THEN CAST(strptime(publish_time, '%Y-%m-%d') AS DATE) "
    f"WHEN {_MONTH} THEN CAST(strptime(publish_time || '-01', '%Y-%m-%d') AS DATE) "
    f"WHEN {_YEAR} THEN CAST(strptime(publish_time || '-01-01', '%Y-%m-%d') AS DATE) END"
)
_PRECISION = f"CASE WHEN {_DAY} THEN 'day' WHEN {_MONTH} THEN 'month' WHEN {_YEAR} THEN 'year' END"

CATALOGUE_DUPLICATE_ROWS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM catalogue GROUP BY ALL HAVING count(*) > 1"

CATALOGUE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {strip_sql(c)} = '') AS blanks, "
    f"count(DISTINCT {c}) AS distinct_values FROM catalogue"
    for c in CATALOGUE_COLUMNS
)

PUBLISH_DATE_PARSE_SQL = f"""
SELECT publish_time, {_PUBLISH_DATE} AS publish_date, {_PRECISION} AS precision, rows
FROM (SELECT publish_time, count(*) AS rows FROM catalogue GROUP BY publish_time)"""

PUBLICATIONS_PER_MONTH_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}
SELECT date_trunc('month', {_PUBLISH_DATE})::DATE AS month, count(*) AS publications
FROM current_catalogue WHERE {_PRECISION} IN ('day', 'month') GROUP BY 1"""

JOURNAL_RANKING_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}
SELECT journal, count(*) AS records FROM current_catalogue GROUP BY journal
ORDER BY records DESC, journal ASC NULLS LAST"""

SOURCE_BREAKDOWN_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE},
pieces AS (SELECT DISTINCT cord_uid, unnest({sha_ids_sql('source_x')}) AS source FROM current_catalogue)
SELECT source, count(*) AS records FROM pieces GROUP BY source"""

LICENSE_BREAKDOWN_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE}
SELECT license, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM current_catalogue GROUP BY license"""

DOI_SHARED_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT lower({strip_sql('doi')}) AS doi, cord_uid FROM catalogue
           WHERE doi IS NOT NULL AND {strip_sql('doi')} <> '')
SELECT doi, list_sort(list(cord_uid)) AS cord_uids, count(*) AS records FROM d GROUP BY doi HAVING count(*) > 1"""

DISTINCT_AUTHOR_TOKENS_SQL = """
SELECT DISTINCT unnest(regexp_split_to_array(authors, ',[ \\t\\n\\v\\f\\r]*')) AS author
FROM catalogue WHERE authors IS NOT NULL"""

PUBLICATION_AUTHORSHIPS_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE},
pieces AS (
  SELECT cord_uid, unnest({sha_ids_sql('authors')}) AS author,
         generate_subscripts({sha_ids_sql('authors')}, 1) AS position
  FROM current_catalogue WHERE authors IS NOT NULL)
SELECT cord_uid, position::INT AS position, author,
       CASE WHEN strpos(author, ',') > 0 THEN {strip_sql("split_part(author, ',', 1)")} ELSE author END AS last_name,
       CASE WHEN strpos(author, ',') > 0 THEN {strip_sql("substr(author, strpos(author, ',') + 1)")} END AS first_name
FROM pieces"""

CATALOGUE_INGEST_SQL = f"SELECT {_ALL} FROM catalogue"

PUBLICATIONS_SQL = """
SELECT DISTINCT cord_uid AS publication_cord_uid, title AS publication_title, abstract AS publication_abstract,
       publish_time AS publication_publish_time, authors AS publication_authors
FROM catalogue"""

CATALOGUE_LATEST_RECORDS_SQL = f"WITH {CURRENT_CATALOGUE_CTE} SELECT * FROM current_catalogue"

_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in VERSIONED_COLUMNS)
_LAGS = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in VERSIONED_COLUMNS)

CATALOGUE_RECORD_HISTORY_SQL = f"""
WITH {RELEASE_ROWS_CTE},
flagged AS (
  SELECT *, lag(release) OVER w AS prev_release, {_LAGS}
  FROM release_rows WINDOW w AS (PARTITION BY cord_uid ORDER BY CAST(release AS DATE))),
starts AS (SELECT cord_uid, {_VERSIONED}, CAST(release AS DATE) AS valid_from FROM flagged
           WHERE prev_release IS NULL OR {_CHANGED})
SELECT cord_uid, {_VERSIONED}, valid_from,
       lead(valid_from) OVER (PARTITION BY cord_uid ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY cord_uid ORDER BY valid_from) IS NULL AS is_current
FROM starts"""

RELEASE_CHANGE_SUMMARY_SQL = f"""
WITH {RELEASE_ROWS_CTE},
flagged AS (
  SELECT *, lag(release) OVER w AS prev_release, {_LAGS}
  FROM release_rows WINDOW w AS (PARTITION BY cord_uid ORDER BY CAST(release AS DATE)))
SELECT CAST(release AS DATE) AS release,
       count(*) FILTER (WHERE prev_release IS NULL) AS new_records,
       count(*) FILTER (WHERE prev_release IS NOT NULL AND ({_CHANGED})) AS changed_records,
       count(*) FILTER (WHERE prev_release IS NOT NULL AND NOT ({_CHANGED})) AS unchanged_records
FROM flagged GROUP BY 1"""

ABSTRACT_WORD_COUNT_SQL = f"""
WITH {CURRENT_CATALOGUE_CTE},
words AS (SELECT cord_uid, unnest({words_sql('abstract')}) AS word FROM current_catalogue WHERE abstract IS NOT NULL)
SELECT word, count(*) AS count, count(DISTINCT cord_uid) AS records FROM words GROUP BY word"""

_PUBLICATION_PIECES = """
WITH p AS (SELECT DISTINCT cord_uid, title, abstract, publish_time, authors FROM catalogue),
pieces AS (SELECT unnest(regexp_split_to_array(authors, '{sep}[ \\t\\n\\v\\f\\r]*')) AS author FROM p WHERE authors IS NOT NULL)
SELECT author, count(*) AS publication_count FROM pieces GROUP BY author
ORDER BY publication_count DESC, author ASC"""

AUTHOR_FRAGMENT_RANKING_SQL = _PUBLICATION_PIECES.format(sep=",")
AUTHOR_NAME_RANKING_SQL = _PUBLICATION_PIECES.format(sep=";")

REFERENCE_SQL = {
    "catalogue_duplicate_rows": CATALOGUE_DUPLICATE_ROWS_SQL,
    "catalogue_quality_report": CATALOGUE_QUALITY_REPORT_SQL,
    "publish_date_parse": PUBLISH_DATE_PARSE_SQL,
    "publications_per_month": PUBLICATIONS_PER_MONTH_SQL,
    "journal_ranking": JOURNAL_RANKING_SQL,
    "source_breakdown": SOURCE_BREAKDOWN_SQL,
    "license_breakdown": LICENSE_BREAKDOWN_SQL,
    "doi_shared_records": DOI_SHARED_RECORDS_SQL,
    "distinct_author_tokens": DISTINCT_AUTHOR_TOKENS_SQL,
    "publication_authorships": PUBLICATION_AUTHORSHIPS_SQL,
    "catalogue_ingest": CATALOGUE_INGEST_SQL,
    "publications": PUBLICATIONS_SQL,
    "catalogue_latest_records": CATALOGUE_LATEST_RECORDS_SQL,
    "catalogue_record_history": CATALOGUE_RECORD_HISTORY_SQL,
    "release_change_summary": RELEASE_CHANGE_SUMMARY_SQL,
    "abstract_word_count": ABSTRACT_WORD_COUNT_SQL,
    "author_fragment_ranking": AUTHOR_FRAGMENT_RANKING_SQL,
    "author_name_ranking": AUTHOR_NAME_RANKING_SQL,
}
