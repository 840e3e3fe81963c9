"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs
return.  The jobs never run this SQL; tests run it over the same tables
(registered as views named ``catalogue``, ``papers``, ``paper_files`` and
``lexicon``) and compare results.
"""

from __future__ import annotations

from paperlens.sources.tables import CATALOGUE_COLUMNS

# The Unicode White_Space characters, for trimming.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_sql(expr: str) -> str:
    """``expr`` trimmed of Unicode white space."""
    return f"trim({expr}, '{UNICODE_SPACE_CHARS}')"


_COLUMN_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in CATALOGUE_COLUMNS)
_COLUMNS = ", ".join(CATALOGUE_COLUMNS)

# One current row per cord_uid: latest release, then first in column order.
CURRENT_CATALOGUE_CTE = f"""current_catalogue AS (
  SELECT {_COLUMNS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cord_uid
      ORDER BY try_cast(release AS DATE) DESC NULLS LAST, release DESC, {_COLUMN_ORDER}) AS rn
    FROM catalogue)
  WHERE rn = 1)"""

# One row per (cord_uid, release): the first in column order.
RELEASE_ROWS_CTE = f"""release_rows AS (
  SELECT {_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY cord_uid, release ORDER BY {_COLUMN_ORDER}) AS rn
    FROM catalogue)
  WHERE rn = 1)"""

# Body paragraphs of every papers row, numbered rows keeping repeats apart.
PARAGRAPHS_CTE = """paragraphs AS (
  SELECT row_id, paper_id, source_file, paragraph_index, p.text AS text, p.section AS section FROM (
    SELECT row_id, paper_id, source_file, unnest(body_text) AS p,
           generate_subscripts(body_text, 1) - 1 AS paragraph_index
    FROM (SELECT row_number() OVER () AS row_id, * FROM papers)))"""


def mentions_cte(lexicon_filter: str = "TRUE") -> str:
    """``mentions``: paragraph rows joined with every entry whose lower-cased
    term occurs in the lower-cased text."""
    return f"""usable_lexicon AS (
  SELECT * FROM lexicon WHERE term IS NOT NULL AND {strip_sql('term')} <> '' AND ({lexicon_filter})),
mentions AS (
  SELECT g.row_id, g.paper_id, g.source_file, g.paragraph_index, g.section, g.text,
         l.entry_id, l.lexicon, l.category, l.subcategory, l.term
  FROM paragraphs g JOIN usable_lexicon l ON contains(lower(g.text), lower(l.term))
  WHERE g.text IS NOT NULL AND g.text <> '')"""


# Paper ids a catalogue row names: sha split at ';', trimmed, empties dropped.
def sha_ids_sql(expr: str = "sha") -> str:
    return f"list_filter(list_transform(string_split({expr}, ';'), lambda x: {strip_sql('x')}), lambda x: x <> '')"


# Maximal runs of Unicode letters and digits, lower-cased.
def words_sql(expr: str) -> str:
    return f"list_transform(regexp_extract_all({expr}, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w))"
