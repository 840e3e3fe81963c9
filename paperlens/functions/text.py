"""Column expressions over text.

All of these are built from ``pyspark.sql.functions`` so they run inside the
JVM and take part in whole-stage code generation where Spark supports it.
Regular expressions are Java patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes used throughout.  ``\p{IsWhite_Space}`` is the Unicode
# White_Space property, wider than ``\s`` (which is ASCII only in Java).
UNICODE_SPACE = r"\p{IsWhite_Space}"
WORD_RUN = r"[\p{L}\p{Nd}]+"
NON_SPACE_RUN = r"[^\p{IsWhite_Space}]+"
# A separator followed by any of: space, tab, line feed, vertical tab, form
# feed, carriage return.
COMMA_LIST = r",[ \t\n\x0B\f\r]*"
SEMICOLON_LIST = r";[ \t\n\x0B\f\r]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; null stays null."""
    return F.regexp_replace(_col(c), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only values."""
    c = _col(c)
    return c.isNull() | (strip_space(c) == "")


def contains_ignore_case(text: Column | str, term: Column | str) -> Column:
    """Literal substring test after lower-casing both sides (no word bounds)."""
    return F.lower(_col(text)).contains(F.lower(_col(term)))


def split_list(c: Column | str, pattern: str = COMMA_LIST) -> Column:
    """Split on a Java regex, keeping empty pieces (also trailing ones)."""
    return F.split(_col(c), pattern, -1)


def split_words(c: Column | str) -> Column:
    """Split at every single space; case, punctuation and empty words stay."""
    return F.split(_col(c), " ", -1)


def split_trimmed(c: Column | str, sep: str = ";") -> Column:
    """Split at ``sep``, trim Unicode white space, drop empty pieces."""
    pieces = F.split(_col(c), sep, -1)
    return F.filter(F.transform(pieces, strip_space), lambda p: p != "")


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, each lower-cased.

    Lower-casing the whole text first and then extracting gives the same
    words, except for U+0130 (capital I with dot), whose lower case adds a
    combining mark that would split a word, and U+03A3 (capital sigma), whose
    lower case depends on what follows.  Texts holding either take the
    per-word path; all others stay on the cheaper whole-text path.
    """
    c = _col(c)
    per_word = F.transform(F.regexp_extract_all(c, F.lit(WORD_RUN), 0), F.lower)
    whole = F.regexp_extract_all(F.lower(c), F.lit(WORD_RUN), 0)
    return F.when(c.contains("\u0130") | c.contains("\u03a3"), per_word).otherwise(whole)


def count_non_space_runs(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters (0 for null)."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(NON_SPACE_RUN)), F.lit(0))


def normal_key(c: Column | str) -> Column:
    """Trimmed and lower-cased: the matching key for names, sections, DOIs."""
    return F.lower(strip_space(c))


def doi_key(c: Column | str) -> Column:
    """DOI trimmed and lower-cased; null when null or blank."""
    k = normal_key(c)
    return F.when(k != "", k)


def paper_ids(sha: Column | str) -> Column:
    """A catalogue record's paper ids: ``sha`` split at ';', trimmed, no empties."""
    return F.coalesce(split_trimmed(sha, ";"), F.array().cast("array<string>"))


def java_regex_literal(s: str) -> str:
    """Escape a literal string for use inside a Java regular expression.

    Java treats a backslash before any non-alphabetic character as a literal
    of that character, so every ASCII character other than letters and digits
    is escaped.
    """
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in s)
