"""Column expressions: text splitting, matching keys, and date parsing."""

from paperlens.functions.dates import (
    folder_date,
    publish_date,
    publish_precision,
    publish_year,
    utc_date,
    week_start,
)
from paperlens.functions.text import (
    COMMA_LIST,
    SEMICOLON_LIST,
    contains_ignore_case,
    count_non_space_runs,
    doi_key,
    is_blank,
    java_regex_literal,
    normal_key,
    paper_ids,
    split_list,
    split_trimmed,
    split_words,
    strip_space,
    word_tokens,
)

__all__ = [
    "COMMA_LIST", "SEMICOLON_LIST", "contains_ignore_case", "count_non_space_runs",
    "doi_key", "folder_date", "is_blank", "java_regex_literal", "normal_key", "paper_ids",
    "publish_date", "publish_precision", "publish_year", "split_list", "split_trimmed",
    "split_words", "strip_space", "utc_date", "week_start", "word_tokens",
]
