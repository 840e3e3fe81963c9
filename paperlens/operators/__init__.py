"""Reusable DataFrame operators."""

from paperlens.operators.flatten import authors, paragraphs, spread
from paperlens.operators.ranking import count_by, exclude_value, order_by_count, sum_by_key, top_k_with_ties
from paperlens.operators.records import distinct_rows, duplicate_rows, first_per_key, version_history
from paperlens.operators.tagging import first_match_pattern, tag_terms, usable_entries, validate_lexicon

__all__ = [
    "authors", "count_by", "distinct_rows", "duplicate_rows", "exclude_value", "first_match_pattern",
    "first_per_key", "order_by_count", "paragraphs", "spread", "sum_by_key",
    "tag_terms", "top_k_with_ties", "usable_entries", "validate_lexicon",
    "version_history",
]
