"""Counting and ordering.

Counts are grouped aggregates, so Spark combines partial counts on the map
side before the shuffle; a hot key costs one row per partition, not one per
occurrence.  Sorting happens only after aggregation, on the small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Sum ``value`` per ``key`` (partial sums before the shuffle)."""
    return df.groupBy(key).agg(F.sum(value).alias(name or value))


def order_by_count(df: DataFrame, count_col: str, keys: Sequence[str], nulls_last: bool = False) -> DataFrame:
    """Whole result by count descending, ties broken by the keys ascending."""
    order: list[Column] = [F.col(count_col).desc()]
    order += [F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc() for k in keys]
    return df.orderBy(*order)


def exclude_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows whose ``col`` equals ``value`` exactly (nulls are dropped too)."""
    return df.filter(F.col(col) != F.lit(value))


def top_k_with_ties(df: DataFrame, partition: Sequence[str], score: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the same partition with a higher score) is
    at most ``k``; ties share a rank."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc())
    return df.withColumn(rank_name, F.rank().over(w)).filter(F.col(rank_name) <= k)
