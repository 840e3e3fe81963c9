"""Keyed record operators: de-duplication, first row per key, version history.

De-duplication and first-row choice are aggregates, so hot keys combine
map-side.  Version history runs windows over at most one row per (key,
version), after those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; nulls compare equal."""
    return df.distinct()


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row occurring at least twice, with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Per key, the row that sorts first by ``order`` and then by every column
    of ``df`` in column order (ascending, by code point, nulls first).

    ``order`` holds ascending sort keys (negate a number or date to sort it
    descending).  This is a ``min`` over a struct, an aggregate: rows combine
    map-side, so even a key holding a large share of all rows reaches the
    shuffle as one row per partition, and no task sorts a whole group.
    """
    lead = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*lead, *[F.col(c) for c in df.columns])).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns])


def changed(compare: Sequence[str], prev_prefix: str = "_prev_") -> Column:
    """True when any compared column differs from its previous value (nulls equal)."""
    cond = F.lit(False)
    for c in compare:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return cond


def with_previous(df: DataFrame, key: str, version: str, compare: Sequence[str], prev_prefix: str = "_prev_") -> DataFrame:
    """Add each row's previous version number and compared values per key."""
    w = Window.partitionBy(key).orderBy(version)
    out = df.withColumn(prev_prefix + version, F.lag(version).over(w))
    for c in compare:
        out = out.withColumn(prev_prefix + c, F.lag(c).over(w))
    return out


def version_history(df: DataFrame, key: str, version: str, compare: Sequence[str]) -> DataFrame:
    """Slowly changing history: one row per version of each key.

    ``df`` holds one row per (key, version).  A version starts at a key's first
    row and at each row whose ``compare`` columns differ from the previous row.
    Output: key, compare columns, ``valid_from``, ``valid_to`` (start of the next
    version, else null) and ``is_current``.
    """
    flagged = with_previous(df, key, version, compare)
    starts = flagged.filter(F.col("_prev_" + version).isNull() | changed(compare)).select(key, *compare, version)
    w = Window.partitionBy(key).orderBy(version)
    return starts.select(
        key,
        *compare,
        F.col(version).alias("valid_from"),
        F.lead(version).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
