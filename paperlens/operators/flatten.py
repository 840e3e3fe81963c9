"""Flattening nested paper rows: paragraphs and author lists.

Exploding uses the non-outer generators, so a null or empty array gives no
rows.  Only the struct fields that are asked for are selected before the
generator, which lets Parquet read just those nested columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in too few partitions.

    A table written as one large row group is read by a single task; text work
    on it would then run on one core.  Inputs that already arrive in enough
    splits are left alone, so no shuffle is added at scale.  Call it on a
    plain scan: asking a scan for its split count runs nothing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def paragraphs(
    papers: DataFrame,
    keep: Sequence[str] = ("paper_id",),
    fields: Sequence[str] = ("text",),
) -> DataFrame:
    """One row per body paragraph: ``keep`` columns, ``paragraph_index``, ``fields``.

    ``paragraph_index`` is the 0-based position in ``body_text``.
    """
    narrowed = papers.select(
        *[F.col(c) for c in keep],
        F.arrays_zip(*[F.col(f"body_text.{f}").alias(f) for f in fields]).alias("_paras"),
    )
    exploded = narrowed.select(*keep, F.posexplode("_paras").alias("paragraph_index", "_p"))
    return exploded.select(*keep, "paragraph_index", *[F.col(f"_p.{f}").alias(f) for f in fields])


AUTHOR_FIELDS = ("first", "middle", "last", "suffix", "email", "affiliation")


def authors(
    papers: DataFrame,
    keep: Sequence[str] = ("paper_id",),
    with_position: bool = False,
    fields: Sequence[str] = AUTHOR_FIELDS,
) -> DataFrame:
    """One row per element of ``metadata.authors`` with the chosen fields as columns.

    Only the chosen fields are zipped before exploding, so the scan reads
    just those nested columns.
    """
    zipped = F.arrays_zip(*[F.col(f"metadata.authors.{f}").alias(f) for f in fields])
    gen = F.posexplode(zipped).alias("position", "_a") if with_position else F.explode(zipped).alias("_a")
    cols = [*keep, "position"] if with_position else list(keep)
    exploded = papers.select(*keep, gen)
    return exploded.select(*cols, *[F.col(f"_a.{f}").alias(f) for f in fields])
