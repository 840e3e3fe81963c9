"""Shared plumbing for jobs: loading inputs and landing outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from paperlens.session import run_folder
from paperlens.sources.files import read_back, sink_table


def land(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    out: str | None = None,
    fmt: str = "parquet",
    order: Sequence[Column] | None = None,
    n: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Write a job's dataset and return it as read back.

    ``out`` defaults to a fresh folder for this run under the session's shared
    checkpoint root.  Rankings pass ``order``; it is applied to the written
    rows (so part files hold them in order) and again to the rows read back,
    which is cheap on an aggregated result.

    ``bounded`` says the result has a proven small size (for example one row
    per vocabulary entry at most); it is then sorted in one partition, which
    spares the sampling pass of a distributed sort.
    """
    path = out or run_folder(spark, job)
    if order and bounded:
        # Only finished rows go to the one task, not the partial sums of all.
        sink_table(df.repartition(1).sortWithinPartitions(*order), path, fmt)
        return read_back(spark, path, df.schema, fmt).coalesce(1).sortWithinPartitions(*order)
    written = df.orderBy(*order) if order else df
    sink_table(written, path, fmt, n)
    back = read_back(spark, path, df.schema, fmt)
    return back.orderBy(*order) if order else back
