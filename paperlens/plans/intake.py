"""Intake jobs over landed paper files: bronze documents, quarantine, lateness,
and merging landed documents into the paper corpus.

See :mod:`paperlens.sources.intake` for the intake state and validation
rules.  Each path's latest landing is chosen with one aggregation keyed on
the path; documents are parsed once, in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.dates import folder_date, utc_date
from paperlens.plans.common import land
from paperlens.session import run_folder
from paperlens.sources import tables
from paperlens.sources.files import sink_table
from paperlens.sources.intake import (
    classify,
    intake_state,
    quarantine_rows,
    read_bronze_documents,
    split_documents,
    write_bronze_documents,
)
from paperlens.sources.tables import DOCUMENT_FIELDS

CORPUS_COLUMNS = ("paper_id", "source_file", *DOCUMENT_FIELDS)


def classified_documents(paper_files: DataFrame) -> DataFrame:
    """Documents of the intake state with their parsed form and failure reason."""
    return classify(split_documents(intake_state(paper_files)))


def ingest_paper_files(paper_files: DataFrame, out: str, n: int = 3) -> DataFrame:
    """Write valid documents to ``out/documents`` (JSON Lines, ``n`` parts) and
    failures to ``out/quarantine``; return the documents as read back."""
    spark = paper_files.sparkSession
    docs = classified_documents(paper_files).cache()
    try:
        write_bronze_documents(docs, f"{out}/documents", n)
        sink_table(quarantine_rows(docs), f"{out}/quarantine", "parquet", 1)
    finally:
        docs.unpersist()
    return read_bronze_documents(spark, f"{out}/documents")


def paper_file_ingest(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 3) -> DataFrame:
    """Bronze paper documents from the landed files: one typed row per valid document.

    Unknown top-level fields are kept in the written JSON Lines; invalid
    documents go to the quarantine dataset beside them.
    """
    path = out or run_folder(spark, "bronze/paper_files")
    return ingest_paper_files(tables.paper_files(spark, tables_dir), path, n)


def intake_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Landed files and lines that cannot be ingested, with the reason (written beside bronze)."""
    rows = quarantine_rows(classified_documents(tables.paper_files(spark, tables_dir)))
    return land(spark, rows, "bronze/quarantine", out)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings whose UTC landing date is after the date their folder names."""
    return late_landings(tables.paper_files(spark, tables_dir))


def late_landings(paper_files: DataFrame) -> DataFrame:
    """Distinct landings arriving after their folder date, with days late."""
    landings = paper_files.select("file_path", "landed_at").distinct()
    dated = landings.select(
        "file_path", folder_date("file_path").alias("folder_date"), "landed_at", utc_date("landed_at").alias("_day")
    )
    late = dated.filter(F.col("_day") > F.col("folder_date"))
    return late.select("file_path", "folder_date", "landed_at", F.datediff("_day", "folder_date").alias("days_late"))


def current_corpus(papers: DataFrame) -> DataFrame:
    """One row per paper_id: the row with the smallest source_file.

    A ``min`` over a struct led by source_file: an aggregate, combined
    map-side, so many copies of one paper never meet in a single task.
    """
    best = papers.groupBy("paper_id").agg(F.min(F.struct("source_file", *DOCUMENT_FIELDS)).alias("_b"))
    return best.select("paper_id", *[F.col(f"_b.{c}").alias(c) for c in ("source_file", *DOCUMENT_FIELDS)])


def upsert_corpus(corpus: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge landed documents into a corpus: one current row per paper_id.

    A landed document wins over corpus rows; among landed documents the
    latest landing wins, then the greatest path, then the smallest line.
    Among corpus rows the smallest source_file wins.  The winner of a
    landed document takes its path as source_file.  Re-applying the same
    landings changes nothing.  Both choices are ``max``/``min`` aggregates
    over structs, so hot paper ids are combined map-side.
    """
    existing = current_corpus(corpus).select(
        "paper_id",
        F.struct(
            F.lit(0).alias("landed"),
            F.lit(None).cast("timestamp").alias("at"),
            F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("int").alias("neg_line"),
            *[F.col(c) for c in ("source_file", *DOCUMENT_FIELDS)],
        ).alias("_r"),
    )
    incoming = landed.select(
        "paper_id",
        F.struct(
            F.lit(1).alias("landed"),
            F.col("landed_at").alias("at"),
            F.col("file_path").alias("path"),
            (-F.coalesce(F.col("line"), F.lit(0))).alias("neg_line"),
            F.col("file_path").alias("source_file"),
            *[F.col(c) for c in DOCUMENT_FIELDS],
        ).alias("_r"),
    )
    best = existing.unionByName(incoming).groupBy("paper_id").agg(F.max("_r").alias("_r"))
    return best.select("paper_id", *[F.col(f"_r.{c}").alias(c) for c in ("source_file", *DOCUMENT_FIELDS)])


def paper_corpus_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The parsed corpus with valid landed documents merged in by paper_id, written."""
    folder = out or run_folder(spark, "silver/corpus")
    landed = ingest_paper_files(tables.paper_files(spark, tables_dir), f"{folder}/intake")
    merged = upsert_corpus(tables.papers(spark, tables_dir), landed)
    return land(spark, merged, "silver/corpus", f"{folder}/corpus")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, used by the tests.

LATE_FILE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT file_path, landed_at FROM paper_files),
d AS (SELECT file_path, landed_at, try_strptime(split_part(file_path, '/', 2), '%Y-%m-%d')::DATE AS folder_date,
             CAST(timezone('UTC', landed_at) AS DATE) AS day FROM l)
SELECT file_path, folder_date, landed_at, datediff('day', folder_date, day)::INT AS days_late FROM d WHERE day > folder_date"""

REFERENCE_SQL = {
    "late_file_report": LATE_FILE_REPORT_SQL,
}
