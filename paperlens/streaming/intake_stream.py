"""Continuous intake of landed paper files with Structured Streaming.

Landing records (``file_path, landed_at, content``) are read as a file
stream.  Each micro-batch is handled by ``foreachBatch``:

* the batch's landings are parsed and validated as in batch intake
  (:mod:`paperlens.sources.intake`);
* it writes, each under its own ``batch_id=<id>`` folder of a state root,
  the landings seen, the valid documents, the quarantined ones, and the
  disease mention counts of its documents per landing.

Writing to a folder named by the batch id makes a replayed batch overwrite
its own earlier attempt, and the stream's checkpoint records which batches
committed, so a stop and restart at any point neither loses nor repeats
rows.  The intake state is resolved when read: each path's latest landing
wins, so a path landing again replaces (and its mention counts retract)
everything it gave before.  Only new landings are parsed and tagged; the
per-batch log is small and can be compacted by reading and rewriting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.dates import folder_date, week_start
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.session import run_folder
from paperlens.sources.intake import (
    DOCUMENT_COLUMNS,
    QUARANTINE_COLUMNS,
    classify,
    intake_state,
    quarantine_rows,
    read_bronze_documents,
    split_documents,
    write_bronze_documents,
)
from paperlens.sources.tables import PAPER_FILES_DDL

RELEASE_ORIGIN = "2020-03-13"
LANDING_KEYS = ["file_path", "landed_at", "batch_id"]


def landing_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing records under ``path`` (Parquet files) as a stream."""
    reader = spark.readStream.schema(PAPER_FILES_DDL)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class IntakeBatchWriter:
    """The ``foreachBatch`` function: log one micro-batch under ``state_root``."""

    def __init__(self, state_root: str, lexicon: DataFrame | None):
        self.state_root = state_root
        self.lexicon = lexicon

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        landings = batch.select("file_path", "landed_at").distinct()
        landings.write.mode("overwrite").parquet(f"{self.state_root}/landings/{part}")
        docs = classify(split_documents(intake_state(batch))).persist()
        try:
            write_bronze_documents(docs, f"{self.state_root}/documents/{part}", None)
            quarantine_rows(docs).write.mode("overwrite").parquet(f"{self.state_root}/quarantine/{part}")
        finally:
            docs.unpersist()
        if self.lexicon is not None:
            valid = read_bronze_documents(spark, f"{self.state_root}/documents/{part}")
            counts = (
                tagged_paragraphs(valid, self.lexicon, keep=("file_path", "landed_at"))
                .groupBy("file_path", "landed_at", F.col("term").alias("disease"), "category")
                .agg(F.count(F.lit(1)).alias("occurrences"))
            )
            counts.write.mode("overwrite").parquet(f"{self.state_root}/disease_counts/{part}")


def run_intake_stream(
    spark: SparkSession,
    source: DataFrame,
    state_root: str,
    lexicon: DataFrame | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the intake stream; with ``available_now`` process what has landed and stop.

    Returns the ``StreamingQuery`` (already finished when ``available_now``).
    """
    writer = source.writeStream.foreachBatch(IntakeBatchWriter(state_root, lexicon)).option(
        "checkpointLocation", f"{state_root}/_checkpoint"
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _read_or_none(read) -> DataFrame | None:
    """``read()`` or None when the state holds no such dataset yet."""
    from pyspark.errors import AnalysisException

    try:
        return read()
    except AnalysisException:
        return None


def latest_landings(spark: SparkSession, state_root: str) -> DataFrame:
    """Each path's latest landing over all logged batches, and the first batch that logged it.

    A landing recorded in several batches so counts once.
    """
    latest = F.max(F.struct("landed_at", (-F.col("batch_id")).alias("first"))).alias("latest")
    landings = spark.read.parquet(f"{state_root}/landings").groupBy("file_path").agg(latest)
    return landings.select("file_path", "latest.landed_at", (-F.col("latest.first")).alias("batch_id"))


def current_documents(spark: SparkSession, state_root: str) -> DataFrame:
    """Valid documents of the intake state: only each path's latest landing."""
    from paperlens.sources.intake import BRONZE_DOCUMENT_DDL

    docs = _read_or_none(lambda: read_bronze_documents(spark, f"{state_root}/documents", keep=("batch_id",)))
    if docs is None:
        empty = spark.createDataFrame([], BRONZE_DOCUMENT_DDL)
        return empty.select(
            F.col("_intake.file_path").alias("file_path"),
            F.col("_intake.line").alias("line"),
            F.col("_intake.landed_at").alias("landed_at"),
            *DOCUMENT_COLUMNS[3:],
        )
    return docs.join(latest_landings(spark, state_root), LANDING_KEYS, "left_semi").select(*DOCUMENT_COLUMNS)


def current_disease_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Mention counts per landing, kept only for each path's latest landing."""
    counts = _read_or_none(lambda: spark.read.parquet(f"{state_root}/disease_counts"))
    if counts is None:
        return spark.createDataFrame(
            [], "file_path string, landed_at timestamp, disease string, category string, occurrences bigint"
        )
    return counts.join(latest_landings(spark, state_root), LANDING_KEYS, "left_semi")


def current_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """Quarantined files and lines of the intake state: only those of each path's latest landing."""
    rows = spark.read.parquet(f"{state_root}/quarantine")
    return rows.join(latest_landings(spark, state_root), LANDING_KEYS, "left_semi").select(*QUARANTINE_COLUMNS)


def _stream_tables(spark: SparkSession, tables_dir: str, state_root: str | None, lexicon: bool) -> str:
    from paperlens.sources import tables

    root = state_root or run_folder(spark, "stream/intake")
    # A stream reads folders; the braces name the table whether it is one file or a folder of parts.
    source = landing_stream(spark, f"{tables_dir}/{{paper_files.parquet}}")
    lex = tables.lexicon(spark, tables_dir, "disease") if lexicon else None
    run_intake_stream(spark, source, root, lex)
    return root


def streaming_paper_ingest(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the landed files into the intake state and return its valid documents."""
    root = _stream_tables(spark, tables_dir, state_root, lexicon=False)
    return current_documents(spark, root)


def streaming_intake_quarantine(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the landed files into the intake state and return what it quarantined, to compare with batch intake."""
    root = _stream_tables(spark, tables_dir, state_root, lexicon=False)
    return current_quarantine(spark, root)


def streaming_disease_counts(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Running disease mention counts over the streamed intake state."""
    root = _stream_tables(spark, tables_dir, state_root, lexicon=True)
    return current_disease_counts(spark, root).groupBy("disease", "category").agg(
        F.sum("occurrences").cast("long").alias("occurrences")
    )


def windowed_disease_counts(spark: SparkSession, tables_dir: str, state_root: str | None = None, origin: str = RELEASE_ORIGIN) -> DataFrame:
    """Disease mentions per weekly release window of the files' folder dates.

    A file's event time is its folder date, so late landings are counted in
    the window their folder names, however late they arrive.  That is why no
    watermark is used: a watermark would let Spark drop landings older than
    it, while here every landing must count.  Per-landing counts live in the
    batch log, and windows are formed when the state is read, so a path that
    lands again moves its counts to its latest landing.
    """
    root = _stream_tables(spark, tables_dir, state_root, lexicon=True)
    counts = current_disease_counts(spark, root)
    return counts.groupBy(week_start(folder_date("file_path"), origin).alias("window_start"), "disease", "category").agg(
        F.sum("occurrences").cast("long").alias("occurrences")
    )
