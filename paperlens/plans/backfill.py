"""Rankings as past runs would have produced them.

Every landing of a file counts from the first run that could see it until the run
that finds a later landing of the same path.  So each landing is parsed and tagged once,
however many runs there are: its mentions are added at its first run and taken off
again where it was replaced, and a running total gives every run's counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.functions.dates import folder_date, utc_date
from paperlens.operators.tagging import ENTRY_COLUMNS
from paperlens.plans.mentions import PANDEMIC_LABEL, tagged_paragraphs
from paperlens.session import discard, materialise_at, run_folder
from paperlens.sources import tables
from paperlens.sources.intake import classify, read_bronze_documents, split_documents, write_bronze_documents

RANKINGS_DDL = (
    "run_date date, entry_id bigint, lexicon string, category string, subcategory string, term string, occurrences bigint, rank int"
)


def run_dates(paper_files: DataFrame) -> list[date]:
    """The dates that folders are named for, one run each."""
    return [r.d for r in paper_files.select(folder_date("file_path").alias("d")).distinct().orderBy("d").collect() if r.d]


def landing_spans(paper_files: DataFrame, runs: list[date]) -> DataFrame:
    """The landings that some run sees: ``file_path, landed_at, first_run, next_run``.

    A run sees each path's latest landing up to the end of its date (UTC).  ``next_run`` is the
    first one that sees a later landing instead, null if none does.
    """
    dates = F.array(*[F.lit(d) for d in runs]).cast("array<date>")
    first_run = F.get(F.filter(dates, lambda d: d >= utc_date("landed_at")), F.lit(0))
    seen = paper_files.select("file_path", "landed_at", first_run.alias("first_run")).filter("first_run is not null")
    latest = seen.groupBy("file_path", "first_run").agg(F.max("landed_at").alias("landed_at"))
    next_run = F.lead("first_run").over(Window.partitionBy("file_path").orderBy("first_run"))
    return latest.select("file_path", "landed_at", "first_run", next_run.alias("next_run"))


def rankings_by_run(paper_files: DataFrame, lexicon: DataFrame, folder: str) -> DataFrame:
    """Each run's mentions and rank of every vocabulary entry; scratch data goes to ``folder``."""
    spark = paper_files.sparkSession
    runs = run_dates(paper_files)
    if not runs:
        return spark.createDataFrame([], RANKINGS_DDL)
    spans = materialise_at(landing_spans(paper_files, runs), f"{folder}/spans")
    landings = paper_files.join(spans, ["file_path", "landed_at"], "left_semi").groupBy("file_path", "landed_at").agg(F.max("content").alias("content"))
    documents = read_bronze_documents(spark, write_bronze_documents(classify(split_documents(landings)), f"{folder}/documents", None))
    mentions = tagged_paragraphs(documents, lexicon, keep=("file_path", "landed_at"))
    counts = mentions.groupBy("file_path", "landed_at", *ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    changes = counts.join(spans, ["file_path", "landed_at"]).select(
        *ENTRY_COLUMNS,
        F.inline(F.array(F.struct(F.col("first_run").alias("run_date"), "n"), F.struct(F.col("next_run").alias("run_date"), (-F.col("n")).alias("n")))),
    )
    changes = changes.filter("run_date is not null").groupBy(*ENTRY_COLUMNS, "run_date").agg(F.sum("n").alias("n"))
    # From here on there is at most one row for each entry and run.
    by_run = changes.groupBy(*ENTRY_COLUMNS).agg(F.map_from_entries(F.collect_list(F.struct("run_date", "n"))).alias("changes"))
    every_run = by_run.select(*ENTRY_COLUMNS, "changes", F.explode(F.array(*[F.lit(d) for d in runs])).alias("run_date"))
    so_far = Window.partitionBy("entry_id", "lexicon", "category", "subcategory", "term").orderBy("run_date")
    total = F.sum(F.coalesce(F.try_element_at("changes", "run_date"), F.lit(0))).over(so_far)
    totals = every_run.select("run_date", *ENTRY_COLUMNS, total.alias("occurrences")).filter("occurrences > 0")
    return totals.withColumn("rank", F.rank().over(Window.partitionBy("run_date", "lexicon").orderBy(F.desc("occurrences"))))


def _kept_runs(spark: SparkSession, out: str) -> DataFrame | None:
    """The snapshots in ``out``; None before the first one."""
    try:
        return spark.read.schema(RANKINGS_DDL).parquet(out)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ranking_backfill(spark: SparkSession, tables_dir: str, label: str = PANDEMIC_LABEL, out: str | None = None) -> DataFrame:
    """The vocabulary rankings of every past weekly run, from the files landed by then.

    The disease ``label`` is left out.  ``out`` holds one snapshot a run, under
    ``run_date=<date>``; those already there stay as they are.
    """
    folder = run_folder(spark, "gold/ranking_backfill")
    out = out or f"{folder}/rankings"
    lexicon = tables.lexicon(spark, tables_dir).filter(~F.equal_null("term", F.lit(label)) | (F.col("lexicon") != "disease"))
    rankings = rankings_by_run(tables.paper_files(spark, tables_dir), lexicon, f"{folder}/scratch")
    kept = _kept_runs(spark, out)
    if kept is not None:
        rankings = rankings.join(F.broadcast(kept.select("run_date").distinct()), "run_date", "left_anti")
    # One small file a run: the rows are few, the vocabulary's size at most.
    rankings.repartition("run_date").write.mode("append").partitionBy("run_date").parquet(out)
    discard(spark, f"{folder}/scratch")
    return spark.read.schema(RANKINGS_DDL).parquet(out).select(*[c.split()[0] for c in RANKINGS_DDL.split(", ")])
