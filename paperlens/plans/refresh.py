"""Mention tables kept from run to run.

Tagging is the dear part of a refresh, and most papers do not change between two
runs.  A refresh therefore keeps its state in a folder:

* ``runs/<id>/papers``: every paper of the run's corpus with a fingerprint of its
  paragraphs and the id of the run that tagged it;
* ``runs/<id>/mentions``: the mentions of the papers tagged in that run;
* ``log``: one row for each finished run, with a fingerprint of the vocabulary.

The next run tags only papers that are new or whose paragraphs changed, and
finds the mentions of all others where earlier runs left them.  A changed
vocabulary makes it tag every paper again.  A run that fails leaves no row in
the log, so the next one starts from the last finished run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.operators.tagging import ENTRY_COLUMNS, usable_entries
from paperlens.plans.intake import current_corpus, ingest_paper_files, upsert_corpus
from paperlens.plans.mentions import tagged_paragraphs
from paperlens.session import materialise, materialise_at, run_folder
from paperlens.sources import tables

MENTION_KEY_COLUMNS = ("paper_id", "paragraph_index", *ENTRY_COLUMNS)
LOG_DDL = "number int, run string, vocabulary string, tagged long"
#: A run gathers all mentions anew, without tagging, once they lie in this many folders.
MAX_FOLDERS = 20


@dataclass(frozen=True)
class Refresh:
    """One finished run: its place in the log, its mentions, and how many papers it tagged."""

    number: int
    mentions: DataFrame
    tagged: int


def row_fingerprints(corpus: DataFrame) -> DataFrame:
    """paper_id with a 64-bit fingerprint of its paragraph texts, nulls included."""
    return corpus.select("paper_id", F.xxhash64(F.to_json(F.col("body_text.text"))).alias("fingerprint"))


def tag_corpus(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    return tagged_paragraphs(corpus, lexicon, keep=("paper_id",)).select(*MENTION_KEY_COLUMNS)


def vocabulary_fingerprint(lexicon: DataFrame) -> str:
    """A digest of the usable entries, whatever their order."""
    entry = F.xxhash64(F.to_json(F.struct(*ENTRY_COLUMNS), {"ignoreNullFields": "false"}))
    count, total = usable_entries(lexicon).agg(F.count(F.lit(1)), F.sum(entry.cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def finished_runs(spark: SparkSession, state: str) -> list:
    """The log of a state folder, oldest run first; empty for a new folder."""
    try:
        return spark.read.schema(LOG_DDL).parquet(f"{state}/log").orderBy("number").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _saved_mentions(spark: SparkSession, state: str, papers: DataFrame, runs: set[str]) -> DataFrame | None:
    """The mentions of ``papers`` (``paper_id, tagged_by``), each from the one of ``runs`` that tagged it; None without papers."""
    folders = [f"{state}/runs/{run}/mentions" for run in sorted(runs)]
    if not folders:
        return None
    return spark.read.parquet(*folders).join(papers, ["paper_id", "tagged_by"], "left_semi").select(*MENTION_KEY_COLUMNS)


def refresh_mentions(corpus: DataFrame, lexicon: DataFrame, state: str) -> Refresh:
    """Bring the mention table kept in the folder ``state`` up to date with ``corpus``.

    ``corpus`` has one row per paper_id.  Papers no longer in it lose their
    mentions.  The result equals tagging the whole corpus.
    """
    spark = corpus.sparkSession
    log = finished_runs(spark, state)
    vocabulary = vocabulary_fingerprint(lexicon)
    run = uuid.uuid4().hex
    folder = f"{state}/runs/{run}"
    papers, gather = row_fingerprints(corpus).withColumn("saved_by", F.lit(None).cast("string")), False
    if log and log[-1].vocabulary == vocabulary:
        known = spark.read.parquet(f"{state}/runs/{log[-1].run}/papers").select("paper_id", "fingerprint", F.col("tagged_by").alias("saved_by"))
        gather = known.select("saved_by").distinct().count() >= MAX_FOLDERS
        papers = papers.drop("saved_by").join(known, ["paper_id", "fingerprint"], "left")
    tagged_by = F.lit(run) if gather else F.coalesce("saved_by", F.lit(run))
    papers = materialise_at(papers.withColumn("tagged_by", tagged_by), f"{folder}/papers")

    runs = papers.groupBy("saved_by", "tagged_by").count().collect()  # at most one row for each folder
    tagged = sum(r["count"] for r in runs if r.saved_by is None)
    changed = corpus.limit(0)
    if tagged:
        new = papers.filter("saved_by is null").select("paper_id")
        changed = corpus.join(new, "paper_id", "left_semi") if log else corpus
    fresh = tag_corpus(changed, lexicon)
    if gather:
        kept = papers.filter("saved_by is not null").select("paper_id", F.col("saved_by").alias("tagged_by"))
        saved = _saved_mentions(spark, state, kept, {r.saved_by for r in runs if r.saved_by is not None})
        fresh = fresh if saved is None else fresh.unionByName(saved)
    written = materialise_at(fresh.withColumn("tagged_by", F.lit(run)), f"{folder}/mentions")

    number = log[-1].number + 1 if log else 0
    spark.createDataFrame([(number, run, vocabulary, tagged)], LOG_DDL).coalesce(1).write.mode("append").parquet(f"{state}/log")
    mentions = _saved_mentions(spark, state, papers.select("paper_id", "tagged_by"), {r.tagged_by for r in runs})
    return Refresh(number, written.select(*MENTION_KEY_COLUMNS) if mentions is None else mentions, tagged)


def _landed_corpus(spark: SparkSession, tables_dir: str, base: DataFrame, folder: str) -> DataFrame:
    """``base`` with the valid landed documents merged in, written once because a refresh reads it several times."""
    landed = ingest_paper_files(tables.paper_files(spark, tables_dir), f"{folder}/intake")
    return materialise_at(upsert_corpus(base, landed), f"{folder}/corpus")


def incremental_mention_refresh(spark: SparkSession, tables_dir: str, out: str | None = None, state: str | None = None) -> DataFrame:
    """The all-vocabulary mention table, kept current as landed papers are merged in.

    ``state`` is the folder that runs share.  With an earlier run's folder, only
    papers that are new or changed since then are tagged; a new one starts with
    the corpus as it stands before the landed documents.
    """
    folder = out or run_folder(spark, "silver/mentions_incremental")
    state = state or f"{folder}/state"
    lexicon = tables.lexicon(spark, tables_dir)
    base = current_corpus(tables.papers(spark, tables_dir))
    if not finished_runs(spark, state):
        # Read twice for its own mentions, then merged with the landed documents.
        base = materialise(base, "silver/mentions_base")
        refresh_mentions(base, lexicon, state)
    return refresh_mentions(_landed_corpus(spark, tables_dir, base, folder), lexicon, state).mentions


def _counted(run: Refresh) -> DataFrame:
    counts = run.mentions.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))
    # At most one row for each vocabulary entry.
    return counts.withColumn("rank", F.rank().over(Window.partitionBy("lexicon").orderBy(F.desc("occurrences"))))


def change_report(before: Refresh, after: Refresh) -> DataFrame:
    """Each entry's mentions and rank within its lexicon in two runs.

    One row per entry that either run mentions; ties share a rank, and an entry
    that a run does not mention has a count of 0 and no rank there.
    """
    sides = [
        _counted(run).withColumns({f"occurrences_{name}": F.col("occurrences"), f"rank_{name}": F.col("rank")}).drop("occurrences", "rank")
        for name, run in (("before", before), ("after", after))
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return both.groupBy(*ENTRY_COLUMNS).agg(
        F.coalesce(F.max("occurrences_before"), F.lit(0)).cast("long").alias("occurrences_before"),
        F.coalesce(F.max("occurrences_after"), F.lit(0)).cast("long").alias("occurrences_after"),
        F.max("rank_before").alias("rank_before"),
        F.max("rank_after").alias("rank_after"),
    )


def refresh_change_report(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """How each vocabulary entry's count and rank move when the landed papers come in.

    The first run tags the parsed papers, the second reuses its saved mentions
    and tags only what the landed documents add or change.  ``state`` is the folder that
    runs share, a new one by default.
    """
    folder = run_folder(spark, "gold/refresh_changes")
    state = state or f"{folder}/state"
    lexicon = tables.lexicon(spark, tables_dir)
    base = current_corpus(tables.papers(spark, tables_dir))
    before = refresh_mentions(materialise_at(base, f"{folder}/base"), lexicon, state)
    after = refresh_mentions(_landed_corpus(spark, tables_dir, base, folder), lexicon, state)
    return change_report(before, after)
