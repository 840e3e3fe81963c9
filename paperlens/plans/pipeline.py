"""The daily refresh: raw catalogue and paper files through bronze, silver, gold.

One run, in order (each stage waits for the one before):

bronze
    ``bronze/metadata``       the raw catalogue as CSV text (``n`` parts)
    ``bronze/json_data``      valid landed documents as JSON Lines (``n`` parts),
                              with ``bronze/quarantine`` beside them
silver (reads bronze, never the raw tables)
    ``silver/authors``        distinct author names of the documents
    ``silver/publications``   distinct five-column publications
    ``silver/diseases``, ``silver/interventions``, ``silver/coronavirus``,
    ``silver/consequences``   mention tables, from one tagging pass over the
                              documents' paragraphs with all vocabularies
gold
    ``gold/analysis/prolific_author``, ``common_disease``,
    ``common_interventions``, ``common_coronavirus``, and the snapshot
    ``common_consequences_timestamp_<run time>``

A rerun replaces every dataset except snapshots, of which it adds one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.plans.catalogue import COMMA_LIST, author_ranking_of, publications_of, sink_catalogue
from paperlens.plans.mentions import (
    CONSEQUENCE_RANK_KEYS,
    DISEASE_RANK_KEYS,
    INTERVENTION_RANK_KEYS,
    PANDEMIC_LABEL,
    STRAIN_RANK_KEYS,
    consequence_snapshot,
    disease_ranking_of,
    mention_table,
    rank_mentions,
    ranking_order,
    tagged_paragraphs,
)
from paperlens.plans.papers import paper_authors_of
from paperlens.session import run_folder
from paperlens.sources import tables
from paperlens.sources.files import scan_csv_strings, sink_table, snapshot_path
from paperlens.sources.intake import read_bronze_documents
from paperlens.plans.intake import ingest_paper_files
from paperlens.sources.tables import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA

SILVER_MENTIONS = {
    "disease": "diseases",
    "intervention": "interventions",
    "strain": "coronavirus",
    "effect": "consequences",
}


def refresh(
    spark: SparkSession,
    catalogue: DataFrame,
    paper_files: DataFrame,
    lexicon: DataFrame,
    root: str,
    at: datetime,
    n: int = 3,
    label: str = PANDEMIC_LABEL,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Run every stage under ``root``; return the written datasets by name."""
    out: dict[str, str] = {}

    # bronze
    out["bronze/metadata"] = sink_catalogue(catalogue, f"{root}/bronze/metadata", n)
    ingest_paper_files(paper_files, f"{root}/bronze/json_data", n)
    out["bronze/json_data"] = f"{root}/bronze/json_data/documents"
    out["bronze/quarantine"] = f"{root}/bronze/json_data/quarantine"

    # silver, from bronze
    bronze_catalogue = scan_csv_strings(spark, out["bronze/metadata"], CATALOGUE_SCHEMA)
    documents = read_bronze_documents(spark, out["bronze/json_data"])
    out["silver/authors"] = sink_table(paper_authors_of(documents), f"{root}/silver/authors", fmt)
    out["silver/publications"] = sink_table(publications_of(bronze_catalogue), f"{root}/silver/publications", fmt)
    tagged = tagged_paragraphs(documents, lexicon).select("lexicon", "category", "subcategory", "term")
    tagged = tagged.persist()
    try:
        for name, folder in SILVER_MENTIONS.items():
            rows = mention_table(tagged.filter(F.col("lexicon") == name), name)
            out[f"silver/{folder}"] = sink_table(rows, f"{root}/silver/{folder}", fmt)
    finally:
        tagged.unpersist()

    # gold, from silver
    def silver(name: str) -> DataFrame:
        return spark.read.format(fmt).load(out[f"silver/{name}"])

    gold = f"{root}/gold/analysis"
    authors_rank = author_ranking_of(silver("publications"), COMMA_LIST)
    out["gold/prolific_author"] = sink_table(
        authors_rank.orderBy(F.col("publication_count").desc(), "author"), f"{gold}/prolific_author", fmt
    )
    disease = disease_ranking_of(silver("diseases"), label)
    out["gold/common_disease"] = sink_table(disease.orderBy(*ranking_order(DISEASE_RANK_KEYS)), f"{gold}/common_disease", fmt)
    interventions = rank_mentions(silver("interventions"), INTERVENTION_RANK_KEYS)
    out["gold/common_interventions"] = sink_table(
        interventions.orderBy(*ranking_order(INTERVENTION_RANK_KEYS)), f"{gold}/common_interventions", fmt
    )
    strains = rank_mentions(silver("coronavirus"), STRAIN_RANK_KEYS)
    out["gold/common_coronavirus"] = sink_table(strains.orderBy(*ranking_order(STRAIN_RANK_KEYS)), f"{gold}/common_coronavirus", fmt)
    consequences = rank_mentions(silver("consequences"), CONSEQUENCE_RANK_KEYS)
    consequence_snapshot(consequences, f"{gold}/common_consequences", at)
    out["gold/common_consequences"] = snapshot_path(f"{gold}/common_consequences", at)
    return out


def refresh_from_files(
    spark: SparkSession,
    catalogue_csv: str,
    documents_folder: str,
    lexicon: DataFrame,
    root: str,
    at: datetime | None = None,
    n: int = 3,
    label: str = PANDEMIC_LABEL,
) -> dict[str, str]:
    """Run the refresh from raw files: a catalogue CSV (with a header, every
    column read as text) and a folder of paper JSON files.

    Unknown catalogue columns are dropped; missing ones are read as null.
    """
    from paperlens.sources.files import CSV_READ_OPTIONS
    from paperlens.sources.intake import landing_records

    raw = spark.read.options(**CSV_READ_OPTIONS).option("nullValue", "").csv(catalogue_csv)
    catalogue = raw.select(
        *[(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(c) for c in CATALOGUE_COLUMNS]
    )
    files = landing_records(spark, documents_folder)
    return refresh(spark, catalogue, files, lexicon, root, at or datetime.now(timezone.utc), n, label)


def daily_corpus_refresh(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    at: datetime | None = None,
    n: int = 3,
    label: str = PANDEMIC_LABEL,
) -> DataFrame:
    """Run the whole refresh over the corpus tables and return the gold disease ranking."""
    root = root or run_folder(spark, "daily")
    at = at or datetime.now(timezone.utc)
    written = refresh(
        spark,
        tables.catalogue(spark, tables_dir),
        tables.paper_files(spark, tables_dir),
        tables.lexicon(spark, tables_dir),
        root,
        at,
        n,
        label,
    )
    ranking = spark.read.parquet(written["gold/common_disease"])
    return ranking.orderBy(*ranking_order(DISEASE_RANK_KEYS))


