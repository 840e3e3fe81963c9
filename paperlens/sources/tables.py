"""Table names and schemas of the corpus.

The corpus has four tables, each stored as Parquet under one folder:

* ``catalogue``   -- one row per catalogue record per weekly release, all text
* ``papers``      -- one row per parsed paper document (nested)
* ``paper_files`` -- raw paper files as they land in the intake folder
* ``lexicon``     -- the categorised vocabularies used for tagging
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOGUE_COLUMNS = (
    "cord_uid", "sha", "source_x", "title", "doi", "pmcid", "pubmed_id",
    "license", "abstract", "publish_time", "authors", "journal", "url", "release",
)

CATALOGUE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CATALOGUE_COLUMNS])

AFFILIATION_DDL = "struct<laboratory:string,institution:string,country:string>"
AUTHOR_DDL = (
    "struct<first:string,middle:array<string>,last:string,suffix:string,"
    f"email:string,affiliation:{AFFILIATION_DDL}>"
)
METADATA_DDL = f"struct<title:string,authors:array<{AUTHOR_DDL}>>"
ABSTRACT_DDL = "array<struct<text:string,section:string>>"
BODY_TEXT_DDL = "array<struct<text:string,section:string,cite_refs:array<string>>>"
BIB_ENTRIES_DDL = "array<struct<ref_id:string,title:string,year:int,venue:string,doi:string>>"

DOCUMENT_FIELDS = {
    "metadata": METADATA_DDL,
    "abstract": ABSTRACT_DDL,
    "body_text": BODY_TEXT_DDL,
    "bib_entries": BIB_ENTRIES_DDL,
}

PAPERS_DDL = "paper_id string, source_file string, " + ", ".join(
    f"{name} {ddl}" for name, ddl in DOCUMENT_FIELDS.items()
)
PAPER_FILES_DDL = "file_path string, landed_at timestamp, content string"

LEXICON_DDL = "entry_id bigint, lexicon string, category string, subcategory string, term string"

LEXICON_NAMES = ("disease", "strain", "effect", "intervention")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry text that jobs parse or tag row by row.
TEXT_TABLES = ("papers", "paper_files", "archive_papers")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table stored as ``<root>/<name>.parquet``.

    Text tables that arrive in fewer splits than the cluster has cores are
    spread round-robin first (column pruning still reaches the scan); at
    scale they arrive well split and are left alone.
    """
    df = spark.read.parquet(table_path(root, name))
    if name in TEXT_TABLES:
        from paperlens.operators.flatten import spread

        df = spread(df)
    return df


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue")


def papers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "papers")


def paper_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "paper_files")


def lexicon(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The vocabulary table, optionally narrowed to one lexicon."""
    df = read_table(spark, root, "lexicon")
    if name is not None:
        df = df.filter(df["lexicon"] == name)
    return df
