"""Author identities: which author listings of different papers are one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import is_blank, normal_key
from paperlens.operators.flatten import authors
from paperlens.operators.linkage import link_records
from paperlens.sources import tables

COMPARED = ("first_key", "middle_initial", "email_key", "institution", "country")


def _known(c: Column) -> Column:
    return F.when(c != "", c)


def author_listings(papers: DataFrame) -> DataFrame:
    """One row per author with both names, from each paper_id's row with the smallest source_file."""
    current = papers.groupBy("paper_id").agg(F.min_by(F.struct("metadata.authors"), "source_file").alias("metadata"))
    rows = authors(current, with_position=True, fields=("first", "middle", "last", "email", "affiliation"))
    return rows.filter(~is_blank("first") & ~is_blank("last"))


def identify_authors(papers: DataFrame) -> DataFrame:
    """Each author listing with the person it belongs to, named by the person's first listing.

    Listings with equal surnames and first letters are compared by first name
    (unless one is only an initial), middle initial, email, institution and country.
    """
    listings = author_listings(papers)
    first = normal_key("first")
    spelt_out = F.length(normal_key(F.replace(F.col("first"), F.lit("."), F.lit("")))) > 1
    listing_id = F.struct("paper_id", F.col("position").cast("int").alias("position"))
    records = listings.select(
        listing_id.alias("id"),
        F.col("paper_id").alias("owner"),
        F.struct(normal_key("last").alias("last"), F.substring(first, 1, 1).alias("letter")).alias("block"),
        F.when(spelt_out, first).alias("first_key"),
        _known(F.substring(normal_key(F.get("middle", F.lit(0))), 1, 1)).alias("middle_initial"),
        _known(normal_key("email")).alias("email_key"),
        _known(normal_key("affiliation.institution")).alias("institution"),
        _known(normal_key("affiliation.country")).alias("country"),
    )
    people = link_records(records, COMPARED)
    return listings.join(people.select("id.*", "entity"), ["paper_id", "position"]).select(
        "paper_id",
        F.col("position").cast("int").alias("position"),
        F.col("first").alias("first_name"),
        F.col("last").alias("last_name"),
        F.concat_ws(":", "entity.paper_id", "entity.position").alias("person_id"),
    )


def author_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons behind the author listings of all parsed papers."""
    return identify_authors(tables.papers(spark, tables_dir))
