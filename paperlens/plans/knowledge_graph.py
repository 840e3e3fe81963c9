"""One graph of papers, authors, catalogue records, journals and vocabulary terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import is_blank
from paperlens.plans.catalogue import current_records
from paperlens.plans.links import catalogue_paper_links
from paperlens.plans.mentions import paper_entry_mentions
from paperlens.plans.papers import normalised_names
from paperlens.plans.references import resolved_references
from paperlens.session import materialise, materialise_at, run_folder
from paperlens.sources import tables

EDGE_COLUMNS = ("source_type", "source_id", "relation", "target_type", "target_id")


def _edges(rows: DataFrame, source: tuple[str, Column], relation: str, target: tuple[str, Column]) -> DataFrame:
    """Typed edges from one row each; the literals name the ends and the relation."""
    (source_type, source_id), (target_type, target_id) = source, target
    return rows.select(
        F.lit(source_type).alias("source_type"), source_id.cast("string").alias("source_id"), F.lit(relation).alias("relation"),
        F.lit(target_type).alias("target_type"), target_id.cast("string").alias("target_id"),
    )


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every end of an edge once, as ``(type, id)``."""
    ends = F.array(
        F.struct(F.col("source_type").alias("type"), F.col("source_id").alias("id")),
        F.struct(F.col("target_type").alias("type"), F.col("target_id").alias("id")),
    )
    return edges.select(F.explode(ends).alias("n")).select("n.type", "n.id").distinct()


def literature_knowledge_graph(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the graph's edges to ``out/edges`` and its nodes to ``out/nodes``, and return the edges.

    Authors wrote papers, papers mention terms and cite records, records have a
    text and are published in journals.  Each edge occurs once.  ``out`` is a new
    folder, by default one under the checkpoint root.
    """
    out = out or run_folder(spark, "gold/knowledge_graph")
    papers = tables.papers(spark, tables_dir)
    current = materialise(current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", "doi", "title", "journal"), "knowledge_graph")
    paper, record = ("paper", F.col("paper_id")), ("record", F.col("cord_uid"))
    parts = [
        _edges(normalised_names(papers), ("author", F.concat_ws(", ", "last_name", "first_name")), "wrote", paper),
        _edges(paper_entry_mentions(spark, tables_dir), paper, "mentions", ("term", F.col("entry_id"))),
        _edges(resolved_references(papers, current).filter("cord_uid is not null"), paper, "cites", record),
        _edges(catalogue_paper_links(spark, tables_dir).filter("found"), record, "has_text", paper),
        _edges(current.filter(~is_blank("journal")), record, "published_in", ("journal", F.col("journal"))),
    ]
    edges = materialise_at(reduce(DataFrame.unionByName, parts).distinct(), f"{out}/edges")
    materialise_at(nodes_of(edges), f"{out}/nodes")
    return edges
