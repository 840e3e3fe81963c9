"""Graph jobs: co-authorship communities, citation PageRank and citation chains."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import doi_key, paper_ids
from paperlens.operators.graph import connected_components, pagerank
from paperlens.plans.catalogue import current_records
from paperlens.plans.links import citation_counts
from paperlens.plans.papers import normalised_names
from paperlens.plans.sql_fragments import CURRENT_CATALOGUE_CTE, sha_ids_sql, strip_sql
from paperlens.session import materialise, materialise_at, run_folder
from paperlens.sources import tables


def coauthor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected co-authorship communities of normalised author names.

    Names sharing a paper id are linked.  Instead of all pairs per paper,
    each name is linked to the paper's least name -- a star with the same
    connectivity and one edge per authorship.  A component is named by its
    least (last, first) pair.
    """
    names = normalised_names(tables.papers(spark, tables_dir)).select(
        "paper_id", F.struct("last_name", "first_name").alias("name")
    ).distinct()
    hubs = names.groupBy("paper_id").agg(F.min("name").alias("hub"))
    edges = names.join(hubs, "paper_id").select(F.col("name").alias("src"), F.col("hub").alias("dst"))
    nodes = names.select(F.col("name").alias("node")).distinct()
    labelled = connected_components(nodes, edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        F.col("node.first_name").alias("first_name"),
        F.col("node.last_name").alias("last_name"),
        F.col("component.last_name").alias("component_last"),
        F.col("component.first_name").alias("component_first"),
        "component_size",
    )


def citation_edges(current: DataFrame, papers: DataFrame) -> DataFrame:
    """Citations ``(src, dst)`` between current records, linked by DOI.

    Record A cites record B when a papers row whose paper_id is among A's
    paper ids has a bib entry with B's DOI (A != B).  Repeats can occur.
    """
    owners = current.select("cord_uid", F.explode(paper_ids("sha")).alias("paper_id")).distinct()
    dois = current.select(F.col("cord_uid").alias("dst"), doi_key("doi").alias("doi")).filter(F.col("doi").isNotNull())
    refs = (
        papers.select("paper_id", F.explode("bib_entries.doi").alias("doi"))
        .select("paper_id", doi_key("doi").alias("doi"))
        .filter(F.col("doi").isNotNull())
        .distinct()
    )
    edges = owners.join(refs, "paper_id").join(dois, "doi").select(F.col("cord_uid").alias("src"), "dst")
    return edges.filter("src <> dst")


def citation_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of current catalogue records over citations linked by DOI (see :func:`citation_edges`)."""
    # Nodes and edges both come from the current records; compute them once.
    cur = materialise(current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", "sha", "doi"), "graph/records")
    edges = citation_edges(cur, tables.papers(spark, tables_dir))
    ranks = pagerank(cur.select(F.col("cord_uid").alias("node")), edges, damping=damping, tol=1e-8)
    return ranks.select(F.col("node").alias("cord_uid"), "rank")


def reached_from(edges: DataFrame, start: str) -> DataFrame:
    """All nodes from which ``start`` can be reached along ``edges`` (``src, dst``), by breadth-first search.

    Rows ``(node, distance, via)``: the number of edges on a shortest way and
    the least next node of those on such ways.  Each round is written, so that
    a lost executor costs one round, and joins only the nodes found in the round before.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "graph/reach")
    edges = materialise_at(edges.select("src", "dst").distinct(), f"{root}/edges")
    newest = spark.createDataFrame([(start, 0, None)], "node string, distance int, via string")
    seen = newest
    for distance in count(1):
        ways = edges.join(newest.select(F.col("node").alias("dst")), "dst").groupBy("src").agg(F.min("dst").alias("via"))
        fresh = ways.join(seen.select(F.col("node").alias("src")), "src", "left_anti")
        fresh = fresh.select(F.col("src").alias("node"), F.lit(distance).alias("distance"), "via")
        newest = materialise_at(fresh, f"{root}/found/round={distance}")
        if newest.isEmpty():
            return seen.filter("distance > 0")
        seen = seen.unionByName(newest)


def citation_reach(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """The records that build on ``start``, directly or through others, for instance to trace a withdrawn one.

    By default ``start`` is the record that most papers cite.
    """
    current = materialise(current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", "sha", "doi", "title"), "graph/records")
    if start is None:
        most = citation_counts(spark, tables_dir).orderBy(F.desc("citing_papers"), "cord_uid").first()
        start = most.cord_uid if most else ""
    found = reached_from(citation_edges(current, tables.papers(spark, tables_dir)), start)
    return found.withColumnRenamed("node", "cord_uid").join(current.select("cord_uid", "title"), "cord_uid").select("cord_uid", "distance", "via", "title")


# ------------------------------------------------------------ reference SQL
# A DuckDB statement of what the job returns by default, used by the tests.

CITATION_REACH_SQL = f"""
WITH RECURSIVE {CURRENT_CATALOGUE_CTE},
owners AS (SELECT DISTINCT cord_uid, unnest({sha_ids_sql()}) AS paper_id FROM current_catalogue),
refs AS (SELECT DISTINCT paper_id, lower({strip_sql('doi')}) AS doi FROM (SELECT paper_id, unnest(bib_entries).doi AS doi FROM papers) WHERE {strip_sql('doi')} <> ''),
dois AS (SELECT cord_uid AS dst, lower({strip_sql('doi')}) AS doi FROM current_catalogue WHERE {strip_sql('doi')} <> ''),
edges AS (SELECT DISTINCT cord_uid AS src, dst FROM owners JOIN refs USING (paper_id) JOIN dois USING (doi) WHERE cord_uid <> dst),
start AS (SELECT dst FROM refs JOIN dois USING (doi) GROUP BY dst ORDER BY count(DISTINCT paper_id) DESC, dst LIMIT 1),
walk AS (SELECT dst AS node, 0 AS distance FROM start
         UNION SELECT src, distance + 1 FROM walk JOIN edges ON dst = node WHERE distance < 30),
nearest AS (SELECT node, min(distance) AS distance FROM walk GROUP BY node)
SELECT a.node AS cord_uid, a.distance::INT AS distance, min(b.node) AS via, any_value(c.title) AS title
FROM nearest a JOIN edges ON src = a.node JOIN nearest b ON b.node = dst AND b.distance = a.distance - 1
JOIN current_catalogue c ON c.cord_uid = a.node GROUP BY a.node, a.distance"""

REFERENCE_SQL = {"citation_reach": CITATION_REACH_SQL}
