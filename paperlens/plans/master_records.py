"""One master record for each publication that several catalogue records describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import is_blank, normal_key
from paperlens.operators.graph import connected_components
from paperlens.plans.catalogue import current_records, release_order
from paperlens.plans.sql_fragments import CURRENT_CATALOGUE_CTE, strip_sql
from paperlens.session import materialise
from paperlens.sources import tables

IDENTIFIERS = ("doi", "pmcid", "pubmed_id")
MERGED_COLUMNS = ("title", "abstract", "authors", "journal", "publish_time", *IDENTIFIERS)


def same_publication(records: DataFrame) -> DataFrame:
    """Rows ``(cord_uid, publication_id)``: records joined by any chain of shared identifiers.

    Identifiers are nodes of the graph like the records, so an identifier that many
    records share is a star of as many edges, and no record is paired with
    another.  Record nodes sort before identifier nodes and so name the publication.
    """
    record = F.concat(F.lit("0"), "cord_uid")
    keys = F.array(*[F.when(normal_key(c) != "", F.concat(F.lit(f"1{c}:"), normal_key(c))) for c in IDENTIFIERS])
    edges = records.select(record.alias("dst"), F.explode(F.array_compact(keys)).alias("src"))
    labels = connected_components(records.select(record.alias("node")), edges)
    return labels.select(F.substring("node", 2, 1 << 30).alias("cord_uid"), F.substring("component", 2, 1 << 30).alias("publication_id"))


def merge_records(records: DataFrame) -> DataFrame:
    """One row per publication, each column chosen separately.

    A column takes the value of the latest release among the records where it is
    filled, then that of the smallest cord_uid.  ``records`` has one row per cord_uid.
    """
    newest_first = release_order(F.col("release"))

    def chosen(column: str):
        filled = F.when(~is_blank(column), F.struct(newest_first.alias("age"), "cord_uid", F.col(column).alias("value")))
        return F.min(filled)["value"].alias(column)

    merged = records.join(same_publication(records), "cord_uid").groupBy("publication_id").agg(
        F.array_sort(F.collect_list("cord_uid")).alias("cord_uids"), *[chosen(c) for c in MERGED_COLUMNS]
    )
    return merged


def merged_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue with the records of one publication merged into one."""
    current = current_records(tables.catalogue(spark, tables_dir)).select("cord_uid", "release", *MERGED_COLUMNS)
    return merge_records(materialise(current, "publications/records"))


# ------------------------------------------------------------ reference SQL
# A DuckDB statement of what the job returns, used by the tests.

_CHOSEN = ", ".join(
    f"first({c} ORDER BY try_cast(release AS DATE) DESC NULLS LAST, cord_uid) FILTER (WHERE {c} IS NOT NULL AND {strip_sql(c)} <> '') AS {c}"
    for c in MERGED_COLUMNS
)
_KEYS = " UNION ALL ".join(
    f"SELECT cord_uid, '{c}:' || lower({strip_sql(c)}) AS key FROM current_catalogue WHERE {strip_sql(c)} <> ''" for c in IDENTIFIERS
)

MERGED_PUBLICATIONS_SQL = f"""
WITH RECURSIVE {CURRENT_CATALOGUE_CTE}, keys AS ({_KEYS}),
links AS (SELECT DISTINCT a.cord_uid AS a, b.cord_uid AS b FROM keys a JOIN keys b USING (key)),
reach AS (SELECT cord_uid AS a, cord_uid AS b FROM current_catalogue UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
named AS (SELECT a AS cord_uid, min(b) AS publication_id FROM reach GROUP BY a)
SELECT publication_id, list(cord_uid ORDER BY cord_uid) AS cord_uids, {_CHOSEN}
FROM current_catalogue JOIN named USING (cord_uid) GROUP BY publication_id"""

REFERENCE_SQL = {"merged_publications": MERGED_PUBLICATIONS_SQL}
