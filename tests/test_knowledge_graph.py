"""The graph's edges agree with the jobs they come from, and every edge end is a node."""

from __future__ import annotations

from collections import Counter

from paperlens.plans import catalogue, links, mentions, papers, references
from paperlens.plans.knowledge_graph import literature_knowledge_graph
from paperlens.sources import tables


def test_edges_and_nodes(spark, odd, scratch_dir):
    edges = [tuple(r) for r in literature_knowledge_graph(spark, odd, f"{scratch_dir}/graph").collect()]
    assert len(edges) == len(set(edges))
    by_relation = {name: {(e[1], e[4]) for e in edges if e[2] == name} for name in ("wrote", "mentions", "cites", "has_text", "published_in")}
    assert sum(map(len, by_relation.values())) == len(edges)
    wrote = Counter(author for author, _ in by_relation["wrote"])
    assert wrote == {f"{r.last_name}, {r.first_name}": r.papers for r in papers.author_paper_counts(spark, odd).collect()}
    assert by_relation["mentions"] == {(r.paper_id, str(r.entry_id)) for r in mentions.paper_entry_mentions(spark, odd).collect()}
    assert by_relation["cites"] == {(r.paper_id, r.cord_uid) for r in references.reference_resolution(spark, odd).collect() if r.cord_uid}
    assert by_relation["has_text"] == {(r.cord_uid, r.paper_id) for r in links.catalogue_paper_links(spark, odd).collect() if r.found}
    journals = catalogue.current_records(tables.catalogue(spark, odd)).select("cord_uid", "journal").collect()
    assert by_relation["published_in"] == {(r.cord_uid, r.journal) for r in journals if r.journal and r.journal.strip()}
    nodes = spark.read.parquet(f"{scratch_dir}/graph/nodes").collect()
    assert {tuple(n) for n in nodes} == {e[0:2] for e in edges} | {e[3:5] for e in edges}
    assert len(nodes) == len({tuple(n) for n in nodes})
