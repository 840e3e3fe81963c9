"""Graph jobs against brute-force Python, and the approximate jobs against
their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from paperlens.operators.flatten import paragraphs
from paperlens.operators.graph import connected_components, pagerank
from paperlens.plans import graphs, papers
from paperlens.sources import tables


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_made_up_graphs(spark):
    # A long chain, a star, a pair and an isolated node.
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + k) for k in range(1, 30)]
    edges = chain + star + [(500, 501)]
    nodes = sorted({x for e in edges for x in e} | {900})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    expected = union_find_components(nodes, edges)
    assert {r["node"]: r["component"] for r in got} == {n: c for n, (c, _) in expected.items()}


def test_coauthor_components_match_union_find(spark, sf001):
    names = papers.normalised_names(tables.papers(spark, sf001)).select("paper_id", "last_name", "first_name").collect()
    by_paper = defaultdict(set)
    for r in names:
        by_paper[r["paper_id"]].add((r["last_name"], r["first_name"]))
    nodes = {n for s in by_paper.values() for n in s}
    edges = [(min(s), n) for s in by_paper.values() for n in s]
    expected = union_find_components(nodes, edges)
    got = graphs.coauthor_components(spark, sf001).collect()
    assert len(got) == len(nodes)
    for r in got:
        comp, size = expected[(r["last_name"], r["first_name"])]
        assert (r["component_last"], r["component_first"]) == comp
        assert r["component_size"] == size


def power_iteration(nodes, edges, d=0.85, iters=300):
    n = len(nodes)
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(rank[v] for v in nodes if not out[v])
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, targets in out.items():
            if not targets:
                continue
            share = d * rank[a] / len(targets)
            for b in targets:
                nxt[b] += share
        rank = nxt
    return rank


def test_pagerank_matches_power_iteration(spark):
    # Made-up citation graph with a cycle, a dangling node and a self loop.
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (5, 2), (6, 5), (2, 3)]
    nodes = [1, 2, 3, 4, 5, 6, 7]
    got = pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
        tol=1e-10,
    ).collect()
    expected = power_iteration(nodes, edges)
    for r in got:
        assert math.isclose(r["rank"], expected[r["node"]], rel_tol=1e-6)
    assert math.isclose(sum(r["rank"] for r in got), 1.0, rel_tol=1e-9)


def test_citation_rank_sums_to_one_and_covers_records(spark, sf001):
    ranks = graphs.citation_rank(spark, sf001)
    agg = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s"), F.min("rank").alias("m")).first()
    current = tables.catalogue(spark, sf001).select("cord_uid").distinct().count()
    assert agg["n"] == current
    assert math.isclose(agg["s"], 1.0, rel_tol=1e-6)
    assert agg["m"] >= 0.15 / current * (1 - 1e-6)


def test_approx_distinct_authors_within_two_percent(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        names = papers.normalised_names(tables.papers(spark, tables_dir), with_affiliation=True)
        country = F.regexp_replace(F.col("affiliation.country"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
        exact = (
            names.select(F.when(country != "", country).alias("country"), "last_name", "first_name")
            .groupBy("country")
            .agg(F.countDistinct("last_name", "first_name").alias("n"))
            .collect()
        )
        est = {r["country"]: r["authors"] for r in papers.approx_distinct_authors(spark, tables_dir).collect()}
        assert set(est) == {r["country"] for r in exact}
        for r in exact:
            assert abs(est[r["country"]] - r["n"]) <= 0.02 * r["n"]


def test_paragraph_length_quantiles_have_right_rank(spark, sf001):
    lengths = sorted(
        r[0]
        for r in paragraphs(tables.papers(spark, sf001), keep=()).filter(F.col("text").isNotNull())
        .select(F.length("text"))
        .collect()
    )
    n = len(lengths)
    got = {r["quantile"]: r["length"] for r in papers.paragraph_length_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        assert value in lengths
        shorter = sum(1 for x in lengths if x < value) / n
        not_longer = sum(1 for x in lengths if x <= value) / n
        assert shorter <= q + 0.01 and not_longer >= q - 0.01


def test_citation_rank_matches_independent_model(spark, sf001):
    from compare import duck

    from paperlens.plans.sql_fragments import CURRENT_CATALOGUE_CTE, sha_ids_sql, strip_sql

    con = duck(sf001)
    nodes = [r[0] for r in con.execute(f"WITH {CURRENT_CATALOGUE_CTE} SELECT cord_uid FROM current_catalogue").fetchall()]
    edges = con.execute(f"""
        WITH {CURRENT_CATALOGUE_CTE},
        owners AS (SELECT DISTINCT cord_uid, unnest({sha_ids_sql()}) AS paper_id FROM current_catalogue),
        refs AS (SELECT DISTINCT paper_id, lower({strip_sql('b.doi')}) AS doi
                 FROM (SELECT paper_id, unnest(bib_entries) AS b FROM papers)
                 WHERE b.doi IS NOT NULL AND {strip_sql('b.doi')} <> ''),
        dois AS (SELECT cord_uid, lower({strip_sql('doi')}) AS doi FROM current_catalogue
                 WHERE doi IS NOT NULL AND {strip_sql('doi')} <> '')
        SELECT DISTINCT o.cord_uid, d.cord_uid FROM owners o JOIN refs r USING (paper_id) JOIN dois d USING (doi)
        WHERE o.cord_uid <> d.cord_uid""").fetchall()
    assert edges
    expected = power_iteration(nodes, edges, iters=400)
    got = {r["cord_uid"]: r["rank"] for r in graphs.citation_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for node, rank in expected.items():
        assert math.isclose(got[node], rank, rel_tol=1e-4)
