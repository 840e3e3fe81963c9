"""Graph algorithms over edge DataFrames.

Both algorithms iterate DataFrame joins and aggregations.  Lineage is cut
every few rounds by writing the current state as Parquet under the shared
checkpoint folder, so a lost executor costs at most the rounds since the last
write and query plans stay small.  A round's files are deleted once the next
round's are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.session import discard, materialise, materialise_at, run_folder


def _large_star(edges: DataFrame, scratch: str) -> DataFrame:
    """For each node u: link every larger neighbour to min(u, neighbours)."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    # Written first, so that the join has two plain inputs and adaptive
    # execution can split the partition of a hub with very many edges.
    mins = materialise_at(both.groupBy("u").agg(F.min("v").alias("m")), f"{scratch}/large")
    linked = both.filter(F.col("v") > F.col("u")).join(mins, "u")
    # Repeated edges are harmless here: small-star takes minima and ends
    # with a distinct, so no shuffle is spent removing them.
    return linked.select(F.col("v").alias("src"), F.least("m", "u").alias("dst"))


def _small_star(edges: DataFrame, scratch: str) -> DataFrame:
    """For each node u: link u and its smaller neighbours to the least of them."""
    oriented = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    )
    mins = materialise_at(oriented.groupBy("u").agg(F.min("v").alias("m")), f"{scratch}/small")
    children = oriented.join(mins, "u").filter(F.col("v") != F.col("m"))
    centre = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return children.select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(centre).distinct()


def _contract(edges: DataFrame) -> DataFrame:
    """Replace the edges of each partition by links to the least node of their component there.

    Connectivity stays the same, with at most one edge a node and partition;
    a graph that fits one partition is solved by this alone.
    """

    def key(x):
        """A node as a value that can be hashed and ordered; a struct orders by its fields, nulls first."""
        return tuple((v is not None, v) for v in x.values()) if isinstance(x, dict) else x

    def node(x, field: pa.Field):
        return dict(zip((f.name for f in field.type), (v for _, v in x))) if isinstance(x, tuple) else x

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        schema = None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = root(key(a)), root(key(b))
                if a != b:
                    parent[max(a, b)] = min(a, b)
        children = [x for x in parent if parent[x] != x]
        for i in range(0, len(children), 100_000):
            part = children[i : i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([node(x, schema.field(0)) for x in part], schema.field(0).type),
                    pa.array([node(root(x), schema.field(1)) for x in part], schema.field(1).type),
                ],
                names=["src", "dst"],
            )

    return edges.mapInArrow(link, edges.schema)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent at most and no parent has a parent."""
    ends = edges.select(F.col("src").alias("n"), F.lit(1).alias("parents"), F.lit(0).alias("child_of")).unionByName(
        edges.select(F.col("dst").alias("n"), F.lit(0).alias("parents"), F.lit(1).alias("child_of"))
    )
    degrees = ends.groupBy("n").agg(F.sum("parents").alias("parents"), F.max("child_of").alias("has_children"))
    return degrees.filter((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("has_children") == 1))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same (orderable) type.  Alternates large-star and small-star steps
    (Kiveris et al., 2014) until the edges form stars, which takes
    O(log^2 n) rounds at most, and contracts each partition in between; a node of huge degree is handled by grouped minimums
    (map-side combined), never by collecting its neighbours.  Output:
    ``node, component``.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "graph/components")
    at = f"{root}/0"
    current = materialise_at(_contract(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()), at)
    step = 0
    while not _are_stars(current):
        step += 1
        scratch = f"{root}/{step}-minimums"
        following = materialise_at(_contract(_small_star(_large_star(current, scratch), scratch)), f"{root}/{step}")
        discard(spark, scratch)
        discard(spark, at)
        current, at = following, f"{root}/{step}"
    # Stars can still point at a larger centre (the first edges may).
    centres = current.select(F.col("dst").alias("centre"), "src")
    least = centres.groupBy("centre").agg(F.min("src").alias("least"))
    least = least.select("centre", F.least("centre", "least").alias("component"))
    labels = materialise_at(
        current.join(least, F.col("dst") == F.col("centre"))
        .select(F.col("src").alias("node"), "component")
        .unionByName(least.select(F.col("centre").alias("node"), "component")),
        f"{root}/labels",
    )
    discard(spark, at)
    return (
        nodes.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 5,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``nodes`` has ``node``; ``edges`` has ``src, dst`` (repeats and self loops
    are dropped).  Ranks sum to 1.  Output: ``node, rank``.

    With teleport and dangling redistribution both uniform, the PageRank
    vector is the normalised solution of x = d M x + (1 - d) / N, where M
    spreads each node's value over its out-links (dangling nodes spread
    nothing).  So each round is one join (values to out-links) and one
    aggregation (sum per node, with the teleport share added as one extra
    message per node); no global sum is needed until the final
    normalisation.  The largest relative change of a node is checked, and the state written under the
    checkpoint folder, every ``check_every`` rounds.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = materialise(e.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w")), "graph/edges")
    x = materialise(nodes.select("node").distinct(), "graph/nodes")
    n = x.count()
    if n == 0:
        return x.withColumn("rank", F.lit(None).cast("double"))
    base = (1.0 - damping) / n
    x = x.withColumn("x", F.lit(1.0 / n))
    cached: list[DataFrame] = []
    for i in count(1):
        spread_out = weighted.join(x.select(F.col("node").alias("src"), "x"), "src").select(
            F.col("dst").alias("node"), (F.col("x") * F.col("w")).alias("c"), F.lit(0.0).alias("p")
        )
        own = x.select("node", F.lit(base).alias("c"), F.col("x").alias("p"))
        nxt = spread_out.unionByName(own).groupBy("node").agg(F.sum("c").alias("x"), F.sum("p").alias("_prev"))
        if i % check_every == 0:
            nxt = materialise(nxt, "graph/ranks")
            for c in cached:
                c.unpersist()
            cached = []
            delta = nxt.agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x"))).first()[0] or 0.0
            x = nxt.select("node", "x")
            if delta < tol:
                break
        else:
            nxt = nxt.cache()
            cached.append(nxt)
            x = nxt.select("node", "x")
    total = x.agg(F.sum("x")).first()[0]
    ranks = x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
    result = materialise(ranks, "graph/ranks")
    for c in cached:
        c.unpersist()
    return result
