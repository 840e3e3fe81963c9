"""Nearest vectors by inner product, searched in a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random
projection, down to leaves of some hundred vectors.  A query walks all trees at once
with one priority queue: the node whose centre has the greatest inner product
with the query is opened next, whichever tree it is in, until enough leaves are
found.  All vectors of these leaves are compared with the query exactly.

The trees are fitted to a bounded sample (``FIT_ROWS`` rows) and then place every
vector.  How many leaves a query opens is calibrated: for some queries the
true neighbours are found by comparing all vectors, and the number is the least
that reaches the wanted recall.  Vectors without structure, such as random
ones in many dimensions, need a large share of the leaves.

Neighbouring leaves form shards, the unit of work.  Shards asked by very many
queries are worked on in several pieces, and leaves too large for one task in several
blocks, so that every task holds a bounded number of rows.  Equal vectors are compared once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.session import materialise_at, run_folder

TREES = 4
LEAF_ROWS = 512
SHARD_ROWS = 8192
SHARD_QUERIES = 8192
FIT_ROWS = 20_000
CALIBRATION_QUERIES = 200
_LEAST_SAMPLE = 8

_USABLE = """vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0)
AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dims)


class Forest:
    """Random-projection trees over a sample, meant for ``n`` vectors.

    Nodes of all trees are numbered together.  ``below`` holds a node's two
    children, or -1 and the leaf's shard.
    """

    def __init__(self, sample: np.ndarray, n: int):
        self.planes: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.below: list[tuple[int, int]] = []
        self.roots: list[int] = []
        self.shards = 0
        centres: list[np.ndarray] = []
        rng = np.random.default_rng(len(sample))
        per_row = n / max(1, len(sample))

        def grow(rows: np.ndarray, shard: int) -> int:
            node = len(self.below)
            part = sample[rows]
            centres.append(part.mean(axis=0) if len(rows) else np.zeros(sample.shape[1]))
            self.planes.append(rng.normal(size=sample.shape[1]))
            self.cuts.append(0.0)
            self.below.append((-1, shard))
            if shard < 0 and len(rows) * per_row <= SHARD_ROWS:
                shard, self.shards = self.shards, self.shards + 1
            if len(rows) >= 2 * _LEAST_SAMPLE and len(rows) * per_row > LEAF_ROWS:
                height = part @ self.planes[node]
                self.cuts[node] = float(np.median(height))
                right = height > self.cuts[node]
                if right.any():
                    self.below[node] = (grow(rows[~right], shard), grow(rows[right], shard))
                    return node
            if shard < 0:
                shard, self.shards = self.shards, self.shards + 1
            self.below[node] = (-1, shard)
            return node

        for _ in range(TREES):
            self.roots.append(grow(np.arange(len(sample)), -1))
        self.centres = np.array(centres)
        #: Into how many blocks the vectors of each leaf are dealt, once the sample is too small for small leaves.
        leaves = sum(a < 0 for a, _ in self.below)
        self.blocks = max(1, math.ceil(n * TREES / leaves / SHARD_ROWS))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (row) in each tree (column)."""
        out = np.zeros((len(vectors), TREES), dtype=np.int32)
        for tree, root in enumerate(self.roots):
            waiting = [(root, np.arange(len(vectors)))]
            while waiting:
                node, rows = waiting.pop()
                left, right = self.below[node]
                if left < 0:
                    out[rows, tree] = node
                elif len(rows):
                    above = vectors[rows] @ self.planes[node] > self.cuts[node]
                    waiting += [(left, rows[~above]), (right, rows[above])]
        return out

    def search(self, queries: np.ndarray, leaves: int | None = None) -> Iterator[list[int]]:
        """For each query the leaves it opens, in order; all without a number of ``leaves``."""
        below = self.below
        for worth in (-(row @ self.centres.T) for row in np.array_split(queries, max(1, len(queries) // 256)) if len(row)):
            for own in worth.tolist():
                queue = [(own[root], root) for root in self.roots]
                heapq.heapify(queue)
                found: list[int] = []
                while queue and (leaves is None or len(found) < leaves):
                    node = heapq.heappop(queue)[1]
                    left, right = below[node]
                    if left < 0:
                        found.append(node)
                    else:
                        heapq.heappush(queue, (own[left], left))
                        heapq.heappush(queue, (own[right], right))
                yield found


def _best(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query, as (query, row) indices."""
    products = queries @ rows.T
    if len(rows) <= k:
        return np.repeat(np.arange(len(queries)), len(rows)), np.tile(np.arange(len(rows)), len(queries))
    best = np.argpartition(-products, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(queries)), k), best.ravel()


def _cut(query: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's ``k`` greatest scores."""
    order = np.lexsort((-score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def leaves_to_open(forest: Forest, vectors: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """The least number of leaves with which some queries find the wanted share of their true neighbours."""
    asked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    if not asked.num_rows:
        return 1
    ids = asked["vec_id"].to_numpy()
    dims = forest.centres.shape[1]
    asked = _matrix(asked["vector"], dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, leaves = np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros((0, TREES), dtype=np.int32)
        for whole in batches:
            for a in range(0, whole.num_rows, SHARD_ROWS):
                batch = whole.slice(a, SHARD_ROWS)
                rows = _matrix(batch.column(1), dims)
                q, r = _best(asked, rows, k + 1)
                single = np.array([own[0] if len(own) == 1 else -1 for own in batch.column(0).to_pylist()])
                other = single[r] != ids[q]
                q, r = q[other], r[other]
                placed = np.array(batch.column(2).to_pylist(), dtype=np.int32).reshape(-1, TREES)
                query, leaves = np.concatenate([query, q]), np.concatenate([leaves, placed[r]])
                score = np.concatenate([score, np.einsum("ij,ij->i", asked[q], rows[r])])
                best = _cut(query, score, k)
                query, score, leaves = query[best], score[best], leaves[best]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(list(leaves), pa.list_(pa.int32()))], names=["query", "score", "leaves"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (
        vectors.select("ids", "vector", "leaves").mapInArrow(run, "query long, score double, leaves array<int>")
        .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k).select("query", "leaves").collect()
    )
    turns = [{leaf: turn for turn, leaf in enumerate(found, 1)} for found in forest.search(asked)]
    needed = sorted(min(turns[r.query][leaf] for leaf in r.leaves) for r in true)
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: up to ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; nearness is the inner product in
    double precision, ties go to the smaller ``vec_id``, and a vector is no
    neighbour of a query with its own ``vec_id``.  ``recall`` is the share of true neighbours to
    find on average.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those without an id or whose length differs
    from most.  Repeated rows count once; of queries that share an id, the
    one with the smallest vector is asked.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    root = run_folder(spark, "nearest_vectors")
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows, asked = (
        df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{number}>").alias("vector")).filter(_USABLE)
        for df in (vectors, queries)
    )
    sizes = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, n = sizes
    rows = rows.filter(F.size("vector") == dims)
    asked = asked.filter(F.size("vector") == dims).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toArrow()["vector"], dims)
    forest = Forest(np.unique(sample, axis=0), n)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(list(forest.place(_matrix(batch.column(1), dims))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), leaves], names=["ids", "vector", "leaves"])

    # Of equal vectors only the smallest ids can be among the nearest.
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = rows.withColumn("copy", copies).filter(F.col("copy") <= k + 1).groupBy("vector").agg(F.collect_set("vec_id").alias("ids"))
    indexed = distinct.select("ids", "vector").mapInArrow(placed, f"ids array<long>, vector array<{number}>, leaves array<int>")
    indexed = materialise_at(indexed, f"{root}/index")
    opened = leaves_to_open(forest, indexed, asked, k, recall)
    shard = np.array([b if a < 0 else -1 for a, b in forest.below], dtype=np.int32)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 256):
                batch = whole.slice(a, 256)
                at, shards, leaves = [], [], []
                for i, found in enumerate(forest.search(_matrix(batch.column(1), dims), opened)):
                    by_shard: dict[int, list[int]] = {}
                    for leaf in found:
                        by_shard.setdefault(int(shard[leaf]), []).append(leaf)
                    at += [i] * len(by_shard)
                    shards += by_shard
                    leaves += by_shard.values()
                part = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards, pa.int32()), part.column(0), part.column(1), pa.array(leaves, pa.list_(pa.int32()))],
                    names=["shard", "vec_id", "vector", "leaves"],
                )

    routes = materialise_at(asked.mapInArrow(routed, f"shard int, vec_id long, vector array<{number}>, leaves array<int>"), f"{root}/routes")
    # One row for each shard of the forest, whose size the sample bounds.
    pieces = F.broadcast(routes.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_QUERIES).cast("int").alias("pieces")))
    shards = F.broadcast(spark.createDataFrame([(i, s) for i, s in enumerate(shard.tolist()) if s >= 0], "leaf int, shard int"))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    sought = (
        indexed.select("ids", "vector", F.explode("leaves").alias("leaf")).join(shards, "leaf").join(pieces, "shard")
        .withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(forest.blocks)).cast("int"))
        .select("shard", "block", numbers(F.col("pieces")).alias("piece"), F.lit(False).alias("asks"), F.array("leaf").alias("leaves"), "ids", "vector")
    )
    asking = (
        routes.join(pieces, "shard").withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int"))
        .select("shard", numbers(F.lit(forest.blocks)).alias("block"), "piece", F.lit(True).alias("asks"), "leaves", F.array("vec_id").alias("ids"), "vector")
    )

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        all_vectors, ids, leaves = _matrix(table["vector"], dims), table["ids"].to_pylist(), table["leaves"].to_pylist()
        there, here = np.flatnonzero(~asks), np.flatnonzero(asks)
        leaf_of = np.array([leaves[i][0] for i in there], dtype=np.int64)
        visitors: dict[int, list[int]] = {}
        for i in here.tolist():
            for leaf in leaves[i]:
                visitors.setdefault(leaf, []).append(i)
        query, row = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for leaf, those in visitors.items():
            members = there[leaf_of == leaf]
            for a in range(0, len(those), 1024):
                some = np.array(those[a : a + 1024])
                q, r = _best(all_vectors[some], all_vectors[members], k + 1)
                query.append(some[q])
                row.append(members[r])
        q, r = np.concatenate(query), np.concatenate(row)
        parts = range(0, len(q), 65536)
        score = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", all_vectors[q[a : a + 65536]], all_vectors[r[a : a + 65536]]) for a in parts)])
        best = _cut(q, score, k + 1)
        return pa.table(
            {
                "query_id": pa.array([ids[i][0] for i in q[best].tolist()], pa.int64()),
                "ids": pa.array([ids[i] for i in r[best].tolist()], pa.list_(pa.int64())),
                "score": pa.array(score[best]),
            }
        )

    found = sought.unionByName(asking).groupBy("shard", "block", "piece").applyInArrow(compare, "query_id long, ids array<long>, score double")
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
