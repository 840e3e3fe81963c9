"""Near-duplicate embeddings by collision-counting projections.

Every vector is projected on many random directions.  Two vectors collide on
a direction when their projections lie within a window of each other, centred
on the query vector (QALSH; Huang et al., 2015).  Near vectors collide on
nearly all directions, others on few, so a pair is verified only if its
collisions reach a count that near pairs miss with a probability below a set
bound.  Links are then decided by the cosine itself, in double precision.

Only vectors at the same end of some direction are counted against each
other.  A vector is at home in the cell of the direction on which it reaches
farthest, and visits the cells of those on which it reaches nearly as far.  How
near is calibrated on a bounded sample of the vectors: of pairs exactly at the
threshold, all but a share of ``MISS`` must meet, one at home and the other as
its visitor.  The number of directions grows with the square root of the
number of vectors, and the work with its power of 1.5.

Large cells are cut into blocks.  A block yields counts of links and a link
from each vector to the least of its component there, never the pairs
themselves.  Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.operators.graph import connected_components
from paperlens.session import materialise_at, run_folder

#: Rows of a block, the unit of comparison.
BLOCK_ROWS = 2048
#: Directions on which collisions are counted.
MAX_DIRECTIONS = 32
#: A near pair is missed with about this probability at most.
MISS = 1e-4
#: Vectors, and pairs made from them, on which the visits are calibrated.
SAMPLE_ROWS = 4096
SAMPLE_PAIRS = 40_000

_USABLE = """vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)
AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def directions(dims: int) -> np.ndarray:
    """Random orthonormal directions, the same in every task."""
    square = np.random.default_rng(dims).normal(size=(dims, dims))
    return np.linalg.qr(square)[0][:, : min(dims, MAX_DIRECTIONS)]


def calibrate(dims: int, cosine: float) -> tuple[float, int]:
    """(window, collisions that a near pair reaches).

    At the threshold two unit vectors are sqrt(2 - 2 cos) apart; along a random
    direction that is nearly a normal spread of the distance over sqrt(dims).
    """
    spread = math.sqrt(2 - 2 * cosine) / math.sqrt(dims)
    count = min(dims, MAX_DIRECTIONS)
    hit = math.erf(2.5 / math.sqrt(2))
    missed, need = 0.0, 0
    while need < count:
        missed += math.comb(count, need) * hit**need * (1 - hit) ** (count - need)
        if missed > MISS / 2:
            break
        need += 1
    return 2.5 * spread + 1e-9, need


def _units(packed: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Packed vectors of ``dims`` floats or doubles as rows of length one."""
    raw = packed.to_pylist()
    x = np.frombuffer(b"".join(raw), dtype=np.float32 if len(raw[0]) == 4 * dims else np.float64)
    x = x.reshape(-1, dims).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's numbers as bytes, in their own precision; -0.0 becomes 0.0."""
    for batch in batches:
        lists = batch.column(1)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        if values.dtype != np.float32:
            values = values.astype(np.float64)
        values = values + values.dtype.type(0)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64) * values.itemsize]).astype(np.int64)
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), packed.cast(pa.binary()), pa.array(sizes)], names=["vec_id", "packed", "dims"]
        )


def sample_rows(dims: int) -> int:
    """How many vectors the visits are calibrated on, for bounded memory."""
    return max(64, min(SAMPLE_ROWS, 2**22 // dims))


class Cells:
    """The ends of random directions, seen from the centre of the vectors."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float):
        self.dims, self.count = sample.shape[1], 4 * math.ceil(math.sqrt(rows))
        self.centre, self.slack = sample.mean(axis=0), 0.0
        # A few vectors are repeated, each with partners of its own.
        sample = np.resize(sample, (max(len(sample), sample_rows(self.dims)), self.dims))
        rng, missing = np.random.default_rng(self.dims), []
        ends = self.ends()
        for _ in range(math.ceil(SAMPLE_PAIRS / len(sample))):
            # Partners exactly at the threshold, each in a random direction.
            aside = rng.normal(size=sample.shape)
            aside -= np.einsum("ij,ij->i", aside, sample)[:, None] * sample
            aside /= np.maximum(np.sqrt(np.einsum("ij,ij->i", aside, aside)), 1e-300)[:, None]
            partners = cosine * sample + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside
            for a in range(0, len(sample), self.step()):
                here, there = (self.reach(x[a : a + self.step()], ends) for x in (sample, partners))
                i = np.arange(len(here))
                short = here.max(axis=1) - here[i, there.argmax(axis=1)]
                missing.append(np.minimum(short, there.max(axis=1) - there[i, here.argmax(axis=1)]))
        self.slack = float(np.quantile(np.concatenate(missing), 1 - MISS / 2)) + 1e-6

    def step(self) -> int:
        """Rows projected at a time, for bounded memory."""
        return max(1, 2**22 // self.count)

    def ends(self) -> np.ndarray:
        ends = np.random.default_rng(self.count).normal(size=(self.dims, self.count))
        return (ends / np.sqrt((ends * ends).sum(axis=0))).astype(np.float32)

    def reach(self, units: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (units - self.centre).astype(np.float32) @ ends

    def visits(self, units: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Each vector's home and all cells that it visits, its home among them."""
        for a in range(0, len(units), self.step()):
            reach = self.reach(units[a : a + self.step()], ends)
            rows, cells = np.nonzero(reach >= reach.max(axis=1, keepdims=True) - np.float32(self.slack))
            cuts = np.searchsorted(rows, np.arange(1, len(reach)))
            yield from zip(reach.argmax(axis=1).tolist(), (c.tolist() for c in np.split(cells, cuts)))


def _housed(cells: dict[int, Cells]):
    """Adds ``home`` and ``visits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = {}
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            home, visits = [0] * len(dims), [[]] * len(dims)
            for d in set(dims.tolist()):
                if d not in ends:
                    ends[d] = cells[d].ends()
                rows = np.flatnonzero(dims == d)
                units = _units(batch.column("packed").take(pa.array(rows)), d)
                for row, (home[row], visits[row]) in zip(rows.tolist(), cells[d].visits(units, ends[d])):
                    pass
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "home", "visits"],
            )

    return run


def _merge(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least member of each row's component after the links (x, y) are added."""
    while True:
        a, b = parent[x], parent[y]
        apart = a != b
        if not apart.any():
            return parent
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _compare(cosine: float):
    """Counts and links between the vectors at home in a cell and its visitors, for one block of each."""

    def run(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        ids, copies, order, home = (table[c].to_numpy() for c in ("vec_id", "copies", "place", "home"))
        visitor = table["visitor"].to_numpy()
        rows, columns = np.flatnonzero(~visitor), np.flatnonzero(visitor)
        units = _units(table["packed"], dims)
        window, need = calibrate(dims, cosine)
        projected = (units @ directions(dims)).astype(np.float32)
        window = np.float32(window + 1e-6)
        links = np.zeros(len(ids), dtype=np.int64)
        parent = np.arange(len(ids))
        visits = table["visits"].to_pylist()
        across = np.ascontiguousarray(projected[columns].T)
        for a in range(0, len(rows), 256):
            part = rows[a : a + 256]
            collisions = np.zeros((len(part), len(columns)), dtype=np.uint8)
            for j, there in enumerate(across):
                collisions += np.abs(projected[part, j][:, None] - there) <= window
            x, y = np.nonzero(collisions >= need)
            # Where each is a visitor in the other's cell, the pair counts in one of the two.
            mutual = np.zeros((len(part), home.max() + 1), dtype=bool)
            for i, row in enumerate(part.tolist()):
                mutual[i, [c for c in visits[row] if c < mutual.shape[1]]] = True
            first = ~mutual[x, home[columns[y]]] | (order[part[x]] < order[columns[y]])
            x, y = part[x[first]], columns[y[first]]
            near = np.concatenate(
                [np.einsum("ij,ij->i", units[x[i : i + 65536]], units[y[i : i + 65536]]) >= cosine for i in range(0, len(x), 65536)]
                or [np.zeros(0, dtype=bool)]
            )
            x, y = x[near], y[near]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            parent = _merge(parent, x, y)
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "vec_id": pa.array(ids[linked], pa.int64()),
                "links": pa.array(links[linked], pa.int64()),
                "other": pa.array(ids[parent[linked]], pa.int64()),
            }
        )

    return run


def _cells(distinct: DataFrame, cosine: float) -> dict[int, Cells]:
    """Cells for each dimension, found in the same way however many vectors it has."""
    found = {}
    sizes = distinct.groupBy("dims").agg(F.count(F.lit(1)).alias("n"))
    for r in sizes.collect():
        sample = distinct.filter(F.col("dims") == r.dims).orderBy("place").select("packed").limit(sample_rows(r.dims)).toArrow()
        found[r.dims] = Cells(_units(sample["packed"], r.dims), r.n, cosine)
    return found


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` per row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows at or above the cosine, copies included;
    ``component_id`` is the least ``vec_id`` reachable by links and ``kept``
    marks the row that has it.  Null, zero and non-finite vectors and vectors
    with null components link with nothing, as do vectors of different
    dimension and rows without an id.  Rows that repeat a ``vec_id`` with different vectors
    count as one node with the links of all.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    root = run_folder(spark, "near_vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    prepared = materialise_at(
        rows.filter(_USABLE).mapInArrow(_packed, "vec_id long, packed binary, dims int"), f"{root}/packed"
    )
    distinct = materialise_at(
        prepared.groupBy("dims", "packed")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("place", F.xxhash64("packed")),
        f"{root}/distinct",
    )
    copied = distinct.filter("copies > 1").select("dims", "packed", F.col("vec_id").alias("rep"), "copies")
    copies = materialise_at(
        prepared.join(copied, ["dims", "packed"]).select("vec_id", "rep", "copies"), f"{root}/copies"
    )

    schema = "dims int, packed binary, vec_id long, copies long, place long, home int, visits array<int>"
    housed = materialise_at(distinct.mapInArrow(_housed(_cells(distinct, cosine)), schema), f"{root}/housed")
    # One row per cell, and so some multiple of the square root of the vectors.
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int")
    sizes = (
        housed.groupBy("dims", F.col("home").alias("cell")).agg(blocks.alias("homes"))
        .join(housed.select("dims", F.explode("visits").alias("cell")).groupBy("dims", "cell").agg(blocks.alias("guests")), ["dims", "cell"])
    )
    sizes = materialise_at(sizes, f"{root}/sizes")
    at_home = housed.withColumn("cell", F.col("home")).withColumn("visitor", F.lit(False))
    guests = (
        housed.withColumn("cell", F.explode("visits")).withColumn("visits", F.lit(None).cast("array<int>")).withColumn("visitor", F.lit(True))
    )
    own = F.pmod("place", F.when(F.col("visitor"), F.col("guests")).otherwise(F.col("homes"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("homes")).otherwise(F.col("guests")) - 1)
    placed = (
        at_home.unionByName(guests)
        .join(F.broadcast(sizes), ["dims", "cell"])
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .withColumn("i", F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")))
        .withColumn("j", F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other")))
        .drop("own", "other", "homes", "guests")
    )
    found = materialise_at(
        placed.groupBy("dims", "cell", "i", "j").applyInArrow(_compare(cosine), "vec_id long, links long, other long"), f"{root}/found"
    )
    links = found.select(F.col("vec_id").alias("src"), F.col("other").alias("dst")).unionByName(
        copies.select(F.col("vec_id").alias("src"), F.col("rep").alias("dst"))
    )
    labels = connected_components(prepared.select(F.col("vec_id").alias("node")), links)
    of_reps = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_copies = (
        copies.join(of_reps.withColumnRenamed("vec_id", "rep"), "rep", "left")
        .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    counted = of_reps.join(copies.select("vec_id"), "vec_id", "left_anti").unionByName(of_copies)
    counted = counted.groupBy("vec_id").agg(F.max("links").alias("links"))
    out = rows.select("vec_id").join(counted, "vec_id", "left").join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return out.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
