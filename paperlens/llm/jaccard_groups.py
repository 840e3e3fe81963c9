"""Exact Jaccard similarity groups of documents by PartEnum signatures.

Two documents link when the Jaccard index of their word-shingle sets is at
least the threshold.  Candidates come from PartEnum signatures (Arasu, Ganti
and Kaushik, 2006): sets are put in size bands so that linked sets lie in the
same or in neighbouring bands; the threshold then bounds the number k of
elements in which two linked sets of a band differ.  The shingle domain is cut
into n > k ranges, so linked sets agree on at least n - k whole ranges, and
the hash of a range's elements is a signature that they share.  A range in
which both sets are empty would be a useless signature that very many sets
share, so empty ranges give none.  Should a set have n - k empty ranges or
more, its signatures under a second, third, ... partitioning are added, until
the guarantee holds by ranges that are not empty.

Text that many documents share makes some signatures very common.  Since
linked sets share several signatures, each set can do without its most common
ones: with m shared for certain, m - 1 are dropped, and a set with fewer than m
that occur elsewhere at all has no partner (the prefix filter of Chaudhuri,
Ganti and Kaushik, 2006).

Copies and clusters are never expanded into all pairs.  Sets that are equal
are joined to one representative first.  Then each representative is compared
with one leader among those that it shares a signature with, only
documents that are still in different components afterwards are compared
pairwise, by a small sketch first that can only rule pairs out.  Every link is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.llm.hashing import mix, shingle_sets
from paperlens.operators.graph import connected_components
from paperlens.session import discard, materialise_at, run_folder


#: Comparisons with a leader before what is left is compared pairwise.
LEADER_ROUNDS = 1
SKETCH_BITS = 1024


class SizeBands:
    """Size bands for one threshold, with the number of ranges of each band."""

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.tops: list[int] = []
        self.ranges: list[tuple[int, int]] = []

    def band(self, size: int) -> int:
        """The band of a set size; bands are added as larger sets come."""
        while not self.tops or self.tops[-1] < size:
            low = self.tops[-1] + 1 if self.tops else 1
            self.tops.append(int(low / self.threshold + 1e-9))
        return int(np.searchsorted(self.tops, size))

    def partition(self, band: int) -> tuple[int, int]:
        """(ranges, ranges on which linked sets agree at least) for pairs whose larger set is in ``band``."""
        while len(self.tops) <= band:
            self.band(self.tops[-1] + 1 if self.tops else 1)
        while len(self.ranges) <= band:
            top = self.tops[len(self.ranges)]
            differ = int(2 * top * (1 - self.threshold) / (1 + self.threshold) + 1e-9)
            agree = 4 + int(0.05 * top)
            self.ranges.append((differ + agree, agree))
        return self.ranges[band]


def signatures(elements: np.ndarray, bands: SizeBands) -> tuple[list[np.ndarray], list[int]]:
    """PartEnum signatures of one set of distinct 64-bit hashes, sorted ascending.

    Two arrays, for the set's own size band and for the next, and for each how
    many signatures a linked set of that band shares at least.  The last bit of a
    signature is that of its band.
    """
    out, certain = [], []
    own = bands.band(len(elements))
    for band in (own, own + 1):
        ranges, agree = bands.partition(band)
        values, level, found = elements, 0, []
        while True:
            at = ((values >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            label = np.uint64((band * 64 + level) * 0x9E3779B97F4A7C15 % (1 << 64)) + at[first]
            found.append(mix(np.add.reduceat(mix(values), first) ^ mix(label)) & ~np.uint64(1) | np.uint64(band & 1))
            if (shared := agree - (ranges - len(first))) > 0:
                break
            level += 1
            values = np.sort(mix(elements + np.uint64(level)))
        out.append(np.concatenate(found))
        certain.append(shared if level == 0 else 1)
    return out, certain


def _set_key(elements: np.ndarray) -> int:
    return int((np.add.reduce(mix(elements)) + np.uint64(len(elements))).astype(np.int64)) if len(elements) else 0


def _summaries(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Set size and key of each row, and the signatures it shares with linked sets, for even and odd bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(threshold)
        for batch in batches:
            rows = []
            for elements in shingle_sets(batch.column(1).to_pylist(), size):
                certain = signatures(elements, bands)[1] if len(elements) else [1, 1]
                if len(elements) and bands.band(len(elements)) & 1:
                    certain.reverse()
                rows.append((len(elements), _set_key(elements), *certain))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_shingles", "set_key", "certain_even", "certain_odd"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key long, certain_even long, certain_odd long")


def _signature_rows(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = SizeBands(threshold), set()
        for batch in batches:
            found, owners, held = [], [], 0
            for doc_id, elements in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), size)):
                if doc_id is None or not len(elements) or (key := _set_key(elements)) in seen:
                    continue  # copies have the same signatures
                seen.add(key)
                found.append(np.concatenate(signatures(elements, bands)[0]))
                owners.append(np.full(len(found[-1]), doc_id, dtype=np.int64))
                held += len(found[-1])
                if held > 500_000:
                    yield rows(found, owners)
                    found, owners, held = [], [], 0
            if found:
                yield rows(found, owners)

    def rows(found: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], names=["sig", "doc_id"]
        )

    return docs.mapInArrow(run, "sig long, doc_id long")


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    """A bit for each of 1024 classes of shingles: whether the set holds an odd number of them.

    Two sets differ in at least as many elements as their sketches differ in bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, sizes = [], []
            for elements in shingle_sets(batch.column(1).to_pylist(), size):
                odd = np.bincount((elements & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(odd.astype(bool)).tobytes())
                sizes.append(len(elements))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], names=["doc_id", "n", "sketch"]
            )

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, sketch binary")


def _close_pairs(apart: DataFrame, threshold: float) -> DataFrame:
    """Pairs of documents with a common signature, in different components, that size and sketch do not rule out.

    Each task gets whole signatures in order and compares neighbours at a
    distance of one, two, ... rows, so only pairs that pass become rows.
    """
    share = (1 - threshold) / (1 + threshold)

    def compare(rows: pa.Table) -> pa.RecordBatch:
        sig, doc, component, least, most, texts = (rows[i].to_numpy() for i in range(6))
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(sig), -1)
        found = [np.zeros((0, 2), np.int64)]
        at, step = np.arange(len(sig)), 0
        while len(at):
            step += 1
            at = at[at + step < len(sig)]
            at = at[sig[at] == sig[at + step]]
            for k in range(0, len(at), 1 << 16):
                i = at[k : k + (1 << 16)]
                j = i + step
                fits = (component[i] != component[j]) & (most[i] >= threshold * least[j]) & (most[j] >= threshold * least[i])
                i, j = i[fits], j[fits]
                differ = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
                close = (differ <= share * (most[i] + most[j]) + 1e-6) | (texts[i] > 1) | (texts[j] > 1)
                i, j = i[close], j[close]
                found.append(np.column_stack([np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            sig = batch.column(0).to_numpy()
            cut = int(np.searchsorted(sig, sig[-1])) if len(sig) else 0  # the last signature may go on
            if cut:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    return apart.repartition("sig").sortWithinPartitions("sig").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            a, b, text_a, text_b = (batch.column(i).to_pylist() for i in range(4))
            kept = []
            for i, other in enumerate(shingle_sets(text_a, size)):
                if b[i] != last:
                    last, last_set = b[i], next(shingle_sets([text_b[i]], size))
                common = len(np.intersect1d(other, last_set, assume_unique=True))
                if common >= threshold * (len(other) + len(last_set) - common) - 1e-9:
                    kept.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[i] for i in kept], pa.int64()), pa.array([b[i] for i in kept], pa.int64())],
                names=["src", "dst"],
            )

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "src long, dst long")


def jaccard_groups(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least ``doc_id`` that a document reaches by links,
    itself included.  Null, empty and blank texts have no shingles and link
    with nothing; a text of fewer words than a shingle has one, the whole
    sequence.  Rows that repeat a ``doc_id`` count as one document with the
    links of all of them and each get a row.  A null ``doc_id`` links with
    nothing and has a null component.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "jaccard_groups")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = materialise_at(_summaries(docs, size, threshold), f"{root}/summaries")
    named = summaries.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets: one representative each.
    classes = materialise_at(
        named.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("top")), f"{root}/classes"
    )
    copies = (
        named.join(classes.filter("rep < top").select("set_key", "rep"), "set_key")
        .filter("doc_id <> rep")
        .select(F.col("doc_id").alias("src"), F.col("rep").alias("dst"))
    )
    copies = materialise_at(copies, f"{root}/copies")

    per_signature = Window.partitionBy("sig")
    shared = (
        _signature_rows(docs, size, threshold)
        .withColumn("low", F.min("doc_id").over(per_signature))
        .withColumn("high", F.max("doc_id").over(per_signature))
        .filter("low < high")
        .select("sig", "doc_id")
    )
    shared = materialise_at(shared, f"{root}/shared")
    # A task's first copy may not be the representative: name it by that.
    shared = shared.join(copies.select(F.col("src").alias("doc_id"), "dst"), "doc_id", "left").select(
        "sig", F.coalesce("dst", "doc_id").alias("doc_id")
    )
    certain = named.groupBy("doc_id").agg(
        # An id with several texts has the signatures of all, so none of them can be left out.
        *[F.when(F.min("set_key") == F.max("set_key"), F.min(c)).otherwise(1).alias(c) for c in ("certain_even", "certain_odd")]
    )
    shared = materialise_at(
        shared.distinct().withColumn("holders", F.count(F.lit(1)).over(per_signature)).filter("holders > 1"), f"{root}/named"
    )
    commonest = Window.partitionBy("doc_id", "odd").orderBy(F.desc("holders"), "sig")
    shared = (
        shared.join(certain, "doc_id")
        .withColumn("odd", F.col("sig").bitwiseAND(1))
        .withColumn("place", F.row_number().over(commonest))
        .filter(F.col("place") >= F.when(F.col("odd") == 1, F.col("certain_odd")).otherwise(F.col("certain_even")))
        .select("sig", "doc_id")
    )
    shared = materialise_at(
        shared.withColumn("leader", F.min("doc_id").over(per_signature))
        .withColumn("high", F.max("doc_id").over(per_signature))
        .filter("leader < high")
        .select("sig", "doc_id", "leader"),
        f"{root}/groups",
    )
    discard(spark, f"{root}/shared")
    discard(spark, f"{root}/named")
    candidates = shared.select("doc_id").distinct()
    texts = materialise_at(docs.filter("text is not null").join(candidates, "doc_id", "left_semi"), f"{root}/texts")

    # Each round compares every document with one leader of its signatures.  The
    # leader with the most links so far is the likeliest centre of a cluster.
    nodes = candidates.toDF("node")
    links = spark.createDataFrame([], "src long, dst long")
    components = nodes.withColumn("component", F.col("node"))
    for i in range(LEADER_ROUNDS):
        degrees = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("links"))
        known = components.join(degrees, "node", "left").select(
            F.col("node").alias("doc_id"), "component", F.coalesce("links", F.lit(0)).alias("links")
        )
        led = (
            shared.select("sig", "doc_id")
            .join(known, "doc_id")
            .withColumn("leader", F.max(F.struct("links", -F.col("doc_id"), "component")).over(per_signature))
            .filter("component <> leader.component")
            .groupBy(F.col("doc_id").alias("a"), (-F.col("leader.col2")).alias("leader"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("a")
            .agg(F.max_by("leader", F.struct("n", -F.col("leader"))).alias("b"))
        )
        more = materialise_at(_linked(led, texts, size, threshold), f"{root}/links-{i}")
        links = links.unionByName(more)
        components = materialise_at(connected_components(nodes, links), f"{root}/components-{i}")

    # What is still apart within a signature is compared pair by pair, by sketch first.
    sketched = materialise_at(
        _sketches(texts, size)
        .groupBy("doc_id")
        .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("texts")),
        f"{root}/sketches",
    )
    apart = (
        shared.select("sig", "doc_id")
        .join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id")
        .withColumn("low", F.min("component").over(per_signature))
        .withColumn("high", F.max("component").over(per_signature))
        .filter("low < high")
        .select("sig", "doc_id", "component")
        .join(sketched, "doc_id")
        .select("sig", "doc_id", "component", "least", "most", "texts", "sketch")
    )
    pairs = materialise_at(_close_pairs(apart, threshold).distinct(), f"{root}/pairs")
    late = materialise_at(_linked(pairs, texts, size, threshold), f"{root}/late")
    everything = links.unionByName(late).unionByName(copies)
    labels = connected_components(named.select(F.col("doc_id").alias("node")), everything)
    return summaries.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``docs`` without the documents that belong to the group of one with a lesser id.

    Of rows equal in ``doc_id`` and ``text`` one stays; rows without an id all stay.
    """
    groups = jaccard_groups(docs, threshold, size)
    extra = groups.filter("component_id < doc_id").select("doc_id").distinct()
    rest = docs.join(extra, "doc_id", "left_anti").withColumn("_text_key", F.xxhash64("text"))
    # Partitioned by doc_id already, so this adds no shuffle.
    again = F.row_number().over(Window.partitionBy("doc_id", "_text_key").orderBy(F.lit(0)))
    return rest.withColumn("_again", again).filter("_again = 1 or doc_id is null").select(docs.columns)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles, over the whole corpus."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
