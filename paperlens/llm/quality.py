"""Document quality scores: ridge regression on random Fourier features.

Every text is described by a few statistics of its characters and words.  A
fixed random projection followed by cosines (Rahimi and Recht, 2007) turns
them into features whose inner products approximate a Gaussian kernel.  Ridge
regression on the labelled documents needs only the sums of the features'
products, which each partition adds up on its own.  An isotonic fit on
labelled documents that the regression has not seen turns its output into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.hashing import text_groups, word_hashes
from paperlens.session import materialise_at, run_folder

FOURIER_FEATURES = 384
RIDGE = 1.0
_PARTS = 16
_SCORE_BINS = 4000

#: Classes of bytes that the character statistics count, in this order.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"()-", b"!?", b"|<>{}[]\\/=_~^", b"#$%&*@+")
_CLASS = np.zeros(256, dtype=np.uint8)
for _i, _bytes in enumerate(_CLASSES, 1):
    _CLASS[list(_bytes)] = _i
_CLASS[128:192] = len(_CLASSES) + 1  # bytes that continue a character
_N_FEATURES = len(_CLASSES) + 9


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of character and word statistics for each text; null counts as empty."""
    out = np.zeros((len(texts), _N_FEATURES))
    for a, b in text_groups(texts):
        words, at = word_hashes(texts[a:b])
        for i in range(b - a):
            data = np.frombuffer((texts[a + i] or "").encode("utf-8", "surrogatepass"), np.uint8)
            by_class = np.bincount(_CLASS[data], minlength=len(_CLASSES) + 2)
            chars = max(1, len(data) - int(by_class[-1]))
            own = words[at[i] : at[i + 1]]
            n = max(1, len(own))
            _, counts = np.unique(own, return_counts=True)
            pairs = np.unique(own[1:] * np.uint64(0x9E3779B97F4A7C15) + own[:-1])
            letters = max(1, chars - int(by_class[2:-1].sum()))
            out[a + i] = [
                *np.sqrt(by_class[1:-1] / chars),
                by_class[1] / letters,
                np.sqrt(by_class[8] / n),
                min(3.0, by_class[7] / n),
                np.log1p(len(own)),
                min(20.0, letters / n),
                len(counts) / n,
                np.sqrt(counts.max() / n) if len(own) else 0.0,
                np.sqrt(np.mean(own[1:] == own[:-1])) if len(own) > 1 else 0.0,
                len(pairs) / max(1, len(own) - 1),
            ]
    return out


def _with_statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["doc_id", "statistics"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


class Model:
    """Standardisation, projection, ridge weights and calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale
        rng = np.random.default_rng(20)
        self.directions = rng.normal(size=(len(mean), FOURIER_FEATURES)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)
        self.knots = (np.array([0.0]), np.array([0.5]))

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.knots)


def _matrix(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(labelled: DataFrame, products) -> list[np.ndarray]:
    """Add up ``products(rows, labels)`` within each of a fixed number of partitions, then over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                found = products(_matrix(part), part.column(1).to_numpy(zero_copy_only=False).astype(float))
                total = found if total is None else [x + y for x, y in zip(total, found)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in total], pa.binary()), pa.array(range(len(total)), pa.int32())], names=["sums", "item"])

    rows = labelled.select("statistics", "label").repartition(_PARTS).mapInArrow(run, "sums binary, item int").collect()
    items = sorted({r["item"] for r in rows})
    return [sum(np.frombuffer(bytes(r["sums"])) for r in rows if r["item"] == i) for i in items]


def isotonic(x: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing curve nearest to the shares positive/count at ascending x (pooled neighbours)."""
    blocks: list[list[float]] = []
    for at, p, n in zip(x, positive, count):
        blocks.append([at * n, float(p), float(n)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [u + v for u, v in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([(b[1] + 0.5) / (b[2] + 1) for b in blocks])


def fit(labelled: DataFrame, max_rows: int = 400_000) -> Model:
    """Fit a model to rows ``(doc_id, statistics, label)``, label 0 or 1.

    At most about ``max_rows`` rows are used, chosen by a hash of the id.
    Every fourth row serves to calibrate.  Without rows every score is 0.5.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000))
    n = labelled.count()
    if n > max_rows:
        labelled = labelled.filter(slot < int(1_000_000 * max_rows / n))
    moments = _sums(labelled, lambda rows, y: [np.array([float(len(rows))]), rows.sum(0), (rows**2).sum(0)])
    if not moments:
        return Model(np.zeros(_N_FEATURES), np.ones(_N_FEATURES))
    mean = moments[1] / moments[0][0]
    model = Model(mean, np.sqrt(np.maximum(moments[2] / moments[0][0] - mean**2, 1e-6)))
    held = slot % 4 == 0
    equations = _sums(labelled.filter(~held), lambda rows, y: [(z := model.features(rows)).T @ z, z.T @ y])
    if equations:
        size = FOURIER_FEATURES + 1
        gram = equations[0].reshape(size, size) + RIDGE * 1e-2 * np.eye(size)
        model.weights = np.linalg.solve(gram, equations[1])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip((model.raw(_matrix(batch)) + 0.5) / 2 * _SCORE_BINS, 0, _SCORE_BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["bin", "label"])

    curve = (
        labelled.filter(held).select("statistics", F.col("label").cast("double").alias("label")).mapInArrow(bins, "bin int, label double")
        .groupBy("bin").agg(F.sum("label").alias("positive"), F.count("label").alias("n")).orderBy("bin").toPandas()
    )
    if len(curve):
        x = (curve["bin"].to_numpy() + 0.5) / _SCORE_BINS * 2 - 0.5
        model.knots = isotonic(x, curve["positive"].to_numpy(), curve["n"].to_numpy())
    return model


def _described_and_fitted(docs: DataFrame, labels: DataFrame, label: str) -> tuple[DataFrame, Model]:
    described = materialise_at(_with_statistics(docs), f"{run_folder(docs.sparkSession, 'quality')}/statistics")
    marks = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    return described, fit(described.join(marks, "doc_id"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, label: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns; texts are not moved."""
    _, model = _described_and_fitted(docs, labels, label)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(statistics(texts.tolist())) if len(texts) else [], dtype=float)

    return docs.filter(score("text") >= least)


def with_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Rows ``(doc_id, score)`` for all of ``docs``: the probability that a document's label is 1.

    ``labels`` has ``doc_id`` and the label column; labels other than 0 and 1
    are left out.  Null texts count as empty and get a score like any other;
    repeated rows are scored each.
    """
    described, model = _described_and_fitted(docs, labels, label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(_matrix(batch, 1)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return described.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt without the labels of the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return with_quality(docs, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
