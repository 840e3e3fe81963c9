"""Importance resampling towards a target distribution.

Documents are drawn so that the mix of their word n-grams comes to resemble
that of a target corpus (Xie et al., 2023).  Every run of one to three words
is hashed to a bucket.  How much commoner a bucket is in the target than in the
raw documents is its gain; a document's weight is the sum over its
n-grams.  Adding Gumbel noise to the weights and taking the greatest sums draws
without replacement in proportion to the weights.

The hash is the CRC-32 of an n-gram's bytes.  A CRC is linear: each byte
contributes a value that depends only on the byte and its distance from the end,
and the length adds a constant.  The contributions are looked up in a table of
positions and XORed over each n-gram's span, for millions of n-grams at
once; spans longer than the table are folded block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlens.llm.hashing import text_groups
from paperlens.session import materialise_at, run_folder

BUCKETS = 10_000
WORDS = 3
_REACH = 128
_ONES = np.uint32(0xFFFFFFFF)
#: Small enough for the processor cache, which makes the lookups twice as fast.
_BYTES_AT_ONCE = 1 << 16


def _table() -> np.ndarray:
    """Contribution of each byte value (column) by its distance from the end (row)."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & np.uint32(1), last >> np.uint32(1) ^ np.uint32(0xEDB88320), last >> np.uint32(1))
    rows = [last]
    for _ in range(_REACH - 1):
        rows.append(rows[-1] >> np.uint32(8) ^ last[rows[-1] & np.uint32(255)])
    return np.array(rows)


_POSITIONS = _table()


def _constants() -> np.ndarray:
    """The register after each number of zero bytes, from the CRC's starting value."""
    out = [_ONES]
    for _ in range(_REACH):
        out.append(out[-1] >> np.uint32(8) ^ _POSITIONS[0][out[-1] & np.uint32(255)])
    return np.array(out, dtype=np.uint32)


_BY_LENGTH = _constants()
_FLAT = _POSITIONS.ravel()


def _contributions(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR of the contributions of each span's bytes; spans have 1 to ``_REACH`` bytes."""
    out = np.empty(len(starts), dtype=np.uint32)
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(_BYTES_AT_ONCE, ends[-1] + _BYTES_AT_ONCE, _BYTES_AT_ONCE)) if len(ends) else []
    a = 0
    for b in [*cuts, len(starts)]:
        if b <= a:
            continue
        size = sizes[a:b]
        end = np.cumsum(size)
        first = end - size
        at = np.arange(end[-1])
        place = (np.repeat(end, size) - 1 - at) << 8 | data[at + np.repeat(starts[a:b] - first, size)]
        out[a:b] = np.bitwise_xor.reduceat(_FLAT[place], first)
        a = b
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the substrings [start, end) of ``data``, none of them empty."""
    sizes = ends - starts
    head = (sizes - 1) % _REACH + 1  # the first block takes what is left over from whole ones
    register = _contributions(data, starts, head) ^ _BY_LENGTH[head]
    at, left = starts + head, sizes - head
    longer = np.flatnonzero(left)
    while len(longer):
        before = register[longer]
        moved = np.zeros(len(longer), dtype=np.uint32)
        for k in range(4):
            moved ^= _POSITIONS[_REACH - 1 - k][before >> np.uint32(8 * k) & np.uint32(255)]
        register[longer] = moved ^ _contributions(data, at[longer], np.full(len(longer), _REACH))
        at[longer] += _REACH
        left[longer] -= _REACH
        longer = longer[left[longer] > 0]
    return register ^ _ONES


#: Each byte as it counts in words: A-Z lower-cased, 0 for bytes that separate words.
_IN_WORDS = np.arange(256, dtype=np.uint8)
_IN_WORDS[65:91] += 32
_IN_WORDS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def _ngrams(texts: list[str | None], words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each group of texts: the index of its first, the number of words of each, and (text in group, bucket) arrays."""
    for a, b in text_groups(texts):
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts[a:b]]
        offsets = np.cumsum([0, *[len(t) + 1 for t in encoded]])
        data = _IN_WORDS[np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)]
        inside = data > 0
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        per_text = np.diff(np.searchsorted(starts, offsets))
        inside[ends] = True  # one space stays behind each word
        line = data[inside]
        line[line == 0] = 32
        ends = np.cumsum(ends - starts + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        text = np.repeat(np.arange(b - a), per_text)
        found = []
        for size in range(1, words + 1):
            first = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else text[:0]
            found.append((text[first], crc32_spans(line, starts[first], ends[first + size - 1]) % np.uint32(buckets)))
        yield a, per_text, found


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, words: int = WORDS) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found in _ngrams(batch.column(0).to_pylist(), words, buckets):
                for _, bucket in found:
                    total += np.bincount(bucket, minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(total[full])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for r in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the raw documents."""
    more, less = float(raw.sum() + len(raw)), float(target.sum() + len(raw))
    return np.array([math.floor(1000 * math.log((t + 1) * more / ((s + 1) * less))) for s, t in zip(raw.tolist(), target.tolist())])


def _noise(doc_id: object, seed: int) -> int:
    """Thousandths of a draw from the Gumbel distribution, fixed by the id and the seed."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, gains: np.ndarray, words: int = WORDS, seed: int = 42) -> DataFrame:
    """Rows ``(doc_id, n_words, n_features, weight, score)``: each text's n-grams, the sum of their gains, and that sum with noise."""
    id_type = docs.schema["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for a, per_text, found in _ngrams(batch.column(1).to_pylist(), words, len(gains)):
                b = a + len(per_text)
                n_words[a:b] = per_text
                for text, bucket in found:
                    n_features[a:b] += np.bincount(text, minlength=b - a)
                    weight[a:b] += np.bincount(text, gains[bucket], b - a).astype(np.int64)
            noise = np.array([_noise(i, seed) for i in batch.column(0).to_pylist()], dtype=np.int64)
            columns = [pa.array(x) for x in (n_words, n_features, weight, weight + noise)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_features", "weight", "score"])

    numbers = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight", "score")]
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([id_type, *numbers]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, towards the n-grams of ``target``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row of
    ``docs``; ``rank`` counts the drawn ones from 1, highest score first and ties by
    smaller ``doc_id``, and is null for the rest.  Words are runs of letters
    and digits (any character beyond ASCII counts as a letter).  Null and
    empty texts have no n-grams and a weight of 0, and repeated rows are drawn
    each on their own; an empty target gives every n-gram nearly the same gain.
    Other columns are ignored.  Two passes read the texts; only the scores are
    shuffled, in ranges, so that no task ranks more than its share.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    root = run_folder(spark, "resampling")
    scored = importance_scores(docs, gains, seed=seed).withColumn("long_enough", F.col("n_words") >= least_words)
    scored = materialise_at(scored, f"{root}/scores")
    drawn = scored.filter("long_enough").count() * percent // 100
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranged = materialise_at(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{root}/ranges")
    # One row for each range, so one task adds them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return ranged.join(F.broadcast(parts), "part").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
