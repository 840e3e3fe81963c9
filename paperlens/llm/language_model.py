"""Language-model scores from a log-frequency Bloom filter.

Word pairs are counted over the training texts.  A count c is quantised to a
level, 1 + floor(log_b c), and the filter stores one entry for each level up
to that (Talbot and Osborne, 2007), so that a pair's count is read back by
probing levels until one is missing.  Levels are read as their lower bound, so
the counts after a word never add up to more than the word's own count (apart
from the filter's rare false positives), and the smoothed estimates stay
probabilities.

Counting runs on packed arrays: each task sends the distinct hashes of many texts
and their counts, split by hash range; one row per range and run of texts.  Ranges
grow in number with the corpus, so each stays small.  Every range yields a
part of the filter, and these are broadcast in blocks of bounded size; with
several blocks, each scoring pass covers the word pairs of its block and the
sums of the passes are added.  Word counts and filter parts are fetched and
broadcast piece by piece, so the driver's Python never holds more than one
piece.  Each pass writes its scores, which are small, and then gives up what was
broadcast for it, so that nothing of the model stays in memory afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.hashing import mix, text_groups, word_hashes
from paperlens.session import materialise_at, run_folder

#: The hash of the token that ends every text; the first word follows it as well.
END = np.uint64(0x5851F42D4C957F2D)
LEVEL_BASE = 1.5
BITS_PER_ENTRY = 12
PROBES = 4
#: Weight of the single-word estimate, in pseudo-counts, when a pair's estimate is smoothed.
SMOOTHING = 20.0
CHARS_PER_RANGE = 8_000_000
#: Bytes of word counts or filter parts that are fetched and broadcast together.
PIECE_BYTES = 16 << 20
#: Texts that are taken out of an Arrow batch together.
TEXTS_AT_ONCE = 100
#: Tokens that a task counts or looks up together: enough that a frequent pair is sent or looked up once for
#: many texts, few enough that they take some 20 or 30 MB.
COUNTED_AT_ONCE = 1 << 18
SCORED_AT_ONCE = 1 << 17


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each ended by END, and where each text ends."""
    words, at = word_hashes(texts)
    tokens = np.insert(words, at[1:], END)
    return tokens, at[1:] + np.arange(1, len(texts) + 1)


def _token_runs(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_tokens` of consecutive texts, ``size`` tokens or somewhat more at a time."""
    tokens, ends, held = [], [], 0
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        some = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
        for a, b in text_groups(some):
            new, at = _tokens(some[a:b])
            tokens.append(new)
            ends.append(at + held)
            held += len(new)
            if held >= size:
                yield np.concatenate(tokens), np.concatenate(ends)
                tokens, ends, held = [], [], 0
    if held:
        yield np.concatenate(tokens), np.concatenate(ends)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token together with the one before it."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _positions(hashes: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """Bit positions in the filter part; one probe of one level."""
    return mix(hashes + np.uint64(level * 16 + probe + 1)) % np.uint64(bits) if np.isscalar(bits) else mix(
        hashes + np.uint64(level * 16 + probe + 1)
    ) % bits


def _counts(docs: DataFrame, ranges: int) -> DataFrame:
    """Packed partial counts: rows (kind, part, keys, counts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _token_runs(batch.column(0), COUNTED_AT_ONCE):
                for kind, hashes in ((0, tokens), (1, _pairs(tokens))):
                    keys, counts = np.unique(hashes, return_counts=True)
                    cut = np.searchsorted(_range_of(keys, ranges), np.arange(ranges + 1))
                    full = np.flatnonzero(cut[1:] > cut[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(full), kind), pa.int32()),
                            pa.array(full, pa.int32()),
                            pa.array([keys[cut[i] : cut[i + 1]].tobytes() for i in full], pa.binary()),
                            pa.array([counts[cut[i] : cut[i + 1]].astype(np.uint32).tobytes() for i in full], pa.binary()),
                        ],
                        names=["kind", "part", "keys", "counts"],
                    )

    return docs.select("text").mapInArrow(run, "kind int, part int, keys binary, counts binary")


def _merge(table: pa.Table) -> pa.Table:
    """Add up one range's partial counts: single words as exact counts, pairs as a filter part."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[first], np.add.reduceat(counts, first)
    kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
    if kind == 0:
        data, extra, size = keys.tobytes(), counts.tobytes(), len(keys)
    else:
        levels = 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)
        size = 64 + int(levels.sum()) * BITS_PER_ENTRY
        filled = np.zeros(size, dtype=bool)
        for level in range(1, int(levels.max()) + 1):
            present = keys[levels >= level]
            for probe in range(PROBES):
                filled[_positions(present, level, probe, size)] = True
        data, extra = np.packbits(filled).tobytes(), b""
    return pa.table(
        {
            "kind": pa.array([kind], pa.int32()),
            "part": pa.array([part], pa.int32()),
            "size": pa.array([size], pa.int64()),
            "data": pa.array([data], pa.binary()),
            "extra": pa.array([extra], pa.binary()),
        }
    )


class Filter:
    """Consecutive filter parts in one array of bytes."""

    def __init__(self, ranges: int, parts: list[tuple[int, int, bytes]]):
        self.ranges = ranges
        self.first, self.last = parts[0][0], parts[-1][0]
        self.size = np.zeros(ranges, dtype=np.uint64)
        self.start = np.zeros(ranges, dtype=np.uint64)
        at = 0
        for part, size, data in parts:
            self.size[part], self.start[part] = size, at * 8
            at += len(data)
        self.bits = np.frombuffer(b"".join(data for _, _, data in parts), np.uint8)


def _pieces(parts: DataFrame, size: int) -> Iterator[list[Row]]:
    """The rows of ``parts``, ``size`` bytes in all, in order of their part and some ``PIECE_BYTES`` at a time."""
    ordered = parts.repartitionByRange(1 + size // PIECE_BYTES, "part").sortWithinPartitions("part")
    piece, held = [], 0
    for r in ordered.toLocalIterator():
        piece.append(r)
        held += len(r.data) + len(r.extra)
        if held >= PIECE_BYTES:
            yield piece
            piece, held = [], 0
    if piece:
        yield piece


def _known(words: list[Broadcast], tokens: np.ndarray) -> np.ndarray:
    """The training counts of sorted distinct tokens; each piece of ``words`` covers the next hashes."""
    found = np.zeros(len(tokens))
    for piece in words:
        keys, counts = piece.value
        a, b = np.searchsorted(tokens, keys[0]), np.searchsorted(tokens, keys[-1], side="right")
        at = np.searchsorted(keys, tokens[a:b])
        found[a:b] = np.where(keys[at] == tokens[a:b], counts[at], 0)
    return found


def _paired(pairs: list[Broadcast], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower bound of each sorted pair's count, 0 if it is absent, and whether any of the filters ``pairs`` covers the pair.

    All filters are probed in the same steps, so their number, which grows with
    the training texts, hardly adds to the work.
    """
    found = np.zeros(len(hashes))
    if not pairs:
        return found, found > 0
    filters = [piece.value for piece in pairs]
    part = _range_of(hashes, filters[0].ranges)
    size, start = sum(f.size for f in filters)[part], sum(f.start for f in filters)[part]
    edges = np.append(np.searchsorted(part, [f.first for f in filters]), len(part))
    covered = size > 0
    alive, level = np.flatnonzero(covered), 1
    keys, size, start = hashes[alive], size[alive], start[alive]
    while len(alive):
        for probe in range(PROBES):
            at = _positions(keys, level, probe, size) + start
            cut = np.searchsorted(alive, edges)
            held = np.concatenate([f.bits[at[a:b] >> np.uint64(3)] for f, a, b in zip(filters, cut, cut[1:])])
            hit = held << (at & np.uint64(7)).astype(np.uint8) >= 128  # the probed bit is now the highest
            if not hit.all():
                alive, keys, size, start = alive[hit], keys[hit], size[hit], start[hit]
        found[alive] = LEVEL_BASE ** (level - 1)
        level += 1
    return found, covered


def score_texts(docs: DataFrame, training: DataFrame, max_broadcast_bytes: int = 512 << 20) -> DataFrame:
    """Score the texts of ``docs`` (``doc_id``, ``text``) by a model of the ``training`` texts.

    Adds to ``doc_id``: ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by single words with add-one smoothing) and ``score`` (log10
    probability by the model).  A null text counts as empty: it has the end
    token alone.  Repeated rows are scored each.  Without training texts every
    token is unknown and both scores follow from smoothing alone.
    """
    spark = docs.sparkSession
    chars = training.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = 16 + int(chars) // CHARS_PER_RANGE
    merged = _counts(training, ranges).groupBy("kind", "part").applyInArrow(
        _merge, "kind int, part int, size long, data binary, extra binary"
    )
    root = run_folder(spark, "language_model")
    merged = materialise_at(merged, f"{root}/parts")
    words, total, distinct = [], 0, 0
    size = merged.filter("kind = 0").agg(F.sum(F.length("data") + F.length("extra"))).first()[0] or 0
    for piece in _pieces(merged.filter("kind = 0"), size):
        keys = np.frombuffer(b"".join(r.data for r in piece), np.uint64)
        counts = np.frombuffer(b"".join(r.extra for r in piece), np.int64)
        total, distinct = total + int(counts.sum()), distinct + len(keys)
        words.append(spark.sparkContext.broadcast((keys, counts.astype(np.uint32 if counts.max() < 1 << 32 else np.float64))))
    sizes = merged.filter("kind = 1").select("part", F.length("data").alias("n")).orderBy("part").collect()
    blocks: list[list[int]] = [[]]
    held = 0
    for r in sizes:
        if held + r.n > max_broadcast_bytes and blocks[-1]:
            blocks.append([])
            held = 0
        blocks[-1].append(r.part)
        held += r.n
    passes = []
    for i, block in enumerate(blocks):
        rows = merged.filter((F.col("kind") == 1) & F.col("part").between(block[0], block[-1])) if block else merged.limit(0)
        size = sum(r.n for r in sizes if block[0] <= r.part <= block[-1]) if block else 0
        pairs = [
            spark.sparkContext.broadcast(Filter(ranges, [(r.part, r["size"], r.data) for r in piece])) for piece in _pieces(rows, size)
        ]
        passes.append(materialise_at(_score(docs, words, pairs, total, distinct, i == 0), f"{root}/scores_{i}"))
        for piece in pairs:
            piece.destroy()
    for piece in words:
        piece.destroy()
    if len(passes) == 1:
        return passes[0].drop("text_key")
    out = passes[0]
    for more in passes[1:]:
        out = out.unionByName(more)
    sums = out.groupBy("doc_id", "text_key", "n_tokens", "n_known", "train_tokens").agg(
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"), F.count(F.lit(1)).alias("rows")
    )
    copies = F.col("rows") / len(passes)  # equal rows were added up
    return sums.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", (F.col("base_score") / copies).alias("base_score"),
        (F.col("score") / copies).alias("score"), F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"),
    ).drop("copy")


def _score(docs: DataFrame, words: list[Broadcast], pairs: list[Broadcast], total: int, distinct: int, first: bool) -> DataFrame:
    """One scoring pass: the tokens whose pair the given filters cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for tokens, ends in _token_runs(batch.column(1), SCORED_AT_ONCE):
                unique, back = np.unique(tokens, return_inverse=True)
                own = _known(words, unique)[back]
                end_count = float(own[-1])
                single = (own + 1) / (total + distinct + 1)
                hashes, place = np.unique(_pairs(tokens), return_inverse=True)
                paired, covered = (x[place] for x in _paired(pairs, hashes))
                before = np.concatenate([[end_count], own[:-1]])
                smooth = np.log10(np.minimum(1, (np.minimum(paired, before) + SMOOTHING * single) / (before + SMOOTHING)))
                starts = np.concatenate([[0], ends[:-1]])
                if not pairs:
                    smooth, covered = np.log10(single), np.ones(len(tokens), dtype=bool)
                columns[0].append(ends - starts)
                columns[1].append(np.add.reduceat((own > 0).astype(np.int64), starts))
                columns[2].append(np.add.reduceat(np.log10(single), starts) * first)
                columns[3].append(np.add.reduceat(np.where(covered, smooth, 0.0), starts))
                columns[4].append(np.add.reduceat(mix(tokens + np.arange(len(tokens), dtype=np.uint64) - np.repeat(starts, ends - starts).astype(np.uint64)), starts).view(np.int64))
            n_tokens, n_known, base, score, text_key = (np.concatenate(c) for c in columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_tokens), pa.array(n_known), pa.array(np.full(batch.num_rows, total)), pa.array(base), pa.array(score), pa.array(text_key)],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "text_key"],
            )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, text_key long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents; one fold of seven is held out of the training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
