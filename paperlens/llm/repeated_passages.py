"""Removal of passages that occur more than once, found with suffix arrays.

A byte is removed if a string of ``size`` bytes that covers it also starts
anywhere else in the corpus.  The corpus is cut into shards so that all equal
strings meet in one: every string belongs to its anchor, the least hash among
its windows of ``GRAM`` bytes, and equal strings have the same anchor.
Neighbouring strings with one anchor form a piece of text.

* Anchors that occur once hold no repeats and go no further.
* Equal pieces are counted and sent on once.  If an anchor has only one
  different piece, all of its copies repeat as a whole.
* The other pieces are dealt to shards by anchor.  Each shard builds its suffix
  array by induced sorting and reads the repeated strings from the permuted
  common prefixes (:mod:`paperlens.llm.suffixes`).
* Should one anchor have more text than a shard can hold, its strings are
  counted by hash instead, which any number of tasks can share.

The repeats found in a piece are then given to every place where it occurs.

Passages can be measured in words too: short words are then filled up to
``WORD_BYTES`` while texts are compared, so that any ``n`` words reach one size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlens.llm.hashing import between, prefix_sums, text_groups, windows
from paperlens.llm.suffixes import SEPARATOR, repeated_starts
from paperlens.session import materialise_at, run_folder

GRAM = 200
#: Text that one task sorts, and the most that one anchor may bring to it.
SHARD_BYTES = 1 << 19
MAX_ANCHOR_BYTES = 1 << 20
#: What the bytes of a shorter word are filled up to when passages are measured in words.
WORD_BYTES = 7


def words_size(n: int) -> int:
    """The bytes that any ``n`` words and the spaces between them have at least once short words are filled up."""
    return n * WORD_BYTES + n - 1


def _filled(data: bytes) -> tuple[bytes, np.ndarray]:
    """``data`` with zero bytes after each short word, and for every place in it (its end too) the place in ``data``."""
    text = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], (text != 32) & ((text < 9) | (text > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, end = edges[::2], edges[1::2]
    missing = np.zeros(len(text) + 1, np.int64)
    missing[end] = np.maximum(WORD_BYTES - (end - first), 0)
    at = np.arange(len(text)) + np.cumsum(missing)[:-1]
    real = np.zeros(len(text) + missing.sum(), np.uint8)
    out = real.copy()
    out[at], real[at] = text, 1
    return out.tobytes(), np.concatenate([[0], np.cumsum(real, dtype=np.int64)])


def _encoded(text: str | None, by_words: bool) -> bytes:
    data = (text or "").encode("utf-8", "surrogatepass")
    return _filled(data)[0] if by_words else data


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks of that length."""
    n = len(x) - width + 1
    full = np.full(-(-len(x) // width) * width, x.max(), dtype=x.dtype)
    full[: len(x)] = x
    blocks = full.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def pieces(data: np.ndarray, owner_ends: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """The pieces of joined texts: owner, start in ``data``, length, anchor, content hash, anchor occurrences.

    ``owner_ends`` holds the end of each text; a separator follows each.
    """
    width = size - GRAM + 1
    starts = np.concatenate([[0], owner_ends[:-1] + 1])
    empty = {k: np.zeros(0, np.int64) for k in ("owner", "start", "length", "anchor", "content", "times")}
    if len(data) < size:
        return empty
    hashes = windows(data, GRAM)
    least = _sliding_min(hashes, width)
    # Only strings that lie within one text count.
    position = np.arange(len(least))
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data) + 1)))[: len(least)]
    inside = position + size <= owner_ends[owner]
    first = np.flatnonzero(inside & np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([(least[1:] != least[:-1]) | ~inside[1:], [True]]))
    if not len(first):
        return empty
    anchor = least[first]
    # How often the anchor's window occurs in the piece: only windows that are a minimum can be it.
    highest = ~_sliding_min(~np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width)
    chosen = np.flatnonzero(highest == hashes)
    values, rank = np.unique(hashes[chosen], return_inverse=True)
    keys = np.sort(rank.astype(np.int64) * (len(data) + 1) + chosen)
    base = np.searchsorted(values, anchor).astype(np.int64) * (len(data) + 1)
    times = np.searchsorted(keys, base + last + width) - np.searchsorted(keys, base + first)
    return {
        "owner": owner[first], "start": first, "length": last - first + size, "anchor": anchor.view(np.int64),
        "content": between(prefix_sums(data), first, last + size).view(np.int64), "times": times,
    }


def _all_pieces(docs: DataFrame, size: int, by_words: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_groups(texts):
                encoded = [_encoded(t, by_words) for t in texts[a:b]]
                ends = np.cumsum([len(x) + 1 for x in encoded]) - 1
                data = np.frombuffer(bytes([SEPARATOR]).join(encoded), np.uint8)
                found = pieces(data, ends, size)
                owner = found.pop("owner")
                found["start"] = found["start"] - np.concatenate([[0], ends[:-1] + 1])[owner]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a).take(pa.array(owner)) for i in (0, 2)), *(pa.array(x.astype(np.int64)) for x in found.values())],
                    names=["text_id", "doc_id", *found],
                )

    schema = "text_id long, doc_id long, start long, length long, anchor long, content long, times long"
    return docs.select("text_id", "text", "doc_id").mapInArrow(run, schema)


def _runs(marked: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The byte ranges that the marked starts cover, joined where they touch."""
    at = np.flatnonzero(marked)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > size) + 1
    return list(zip(at[np.concatenate([[0], cut])].tolist(), (at[np.concatenate([cut - 1, [len(at) - 1]])] + size).tolist()))


def _span_rows(anchors: list, contents: list, marks: list[np.ndarray], size: int) -> pa.Table:
    rows = [(a, c, x, y) for a, c, m in zip(anchors, contents, marks) for x, y in _runs(m, size)]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor", "content", "low", "high"), columns)})


_SPANS = "anchor long, content long, low long, high long"


def _sort_shard(size: int):
    def run(table: pa.Table) -> pa.Table:
        rows = {(r["anchor"], r["content"]): r for r in table.to_pylist()}  # equal documents give equal pieces
        marks = repeated_starts([r["piece"] for r in rows.values()], size)
        for mark, row in zip(marks, rows.values()):
            mark |= row["copies"] > 1  # the piece as a whole occurs elsewhere
        return _span_rows(*zip(*rows), marks, size)

    return run


def _cut_pieces(docs: DataFrame, wanted: DataFrame, by_words: bool) -> DataFrame:
    """The text of each wanted piece, read from one document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 200):
                out = []
                for text, places in zip(*(c.to_pylist() for c in whole.slice(i, 200).columns)):
                    data = _encoded(text, by_words)
                    out += [(p["anchor"], p["content"], p["copies"], p["shard"], data[p["start"] : p["start"] + p["length"]]) for p in places]
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["anchor", "content", "copies", "shard", "piece"],
                )

    by_text = wanted.groupBy("text_id", "doc_id").agg(F.collect_list(F.struct("anchor", "content", "copies", "shard", "start", "length")).alias("places"))
    found = docs.join(by_text, ["text_id", "doc_id"]).select("text", "places")
    return found.mapInArrow(run, "anchor long, content long, copies long, shard long, piece binary")


def _count_strings(crowded: DataFrame, size: int) -> DataFrame:
    """Repeated strings of pieces whose anchor has too much text for one shard, by hash."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = windows(np.frombuffer(row["piece"], np.uint8), size)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row[k])) for k in ("anchor", "content", "copies")] + [pa.array(np.arange(n)), pa.array(hashes.view(np.int64))],
                    names=["anchor", "content", "copies", "at", "string"],
                )

    rows = crowded.select("anchor", "content", "copies", "piece").mapInArrow(strings, "anchor long, content long, copies long, at long, string long")
    repeated = rows.groupBy("anchor", "string").agg(F.sum("copies").alias("n")).filter("n > 1").select("anchor", "string")
    found = rows.join(repeated, ["anchor", "string"]).groupBy("anchor", "content").agg(F.collect_list("at").alias("starts"))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for starts in batch.column(2).to_pylist():
                marks.append(np.zeros(max(starts) + 1, dtype=bool))
                marks[-1][starts] = True
            yield from _span_rows(batch.column(0).to_pylist(), batch.column(1).to_pylist(), marks, size).to_batches()

    return found.mapInArrow(ranges, _SPANS)


def repeated_spans(docs: DataFrame, size: int = 400, by_words: bool = False) -> DataFrame:
    """Rows ``(text_id, low, high)``: byte ranges that repeated strings cover; ranges may overlap.

    ``docs`` has ``text_id`` (the same for equal texts only), ``doc_id`` (not null) and ``text``.
    With ``by_words``, size and ranges are those of the texts with short words filled up.
    """
    root = run_folder(docs.sparkSession, "repeated_passages")
    every = materialise_at(_all_pieces(docs, size, by_words), f"{root}/pieces")
    different = every.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("times").alias("times"),
        F.min(F.struct("doc_id", "text_id", "start", "length")).alias("place"),
    )
    anchors = (
        different.groupBy("anchor")
        .agg(
            F.sum(F.col("copies") * F.col("times")).alias("n"),
            F.count(F.lit(1)).alias("variants"),
            F.sum("place.length").alias("bytes"),
        )
        .filter("n > 1")
        .select("anchor", "variants", "bytes")
    )
    anchors = materialise_at(anchors, f"{root}/anchors")
    found = materialise_at(
        different.join(anchors, "anchor").select("anchor", "content", "copies", "times", "variants", "bytes", "place.*"),
        f"{root}/candidates",
    )
    equal = (F.col("variants") == 1) & (F.col("times") == 1)
    open_bytes = found.filter(~equal).agg(F.sum("length")).first()[0] or 0
    shards = 1 + open_bytes // SHARD_BYTES
    shard = F.when(F.col("bytes") > MAX_ANCHOR_BYTES, F.lit(-1)).otherwise(F.pmod("anchor", F.lit(shards)))
    cut = materialise_at(_cut_pieces(docs, found.filter(~equal).withColumn("shard", shard), by_words), f"{root}/texts")
    sorted_spans = cut.filter("shard >= 0").groupBy("shard").applyInArrow(_sort_shard(size), _SPANS)
    counted = _count_strings(cut.filter("shard < 0").dropDuplicates(["anchor", "content"]), size)
    whole = found.filter(equal).select("anchor", "content", F.lit(0).cast("long").alias("low"), F.col("length").alias("high"))
    spans = materialise_at(sorted_spans.unionByName(counted).unionByName(whole), f"{root}/spans")
    placed = every.select("text_id", "start", "anchor", "content").join(spans, ["anchor", "content"])
    return placed.select("text_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).distinct()


def without_repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``size`` bytes covers.

    Replaces the column ``text`` by ``kept`` (the remaining bytes, binary, since
    a cut can fall within a character), ``n_bytes``, ``n_removed`` and ``spans``
    (the removed byte ranges).  Strings never cross texts and are judged on the
    input.  A null text counts as empty; texts shorter than ``size`` stay as
    they are.  Rows that repeat a text repeat its strings, so all their long
    passages go.  Other columns and the number of rows stay the same; input
    columns named like the new ones are replaced.
    """
    return _cut_spans(docs, size, as_text=False)


def _cut_spans(docs: DataFrame, size: int, as_text: bool, by_words: bool = False) -> DataFrame:
    """:func:`without_repeats`, with ``kept`` as a string if ``as_text``; then the rest of a cut character is dropped."""
    keyed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_text_id", F.xxhash64("text"))
    named = keyed.select(F.col("_text_id").alias("text_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    spans = repeated_spans(named, size, by_words).groupBy(F.col("text_id").alias("_spans_of")).agg(F.collect_list(F.struct("low", "high")).alias("_spans"))
    kept = [c for c in docs.columns if c.lower() not in ("text", "kept", "n_bytes", "n_removed", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                texts, removed, sizes, joined = [], [], [], []
                for text, found in zip(*(c.to_pylist() for c in batch.columns[-2:])):
                    data = text.encode("utf-8", "surrogatepass")
                    ranges: list[dict] = []
                    for span in sorted(found or [], key=lambda x: x["low"]):
                        if ranges and span["low"] <= ranges[-1]["high"]:
                            ranges[-1]["high"] = max(ranges[-1]["high"], span["high"])
                        else:
                            ranges.append(dict(span))
                    if by_words and ranges:
                        place = _filled(data)[1]
                        ranges = [{k: int(place[x]) for k, x in r.items()} for r in ranges]
                    edges = [0, *(x for r in ranges for x in (r["low"], r["high"])), len(data)]
                    rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    texts.append(rest.decode("utf-8", "ignore") if as_text else rest)
                    sizes.append(len(data))
                    removed.append(len(data) - len(rest))
                    joined.append(ranges)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k) for k in range(len(kept))]
                    + [pa.array(texts, pa.string() if as_text else pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(joined, span_type)],
                    names=[*kept, "kept", "n_bytes", "n_removed", "spans"],
                )

    joined = keyed.join(spans, F.col("_text_id") == F.col("_spans_of"), "left").select(*kept, "text", "_spans")
    schema = joined.select(*kept).schema.add("kept", "string" if as_text else "binary").add("n_bytes", "long").add("n_removed", "long")
    return joined.mapInArrow(run, schema.add("spans", T.ArrayType(T.StructType().add("low", "long").add("high", "long"))))


def strip_repeats(docs: DataFrame, size: int = 400, words: int | None = None) -> DataFrame:
    """``docs`` with its repeated passages cut from ``text`` and ``n_chars`` counted anew.

    Passages count from ``size`` bytes on.  If ``words`` is given, they count
    from that many words on, however short these are; passages of fewer but
    long words count from about ``8 * words`` bytes on.
    Of a character that a cut falls into, what is left is dropped.  Documents
    that hold nothing else stay, with an empty text; null texts stay null.
    All other columns stay as they are, whatever their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    marked = docs.select("doc_id", "text", F.struct(F.col("text").isNull().alias("_was_null"), *others).alias("_row"))
    out = _cut_spans(marked, words_size(words) if words else size, as_text=True, by_words=bool(words)).withColumn("text", F.when(~F.col("_row._was_null"), F.col("kept")))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return out.select(*[own[c].alias(c) if c in own else F.col("_row")[c].alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once all repeated passages of 400 bytes or more are gone.

    ``text`` is the kept text; a character that a cut splits shows as a replacement mark.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
