"""Byte-level BPE encoding and decoding of whole documents.

A text is cut by the tokenizer's split pattern, and each piece is merged by
the given ranks.  The positions at which a pair of tokens can merge wait in
one bucket per rank; a two-level bitmap marks the buckets that hold any, so
that the lowest rank is found with two find-first-set steps, whatever the
length of the piece.  Tokens form a linked list; entries whose tokens have
merged otherwise by then are stale and skipped.  A piece of n bytes so takes
about n log n steps, where the usual rescan takes n squared.

The new pieces of many texts are merged together, as one long row with barriers
between them.  Encoded pieces are kept in a bounded cache in each worker, since
most pieces of a corpus repeat.  Token ids travel packed, as little-endian unsigned 32-bit
integers.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters only, on which it is quicker.
_ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
_WORD = 64
#: Merges with nothing.
_BARRIER = 2**31 - 1
#: About 90 MB in each worker.
_CACHED_PIECES = 500_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file, which may lie on any storage Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as lines:
            pairs = [line.split() for line in lines]
    else:
        pairs = [r.value.split() for r in spark.read.text(path).toLocalIterator()]
    return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


class RankQueue:
    """Positions by merge rank, with a bitmap over ranks and a bitmap over its words."""

    def __init__(self, ranks: np.ndarray):
        """Starts with the positions whose rank is not negative."""
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        found, starts = np.unique(ranks[order], return_index=True)
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.top = 0
        order = order.tolist()
        for rank, start, stop in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
            self.push(rank, order[start])
            self.buckets[rank] = order[start:stop]

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            word = rank // _WORD
            self.words[word] = self.words.get(word, 0) | 1 << rank % _WORD
            self.top |= 1 << word
        else:
            bucket.append(position)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * _WORD + (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class Encoder(dict):
    """Encodes texts by one set of ranks; as a dict, the packed ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(_ASCII_PATTERN, re.ASCII).findall if pattern == SPLIT_PATTERN else self.split
        self.byte_ids = np.array([ranks.get(bytes([b]), _BARRIER) for b in range(256)])
        #: The rank of each two tokens that make a third, by both their ids.
        self.pairs = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        }

    def merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Packed ids of each piece; all are merged in one pass, with a barrier after each."""
        sizes = np.array([len(p) + 1 for p in pieces])
        ends = np.cumsum(sizes)
        ids = self.byte_ids[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]
        ids[ends - 1] = _BARRIER
        pair, n = self.pairs.get, len(ids)
        ranks = np.fromiter(map(pair, (ids[:-1] << 32 | ids[1:]).tolist(), repeat(-1)), np.int64, n - 1)
        queue = RankQueue(ranks)
        push = queue.push
        ids = ids.tolist()  # of the token that starts here; -1 once merged into the one before
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while queue.top:
            rank, positions = queue.pop()
            for place, i in enumerate(positions, 1):
                left, middle = ids[i], after[i]
                if left < 0 or pair(left << 32 | ids[middle]) != rank:
                    continue  # stale
                ids[i], ids[middle] = rank, -1
                after[i] = stop = after[middle]
                before[stop] = i
                lowest = rank + 1
                if (new := pair(rank << 32 | ids[stop])) is not None:
                    push(new, i)
                    lowest = new
                if i and (new := pair(ids[before[i]] << 32 | rank)) is not None:
                    push(new, before[i])
                    lowest = min(lowest, new)
                if lowest <= rank:  # goes before the positions that are left
                    for later in positions[place:]:
                        push(rank, later)
                    break
        ids = np.array(ids)
        left = ids >= 0
        stops = (4 * np.cumsum(left)[ends - 1]).tolist()
        packed = ids[left].astype("<u4").tobytes()
        start = 0
        for stop in stops:
            yield packed[start : stop - 4]
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts."""
        split = [(self.split_ascii if t.isascii() else self.split)(t) for t in texts]
        if len(self) >= _CACHED_PIECES:
            self.clear()
        new = [p for p in set(chain.from_iterable(split)) if p not in self]
        if new:
            raw = [p.encode("utf-8", "surrogatepass") for p in new]
            self.update(zip(new, self.merge(raw)))
            self.update((p, struct.pack("<I", self.ranks[r])) for p, r in zip(new, raw) if r in self.ranks)
        out = [b"".join(map(self.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) >= 64:
                del self[piece]
        return out


def _portions(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in order, null as empty, in lists of about a million characters or one longer text."""
    portion, size = [], 0
    for text in texts:
        portion.append(text or "")
        size += len(portion[-1])
        if size >= 1_000_000:
            yield portion
            portion, size = [], 0
    yield portion


_last_encoder: tuple[str, Encoder] | None = None


def _encoder(key: str, ranks: Broadcast, pattern: str) -> Encoder:
    """The encoder of this worker process, kept for its next tasks along with the pieces it has seen."""
    global _last_encoder
    if _last_encoder is None or _last_encoder[0] != key:
        _last_encoder = key, Encoder(ranks.value, pattern)
    return _last_encoder[1]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the column ``text`` by ``n_tokens`` and ``token_ids``; other columns stay.

    ``token_ids`` is binary, each id as a little-endian unsigned 32-bit
    integer.  A null text counts as empty and has no tokens.  Special tokens'
    strings are ordinary text.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "token_ids")]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared, pattern)
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                texts = batch.column(batch.num_columns - 1).to_pylist()
                ids = [x for portion in _portions(texts) for x in encoder.encode(portion)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(len(kept))]
                    + [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[*kept, "n_tokens", "token_ids"],
                )

    plain = docs.select(*kept, "text")
    schema = plain.drop("text").schema.add("n_tokens", "long").add("token_ids", "binary")
    return plain.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], output: str = "decoded") -> DataFrame:
    """Replace the column ``token_ids`` by the bytes it stands for, as binary column ``output``."""
    kept = [c for c in encoded.columns if c not in ("token_ids", output)]
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [b""] * (max(shared.value.values(), default=-1) + 1)
        for piece, rank in shared.value.items():
            pieces[rank] = piece
        pieces = pa.array(pieces, pa.large_binary())
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                packed = [x or b"" for x in batch.column(batch.num_columns - 1).to_pylist()]
                # The tokens' bytes lie one behind the other; a text ends where its last token does.
                _, ends, data = pieces.take(pa.array(np.frombuffer(b"".join(packed), "<u4"))).buffers()
                last = np.cumsum([0, *(len(x) // 4 for x in packed)])
                edges = np.frombuffer(ends, np.int64)[last].tolist() if last[-1] else [0] * len(last)
                data = memoryview(data or b"")
                texts = pa.array([bytes(data[i:j]) for i, j in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + [texts], names=[*kept, output])

    plain = encoded.select(*kept, "token_ids")
    return plain.mapInArrow(run, plain.drop("token_ids").schema.add(output, "binary"))


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again.

    ``ranks_path`` defaults to the 50k byte-level vocabulary in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).withColumn("ids_sha256", F.sha2("token_ids", 256))
    return decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
