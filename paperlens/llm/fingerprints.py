"""Document fingerprints by one-permutation MinHash.

The shingle hashes of a text are dealt to a fixed number of bins once, by
their leading bits, and the least hash of each bin is kept.  Bins that stay
empty copy the bin that a fixed random probe sequence finds first (optimal
densification, Shrivastava 2017); after some misses, the full bin with the least
hash for the two.  Every full bin has the same chance, so fingerprints of short
texts compare without bias.  Of each bin only four low-order bits are stored, one
hexadecimal digit; chance agreement of those bits is corrected when two
fingerprints are compared (b-bit minwise hashing, Li and Koenig 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlens.llm.hashing import mix, shingle_sets

BINS = 512
_BIN_BITS = 9
#: Probes for each empty bin before it takes the full bin with the least hash for the two.
ATTEMPTS = 16
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


@lru_cache(maxsize=None)
def _probe(attempt: int) -> np.ndarray:
    """The bin that each bin tries at the given attempt."""
    return (mix(np.arange(BINS, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)


@lru_cache(maxsize=None)
def _pairs() -> np.ndarray:
    """A hash for each empty bin (row) and full bin (column)."""
    return mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1 << 40)).reshape(BINS, BINS)


def fingerprint(elements: np.ndarray) -> str:
    """The fingerprint of a sorted set of 64-bit hashes; an empty set has an empty one."""
    if not len(elements):
        return ""
    at = (elements >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    value = np.zeros(BINS, dtype=np.uint64)
    full = np.zeros(BINS, dtype=bool)
    value[at[first]] = mix(elements[first])
    full[at[first]] = True
    empty = np.flatnonzero(~full)
    attempt = 1
    while len(empty) and attempt <= ATTEMPTS:
        source = _probe(attempt)[empty]
        found = full[source]
        value[empty[found]] = value[source[found]]
        empty = empty[~found]
        attempt += 1
    if len(empty):  # few shingles, where probing would take long
        filled = at[first]
        value[empty] = value[filled[_pairs()[empty[:, None], filled].argmin(axis=1)]]
    # Mixed with the bin, so that a value copied to many bins does not agree by chance in all of them.
    value = mix(value + np.arange(BINS, dtype=np.uint64))
    return _DIGITS[(value & np.uint64(15)).astype(np.int64)].tobytes().decode("ascii")


def with_fingerprints(df: DataFrame, columns: dict[str, str], size: int = 5) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps text columns to new names.

    The other columns stay as they are, but one that already has a new name is
    replaced.  Null, empty and blank texts have an
    empty fingerprint; texts of fewer words than a shingle count as one
    shingle.  Equal texts have equal fingerprints, whatever their row or run.
    """
    replaced = {c.lower() for c in (*columns, *columns.values())}
    kept = [c for c in df.columns if c.lower() not in replaced]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, T.StringType()) for n in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            for c in columns:
                texts = batch.column(batch.schema.get_field_index(c)).to_pylist()
                arrays.append(pa.array([fingerprint(s) for s in shingle_sets(texts, size)], pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=kept + list(columns.values()))

    return df.mapInArrow(run, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard index, 0 to 1, of the texts behind two fingerprints.

    Two empty fingerprints are alike (1), an empty one is like no other (0).
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left))
        for i, (x, y) in enumerate(zip(left, right)):
            if x == y:
                out[i] = 1.0
            elif x and y:
                equal = np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8)
                out[i] = max(0.0, (equal.mean() - 1 / 16) / (1 - 1 / 16))
        return pd.Series(out)

    return compare(a, b)
