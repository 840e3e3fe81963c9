"""Set-similarity self-join: all pairs of keys whose element sets have
Jaccard similarity at least a threshold.

Each key's elements (for documents: 64-bit hashes of word trigrams) are
ordered by a global order -- rarest first, by document frequency.  Two sets
with Jaccard >= t must share an element among the first
``|s| - ceil(t * |s|) + 1`` of each (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006), so pairs sharing a prefix element are the only candidates.
Because prefixes hold rare elements, the groups that form candidate pairs
stay small even when boilerplate elements are shared by many sets.
Candidates are verified exactly on the full sets, so no qualifying pair is
missed and reported similarities are exact.

A MinHash / LSH candidate generator is kept for low thresholds, where
prefixes grow long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlens.session import materialise


def shingle_rows(df: DataFrame, key: str, words_col: str, size: int = 3) -> DataFrame:
    """One row ``(key, h)`` per run of ``size`` consecutive words of an array column.

    The runs come from zipping the array with its shifted slices and
    exploding; the hash is a plain projection, so the whole step runs in
    generated code rather than through per-element lambdas.
    """
    w = F.col(words_col)
    n = F.size(w)
    shifted = [w.alias("w0")] + [F.slice(w, k + 1, n).alias(f"w{k}") for k in range(1, size)]
    exploded = df.select(key, F.explode(F.arrays_zip(*shifted)).alias("_z"))
    last = F.col(f"_z.w{size - 1}")
    return exploded.filter(last.isNotNull()).select(key, F.xxhash64(*[F.col(f"_z.w{k}") for k in range(size)]).alias("h"))


def prefix_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs ``(a, b)``, ``a < b``, sharing an element of their prefixes.

    ``sets`` has ``id``, the distinct elements ``s`` and their number ``n``.  An
    element that one set alone holds comes first in that set's order and can't
    be shared, so it only takes up room in the prefix and is dropped early.
    """
    elements = sets.select("id", F.explode("s").alias("h"))
    shared = elements.withColumn("_df", F.count(F.lit(1)).over(Window.partitionBy("h"))).filter("_df > 1")
    per_set = Window.partitionBy("id")
    with_pos = (
        shared.join(sets.select("id", "n"), "id")
        .withColumn("_shared", F.count(F.lit(1)).over(per_set))
        .withColumn("_pos", F.row_number().over(per_set.orderBy("_df", "h")))
    )
    # Of the prefix of n - ceil(t * n) + 1 elements, n - _shared are the set's alone.
    least = F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9))
    # The prefix feeds both sides of the join.
    prefix = materialise(with_pos.filter(F.col("_pos") <= F.col("_shared") - least + 1).select("id", "n", "h"), "similarity/prefix")
    a = prefix.select(F.col("id").alias("a"), F.col("n").alias("na"), "h")
    b = prefix.select(F.col("id").alias("b"), F.col("n").alias("nb"), "h")
    alike = F.least("na", "nb") >= F.greatest("na", "nb") * F.lit(threshold) - F.lit(1e-9)
    return a.join(b, "h").filter((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()


def minhash_candidates(sets: DataFrame, key: str, bands: int = 30, rows: int = 4) -> DataFrame:
    """Candidate pairs sharing at least one LSH band of a MinHash signature.

    With 30 bands of 4 rows a pair of similarity 0.8 is missed with
    probability about 1e-7.
    """
    k = bands * rows
    sig = sets.groupBy(key).agg(*[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(k)])
    band_hashes = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("bucket"))
            for b in range(bands)
        ]
    )
    buckets = sig.select(key, F.explode(band_hashes).alias("bb")).select(key, "bb.band", "bb.bucket")
    a = buckets.select(F.col(key).alias("a"), "band", "bucket")
    b = buckets.select(F.col(key).alias("b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()


def jaccard_pairs(sets: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """Exact Jaccard index of the element sets of each candidate pair of ids, which are replaced by their keys.

    Only sets that appear in a candidate are shuffled.
    """
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    arrays = sets.join(needed, "id", "left_semi")
    left = arrays.select(F.col("id").alias("a"), F.col(key).alias("ka"), F.col("s").alias("sa"))
    right = arrays.select(F.col("id").alias("b"), F.col(key).alias("kb"), F.col("s").alias("sb"))
    joined = pairs.join(left, "a").join(right, "b")
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return joined.select(F.least("ka", "kb").alias("a"), F.greatest("ka", "kb").alias("b"), (inter / union).alias("similarity"))


def similar_pairs(sets: DataFrame, key: str, threshold: float = 0.8, method: str = "prefix") -> DataFrame:
    """Pairs of keys whose element sets have Jaccard similarity >= ``threshold``.

    ``sets`` has rows ``(key, h)``, which may repeat; rows without a key take no part.
    """
    # One row per set, written once in the shared checkpoint folder, with a
    # short number that stands for its key in all shuffles that follow.
    gathered = sets.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("h").alias("s"))
    numbered = materialise(gathered.select(F.monotonically_increasing_id().alias("id"), key, "s", F.size("s").alias("n")), "similarity/sets")
    if method == "prefix":
        candidates = prefix_candidates(numbered, threshold)
    elif method == "minhash":
        candidates = minhash_candidates(numbered.select("id", F.explode("s").alias("h")), "id")
    else:
        raise ValueError(f"unknown candidate method {method!r}")
    scored = jaccard_pairs(numbered, key, candidates)
    return scored.filter(F.col("similarity") >= threshold)
