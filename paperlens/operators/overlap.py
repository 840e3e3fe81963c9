"""The most similar sets of each set, by the share of common elements (Jaccard).

Elements are split by how many sets hold them.  Sets that share a rarer element
are paired directly, which costs at most ``common`` partners for each element of a
set.  The k-th best of those partners is a bar for all others: a partner that
shares nothing but common elements must reach it as well.  With elements
ordered from rare to common, such a partner shares one of the first
|s| - ceil(bar * |s|) + 1 elements (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006), so most sets never look at the commonest elements.  Those that
do meet the holders of a common element in blocks of bounded size, so
that no task works on a whole element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlens.session import materialise_at, run_folder

COMMON = 500


def _similarity(shared: Column, own: Column, other: Column) -> Column:
    return shared / (own + other - shared)


def most_similar_sets(elements: DataFrame, key: str, element: str, k: int, common: int = COMMON) -> DataFrame:
    """Rows ``(key, other, shared, similarity, rank)`` for each key's ``k`` most similar other keys.

    ``elements`` has one row per key and element; repeats count once and nulls not at
    all.  Only keys that share an element are compared.  Keys of equal similarity
    share a rank (1 + how many are more similar), and all ranks up to ``k`` are kept.
    ``common`` is the number of sets from which on an element counts as common.
    """
    root = run_folder(elements.sparkSession, "overlap")
    rows = elements.select(F.col(key).alias("key"), F.col(element).alias("element")).dropna().distinct()
    held = materialise_at(rows, f"{root}/elements")
    # Written before the join, so that adaptive execution can split a common element.
    holders = materialise_at(held.groupBy("element").agg(F.count(F.lit(1)).alias("holders")), f"{root}/holders")
    counted = held.join(holders, "element")
    is_common = F.col("holders") > common
    element_order = F.struct("holders", "element")
    sets = counted.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"),
        F.count(F.when(~is_common, 1)).alias("rare"),
        F.array_sort(F.collect_list(F.when(is_common, element_order))).alias("common"),
    )
    sets = materialise_at(sets, f"{root}/sets")

    # Pairs that share a rarer element, with what they share of the common ones added.
    postings = materialise_at(counted.filter(~is_common).join(sets, "key").select("element", "key", "size", F.col("common.element").alias("common")), f"{root}/rare")
    side = lambda name: postings.select("element", F.struct("key", "size", "common").alias(name))
    pairs = side("a").join(side("b"), "element").filter("a.key < b.key").groupBy("a.key", "b.key").agg(
        F.count(F.lit(1)).alias("shared"), F.first("a").alias("a"), F.first("b").alias("b")
    )
    shared = F.col("shared") + F.size(F.array_intersect("a.common", "b.common"))
    pairs = pairs.select("a", "b", shared.alias("shared")).withColumn("similarity", _similarity(F.col("shared"), F.col("a.size"), F.col("b.size")))
    directed = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "shared", "similarity")
    best = Window.partitionBy("key").orderBy(F.desc("similarity"))
    near = directed.select(F.col("p.a.key").alias("key"), F.col("p.b.key").alias("other"), "shared", "similarity")
    near = materialise_at(near.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= k).drop("rank"), f"{root}/near")
    bars = near.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("similarity").alias("least")).filter(F.col("n") >= k)

    # Holders of common elements that could still reach the bar, block by block.
    wanted = sets.filter(F.size("common") > 0).join(bars.select("key", "least"), "key", "left").withColumn("bar", F.coalesce("least", F.lit(0.0)))
    # Rounding must not shorten the prefix.
    prefix = F.col("size") - F.ceil(F.col("bar") * F.col("size") - 1e-9) + 1 - F.col("rare")
    probes = wanted.withColumn("prefix", F.when(F.col("bar") > 0, prefix).otherwise(F.size("common"))).filter("prefix > 0")
    blocks = lambda n: F.ceil(n / common).cast("int")
    asking = probes.select("key", "size", "bar", F.col("common.element").alias("common"), F.explode(F.slice("common", 1, F.col("prefix").cast("int"))).alias("at"))
    asking = asking.select(
        F.struct("key", "size", "bar", "common").alias("a"), F.col("at.element").alias("element"),
        F.pmod(F.xxhash64("key", F.lit(1)), blocks(F.col("at.holders"))).cast("int").alias("own_block"),
        F.explode(F.sequence(F.lit(0), blocks(F.col("at.holders")) - 1)).alias("block"),
    )
    holding = sets.select("key", "size", F.col("common.element").alias("common"), F.explode("common").alias("at"))
    holding = holding.select(
        F.struct("key", "size", "common").alias("b"), F.col("at.element").alias("element"),
        F.pmod(F.xxhash64("key"), blocks(F.col("at.holders"))).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks(F.col("at.holders")) - 1)).alias("own_block"),
    )
    met = asking.join(holding, ["element", "block", "own_block"]).filter("a.key <> b.key")
    both = F.array_intersect("a.common", "b.common")
    # A pair counts where it meets first, at its rarest common element.
    met = met.withColumn("both", both).filter(F.col("both")[0] == F.col("element")).withColumn("shared", F.size("both").cast("long"))
    met = met.withColumn("similarity", _similarity(F.col("shared"), F.col("a.size"), F.col("b.size"))).filter(F.col("similarity") >= F.col("a.bar"))
    far = met.select(F.col("a.key").alias("key"), F.col("b.key").alias("other"), "shared", "similarity")

    # A pair that also shares rarer elements is in both parts; the part that counted all of them has more.
    every = near.unionByName(far).groupBy("key", "other").agg(F.max(F.struct("shared", "similarity")).alias("m"))
    ranked = every.select("key", "other", "m.*").withColumn("rank", F.rank().over(best))
    return ranked.filter(F.col("rank") <= k).select(F.col("key").alias(key), "other", "shared", "similarity", "rank")
