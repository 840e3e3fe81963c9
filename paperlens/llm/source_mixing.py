"""Mixing sources to target weights by hierarchical budgets.

Documents form the leaves of a tree of groups (for example kind, language,
source).  A token budget flows down from the root: at each node the children
get shares by weight.  A child can use at most its tokens times the number of
epochs; what it can't use goes to its siblings first, again by weight, and only
what a whole family can't use returns to the relatives of its parent.  Each
leaf then takes whole epochs while its budget lasts, and from the last epoch
the first documents of a seeded random order.

Everything runs as DataFrame operations.  Cumulative sums are taken over a
histogram of the random order, then over the documents of one histogram
bucket a leaf, so that no task holds a whole leaf; the texts are filtered
where they are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.session import materialise_at, run_folder

BUCKETS = 4096
#: Children without a given weight weigh as their tokens to this power, which lifts small groups.
EXPONENT = 0.7


def n_words(text: Column) -> Column:
    """Words of a text, as an estimate of its tokens; at least 1, so that every document costs something."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("long")


def _allocate(nodes: DataFrame, parents: DataFrame, above: list[str], name: str, weights: dict | None) -> DataFrame:
    """Split each parent's budget among its children by weight, none above its capacity.

    Sorted by capacity per weight, the children that get their whole capacity
    come first; the rest share what is left by weight.  Children that
    ``weights`` leaves out get the share that their tokens would give them if
    no weights were given; the given weights are scaled to the rest.
    """
    keys = [F.col(c) for c in above] or [F.lit(0)]
    weight = F.pow(F.col("tokens").cast("double"), F.lit(EXPONENT))
    if weights:
        siblings = Window.partitionBy(*keys)
        given = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col(name)).cast("double")
        by_tokens = weight / F.sum(weight).over(siblings)
        rest = F.sum(F.when(given.isNotNull(), by_tokens)).over(siblings)
        named = F.sum(given).over(siblings)
        weight = F.when(given.isNull(), by_tokens).when(named > 0, given / named * rest).otherwise(0.0)
    family = Window.partitionBy(*keys).orderBy(F.col("capacity") / F.col("weight"), F.col(name))
    before = family.rowsBetween(Window.unboundedPreceding, -1)
    onwards = family.rowsBetween(0, Window.unboundedFollowing)
    shares = nodes.withColumn("weight", F.greatest(weight, F.lit(1e-12)))
    # Null-safe, since a group can be that of the missing values.
    renamed = parents.select("budget", *[F.col(c).alias(f"parent_{c}") for c in above])
    condition = F.lit(True)
    for c in above:
        condition = condition & F.col(c).eqNullSafe(F.col(f"parent_{c}"))
    shares = shares.join(F.broadcast(renamed), condition) if not above else shares.join(renamed, condition)
    shares = (
        shares.withColumn("given", F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(onwards))
        .withColumn("level", F.greatest(F.col("budget") - F.col("given"), F.lit(0.0)) / F.col("open"))
        .withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
        .withColumn("rest", F.max(F.when(~F.col("full"), F.struct(-F.col("given"), F.col("level")))).over(Window.partitionBy(*keys)))
    )
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("rest.level"))
    return shares.select(*above, name, "tokens", "capacity", budget.alias("budget"))


def budgets(leaves: DataFrame, levels: list[str], total: float, weights: dict[str, dict], epochs: int) -> DataFrame:
    """The token budget of every leaf; ``leaves`` has the levels' columns and ``tokens``."""
    spark = leaves.sparkSession
    parents = spark.range(1).select(F.lit(float(total)).alias("budget"))
    for depth, name in enumerate(levels):
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("capacity", F.col("tokens").cast("double") * epochs)
        parents = _allocate(nodes, parents, levels[:depth], name, weights.get(name))
    return parents


def total_for_all(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict] | None = None, epochs: int = 4) -> int:
    """The tokens of the smallest mix that has the shares by weight and room for every document.

    Small groups are repeated to keep up with the large ones.  Groups of the
    first level that ``epochs`` can't fill count with what they can give, so
    that the others don't grow in their place.  Groups of weight 0 need no room.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    named = {n: (weights or {})[k] for n, k in zip(names, levels) if k in (weights or {})}
    leaves = docs.select(*[c.alias(n) for n, c in zip(names, levels.values())], n_words(F.col("text")).alias("tokens"))
    leaves = materialise_at(leaves.groupBy(*names).agg(F.sum("tokens").alias("tokens")), run_folder(docs.sparkSession, "source_mixing"))
    # With capacity for any budget, a total of 1 gives each leaf its share by weight.
    shares = budgets(leaves, names, 1.0, named, epochs=1 << 40).filter("budget > 1e-11")
    groups = shares.groupBy(names[0]).agg(
        F.sum("tokens").alias("tokens"), F.sum("budget").alias("share"), F.max(F.col("tokens") / F.col("budget")).alias("room")
    )
    room = groups.agg(F.max("room")).first()[0] or 0.0
    return math.ceil(groups.agg(F.sum(F.least(F.col("tokens") * epochs, F.col("share") * room))).first()[0] or 0)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict] | None = None,
    total_tokens: int | None = None,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mix, with columns ``tokens`` and ``copies`` added.

    ``levels`` names the tree's levels from the root down, each with the
    expression of its group; ``weights`` may give the weights of a level's
    groups (those it leaves out, null included, get their share by tokens).  ``total_tokens``
    defaults to the tokens there are; no document is taken more than
    ``epochs`` times.  ``copies`` says how often a document is taken, rows
    that are taken at all come once.  The document that crosses a leaf's
    budget is taken if half of it or more lies within.  Null groups form groups of their own, null texts
    count one token, and rows equal in id and text stay or go together.
    Input columns named ``tokens`` or ``copies`` are replaced; names that start with ``_`` are reserved.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "source_mixing")
    names = [f"_level_{i}" for i in range(len(levels))]
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 48))
    marked = docs.withColumns(
        {**dict(zip(names, levels.values())), "_tokens": n_words(F.col("text")), "_drawn": drawn}
    )
    width = (1 << 48) // BUCKETS
    histogram = materialise_at(
        marked.groupBy(*names, F.expr(f"_drawn div {width}").alias("bucket")).agg(F.sum("_tokens").alias("tokens")),
        f"{root}/histogram",
    )
    leaves = histogram.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    named = {n: (weights or {})[k] for n, k in zip(names, levels) if k in (weights or {})}
    share = budgets(leaves, names, total_tokens, named, epochs)
    share = materialise_at(
        share.select(
            *names,
            F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("whole"),
            F.greatest(F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens"), F.lit(0.0)).alias("part"),
        ),
        f"{root}/shares",
    )

    def match(left: str, right: str) -> Column:
        out = F.lit(True)
        for n in names:
            out = out & F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}"))
        return out

    # The bucket in which each leaf's last epoch ends, and the tokens before it.
    upto = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    summed = histogram.withColumn("before", F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
    ends = (
        summed.alias("h")
        .join(share.alias("s"), match("h", "s"))
        .filter("before < part and before + tokens >= part")
        .select("h.*", "part")
    )
    last = Window.partitionBy(*[f"d.{n}" for n in names]).orderBy("_drawn")
    within = (
        marked.select(*names, "_tokens", "_drawn", F.expr(f"_drawn div {width}").alias("_bucket")).alias("d")
        .join(ends.alias("e"), match("d", "e") & (F.col("_bucket") == F.col("bucket")))
        .withColumn("reached", F.col("before") + F.sum("_tokens").over(last) - F.col("_tokens"))
        .withColumn("taken", F.col("reached") + F.col("_tokens") / 2 < F.col("part"))
        .groupBy(*[F.col(f"d.{n}").alias(n) for n in names])
        .agg(F.max(F.when(F.col("taken"), F.col("_drawn"))).alias("_until"), (F.min("bucket") * width - 1).alias("_from"))
        .withColumn("_until", F.coalesce("_until", "_from"))
    )
    limits = share.alias("s").join(within.alias("w"), match("s", "w"), "left").select("s.*", "_until")
    limits = materialise_at(
        limits.select(*[F.col(n).alias(f"{n}_of") for n in names], F.col("whole").alias("_whole"), "_until"), f"{root}/limits"
    )
    condition = F.lit(True)
    for n in names:
        condition = condition & F.col(n).eqNullSafe(F.col(f"{n}_of"))
    copies = F.col("_whole") + F.coalesce((F.col("_drawn") <= F.col("_until")).cast("long"), F.lit(0))
    others = [c for c in docs.columns if c.lower() not in ("tokens", "copies")]
    return (
        marked.join(limits, condition)
        .select(*others, F.col("_tokens").alias("tokens"), copies.alias("copies"))
        .filter("copies > 0")
    )


def corpus_levels() -> dict[str, Column]:
    """The tree of the document table: short or long form, language, source."""
    form = F.when(n_words(F.col("text")) < 200, "short form").otherwise("long form")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a mix of the size of the corpus takes, and how often: languages by weight,
    forms and sources evened out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = {"lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}
    return mix_sources(docs, corpus_levels(), weights).select("doc_id", "lang", "source", "tokens", "copies")
