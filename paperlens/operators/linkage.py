"""Record linkage with match weights fitted to the data.

Records of one block that come from different owners (say, papers) are compared
field by field: a field agrees, differs, or is ignored because one side lacks it.
Expectation-maximisation finds how often each field agrees among matches and
among others (Fellegi and Sunter, 1969), which gives every pattern of agreement
its probability of a match.

No pair is ever listed for this.  How many pairs agree on some fields follows
from the sizes of the groups that share those values, and these counts give the
number of pairs of every pattern.  Where all pairs of a group match, each record
is linked to a few hubs, which connects the same records as all pairs would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlens.operators.graph import connected_components
from paperlens.session import discard, materialise_at, run_folder

IGNORED, DIFFERS, AGREES = 0, 1, 2
#: The fit ends once no rate moves by more than this.
SETTLED = 1e-13


@dataclass(frozen=True)
class MatchWeights:
    """Share of matches among all pairs, and each field's rate of agreement among matches and others."""

    share: float
    matches: np.ndarray
    others: np.ndarray

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of a match for each row of ``patterns``, one column a field."""

        def likelihood(rates: np.ndarray) -> np.ndarray:
            return np.where(patterns == AGREES, rates, np.where(patterns == DIFFERS, 1 - rates, 1.0)).prod(axis=1)

        match, other = self.share * likelihood(self.matches), (1 - self.share) * likelihood(self.others)
        both = match + other
        return np.divide(match, both, out=np.zeros(len(patterns)), where=both > 0)


def _shared_values(fields: Sequence[str], shared: Column) -> Column:
    """The values of the fields whose bit is set in ``shared``, null for the others."""
    return F.array(*[F.when(shared.bitwiseAND(1 << i) != 0, F.col(f)) for i, f in enumerate(fields)])


def _pairs(records: DataFrame, block: Sequence[str], fields: Sequence[str]) -> dict[tuple[int, int], int]:
    """For each ``(present, shared)`` set of fields: the pairs of records of a block that
    both have the first and hold equal values in the second."""
    subsets = [(p, s) for p in range(1 << len(fields)) for s in range(1 << len(fields)) if s & ~p == 0]
    tests = F.array(*[F.struct(F.lit(p).alias("present"), F.lit(s).alias("shared")) for p, s in subsets])
    profiles = records.groupBy(*block, "has", *fields).agg(F.count(F.lit(1)).alias("n"))
    tested = profiles.withColumn("t", F.explode(F.filter(tests, lambda t: t.present.bitwiseAND(F.col("has")) == t.present)))
    groups = tested.groupBy(*block, "t", _shared_values(fields, F.col("t.shared")).alias("values")).agg(F.sum("n").cast("decimal(19,0)").alias("n"))
    sums = groups.groupBy("t").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("ordered")).collect()
    return {(r.t.present, r.t.shared): int(r.ordered) // 2 for r in sums}


def pattern_counts(records: DataFrame, fields: Sequence[str]) -> dict[tuple[int, ...], int]:
    """The number of pairs of each pattern, among records of one ``block`` and different owners.

    ``records`` has ``owner``, ``block``, ``has`` (a bit for each field that is not null) and ``fields``.
    """
    everywhere = _pairs(records, ["block"], fields)
    # Pairs of one owner don't count.  What is gathered is an owner's own records of a block.
    own = records.groupBy("owner", "block").agg(F.collect_list(F.struct("has", *fields)).alias("r")).filter(F.size("r") > 1)
    within = _pairs(own.select("owner", "block", F.inline("r")), ["owner", "block"], fields)
    counts = np.zeros((3,) * len(fields), dtype=object)
    for test in product((0, 1, 2), repeat=len(fields)):  # of a field: nothing, both present, both equal
        key = (sum(1 << i for i, t in enumerate(test) if t), sum(1 << i for i, t in enumerate(test) if t == 2))
        counts[test] = everywhere.get(key, 0) - within.get(key, 0)
    for axis in range(len(fields)):
        free, present, equal = np.moveaxis(counts, axis, 0)
        counts = np.moveaxis(np.stack([free - present, present - equal, equal]), 0, axis)
    return {p: int(n) for p, n in np.ndenumerate(counts) if n}


def fit_match_weights(counts: dict[tuple[int, ...], int], share: float = 0.5, matches: float = 0.9, others: float = 0.1) -> MatchWeights:
    """The weights that expectation-maximisation converges to from the given ones.

    A field that no pair can compare keeps its starting rates.
    """
    patterns, n = np.array(list(counts)), np.array(list(counts.values()), dtype=float)
    fields = patterns.shape[1]
    fit = MatchWeights(share, np.full(fields, matches), np.full(fields, others))

    def rates(weight: np.ndarray, before: np.ndarray) -> np.ndarray:
        compared = weight @ (patterns != IGNORED)
        return np.divide(weight @ (patterns == AGREES), compared, out=before.copy(), where=compared > 0)

    while True:
        match = n * fit.probability(patterns)
        new = MatchWeights(match.sum() / n.sum(), rates(match, fit.matches), rates(n - match, fit.others))
        moved = max(abs(new.share - fit.share), np.abs(new.matches - fit.matches).max(), np.abs(new.others - fit.others).max())
        fit = new
        if moved < SETTLED:
            return fit


def _rules(counts: dict[tuple[int, ...], int], linked: set[tuple[int, ...]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """``(common, shared)`` sets of fields whose pairs link.

    Pairs that have exactly ``common`` in common and hold equal values in
    ``shared`` link whatever their other fields (first list), or only if all
    others differ (second list).
    """
    patterns = {}
    for p in counts:
        common = sum(1 << i for i, v in enumerate(p) if v != IGNORED)
        patterns.setdefault(common, {})[sum(1 << i for i, v in enumerate(p) if v == AGREES)] = p in linked
    whole, exact = [], []
    for common, links in patterns.items():
        covered: list[int] = []
        for shared in sorted(range(common + 1), key=int.bit_count):
            above = [link for s, link in links.items() if s & shared == shared]
            if shared & ~common == 0 and above and all(above) and not any(shared & c == c for c in covered):
                covered.append(shared)
        whole += [(common, s) for s in covered]
        exact += [(common, s) for s, link in links.items() if link and not any(s & c == c for c in covered)]
    return whole, exact


def _among(rules: list[tuple[int, int]], common: Column, shared: Column) -> Column:
    return F.array_contains(F.array(*[F.lit(c << 16 | s) for c, s in rules]), common * (1 << 16) + shared)


def _by_value(records: DataFrame, fields: Sequence[str], rules: list[tuple[int, int]]) -> DataFrame:
    """Each record once for every set of fields that a rule wants equal, with its values there."""
    sets = F.array(*[F.lit(s) for s in sorted({s for _, s in rules})])
    keyed = records.withColumn("shared", F.explode(F.filter(sets, lambda s: s.bitwiseAND(F.col("has")) == s)))
    return keyed.withColumn("values", _shared_values(fields, F.col("shared")))


def _hub_links(records: DataFrame, fields: Sequence[str], rules: list[tuple[int, int]], folder: str) -> DataFrame:
    """Links that connect the same records as all pairs under ``rules`` would.

    Records that share the values and have the same fields are all alike, but for
    their owner.  Three of them with different owners are enough: whichever two
    owners a pair has, they leave a way between the two records.
    """
    group = ["block", "shared", "values"]
    keyed = _by_value(records, fields, rules).select(*group, "has", "owner", "id")
    of_owner = keyed.groupBy(*group, "has", "owner").agg(F.min("id").alias("id"))
    place = F.row_number().over(Window.partitionBy(*group, "has").orderBy("owner"))
    hubs = of_owner.withColumn("place", place).filter("place <= 3")
    # Written first, so that the join can split a group with very many records.
    hubs = materialise_at(hubs.groupBy(*group).agg(F.collect_list(F.struct("has", "owner", "id")).alias("hubs")), f"{folder}/hubs")
    wanted = lambda h: (h.owner != F.col("owner")) & _among(rules, h.has.bitwiseAND(F.col("has")), F.col("shared"))
    # The records take little room as files and many times that once repeated, too much to broadcast.
    met = keyed.hint("merge").join(hubs, group).select(F.col("id").alias("src"), F.explode(F.filter("hubs", wanted)).alias("hub"))
    return met.select("src", F.col("hub.id").alias("dst"))


def _pair_links(records: DataFrame, fields: Sequence[str], rules: list[tuple[int, int]]) -> DataFrame:
    """Pairs that link only because some fields differ, which needs a field that speaks against a match when it agrees."""
    keyed = _by_value(records, fields, rules)
    a, b = keyed.alias("a"), keyed.alias("b")
    common = F.col("a.has").bitwiseAND(F.col("b.has"))
    same = sum((F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), 1 << i).otherwise(0) for i, f in enumerate(fields)), F.lit(0))
    group = reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("block", "shared", "values")])
    pairs = a.join(b, group & (F.col("a.owner") < F.col("b.owner")) & (same == F.col("a.shared")) & _among(rules, common, F.col("a.shared")))
    return pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def link_records(records: DataFrame, fields: Sequence[str], probability: float = 0.9) -> DataFrame:
    """One row ``(id, entity)`` per record; ``entity`` is the least id of those it is the same as.

    ``records`` has a unique ``id``, an ``owner``, a ``block`` (neither null) and ``fields``, text
    that is null where unknown.  Only records of one block and of different owners
    are compared.  Pairs that match with at least ``probability``, and
    chains of them, are one entity.
    """
    spark = records.sparkSession
    folder = run_folder(spark, "linkage")
    has = sum((F.when(F.col(f).isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(fields)), F.lit(0))
    records = materialise_at(records.select("id", "owner", "block", *fields, has.alias("has")), f"{folder}/records")
    counts = pattern_counts(records, fields)
    links = records.select(F.col("id").alias("src"), F.col("id").alias("dst")).limit(0)
    if counts:
        found = fit_match_weights(counts).probability(np.array(list(counts))) >= probability
        whole, exact = _rules(counts, {p for p, link in zip(counts, found) if link})
        if whole:
            links = links.unionByName(_hub_links(records, fields, whole, folder))
        if exact:
            links = links.unionByName(_pair_links(records, fields, exact))
    labels = connected_components(records.select(F.col("id").alias("node")), links)
    labels = materialise_at(labels.select(F.col("node").alias("id"), F.col("component").alias("entity")), f"{folder}/entities")
    discard(spark, f"{folder}/records")
    discard(spark, f"{folder}/hubs")
    return labels
