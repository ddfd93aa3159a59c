"""Groups of linked rows: candidate links inside buckets and connected components, without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comunalytics.operators.common import materialize

#: Rounds of linking to one hub per bucket before the remaining pairs are compared one by one.
HUB_ROUNDS = 3
#: The remaining pairs are compared at once when they are at most so many for each row in the buckets.
FEW_PAIRS = 4
#: Sets are compared in parts of about so many values. A set counts as ``LEAST_VALUES`` at least, which leaves 2,000 sets to a part.
PART_VALUES = 500_000
LEAST_VALUES = 250
#: Values that are counted at once when two parts are compared.
COLUMNS = 2048


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has the node ids ``a`` and ``b``. Returns ``id, root`` for every
    node that occurs in a link, where ``root`` is the smallest id of its
    component. Alternates the two star operations of Kiveris et al. (2014):
    neighbours are attached to the smallest neighbour until every component is
    a star, which takes a logarithmic number of rounds. Only minima are
    aggregated, so a node with very many links stays cheap.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least).distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())


def extend_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``roots`` (``id, root``) after more ``links`` (``a, b``), found from links between whole components."""
    placed = links
    for side in "ab":
        placed = placed.join(roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    placed = placed.select(*[F.coalesce(f"root_{side}", side).alias(side) for side in "ab"])
    merged = materialize(connected_components(placed)).withColumnsRenamed({"id": "old", "root": "new"})
    moved = roots.join(merged, F.col("root") == F.col("old"), "left").select("id", F.coalesce("new", "root").alias("root"))
    single = merged.join(roots, F.col("old") == F.col("id"), "left_anti").select(F.col("old").alias("id"), F.col("new").alias("root"))
    return moved.union(single)


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key, id``) whose key at least two ids have, written once; ``link_buckets`` starts from them."""
    members = members.where("key is not null").repartition("key")  # dealt once for both sides of the join
    keys = members.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("key")
    return materialize(members.join(keys, "key"))


def link_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                 verify_rest: Callable[[DataFrame], DataFrame] | None = None, hubs_first: int = 1) -> DataFrame:
    """Components (``id, root``) of rows that share a bucket and are linked.

    ``members`` has ``key, id``, as ``shared_buckets`` returns them: ids under one key are candidates for a link.
    ``verify`` takes pairs ``a, b`` (``a < b``) and returns those that really are linked.
    The components are those that verifying every candidate pair would give. Only as many links are looked at as
    it takes to connect them; ``links_within`` finds and counts all.

    In a bucket of many rows each one is first compared with a single hub. A pair is
    compared directly only if its rows are still in different components afterwards,
    so a large group of near copies costs a few comparisons a row, not all its pairs.

    If many pairs are left after ``hubs_first`` hubs, ``verify_rest`` compares them without listing them: it takes
    ``key, id, root`` and returns links ``a, b`` between linked rows that share a key, or between their roots (see ``deal_buckets``).
    """
    keys = members.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"))
    pairs = keys.where("n = 2 and lo < hi").select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    rows = materialize(members.join(keys.where("n > 2").select("key"), "key", "left_semi").distinct())
    roots = None
    mixed = rows.withColumn("root", F.col("id"))
    last = False
    for attempt in range(HUB_ROUNDS + 1):
        if not last:
            hubs = mixed.groupBy("key").agg(F.min_by("id", F.xxhash64("id", F.lit(attempt))).alias("hub"))
            hubs = hubs.join(mixed.select("key", F.col("id").alias("hub"), F.col("root").alias("hub_root")), ["key", "hub"])
            spokes = mixed.join(hubs, "key").where("root <> hub_root")
            more = spokes.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        else:
            other = mixed.select("key", F.col("id").alias("b"), F.col("root").alias("other"))
            more = mixed.withColumnRenamed("id", "a").join(other, "key").where("a < b and root <> other").select("a", "b")
        pairs = pairs.union(more) if attempt == 0 else more
        found = materialize(verify(pairs.distinct()).select("a", "b"))
        roots = materialize(connected_components(found) if roots is None else extend_components(roots, found))
        if last:
            break
        placed = rows.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
        sizes = placed.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same")).where("n * n > same")
        mixed = materialize(placed.join(sizes, "key"))
        # each row of a bucket still faces the rows of its bucket's other components
        left = mixed.agg(F.count("*"), F.sum((F.col("n") * F.col("n") - F.col("same")) / F.col("n") / 2)).first()
        if left[0] == 0:
            break
        mixed = mixed.select("key", "id", "root")
        few = left[1] <= FEW_PAIRS * left[0]
        if verify_rest and not few and attempt + 1 >= hubs_first:
            return materialize(extend_components(roots, materialize(verify_rest(mixed).select("a", "b").distinct())))
        last = few or attempt + 1 == HUB_ROUNDS
    return roots


def deal_buckets(rows: DataFrame, part_rows: int) -> DataFrame:
    """Deal each bucket (the rows of a ``key``) into parts of about ``part_rows`` rows, and repeat the rows for every two parts.

    Adds ``part, lo, hi``. A task for each ``key, lo, hi`` that compares part ``lo`` with part ``hi`` sees all pairs of a
    bucket, and none holds more than two parts.
    """
    parts = rows.groupBy("key").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    dealt = rows.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return dealt.select(*rows.columns, "part", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))


def _compare_parts(rows: pd.DataFrame, likeness: float) -> pd.DataFrame:
    """Compare the sets of part ``lo`` with those of part ``hi``; common values are counted by matrix products."""
    ids, part, values = rows["id"].to_numpy(), rows["part"].to_numpy(), rows["values"].to_numpy()
    lo, hi = rows["lo"].iat[0], rows["hi"].iat[0]
    first, second = np.flatnonzero(part == lo), np.flatnonzero(part == hi)
    sizes = np.array([len(v) for v in values])
    _, column, holders = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = holders > 1  # a value that only one set has is in no intersection
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], np.repeat(np.arange(len(rows)), sizes)[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common, width = np.zeros((len(first), len(second)), np.float32), min(COLUMNS, int(shared.sum()))
    for at in range(0, int(shared.sum()), COLUMNS):
        some = slice(*np.searchsorted(column, [at, at + COLUMNS]))
        has = np.zeros((len(rows), width), np.float32)
        has[owner[some], column[some] - at] = 1
        common += has[first] @ has[second].T
    linked = common / (sizes[first][:, None] + sizes[second] - common.astype(float)) >= likeness
    if lo == hi:
        np.fill_diagonal(linked, False)

    # the sets that can be reached from one another get the same root
    root, other_root = np.full(len(first), -1), np.full(len(second), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        front = np.array([start]) if root[start] < 0 else np.array([], int)
        while len(front):
            root[front] = start
            reached = np.flatnonzero(linked[front].any(axis=0) & (other_root < 0))
            other_root[reached] = start
            front = np.flatnonzero(linked[:, reached].any(axis=1) & (root < 0))
    a, b = np.flatnonzero(root >= 0), np.flatnonzero(other_root >= 0)
    counted_before = np.zeros(len(b), int)
    return pd.DataFrame({
        "id": np.concatenate([ids[first[a]], ids[second[b]]]),
        "root": ids[first[np.concatenate([root[a], other_root[b]])]],
        "n_links": np.concatenate([linked.sum(axis=1)[a], counted_before if lo == hi else linked.sum(axis=0)[b]])})


def links_within(sets: DataFrame, likeness: float) -> DataFrame:
    """Compare every two sets of a group and count those whose Jaccard similarity is ``likeness`` or more.

    ``sets`` has ``root`` (the group), a unique ``id`` and ``values``, an array of distinct numbers. Returns
    ``id, root, n_links``, in one or more rows for each set that has a link: its links are the sum of
    ``n_links``, and the rows taken as edges connect exactly the sets that links connect. A large group is
    dealt into parts, and each task compares two of them, so that neither a task nor the result grows with the pairs.
    """
    weight = F.greatest(F.size("values"), F.lit(LEAST_VALUES))
    groups = sets.groupBy("root").agg(F.count("*").alias("n"), F.ceil(F.sum(weight) / PART_VALUES).alias("parts")).where("n > 1")
    dealt = sets.join(groups, "root").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select("root", "id", "values", "part", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
    return materialize(dealt.groupBy("root", "lo", "hi").applyInPandas(
        lambda rows: _compare_parts(rows, likeness), "id long, root long, n_links long"))
