"""Mixing of sources: documents are sampled so that each source reaches a target number of words.

The sample is balanced by the cube method (Deville and Tillé, 2004): the vector of inclusion
probabilities moves inside the unit cube along directions that change neither the expected number of documents nor
the expected number of words, until nearly every document is decided. Blocks of documents are
decided side by side; the one or two that stay open in each meet again in the next round.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comunalytics.llm.common import free_names, table, words
from comunalytics.operators.common import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: A source gives at most so many times its words, a document at most so many copies.
MAX_REPEATS = 2
#: Documents decided together in one task.
BLOCK = 4000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """Target of each source from ``source, source_size``; null sorts last.

    The total is shared by weight. A source that would exceed ``most`` times its size stops
    there, and the excess is shared among the others by weight, until none exceeds. Sources reach that
    bound in the order of size over weight, so one running sum over the sources finds the final share.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)))
    weighted = weighted.withColumn("bound", F.lit(float(most)) * F.col("source_size"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    weighted = weighted.withColumn("level", level).withColumn("open", F.col("bound") > F.col("level") * F.col("weight"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("bound") / F.col("weight"), "level"))).over(everything)["level"]
    return weighted.withColumn("target", F.least("bound", F.coalesce(final * F.col("weight"), F.col("bound")))).select("source", "source_size", "n_source", "target")


def cube_flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chances`` to 0 or 1, all but two at most, keeping their sum and their sum weighted by ``sizes``."""
    p = chances.astype(float).tolist()
    size = (sizes / max(1.0, float(sizes.max(initial=0)))).tolist()
    shuffled = rng.permutation(len(p))
    # the shortest documents come last, so that those left open matter least
    waiting = [int(i) for i in shuffled[np.argsort(sizes[shuffled], kind="stable")] if 0 < p[i] < 1]
    luck = iter(rng.random(len(waiting) + 1).tolist())
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            return np.array(p)
        a, b, c = active
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])  # orthogonal to (1, 1, 1) and to the sizes
        if not any(abs(u) > 1e-12 for u in step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in zip(active, step) if u)
        down = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in zip(active, step) if u)
        move = up if next(luck) * (up + down) < down else -down
        for i, u in zip(active, step):
            p[i] += move * u
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        active = [i for i in active if 0 < p[i] < 1]


def _decide(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("unit", ignore_index=True)
    rng = np.random.default_rng(zlib.crc32(group["unit"].to_numpy().tobytes()))
    p = cube_flight(group["chance"].to_numpy(), group["size"].to_numpy(), rng)
    if group["final"].iloc[0]:
        p = np.where((p > 0) & (p < 1), rng.random(len(p)) < p, p).astype(float)
    return group.assign(chance=p)


def copies_to_take(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **targets) -> DataFrame:
    """How often the mix takes each document: ``unit, doc_id, size, source_size, target, copies``, one row per input row.

    ``size`` is the number of words (0 for null and blank texts), ``target`` the words
    wanted from the document's source. Each document is taken the whole part of ``target / source_size`` times, and
    once more with the rest as its chance. ``unit`` is a hash of id, text and source; rows equal in all three are taken or
    left together. The result depends only on the rows. ``targets`` go to ``source_targets``.
    """
    rows = materialize(documents.select(
        F.xxhash64(F.col(doc_id), F.col(text), F.col(source)).alias("unit"), F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"), F.size(words(F.col(text))).cast("long").alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_source"))
    sources = materialize(source_targets(sizes, **targets).withColumn("source_no", F.xxhash64("source")).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    units = rows.groupBy("unit", "source").agg(F.sum("size").alias("size")).join(
        sources, rows["source"].eqNullSafe(sources["source"])).select(
        "unit", "source_no", F.col("size").cast("double").alias("size"), (F.col("rate") - F.floor("rate")).alias("chance"),
        F.pmod("unit", F.ceil(F.col("n_source") / BLOCK)).alias("block"))
    blocks = math.ceil((sources.agg(F.max("n_source")).first()[0] or 0) / BLOCK)
    decided, schema = None, "unit long, source_no long, size double, chance double, block long, final boolean"
    while True:
        now = units.withColumn("final", F.lit(blocks <= 1))
        now = materialize(now.groupBy("source_no", "block").applyInPandas(_decide, schema).drop("final"))
        done = now.where("chance in (0, 1)").select("unit", "chance")
        decided = done if decided is None else decided.union(done)
        if blocks <= 1:
            break
        units = now.where("chance not in (0, 1)").withColumn("block", F.floor(F.col("block") / (BLOCK // 2)))
        blocks = math.ceil(blocks / (BLOCK // 2))
    return rows.join(decided, "unit").join(sources, rows["source"].eqNullSafe(sources["source"])).select(
        "unit", "doc_id", "size", "source_size", "target", (F.floor("rate") + F.col("chance")).cast("long").alias("copies"))


def mix_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **targets) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is taken, with the same columns."""
    unit, times = free_names(documents, "mix_unit", "mix_times")
    copies = copies_to_take(documents, doc_id, text, source, **targets).where("copies > 0").select(
        F.col("unit").alias(unit), F.col("copies").alias(times)).distinct()
    taken = documents.join(copies, F.xxhash64(documents[doc_id], documents[text], documents[source]) == copies[unit])
    return taken.withColumn(unit, F.explode_outer(F.sequence(F.lit(1), F.col(times)))).select(*[documents[c] for c in documents.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    taken = copies_to_take(table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
