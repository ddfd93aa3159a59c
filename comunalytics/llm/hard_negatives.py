"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are exact integer inner products. They are computed in a residue number system: the component
matrices are taken modulo several small primes, multiplied in single precision, where every sum stays
exact, and the signed scores are put together again by the Chinese remainder theorem.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.operators.common import materialize

#: Whole numbers up to this are exact in single precision.
EXACT = 2**24
#: Components multiplied at once; more of them would need smaller primes.
SLICE = 1024
#: Anchor vectors sent to all tasks at once, in bytes. More anchors take more passes over the rows.
ANCHOR_BYTES = 16 * 2**20
#: Rows and anchors whose scores are held at once.
BLOCK = 1024
#: Stands for the score of a positive that an anchor does not have.
MISSING = np.iinfo(np.int64).min
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

#: Ids, labels and split vectors of some rows.
Block = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


class Residues(NamedTuple):
    """Primes whose product exceeds twice the range of scores, and the number type that holds scores."""

    primes: list[int]
    dtype: type

    @classmethod
    def for_scores(cls, largest: float, components: int) -> Residues:
        if largest >= 2**62:
            raise ValueError("scores do not fit into a long")
        half = int((EXACT // max(2, min(components, SLICE))) ** 0.5)
        candidate, primes, product = 2 * half + 1, [], 1
        while product <= 4 * largest:
            if all(candidate % k for k in range(3, int(candidate**0.5) + 1, 2)):
                primes.append(candidate)
                product *= candidate
            candidate -= 2
        return cls(primes, np.float32 if product < EXACT else np.int64)

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Components modulo each prime, between minus and plus half of it."""
        return [_centred(np.fmod(vectors, p), p).astype(np.float32) for p in self.primes]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Exact inner products of the rows of two split matrices."""
        digits: list[np.ndarray] = []
        for k, p in enumerate(self.primes):
            rest = np.zeros((len(left[k]), len(right[k])), np.float32)
            for at in range(0, left[k].shape[1], SLICE):
                rest = _centred(rest + _centred(left[k][:, at:at + SLICE] @ right[k][:, at:at + SLICE].T, p), p)
            for digit, q in zip(digits, self.primes):
                inverse = pow(q, -1, p)
                rest = _centred((rest - digit) * np.float32(inverse - p if inverse > p // 2 else inverse), p)
            digits.append(rest)
        total = digits[-1].astype(self.dtype)
        for digit, q in zip(digits[-2::-1], self.primes[-2::-1]):
            total = total * self.dtype(q) + digit.astype(self.dtype)
        return total


def _centred(values: np.ndarray, p: int) -> np.ndarray:
    """Whole numbers modulo an odd ``p``, between minus and plus half of it."""
    return values - values.dtype.type(p) * np.rint(values / values.dtype.type(p))


class Best:
    """The ``k`` best (score, id) of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, k: int) -> None:
        self.ids, self.scores, self.filled = np.zeros((slots, k), np.int64), np.zeros((slots, k), np.int64), np.zeros(slots, np.int64)

    def floor(self) -> tuple[np.ndarray, np.ndarray]:
        """For each slot the score that a later row must exceed, where the slot is full."""
        return self.scores[:, -1], self.filled == self.ids.shape[1]

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched, k = np.unique(slots), self.ids.shape[1]
        old_slot, old_rank = np.nonzero(np.arange(k) < self.filled[touched][:, None])
        old = touched[old_slot]
        slots = np.concatenate([old, slots])
        scores = np.concatenate([self.scores[old, old_rank], scores.astype(np.int64)])
        ids = np.concatenate([self.ids[old, old_rank], ids])
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        first = np.searchsorted(slots, slots)
        rank = np.arange(len(slots)) - first
        keep = rank < k
        self.scores[slots[keep], rank[keep]], self.ids[slots[keep], rank[keep]] = scores[order][keep], ids[order][keep]
        self.filled[touched] = np.minimum(k, np.searchsorted(slots, touched, "right") - np.searchsorted(slots, touched))


class Anchors(NamedTuple):
    """A bounded number of anchors with their label and split vector, and the score of each positive once known."""

    ids: np.ndarray
    labels: np.ndarray
    parts: list[np.ndarray]
    positives: np.ndarray | None = None

    def some(self, which) -> Anchors:
        return Anchors(self.ids[which], self.labels[which], [p[which] for p in self.parts], None if self.positives is None else self.positives[which])


def _blocks(batches: Iterator[pa.RecordBatch], residues: Residues, scale: int) -> Iterator[Block]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part["id"].to_numpy(), part["label"].to_numpy(), residues.split(whole_numbers(vectors, scale))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    return np.floor(vectors.astype(np.float64) * scale)


def best_positives(blocks: Iterator[Block], anchors: Anchors, residues: Residues, count: int) -> Best:
    """The highest-scoring other rows of each anchor's own label. Rows come by ascending id."""
    best = Best(len(anchors.ids), count)
    for ids, labels, parts in blocks:
        for label in np.intersect1d(labels, anchors.labels):
            rows, own = np.flatnonzero(labels == label), np.flatnonzero(anchors.labels == label)
            for at in range(0, len(own), BLOCK):
                slots = own[at:at + BLOCK]
                some = anchors.some(slots)
                scores = residues.scores(some.parts, [p[rows] for p in parts])
                least, full = best.floor()
                better = (some.ids[:, None] != ids[rows]) & (~full[slots][:, None] | (scores > least[slots][:, None]))
                a, r = np.nonzero(better)
                best.add(slots[a], scores[a, r], ids[rows][r])
    return best


def best_negatives(blocks: Iterator[Block], anchors: Anchors, residues: Residues, count: int, window: tuple[int, int]) -> Best:
    """For each anchor and positive the highest-scoring rows of other labels within the window. Rows come by ascending id."""
    width = anchors.positives.shape[1]
    best = Best(anchors.positives.size, count)
    share, whole = window
    known = anchors.positives != MISSING
    lowest = np.where(known, -(-share * np.where(known, anchors.positives, 0) // whole), 1)
    highest = np.where(known, anchors.positives, 0)
    for ids, labels, parts in blocks:
        for at in range(0, len(anchors.ids), BLOCK):
            some = anchors.some(slice(at, at + BLOCK))
            scores = residues.scores(some.parts, parts)
            other = some.labels[:, None] != labels
            for j in range(width):
                slots = np.arange(at, at + len(some.ids)) * width + j
                least, full = best.floor()
                low = np.maximum(lowest[at:at + BLOCK, j], np.where(full[slots], least[slots] + 1, MISSING))
                a, r = np.nonzero(other & (scores >= low[:, None]) & (scores <= highest[at:at + BLOCK, j][:, None]))
                best.add(slots[a], scores[a, r], ids[r])
    return best


def _rows(best: Best, **columns: np.ndarray) -> pa.RecordBatch:
    """What one task found: ``columns`` of the slot, and ``id`` and ``score``."""
    slot, rank = np.nonzero(np.arange(best.ids.shape[1]) < best.filled[:, None])
    return pa.RecordBatch.from_pydict({**{c: v[slot] for c, v in columns.items()}, "id": best.ids[slot, rank], "score": best.scores[slot, rank]})


def _first(found: DataFrame, slot: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each slot over all tasks, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy(*slot).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _prepared(vectors: DataFrame, anchor: Column, vec_id: str, vector: str, label: str) -> DataFrame:
    """``id, label, vector, anchor`` of the rows that take part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                       F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))


def _mine(rows: DataFrame, some: DataFrame, residues: Residues, positives: int, negatives: int, window: tuple[int, int], scale: int) -> DataFrame:
    """All results of a bounded number of anchors, whose vectors go to every task."""
    context = rows.sparkSession.sparkContext
    picked = some.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).orderBy("id").select("id", "v.*").toArrow()
    vectors = picked["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(picked.num_rows, -1)
    anchors = Anchors(picked["id"].to_numpy(), picked["label"].to_numpy(), residues.split(whole_numbers(vectors, scale)))
    shared = context.broadcast(anchors)

    def find_positives(batches):
        yield _rows(best_positives(_blocks(batches, residues, scale), shared.value, residues, positives), slot=np.arange(len(shared.value.ids)))

    found = _first(rows.mapInArrow(find_positives, "slot long, id long, score long"), ["slot"], positives).toArrow()
    slot, rank = found["slot"].to_numpy(), found["rank"].to_numpy() - 1
    ids, scores = np.zeros((len(anchors.ids), positives), np.int64), np.full((len(anchors.ids), positives), MISSING)
    ids[slot, rank], scores[slot, rank] = found["id"].to_numpy(), found["score"].to_numpy()
    known = context.broadcast((anchors._replace(positives=scores), ids))

    def find_negatives(batches):
        given, positive_ids = known.value
        best = best_negatives(_blocks(batches, residues, scale), given, residues, negatives, window)
        yield _rows(best, anchor_id=np.repeat(given.ids, positives), positive_id=positive_ids.ravel(), positive_score=given.positives.ravel())

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    return materialize(_first(rows.mapInArrow(find_negatives, schema), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high as the positive.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product with the anchor. Higher scores
    come first, equal ones by smaller id. An anchor's positives are its first other rows of the same
    label. A negative's score lies between ``window[0] / window[1]`` of the positive's and the positive's own.

    ``anchor`` is a condition on the input. Rows with a null id or label, a null vector, or a null or non-finite
    component take no part. Shorter vectors count as ending in zeros; ids are taken to be
    unique. Scores beyond 62 bits raise an error. Other columns are ignored; no rows or no anchors give no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ``rank`` from 1. All
    rows are compared with all anchors. A bounded number of anchors goes to the tasks at a time, and a
    task returns its best rows only, so memory does not depend on the size of the table.
    """
    rows = materialize(_prepared(vectors, anchor, vec_id, vector, label))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, 2))
    width, largest, n_anchors = rows.agg(F.max(F.size("vector")), F.max(norm), F.count_if("anchor")).first()
    if not n_anchors or not width:
        return vectors.sparkSession.createDataFrame([], RESULT)
    residues = Residues.for_scores(largest, width)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    # few large tasks, since each returns its best rows for every anchor
    ordered = rows.coalesce(4 * vectors.sparkSession.sparkContext.defaultParallelism).sortWithinPartitions("id").select("id", "label", "vector")
    passes = -(-n_anchors * width * 8 // ANCHOR_BYTES)
    turn = F.pmod(F.xxhash64("id"), F.lit(passes))
    mined = [_mine(ordered, rows.where(F.col("anchor") & (turn == k)), residues, positives, negatives, window, scale) for k in range(passes)]
    return reduce(DataFrame.union, mined)
