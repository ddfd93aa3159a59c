"""Near-duplicate documents: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates share a band of MinHash values. Each candidate pair is then compared value by value, as in
Bayesian locality-sensitive hashing (Satuluri and Parthasarathy, 2012): it is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance. The remaining pairs form groups, and
in each group the shingle sets of all texts are compared with each other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm.common import table
from comunalytics.llm.components import connected_components, deal_buckets, link_buckets, links_within, shared_buckets
from comunalytics.operators.common import materialize

THRESHOLD = 0.8
SHINGLE = 5
#: MinHash values per text, and how many in a row make a band. At the threshold a pair shares a band with probability 0.9998.
HASHES = 64
BAND = 4
#: Values compared before the posterior is looked at again.
STEP = 8
#: A pair is dropped when its chance to reach the threshold is below this.
TOLERANCE = 1e-4
#: Texts of a large bucket are compared in parts of about so many.
PART_ROWS = 4000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words between ASCII white space, as UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def shingles(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit value for each run of ``SHINGLE`` word hashes; a shorter text is a single run."""
    n = max(1, len(hashes) - SHINGLE + 1) if len(hashes) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(hashes))):
        out = (out ^ hashes[k:k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def minhash(values: np.ndarray) -> np.ndarray:
    """``HASHES`` minima of the shingle values under different multiplications."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 2048):
        np.minimum(least, np.multiply.outer(_FACTORS, values[at:at + 2048]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        digests, signatures = [], []
        for text in pdf["text"]:
            words = text_words(text)
            digests.append(int.from_bytes(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), "little", signed=True))
            hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
            signatures.append(minhash(shingles(hashes)).tobytes() if words else None)
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "written": pdf["written"], "text_id": digests, "signature": signatures})


def least_matches() -> list[int]:
    """For each number of compared values, the matches below which a pair is hopeless.

    With a uniform prior on the similarity ``s`` and ``m`` of ``n`` values equal, the posterior is
    proportional to ``s^m (1-s)^(n-m)``; it is summed over a fine grid.
    """
    s = (np.arange(2000) + 0.5) / 2000
    out = []
    for n in range(HASHES + 1):
        m = 0
        while m <= n:
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            p = np.exp(log - log.max())
            if p[s >= THRESHOLD].sum() / p.sum() >= TOLERANCE:
                break
            m += 1
        out.append(m)
    return out


def _likely(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Numbers of the rows in which the signatures ``a`` and ``b`` may belong to texts that reach the threshold."""
    alive, matches = np.arange(len(b)), np.zeros(len(b), int)
    for n in range(STEP, HASHES + 1, STEP):
        matches[alive] += (a[alive, n - STEP:n] == b[alive, n - STEP:n]).sum(axis=1)
        alive = alive[matches[alive] >= needed[n]]
        if not len(alive):
            break
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, HASHES)


def _prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    needed = least_matches()
    for pdf in batches:
        yield pdf.iloc[_likely(_signatures(pdf["signature_a"]), _signatures(pdf["signature_b"]), needed)][["a", "b"]]


def _link_roots(needed: list[int]):
    """Compare the rows of part ``lo`` with those of part ``hi`` that have another root; returns each two linked roots once."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part, roots, signatures = rows["part"].to_numpy(), rows["root"].to_numpy(), _signatures(rows["signature"])
        second = np.flatnonzero(part == rows["hi"].iat[0])
        linked = set()
        for k in np.flatnonzero(part == rows["lo"].iat[0]):
            others = second[roots[second] != roots[k]]
            found = others[_likely(np.broadcast_to(signatures[k], (len(others), HASHES)), signatures[others], needed)]
            linked.update((min(roots[k], r), max(roots[k], r)) for r in np.unique(roots[found]))
        return pd.DataFrame(sorted(linked), columns=["a", "b"], dtype=np.int64)
    return run


def jaccard(a: str | None, b: str | None) -> float:
    """Exact Jaccard similarity of the shingle sets of two texts; 1 for two texts without words."""
    sets = []
    for text in (a, b):
        words = text_words(text)
        width = min(SHINGLE, len(words))
        sets.append(set(zip(*[words[k:] for k in range(width)])) if words else set())
    union = len(sets[0] | sets[1])
    return len(sets[0] & sets[1]) / union if union else 1.0


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        words = [np.array(text_words(text), object) for text in pdf["text"]]
        sets = [np.unique(shingles(pd.util.hash_array(w, categorize=False))).view(np.int64) for w in words]
        yield pd.DataFrame({"root": pdf["root"], "id": pdf["id"], "values": sets})


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents with equal or nearly equal texts.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id of its group, its own if it has no
    partner), ``copy_of`` (the smallest id with the same words), ``n_links`` (number of other texts that are nearly equal
    to this one) and ``keep`` (true for one row of each group). Texts that are equal but for case and white space are
    copies; among them only one takes part in the comparison and counts. Null, empty and blank texts are copies of each other;
    texts of fewer than five words match only their copies. Rows with a null id form groups of their texts too.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("written"))
    signed = materialize(rows.mapInPandas(_sign, "doc_id long, written long, text_id long, signature binary"))
    # the row from which the text is read again: ids may be null or repeat with another text
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "written")).alias("first")
    texts = materialize(signed.groupBy("text_id").agg(first, F.first("signature").alias("signature")).select(
        "text_id", F.col("first.doc_id").alias("copy_of"), "first.written", "signature"))
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 4 * BAND * k + 1, 4 * BAND)) for k in range(HASHES // BAND)])
    buckets = texts.where("signature is not null").select(F.explode(bands).alias("key"), F.col("text_id").alias("id"))

    def likely(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("text_id").alias(side), F.col("signature").alias(f"signature_{side}")), side)
        return pairs.mapInPandas(_prune, "a long, b long")

    def likely_rest(mixed: DataFrame) -> DataFrame:
        signed_rows = mixed.join(texts.select(F.col("text_id").alias("id"), "signature"), "id")
        return deal_buckets(signed_rows, PART_ROWS).groupBy("key", "lo", "hi").applyInPandas(_link_roots(least_matches()), "a long, b long")

    grouped = link_buckets(shared_buckets(buckets), likely, likely_rest).join(texts.withColumnRenamed("text_id", "id"), "id").select(
        "id", "root", "copy_of", F.col("written").alias("as_written"))
    found = rows.join(grouped, F.col("doc_id").eqNullSafe(F.col("copy_of")) & (F.col("written") == F.col("as_written")))
    sets = found.select("root", "id", "text").dropDuplicates(["id"]).mapInPandas(_shingle_sets, "root long, id long, values array<long>")
    links = links_within(materialize(sets), THRESHOLD)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy(F.col("id").alias("text_id")).agg(F.sum("n_links").alias("n_links"))
    placed = texts.select("text_id", "copy_of").join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").join(
        counted, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    first = placed.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    placed = placed.join(first, "root").select("text_id", "copy_of", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("doc_id", "text_id").join(placed, "text_id").select(
        "doc_id", "class_id", "copy_of", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("keep"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
