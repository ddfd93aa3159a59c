"""Substring deduplication: passages that an earlier document already has are removed, and their places recorded.

Texts are cut into short units at places that the words around them decide, so that equal passages are cut alike wherever they
start. Digests of the units are grouped over the corpus; the earliest occurrence of each stays. Single units repeat by
chance, so only runs of repeated units of some length are removed.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm.common import table
from comunalytics.operators.common import materialize

#: Words that a run of repeated units needs to be removed.
MIN_WORDS = 25
#: Of so many words in a row, one at least ends a unit. Two texts that share ``n`` words have ``n - 2 * REACH`` or more of them in
#: equal units: 26 of a passage of fifty.
REACH = 12
WORD = re.compile(r"\S+", re.ASCII)


def _ends(words: list[bytes]) -> list[int]:
    """The number of words before each cut: in every window of ``REACH`` words the last one of least rank ends a unit.

    The rank is a hash of the word and the one before it; words that close a sentence come first.
    """
    if len(words) < REACH:
        return [len(words)]
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    rank = hashes * np.uint64(0x9E3779B97F4A7C15)
    rank[1:] ^= hashes[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    inside = np.fromiter((w[-1] not in b".!?" for w in words), np.uint64, len(words))
    rank = rank >> np.uint64(1) | inside << np.uint64(63)
    windows = np.lib.stride_tricks.sliding_window_view(rank, REACH)
    ends = np.unique(np.arange(REACH, len(words) + 1) - windows[:, ::-1].argmin(axis=1)).tolist()
    return ends if ends[-1] == len(words) else [*ends, len(words)]


def units(text: str) -> list[tuple[int, int, int, int]]:
    """The units of ``text``: start, end, number of words and digest of the lower-case words."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return []
    starts = [0, *[m.start() for m in WORD.finditer(text)][1:], len(text)]
    out, at = [], 0
    for end in _ends(words):
        digest = hashlib.blake2b(b" ".join(words[at:end]), digest_size=8).digest()
        out.append((starts[at], starts[end], end - at, int.from_bytes(digest, "little", signed=True)))
        at = end
    return out


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for at in range(0, len(pdf), 500):
            part = pdf.iloc[at:at + 500]
            rows = [(row, doc_id, k, u[3]) for row, doc_id, text in zip(part["row"], part["doc_id"], part["text"])
                    for k, u in enumerate(units(text or ""))]
            yield pd.DataFrame(rows, columns=["row", "doc_id", "unit_no", "digest"])


def repeated_runs(text: str, repeated: set[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Spans of ``text`` made of repeated units only, with ``min_words`` words or more."""
    spans, start, end, n = [], 0, 0, 0
    for k, (a, b, words, _) in enumerate([*units(text), (len(text), len(text), 1, 0)]):
        if k in repeated:
            start, end, n = (start, b, n + words) if n else (a, b, words)
        else:
            if n >= min_words:
                spans.append((start, end))
            n = 0
    return spans


def _cut(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, removed = [], []
            for text, repeated in zip(pdf["text"], pdf["repeated"]):
                spans = repeated_runs(text, set(repeated), min_words) if text and repeated is not None else []
                at, kept = 0, []
                for a, b in spans:
                    kept.append(text[at:a])
                    at = b
                texts.append("".join([*kept, text[at:]]) if spans else text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "text": texts, "removed": removed})
    return run


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages that occur in a document with a smaller id, or earlier in the same one.

    Returns one row per input row: ``doc_id``, ``text`` without the repeated passages, and ``removed``, their spans in the
    original text (``start`` and ``end`` in code points). Words are compared without case and white space. Runs of fewer
    than ``min_words`` repeated words stay. Null and empty texts come out as they are. Rows
    equal in id and text are one document and come out alike.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    found = materialize(rows.mapInPandas(_digests, "row long, doc_id long, unit_no int, digest long"))
    place = F.struct("doc_id", "row", "unit_no")
    # written, so that the join below has two sides of its own and a very common unit can be split over tasks
    first = materialize(found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = found.join(first, "digest").where(place != F.col("first"))
    repeated = later.groupBy("row").agg(F.collect_set("unit_no").alias("repeated"))
    return rows.join(repeated, "row", "left").select("doc_id", "text", "repeated").mapInPandas(
        _cut(min_words), "doc_id long, text string, removed array<struct<start: int, end: int>>")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(table(spark, data_dir, "documents"))
