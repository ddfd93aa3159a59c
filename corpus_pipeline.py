"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and is written as Parquet before the next one reads it:
low-quality documents go, repeated lines go, of near-duplicate documents one stays, the sources are mixed to their
target weights, and the mix is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm import fuzzy_lines, mixing, ngram_join, packing, quality
from comunalytics.llm.common import table
from comunalytics.operators.common import materialize


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, since ids may be null or repeat; written, so that every later read sees the same keys."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    keyed = _with_row_key(docs)
    kept = quality.judge_documents(keyed, doc_id="_row").where("kept").select(F.col("doc_id").alias("_row"))
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those of which nothing is left go."""
    reduced = fuzzy_lines.deduplicate_lines(docs).where("n_removed < n_lines or n_lines = 0")
    return reduced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id; null ids come last."""
    keyed = _with_row_key(docs)
    groups = ngram_join.near_duplicates(keyed, doc_id="_row").select(F.col("doc_id").alias("_row"), "class_id")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row"))
    kept = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("class_id").agg(first.alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the mixed documents in their training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("n-gram jaccard join", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
