"""Fingerprints from spot signatures: chains of content words that follow a common word.

After Theobald, Siddharth and Paepcke (2008): common words are spread evenly over prose and rare in menus and
lists, so the chains behind them characterise the text itself. A fingerprint is the set of a text's chains; two texts
are as alike as their sets' Jaccard similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comunalytics.llm.common import SPACE, bind
from comunalytics.llm.components import link_buckets, links_within
from comunalytics.operators.common import materialize

#: Anchors: the commonest function words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "er", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "ce", "dans", "de", "du", "elle", "en", "est", "et", "la", "le", "les", "pas", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)
#: Content words in a chain.
CHAIN = 2
#: Least likeness of near-duplicates.
SIMILARITY = 0.8


def _any_of(words: tuple[str, ...]) -> str:
    """A pattern that matches one of ``words`` before a space, grouped by first letter so that most texts fail at once."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        by_letter.setdefault(word[0], []).append(word[1:])
    choices = "|".join(f"{letter}(?:{'|'.join(rest)})(?= )" for letter, rest in by_letter.items())
    return f"(?=[{''.join(by_letter)}][^ ]{{0,{max(map(len, words)) - 1}}} )(?:{choices})"


def spot_signatures(text: Column) -> Column:
    """The signatures of a whole text: sorted distinct 64-bit hashes of its chains.

    A chain reaches from the word after an anchor to the ``CHAIN``-th content word. A text without a
    chain, for want of anchors or words, has one signature of all its words; null, empty and blank texts have none.
    """
    anchor = _any_of(ANCHORS)
    pattern = f"(?<= ){anchor}(?=((?:(?: {anchor})*+ [^ ]++){{{CHAIN}}}+) )"
    spaced = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SPACE, " "), F.lit(" ")), F.lit(" "))

    def signed(line: Column) -> Column:
        alone = F.when(F.length(line) > 2, F.array(line)).otherwise(F.array().cast("array<string>"))
        return bind(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)), lambda found: F.when(F.size(found) > 0, found).otherwise(alone))

    return F.sort_array(F.array_distinct(F.transform(bind(spaced, signed), lambda c: F.xxhash64(c))))


def fingerprint(signatures: Column) -> Column:
    """The signatures as one string, 16 hexadecimal digits each. Equal texts have equal fingerprints."""
    return F.array_join(F.transform(signatures, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 1 for two empty ones.

    Sets whose lengths alone rule out ``least`` are not compared and give 0.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(longer == 0, 1.0).when(shorter < least * longer, 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose signature sets have a likeness of ``SIMILARITY`` or more.

    Returns one row per input row: ``doc_id, class_id`` (the smallest id of its group) and ``n_links`` (number of
    other signature sets that are alike). Sets are partitioned by length, each partition reaching from one length to that
    over ``SIMILARITY``, so that a set can only match its own partition and the next. Within these, two sets that are alike
    share one of their first signatures, and only those that do are compared.
    """
    rows = materialize(documents.select(F.col(doc_id).cast("long").alias("doc_id"), spot_signatures(F.col(text)).alias("spots"))
                       .withColumn("set_id", F.xxhash64("spots")))
    sets = materialize(rows.groupBy("set_id").agg(F.first("spots").alias("spots")))
    size = F.size("spots")
    first = F.slice("spots", 1, F.greatest(F.lit(1), size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1))
    part = F.floor(F.log(size.cast("double")) / F.lit(-math.log(SIMILARITY)) + 1e-9)
    parts = sets.where(size > 0).select("set_id", F.explode_outer(F.array(part, part + 1)).alias("part"), first.alias("first"))
    buckets = parts.select("set_id", "part", F.explode_outer("first").alias("spot")).select(F.xxhash64("part", "spot").alias("key"), F.col("set_id").alias("id"))

    def verified(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("spots").alias(f"spots_{side}")), side)
        return pairs.where(likeness(F.col("spots_a"), F.col("spots_b"), SIMILARITY) >= SIMILARITY)

    groups = link_buckets(buckets, verified)
    links = links_within(groups.join(sets.select(F.col("set_id").alias("id"), F.col("spots").alias("values")), "id"), SIMILARITY)
    counted = links.groupBy(F.col("id").alias("set_id")).agg(F.sum("n_links").alias("n_links"))
    placed = rows.select("doc_id", "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").join(counted, "set_id", "left")
    placed = placed.select("doc_id", F.coalesce("root", "set_id").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return placed.join(placed.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root").select("doc_id", "class_id", "n_links")
