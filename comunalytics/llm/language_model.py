"""Language-model scores: a log-bilinear neural model learned from the corpus by noise-contrastive estimation.

The model predicts a symbol from the two before it (Mnih and Hinton, 2007; Mnih and Teh, 2012). Frequent words are symbols of
their own; the others share one symbol for each frequent word ending, and within it a word's share of the count decides. So the
output layer stays small, its probabilities are normalised by one matrix product, and every word
of the corpus still counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm.common import table
from comunalytics.operators.common import materialize

#: Words and word endings with a symbol of their own; three more stand for all other words, the end and the start of a text.
WORDS, ENDINGS = 384, 125
OTHER, END, START = WORDS + ENDINGS, WORDS + ENDINGS + 1, WORDS + ENDINGS + 2
#: Commonest words whose counts every task holds (some ten megabytes); the counts of the others are joined.
KNOWN = 100_000
SIZE = 32
#: Texts in a minibatch share their noise samples.
BATCH, NOISE = 2048, 64
#: Added to each count.
SMOOTH = 0.1


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with the letters A to Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    give = lambda: pd.DataFrame({"token": [*counts], "n": [*counts.values()]})
    for pdf in batches:
        for text in pdf["text"]:
            counts.update(tokens(text))
            if len(counts) > 500_000:
                yield give()
                counts.clear()
    yield give()


class Vocabulary:
    """Symbols of words, and the counts of the commonest ones."""

    def __init__(self, common: list[tuple[bytes, int]], endings: list[bytes], n_texts: int):
        self.symbol_of_ending = {e: WORDS + k for k, e in enumerate(endings)}
        self.place = {w: k for k, (w, _) in enumerate(common)}
        self.symbols = np.array([k if k < WORDS else self.rare_symbol(w) for k, (w, _) in enumerate(common)] + [END], np.int32)
        self.counts = np.array([n for _, n in common] + [n_texts], np.int64)

    def rare_symbol(self, word: bytes) -> int:
        return self.symbol_of_ending.get(word[-2:], OTHER)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word and of the end, and its place among the common words (-1: not there; the end's is the last)."""
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        symbols = self.symbols[places]
        for k in np.flatnonzero(places < 0):
            symbols[k] = self.rare_symbol(words[k])
        return np.append(symbols, END), np.append(places, len(self.counts) - 1)


def contexts(symbols: np.ndarray) -> np.ndarray:
    """The two symbols before each one."""
    padded = np.concatenate([[START, START], symbols])
    return np.stack([padded[1:-1], padded[:-2]], 1)


def initial_weights(noise: np.ndarray) -> np.ndarray:
    """All parameters in one vector: context vectors for both places, target vectors, target biases. They start from word frequencies."""
    return np.concatenate([np.random.default_rng(5).normal(0, 0.1, 3 * (START + 1) * SIZE), np.log(noise)]).astype(np.float32)


def _parts(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = (START + 1) * SIZE
    return weights[:2 * n].reshape(2, START + 1, SIZE), weights[2 * n:3 * n].reshape(START + 1, SIZE), weights[3 * n:]


def learn(weights: np.ndarray, symbols: np.ndarray, before: np.ndarray, noise: np.ndarray, squares: np.ndarray, rng: np.random.Generator, rate: float = 0.15) -> None:
    """One pass of noise-contrastive estimation over the given symbols, in place.

    For each symbol the model tells it from ``NOISE`` samples of the ``noise`` distribution. Steps are scaled by the
    root of the summed squared gradients (``squares``).
    """
    log_noise = np.log(NOISE * np.maximum(noise, 1e-12)).astype(np.float32)
    order = rng.permutation(len(symbols))
    for at in range(0, len(order), BATCH):
        some = order[at:at + BATCH]
        y, c = symbols[some], before[some]
        sampled = rng.choice(len(noise), NOISE, p=noise)
        inputs, outputs, bias = _parts(weights)
        q = inputs[0, c[:, 0]] + inputs[1, c[:, 1]]
        real = 1 / (1 + np.exp(np.clip((q * outputs[y]).sum(1) + bias[y] - log_noise[y], -30, 30)))
        false = -1 / (1 + np.exp(np.clip(log_noise[sampled] - q @ outputs[sampled].T - bias[sampled], -30, 30)))
        gradient = np.zeros_like(weights)
        d_inputs, d_outputs, d_bias = _parts(gradient)
        dq = real[:, None] * outputs[y] + false @ outputs[sampled]
        cells = np.arange(SIZE)
        for place in (0, 1):
            d_inputs[place] = np.bincount((c[:, place, None] * SIZE + cells).ravel(), dq.ravel(), d_outputs.size).reshape(-1, SIZE)
        d_outputs += np.bincount((y[:, None] * SIZE + cells).ravel(), (real[:, None] * q).ravel(), d_outputs.size).reshape(-1, SIZE)
        np.add.at(d_outputs, sampled, false.T @ q)
        d_bias += np.bincount(y, real, len(bias))
        np.add.at(d_bias, sampled, false.sum(0))
        gradient /= len(some)
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares + 1e-8)


def _train(words, weights: np.ndarray, noise: np.ndarray, passes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(*words.value)
        own, squares, rng, n = weights.copy(), np.zeros_like(weights), np.random.default_rng(11), 0
        for pdf in batches:
            for at in range(0, len(pdf), 500):
                encoded = [vocabulary.encode(tokens(t))[0] for t in pdf["text"].iloc[at:at + 500]]
                symbols, before = np.concatenate(encoded), np.concatenate([*map(contexts, encoded)])
                n += len(symbols)
                for _ in range(passes):
                    learn(own, symbols, before, noise, squares, rng)
        if n:
            yield pd.DataFrame({"k": np.arange(len(own)), "w": own.astype(float) * n, "n": float(n)})
    return run


def log_probabilities(weights: np.ndarray, before: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised log10 probabilities of all symbols but the start, one row per context, and that of the sum of all symbols weighted by ``mass``."""
    inputs, outputs, bias = _parts(weights)
    scores = (inputs[0, before[:, 0]] + inputs[1, before[:, 1]]) @ outputs[:START].T + bias[:START]
    scores -= scores.max(1, keepdims=True)
    odds = np.exp(scores)
    total = np.log(odds.sum(1, keepdims=True))
    scores -= total
    scores /= np.float32(np.log(10))
    return scores, (np.log(odds @ mass) - total[:, 0]) / np.log(10)


def _score(known_words, weights: np.ndarray, mass: np.ndarray, log_mass: np.ndarray):
    """``mass`` is what an unseen word has within each symbol, ``log_mass`` the symbol's total count, smoothed."""
    rare = pa.struct([("token", pa.binary()), ("seen", pa.float64()), ("unseen", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = Vocabulary(*known_words.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                words = [tokens(t) for t in part["text"].to_pylist()]
                encoded = [words_of.encode(w) for w in words]
                symbols, places = (np.concatenate(x) for x in zip(*encoded))
                pairs = np.concatenate([contexts(s) for s, _ in encoded]).astype(np.int64)
                unique, which = np.unique(pairs[:, 0] * (START + 1) + pairs[:, 1], return_inverse=True)
                seen, unseen = np.empty(len(symbols)), np.empty(len(symbols))
                by_context = np.argsort(which, kind="stable")
                edges = np.searchsorted(which[by_context], np.arange(0, len(unique) + 4096, 4096))
                for k, (lo, hi) in enumerate(zip(edges, edges[1:])):
                    some = unique[k * 4096:(k + 1) * 4096]
                    table_, weighted = log_probabilities(weights, np.stack([some // (START + 1), some % (START + 1)], 1), mass)
                    rows = by_context[lo:hi]
                    seen[rows] = table_[which[rows] - k * 4096, symbols[rows]]
                    unseen[rows] = weighted[which[rows] - k * 4096]
                seen -= log_mass[symbols]
                known = places >= 0
                counts = np.log10(words_of.counts[places] + SMOOTH)
                single = (symbols < WORDS) | (symbols == END)
                ends = np.cumsum([len(w) + 1 for w in words])
                starts = np.concatenate([[0], ends[:-1]])
                add = lambda x: np.add.reduceat(np.where(known, x, 0.0), starts)
                flat = [w for ws, (_, p) in zip(words, encoded) for w, k in zip(ws, p) if k < 0]
                offsets = np.concatenate([[0], np.cumsum(np.add.reduceat((~known).astype(int), starts))]).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(flat, pa.binary()), pa.array(seen[~known]), pa.array(unseen[~known])], fields=list(rare))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["row"], part["held_out"], pa.array(ends - starts, pa.int64()), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(add(counts)), pa.array(add(seen + np.where(single, 0.0, counts))), pa.ListArray.from_arrays(pa.array(offsets), items)],
                    names=["doc_id", "row", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
    return run


def score_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", passes: int = 1) -> DataFrame:
    """Log10 probability of every whole text under a model learned from nine tenths of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one row per input row. Texts whose
    ``crc32(doc_id) mod 10`` is 0 are held out. ``base_score`` is that of smoothed word frequencies, ``score`` the neural
    model's; both spread their probability over the words seen in training, the end of a text and one unseen word. Null and empty texts
    are an end only. Every partition learns from all its training texts, starting from the same weights,
    and the results are averaged by the number of words.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0).alias("held_out"))
    training = rows.where("not held_out").select("text")
    counts = materialize(training.mapInPandas(_count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")))
    n_texts = training.count()
    common = [(bytes(r.token), r.n) for r in counts.orderBy(F.desc("n"), "token").limit(KNOWN).collect()]
    heads = [w for w, _ in common[:WORDS]]
    ending = F.expr("substring(token, -2)")
    rare = counts.where(~F.col("token").isin(heads)) if heads else counts
    classes = rare.groupBy(F.when(F.length("token") < 2, F.col("token")).otherwise(ending).alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    classes = classes.orderBy(F.desc("n"), "e")
    top = classes.limit(ENDINGS).collect()
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_tokens, n_words = (total.n or 0) + n_texts, total.v + 1

    # counts and smoothed totals by symbol; the unseen word belongs to the symbol of all other words
    by_symbol, kinds = np.zeros(START + 1), np.zeros(START + 1)
    by_symbol[:len(heads)] = [n for _, n in common[:WORDS]]
    for k, r in enumerate(top):
        by_symbol[WORDS + k], kinds[WORDS + k] = r.n, r.v
    by_symbol[END] = n_texts
    by_symbol[OTHER] = n_tokens - by_symbol.sum()
    kinds[OTHER] = total.v - len(heads) - kinds.sum()
    smoothed = by_symbol + SMOOTH * kinds
    smoothed[WORDS:END] += SMOOTH
    log_mass = np.where((np.arange(START + 1) >= WORDS) & (np.arange(START + 1) < END), np.log10(np.maximum(smoothed, SMOOTH)), 0.0)
    mass = np.zeros(START)
    mass[WORDS:END] = SMOOTH / smoothed[WORDS:END]
    noise = (by_symbol + 1) / (by_symbol + 1).sum()

    shared = spark.sparkContext.broadcast((common, [bytes(r.e) for r in top], n_texts))
    weights = initial_weights(noise)
    learned = training.mapInPandas(_train(shared, weights, noise, passes), "k int, w double, n double")
    averaged = learned.groupBy("k").agg((F.sum("w") / F.sum("n")).alias("w")).collect()  # one row per parameter
    for r in averaged:
        weights[r.k] = r.w

    schema = ("doc_id long, row long, held_out boolean, n_tokens long, n_known long, base double, score double, "
              "rare array<struct<token: binary, seen: double, unseen: double>>")
    numbered = rows.withColumn("row", F.monotonically_increasing_id()).select(F.col("doc_id").cast("long"), "row", "held_out", "text")
    scored = materialize(numbered.mapInArrow(_score(shared, weights, mass, log_mass), schema))
    single = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "token", "left")
    logged = F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)
    single = single.groupBy("row").agg(F.count("n").alias("k"), F.sum(logged).alias("b"), F.sum(F.when(F.col("n").isNull(), F.col("unseen")).otherwise(F.col("seen") + logged)).alias("s"))
    none = F.lit(0.0)
    return scored.join(single, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("k", F.lit(0))).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", none) - F.col("n_tokens") * F.log10(F.lit(n_tokens + SMOOTH * (n_words + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("s", none)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(table(spark, data_dir, "documents"))
