"""Packing of tokenised documents into training sequences of a fixed window, without padding inside.

Whole windows of a document are sequences of their own. What remains of each is packed by a plan: the
remainders are counted by length, combinations of two or three lengths that fill a window are listed, and
non-negative least squares finds how often to repeat each so that the counts are used up. The counts are rounded,
what is left over is packed greedily into further combinations, and the rest is strung together and cut.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comunalytics.llm.common import table, total_before
from comunalytics.operators.common import materialize

WINDOW = 2048
#: Lengths are planned in steps of so many tokens; what exceeds a window because of that is cut off and strung together with the rest.
STEP = 32
LEVELS = WINDOW // STEP
#: The last tokens of a remainder. A combination exceeds its window by less, so it cuts remainders only within them.
TAIL = 3 * STEP
END_ID = 1
#: Words whose ids a Python worker remembers.
CACHE = 400_000
#: Words that are encoded as one text. A call of the tokenizer costs as much as several words.
TOGETHER = 50
PUNCTUATION = ".,;:!?"


class WordIds:
    """Ids of texts, encoding each distinct word once, since the vocabulary never joins words over white space.

    If the vocabulary marks the tokens that end a word and keeps ``PUNCTUATION`` apart from letters, words of letters are encoded many
    at a time and without the punctuation behind them.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.apart = bool(suffix) and all(encode(f"a{mark}") == encode("a") + encode(mark) for mark in PUNCTUATION)
        self.any_case = encode(string.ascii_uppercase) == encode(string.ascii_lowercase)
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if self.apart:
            self.ends_word[[k for token, k in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words."""
        letters, others = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            (letters if self.apart and text.isalpha() else others).append((word, text))
        for at in range(0, len(letters), TOGETHER):
            part = letters[at:at + TOGETHER]
            ids = self._encode([" ".join([text for _, text in part])])[0]
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(part):
                ids = ids.tobytes()
                self.known.update((word, ids[start:end]) for (word, _), start, end in zip(part, [0, *ends], ends))
            else:  # a letter that the vocabulary does not take for one
                others += part
        for at in range(0, len(others), 10_000):
            part = others[at:at + 10_000]
            self.known.update((word, ids.tobytes()) for (word, _), ids in zip(part, self._encode([text for _, text in part])))

    def _meet(self, words: set[bytes]) -> None:
        """Take up new words, those that differ from known ones by case or punctuation without encoding them."""
        parts, marks = {}, PUNCTUATION.encode()
        for word in words:
            core = word.rstrip(marks) if self.apart else word
            last = core[-2:].decode("utf-8", "ignore")[-1:]
            if last > "\u024f" or not last.lower().isalpha():  # behind other than Latin letters, punctuation may be part of a longer sign
                core = word
            tail = word[len(core):]
            parts[word] = core.lower() if self.any_case and core.isascii() else core, tail
        known = self.known
        self._learn({part for both in parts.values() for part in both if part and part not in known})
        known[b""] = b""
        known.update([(word, known[core] + known[tail]) for word, (core, tail) in parts.items()])

    def of(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """Ids of each text and ``END_ID``. When too many words are known, the half met first stays, which has the frequent ones."""
        known = self.known
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            new = set(words).difference(known)
            if len(known) + len(new) > CACHE:
                for word in [*known][CACHE // 2:]:
                    del known[word]
                new = set(words).difference(known)
            if new:
                self._meet(new)
            yield np.frombuffer(b"".join([*map(known.__getitem__, words), END_ID.to_bytes(4, "little")]), "<u4")


@lru_cache(maxsize=1)
def _loaded(path: str) -> WordIds:
    """The tokenizer of a file and the ids of words met so far; a Python worker keeps both for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def _tokenise(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from comunalytics.llm.packing import _loaded  # the worker's own, not a copy sent with the task

        word_ids = _loaded(path)
        narrow = "<u2" if word_ids.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for pdf in batches:
            rows = []
            for doc_id, ids in zip(pdf["doc_id"], word_ids.of(pdf["text"])):
                whole = len(ids) // WINDOW * WINDOW
                sums = [zlib.crc32(ids[k:k + WINDOW].tobytes()) for k in range(0, whole, WINDOW)]
                head_sum = zlib.crc32(ids[whole:max(whole, len(ids) - TAIL)].tobytes())
                rows.append((doc_id, len(ids), sums, ids[whole:].astype(narrow).tobytes(), len(ids) - whole, head_sum))
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "window_sums", "rest", "n_rest", "head_sum"])
    return run


def combinations_that_fill() -> np.ndarray:
    """Every two or three levels that add up to a window, as counts per level: one row each."""
    rows = []
    for a in range(1, LEVELS):
        for b in range(a, LEVELS):
            c = LEVELS - a - b
            if c == 0 or c >= b:
                row = np.zeros(LEVELS, np.int64)
                for level in (a, b, c) if c else (a, b):
                    row[level] += 1
                rows.append(row)
    return np.array(rows)


def non_negative_least_squares(matrix: np.ndarray, wanted: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|matrix @ x - wanted|``, by accelerated projected gradients."""
    step = 1 / np.linalg.norm(matrix, 2) ** 2
    x = y = np.zeros(matrix.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * (matrix.T @ (matrix @ y - wanted)))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Which remainders share a sequence, from their number at each level.

    Returns ``level, from, to, sequence, place``: the remainders numbered ``from`` to ``to - 1`` of a level
    go to the sequences from ``sequence`` on, one each, at the given place.
    """
    patterns, left = combinations_that_fill(), counts.astype(np.int64).copy()
    left[0] = 0
    repeats = np.zeros(len(patterns), np.int64)
    solved = non_negative_least_squares(patterns.T.astype(float), left / max(1, left.max())) * max(1, left.max())
    for wanted in (np.floor(solved), np.full(len(patterns), np.inf)):  # the rounded solution, then greedily what fits
        for k in np.argsort(-solved, kind="stable"):
            levels = np.flatnonzero(patterns[k])
            n = int(min(wanted[k], (left[levels] // patterns[k][levels]).min()))
            repeats[k] += n
            left -= n * patterns[k]
    plan, used, sequence = [], np.zeros(LEVELS, np.int64), 0
    for k in np.flatnonzero(repeats):
        place, n = 0, int(repeats[k])
        for level in np.flatnonzero(patterns[k])[::-1]:
            for _ in range(patterns[k][level]):
                plan.append((int(level), int(used[level]), int(used[level]) + n, sequence, place))
                used[level] += n
                place += 1
        sequence += n
    return plan


def _check_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Check sums of pieces. ``rest`` has the last ``n_sent`` tokens of a remainder; ``head_sum`` stands for those before."""
    for pdf in batches:
        sums = []
        for rest, n, n_sent, head_sum, at, length in zip(*(pdf[c] for c in ("rest", "n_rest", "n_sent", "head_sum", "at", "length"))):
            start = at - (n - n_sent)
            ids = np.frombuffer(rest, "<u2" if len(rest) == 2 * n_sent else "<u4")[max(0, start):start + length]
            sums.append(zlib.crc32(ids.astype("<u4").tobytes(), head_sum if start < 0 else 0))
        out = pdf[["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]]
        yield out.assign(ids_crc32=np.array(sums, np.int64))


def levels_left_over(counts: np.ndarray, plan: list[tuple[int, int, int, int, int]]) -> list[int]:
    """Levels with remainders that no combination took, which may be cut anywhere."""
    used = np.zeros(LEVELS, np.int64)
    for level, _, end, _, _ in plan:
        used[level] = max(used[level], end)
    return np.flatnonzero(counts > used).tolist()


def _sent(tokens: DataFrame, anywhere: list[int]) -> DataFrame:
    """What check sums of pieces need of each remainder: all tokens at the levels ``anywhere``, else the last ones."""
    whole = F.floor(F.col("n_rest") / STEP).isin(anywhere)
    n_sent = F.when(whole, F.col("n_rest")).otherwise(F.least("n_rest", F.lit(TAIL)))
    size = (F.octet_length("rest") / F.col("n_rest") * n_sent).cast("int")
    return tokens.where("n_rest > 0").select("row", "doc_id", "doc_tokens", "n_rest", "head_sum", n_sent.alias("n_sent"),
                                             F.substring("rest", F.octet_length("rest") - size + 1, size).alias("rest"))


def pack_documents(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``WINDOW`` tokens.

    Returns a row per piece: ``doc_id, start, length`` (its tokens in the document), ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Every token, the closing ``END_ID`` included, lies in exactly one piece, and
    every sequence but the last is full. Null and empty texts have the closing token only. Rows that repeat, as
    a mix makes them, are packed one by one. ``tokenizer_path`` must be readable on every executor.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = materialize(rows.mapInPandas(_tokenise(tokenizer_path), "doc_id long, doc_tokens long, window_sums array<long>, rest binary, n_rest long, head_sum long")
                         .withColumn("row", F.monotonically_increasing_id()))
    whole = tokens.select("row", "doc_id", "doc_tokens", F.posexplode("window_sums").alias("k", "ids_crc32"))
    n_windows = F.floor(F.col("doc_tokens") / WINDOW)
    rests = tokens.where("n_rest > 0").select("row", "n_rest", F.floor(F.col("n_rest") / STEP).alias("level"))
    counts = np.zeros(LEVELS, np.int64)
    for level, n in rests.groupBy("level").count().collect():  # at most LEVELS rows
        counts[level] = n
    combined = packing_plan(counts)
    plan = documents.sparkSession.createDataFrame(combined or [(-1, 0, 0, 0, 0)], "level long, lo long, hi long, first long, place int")
    numbered = total_before(rests.withColumn("one", F.lit(1)), ["level"], "one", "row", int(counts.sum()))
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("level", "l")), F.expr("level = l and before >= lo and before < hi"), "left")
    placed = placed.select("row", "n_rest", (F.col("first") + F.col("before") - F.col("lo")).alias("sequence"), "place")
    earlier = Window.partitionBy("sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    fitted = placed.where("sequence is not null").withColumn("offset", F.coalesce(F.sum("n_rest").over(earlier), F.lit(0)))
    fitted = fitted.withColumn("length", F.greatest(F.lit(0), F.least("n_rest", WINDOW - F.col("offset"))))
    fitted = materialize(fitted.unionByName(placed.where("sequence is null").withColumns({"offset": F.lit(0).cast("long"), "length": F.lit(0).cast("long")})))

    # what no combination took, strung together and cut at each window
    strung = total_before(fitted.where("length < n_rest").select("row", F.col("length").alias("at"), (F.col("n_rest") - F.col("length")).alias("n")),
                          [], "n", "row", int(counts.sum()))
    cuts = F.sequence(F.floor(F.col("before") / WINDOW), F.floor((F.col("before") + F.col("n") - 1) / WINDOW))
    strung = strung.withColumn("w", F.explode_outer(cuts)).withColumn("lo", F.greatest("before", F.col("w") * WINDOW))
    strung = strung.withColumn("hi", F.least(F.col("before") + F.col("n"), (F.col("w") + 1) * WINDOW))
    pieces = fitted.where("length > 0").select("row", F.lit(0).cast("long").alias("at"), "length", (F.col("sequence") * 3).alias("sequence_id"), "offset").union(
        strung.select("row", F.col("at") + F.col("lo") - F.col("before"), F.col("hi") - F.col("lo"), F.col("w") * 3 + 1, F.col("lo") - F.col("w") * WINDOW))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed = pieces.join(_sent(tokens, levels_left_over(counts, combined)), "row").withColumn("start", n_windows * WINDOW + F.col("at"))
    packed = packed.drop("row").mapInPandas(_check_sums, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long")
    alone = whole.select("doc_id", (F.col("k") * WINDOW).cast("long").alias("start"), F.lit(WINDOW).cast("long").alias("length"), "ids_crc32",
                         "doc_tokens", (F.monotonically_increasing_id() * 3 + 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.select(*columns).union(alone)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens of the word vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
