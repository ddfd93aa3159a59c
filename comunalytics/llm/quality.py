"""Quality rules: text statistics per document and rejection of multivariate outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm.common import SPACE_CHARS, bind, table, words
from comunalytics.operators.common import materialize

#: Characters that are rare in prose and common in markup, tables and debris.
SYMBOLS = "[#*$%&|<>]"
#: Characters whose excess marks shouting.
LOUD = "[A-Z!]"
#: Words of a window that counts as repeated when it occurs twice in a text.
WINDOW = 5
#: A language and source needs so many documents for estimates of its own; smaller ones use their language's, then the corpus's.
MIN_GROUP = 200
#: Share of a group's documents, the most central ones, whose scatter is estimated.
CORE_SHARE = 0.75
#: Rounds of re-selecting the core; the determinant falls with each and settles quickly.
CORE_ROUNDS = 3
#: Squared distance beyond which a document is an outlier: the 0.99999 quantile of the chi-square distribution with five degrees of
#: freedom, which one in 100,000 documents with normal measures exceeds.
MAX_DISTANCE = 30.856
#: Median of the chi-square distribution with five degrees of freedom.
CHI2_MEDIAN = 4.351
#: Least standard deviation of each measure, so that one that is nearly always zero rejects only clear excesses.
FLOORS = (0.06, 0.01, 0.05, 0.05, 0.03)
MEASURES = ("x0", "x1", "x2", "x3", "x4")


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more in ``hashes`` (one hash per window start)."""
    def covered(rows: Column) -> Column:
        twice = F.filter(rows, lambda e, i: (F.get(rows, i - 1)["h"] == e["h"]) | (F.get(rows, i + 1)["h"] == e["h"]))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")))["n"]

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(ordered, covered))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of each whole text.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_loud`` (long). A null
    or empty text has zeros. Lines are compared as they are; a line without a word never counts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    split = documents.withColumns({"_words": words(F.col(text)), "_lines": lines})
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.when(F.size("_hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn("_windows", windows).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_windows")).cast("long"),
        "n_loud": F.regexp_count(body, F.lit(LOUD)).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_windows")


def fails_basic_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def _cell(i: int, j: int) -> str:
    return f"c{max(i, j)}{min(i, j)}"


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the lower Cholesky factor ``l<i><j>`` of each row's covariance, with the floors on its diagonal."""
    out, n = estimates, len(MEASURES)
    for i in range(n):
        for j in range(i + 1):
            rest = F.coalesce(F.col(_cell(i, j)), F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                value = F.sqrt(F.greatest(rest, F.lit(0.0)) + F.lit(FLOORS[i] ** 2))
            else:
                value = rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x<i>`` from the centre ``m<i>`` under the factor ``l<i><j>``."""
    solved: list[Column] = []
    for i, x in enumerate(MEASURES):
        z = F.col(x) - F.col(f"m{i}")
        for k in range(i):
            z = z - F.col(f"l{i}{k}") * solved[k]
        solved.append(z / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _scatter(rows: DataFrame, keys: list[str]) -> DataFrame:
    cells = [F.covar_pop(f"x{i}", f"x{j}").alias(_cell(i, j)) for i in range(len(MEASURES)) for j in range(i + 1)]
    return rows.groupBy(*keys).agg(F.count("*").alias("n_group"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(MEASURES)], *cells)


def robust_estimates(measures: DataFrame, keys: list[str]) -> DataFrame:
    """Minimum-covariance-determinant centre and scatter of each group of ``measures`` (``x0`` to ``x4``).

    Starts from medians, then repeats the concentration step: keep the ``CORE_SHARE`` of
    rows nearest to the present centre and re-estimate from them. Each step is an
    approximate quantile and a set of moments per group, both combined before the shuffle.
    The row per group that each step joins back is written first: Spark then knows its size and
    need not shuffle the documents of a large group into one task.
    Returns one row per group with the centre, the factor of the scatter and a scale
    ``s`` that makes the median distance what it is for normal data.
    """
    middle = materialize(measures.groupBy(*keys).agg(F.count("*").alias("n_group"), *[
        F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(MEASURES)]))
    spread = measures.join(middle, keys).groupBy(*keys).agg(F.first("n_group").alias("n_group"), *[
        F.first(f"m{i}").alias(f"m{i}") for i in range(len(MEASURES))], *[
        F.pow(1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000), F.lit(2)).alias(_cell(i, i))
        for i, x in enumerate(MEASURES)])
    for i in range(len(MEASURES)):
        for j in range(i):
            spread = spread.withColumn(_cell(i, j), F.lit(0.0))
    now = materialize(_with_factor(spread))
    for _ in range(CORE_ROUNDS):
        placed = measures.join(now, keys).withColumn("d", _distance()).select(*keys, *MEASURES, "d")
        limit = materialize(placed.groupBy(*keys).agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit")))
        now = materialize(_with_factor(_scatter(placed.join(limit, keys).where("d <= limit"), keys)))
    scale = measures.join(now, keys).withColumn("d", _distance()).groupBy(*keys).agg(
        F.count("*").alias("n_all"), F.greatest(F.percentile_approx("d", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("s"))
    return materialize(now.drop("n_group").join(scale, keys))


def judge_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Decide for every document whether its text is usual for its language and source.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    distance, kept``, one row per input row. Documents that fail the basic rules are
    rejected and take no part in the estimates. Of the others, mean word length, symbols, repeated
    lines, repeated words and capitals are measured (short texts are drawn towards the usual value,
    since chance moves them more), and those whose robust distance exceeds ``MAX_DISTANCE`` are rejected.
    Null languages and sources form groups of their own; an empty table gives an empty result.
    """
    stats = materialize(text_statistics(documents.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))).drop("text"))
    stats = stats.withColumns({
        "base_failed": fails_basic_rules(F.col("n_words"), F.col("n_repeat_words")),
        "x0": F.log((F.col("word_chars") + 300.0) / (F.col("n_words") + 60.0)),
        "x1": F.col("n_symbols") / (F.col("word_chars") + 100.0),
        "x2": F.col("n_dup_lines") / (F.col("n_dup_lines") + 10.0),
        "x3": F.col("n_repeat_words") / (F.col("n_words") + 50.0),
        "x4": (F.col("n_loud") + 5.0) / (F.col("word_chars") + 200.0),
    })
    levels = F.array(*[F.struct(F.lit(k).alias("level"), a.alias("g_lang"), b.alias("g_source")) for k, a, b in (
        (0, F.col("lang"), F.col("source")), (1, F.col("lang"), F.lit("")), (2, F.lit(""), F.lit("")))])
    keys = ["level", "g_lang", "g_source"]
    estimates = robust_estimates(stats.where("not base_failed").select(*MEASURES, F.inline(levels)), keys)
    usable = estimates.where((F.col("n_all") >= MIN_GROUP) | (F.col("level") == 2))
    groups = stats.select("lang", "source").distinct().select("lang", "source", F.inline(levels))
    chosen = groups.join(usable, keys).groupBy("lang", "source").agg(
        F.min_by(F.struct(*[c for c in usable.columns if c not in keys]), "level").alias("e")).select("lang", "source", "e.*")
    judged = stats.join(chosen, ["lang", "source"], "left").withColumn("distance", _distance() / F.col("s"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and text statistics of every document."""
    return judge_documents(table(spark, data_dir, "documents"))
