"""Rankings, priority tiers and dashboard tables over the vulnerability index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.functions import fold_key
from comunalytics.operators.indices import INDEX_COLUMNS

DEFAULT_SCORE = 0.35
TIERS = [("Baja", 1), ("Media", 2), ("Alta", 3)]
TIER_LABELS = {"Baja": "Prioridad baja", "Media": "Prioridad media", "Alta": "Prioridad alta"}
# Report bands of mean scores: left-closed cuts and their labels.
BAND_CUTS = (0.28, 0.35, 0.40)
BAND_LABELS = ("Baja", "Media", "Alta", "Muy alta")
MISSING = "N/D"


def rank_territories(index: DataFrame) -> DataFrame:
    """Mean score per city and district over all years, ranked within the city (ties by name)."""
    agg = (index.filter(F.col("score").isNotNull())
           .groupBy("city", "territory")
           .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_years")))
    w = Window.partitionBy("city").orderBy(F.desc("mean_score"), F.asc("territory"))
    return agg.withColumn("rank", F.row_number().over(w))


def top_territories(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-ranked districts of each city."""
    return ranking.filter(F.col("rank") <= k).select("city", "territory", "mean_score", "rank")


def history_of_top(index: DataFrame, ranking: DataFrame, k: int = 5) -> DataFrame:
    """Every index row of each city's k highest-ranked districts, with the rank."""
    top = ranking.filter(F.col("rank") <= k).select("city", "territory", "rank")
    return index.join(top, ["city", "territory"]).select("city", "territory", "year", "score", "rank")


def latest_per_territory(index: DataFrame, districts: DataFrame, default: float = DEFAULT_SCORE) -> DataFrame:
    """Each listed district's latest non-null score and its year; a default where there is none."""
    latest = (index.filter(F.col("score").isNotNull())
              .groupBy("city", "territory")
              .agg(F.max_by(F.struct("year", "score"), "year").alias("l")))
    d = districts.select("city", F.col("name").alias("territory"))
    out = d.join(latest, ["city", "territory"], "left")
    return out.select("city", "territory", F.col("l.year").alias("year"),
                      F.coalesce(F.col("l.score"), F.lit(default)).alias("score"),
                      F.col("l").isNull().alias("is_default"))


def latest_period(df: DataFrame, period: str = "year", by=("city",)) -> DataFrame:
    """Rows at the greatest period of their group."""
    w = Window.partitionBy(*by)
    return df.withColumn("_max", F.max(period).over(w)).filter(F.col(period) == F.col("_max")).drop("_max")


def priority_tiers(scores: DataFrame, probs=(0.33, 0.66), by=("city",)) -> DataFrame:
    """Low, medium and high tiers by the group's quantiles (linear interpolation) of ``score``.

    ``x <= q1`` is low, ``x <= q2`` medium, else high; equal quantiles leave the
    middle tier empty.
    """
    s = scores.filter(F.col("score").isNotNull())
    q = s.groupBy(*by).agg(F.percentile("score", probs[0]).alias("q1"),
                           F.percentile("score", probs[1]).alias("q2"))
    t = s.join(q, list(by))
    tier = (F.when(F.col("score") <= F.col("q1"), "Baja")
            .when(F.col("score") <= F.col("q2"), "Media").otherwise("Alta"))
    rank = F.when(tier == "Baja", 1).when(tier == "Media", 2).otherwise(3)
    return t.withColumn("tier", tier).withColumn("tier_rank", rank).drop("q1", "q2")


def tier_counts(tiers: DataFrame) -> DataFrame:
    """Districts per tier and city, empty tiers included."""
    all_tiers = F.array(*[F.struct(F.lit(n).alias("tier"), F.lit(r).alias("tier_rank")) for n, r in TIERS])
    grid = tiers.select("city").distinct().select("city", F.inline(all_tiers))
    counts = tiers.groupBy("city", "tier").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["city", "tier"], "left")
            .select("city", "tier", "tier_rank", F.coalesce("n", F.lit(0)).cast("long").alias("n_territories")))


def overview_kpis(tiers: DataFrame, ranking: DataFrame) -> DataFrame:
    """Headline figures per city of the ranking."""
    r = ranking.groupBy("city").agg(
        F.max("mean_score").alias("max_mean"), F.min("mean_score").alias("min_mean"),
        F.count(F.lit(1)).alias("n_territories"),
        F.min_by("territory", "rank").alias("worst_territory"))
    t = tiers.groupBy("city").agg(F.avg("score").alias("mean_latest"),
                                  F.count_if(F.col("tier") == "Alta").alias("n_high"))
    return (r.join(t, "city", "left")
            .select("city", "mean_latest", "max_mean", "min_mean", "n_territories",
                    F.coalesce("n_high", F.lit(0)).alias("n_high"), "worst_territory"))


def band_scores(df: DataFrame, col: str = "mean_score", cuts=BAND_CUTS, labels=BAND_LABELS) -> DataFrame:
    """Label a score with left-closed bands (``x >= cut`` moves up a band)."""
    band, rank = F.lit(labels[0]), F.lit(1)
    for i, cut in enumerate(cuts):
        band = F.when(F.col(col) >= cut, labels[i + 1]).otherwise(band)
        rank = F.when(F.col(col) >= cut, i + 2).otherwise(rank)
    return df.withColumn("band", band).withColumn("band_rank", rank)


def collapse_name_variants(tiers: DataFrame) -> DataFrame:
    """Merge rows whose names differ only in case, accents, dashes or spacing."""
    return (tiers.withColumn("name_key", fold_key("territory"))
            .groupBy("city", "name_key")
            .agg(F.avg("score").alias("score"),
                 F.min_by(F.struct("territory", "tier"), "territory").alias("first"),
                 F.count(F.lit(1)).alias("n_variants"))
            .select("city", "name_key", "first.territory", "score", "first.tier", "n_variants"))


def format_score(col, places: int = 4):
    """A score rounded half to even and printed with ``places`` decimals, or ``N/D``.

    ``format_string`` prints a null argument as the text ``null``, so nulls are caught first.
    """
    return F.when(col.isNotNull(), F.format_string(f"%.{places}f", F.bround(col, places))) \
        .otherwise(F.lit(MISSING))


def display_label(col, labels=TIER_LABELS):
    """Map a code to its display label, or ``N/D``."""
    m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), F.lit(MISSING))


def scorecard(districts: DataFrame, latest: DataFrame, tiers: DataFrame) -> DataFrame:
    """Display table of every listed district's latest score and tier."""
    d = districts.select("city", F.col("name").alias("territory"))
    s = latest.select("city", "territory", "score")
    t = tiers.select("city", "territory", "tier")
    return (d.join(s, ["city", "territory"], "left").join(t, ["city", "territory"], "left")
            .select("city", "territory", format_score(F.col("score")).alias("score_text"),
                    display_label(F.col("tier")).alias("tier_label")))


def index_profile(index: DataFrame, measures=tuple(INDEX_COLUMNS) + ("score",)) -> DataFrame:
    """One row per measure: nulls, mean and deviation, with table-wide counts and year range."""
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("city", "territory").alias("n_territories"),
            F.min("year").alias("min_year"), F.max("year").alias("max_year")]
    for i, m in enumerate(measures):
        aggs += [F.count_if(F.col(m).isNull()).alias(f"null_{i}"),
                 F.avg(m).alias(f"mean_{i}"), F.stddev_samp(m).alias(f"std_{i}")]
    wide = index.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("column_name"), F.col("n_rows"),
                     F.col(f"null_{i}").alias("n_null"), F.col(f"mean_{i}").alias("mean_value"),
                     F.col(f"std_{i}").alias("stddev_value"), F.col("n_territories"),
                     F.col("min_year"), F.col("max_year"))
            for i, m in enumerate(measures)]
    return wide.select(F.inline(F.array(*rows)))
