"""Sub-indices and the weighted composite vulnerability score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.operators.common import join_on_keys

# Default index specification: per sub-index, its weight in the composite and the
# indicator-name patterns (unanchored, case-insensitive) that feed it. Inverted
# patterns mark indicators where higher is better; they enter as 1 - scaled value.
INDEX_SPEC = {
    "unemployment": {
        "weight": 1.0,
        "inverted": ["^TGP$", "^TO$"],
        "direct": ["^TD$", r"T\.D\. Abierto", r"T\.D\. Oculto", r"T\.Informalidad",
                   "Empleo informal", "Desempleo de larga"],
    },
    "housing": {
        "weight": 1.0,
        "inverted": [],
        "direct": ["Hacinamiento", "Acceso agua", "Acceso alcantarillado", "Pisos",
                   "Paredes exteriores", "Vivienda", "Materialidad", "Techo"],
    },
    "education": {
        "weight": 1.0,
        "inverted": ["Tasa de asistencia escolar", "Tasa bruta de escolaridad",
                     "Tasa neta de escolaridad"],
        "direct": ["Inasistencia escolar", "Bajo logro educativo", "Analfabetismo", "deserc",
                   "Rezago escolar"],
    },
    "poverty": {
        "weight": 1.0,
        "inverted": [],
        "direct": ["^IPM Total$", "Multidimensional", "Incidencia"],
    },
    "social": {
        "weight": 1.0,
        "inverted": [],
        "direct": ["inseguridad alimentaria (leve|moderada|severa)", "Seguridad", "Convivencia",
                   "Participacion", "Confianza", "Violencia", "Homicidio", "Hurto", "Lesion",
                   "Organizaciones"],
    },
}

# The climate sub-index is a constant in the default index, with half weight.
CLIMATE_CONSTANT = 0.5
CLIMATE_WEIGHT = 0.5

SUBINDEX_ORDER = ["unemployment", "housing", "education", "climate", "poverty", "social"]
INDEX_COLUMNS = [f"idx_{s}" for s in SUBINDEX_ORDER]


def _any_of(patterns):
    return "(?i)" + "|".join(f"(?:{p})" for p in patterns) if patterns else None


def match_indicators(indicators: DataFrame, spec=INDEX_SPEC) -> DataFrame:
    """``indicator, subindex, inverted`` for every indicator and sub-index it feeds.

    Each sub-index's patterns are combined into one case-insensitive regular
    expression per direction, so matching is a projection over the distinct
    indicators with no join. ``inverted`` is true when only inverted patterns match.
    """
    entries = []
    for name, s in spec.items():
        direct, inverted = _any_of(s["direct"]), _any_of(s["inverted"])
        d = F.col("indicator").rlike(direct) if direct else F.lit(False)
        i = F.col("indicator").rlike(inverted) if inverted else F.lit(False)
        entries.append(F.struct(F.lit(name).alias("subindex"), (d | i).alias("hit"),
                                (i & ~d).alias("inverted")))
    return (indicators.select("indicator").distinct()
            .filter(F.col("indicator").isNotNull())
            .select("indicator", F.inline(F.array(*entries)))
            .filter("hit").drop("hit"))


def _entering(values: DataFrame, matches: DataFrame) -> DataFrame:
    """``values`` once per sub-index they feed, with ``entering``: scaled to [0, 1] per city, turned round if inverted."""
    v = values.join(matches, "indicator", "left")
    rng = (values.groupBy("city", "indicator")
           .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    v = join_on_keys(v, rng, ["city", "indicator"], "left")
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)) \
        .otherwise((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    entering = F.when(F.col("inverted"), 1 - scaled).otherwise(scaled)
    return v.withColumn("entering", F.when(F.col("value").isNotNull(), entering))


def composite_index(values: DataFrame, matches: DataFrame, spec=INDEX_SPEC,
                    climate=CLIMATE_CONSTANT, climate_weight=CLIMATE_WEIGHT) -> DataFrame:
    """Six sub-indices and the weighted composite ``score`` per city, district and year.

    Each matched indicator is min-max scaled per city over all its rows (0
    when constant); inverted ones enter as ``1 - x``. A sub-index is the mean
    of what enters, null if nothing does. Any null sub-index nulls the score.
    """
    v = _entering(values, matches)
    aggs = [F.avg(F.when(F.col("subindex") == name, F.col("entering"))).alias(f"idx_{name}")
            for name in spec]
    out = v.groupBy("city", "territory", "year").agg(*aggs) \
        .withColumn("idx_climate", F.lit(float(climate)))
    weights = {name: s["weight"] for name, s in spec.items()}
    weights["climate"] = climate_weight
    total = sum(weights.values())
    weighted = None
    for name in SUBINDEX_ORDER:
        c = F.col(f"idx_{name}")
        term = c if weights[name] == 1.0 else F.lit(weights[name]) * c
        weighted = term if weighted is None else weighted + term
    return out.withColumn("score", weighted / F.lit(total)) \
        .select("city", "territory", "year", *INDEX_COLUMNS, "score")


def with_measured_climate(index: DataFrame, climate: DataFrame, constant=CLIMATE_CONSTANT,
                          spec=INDEX_SPEC, climate_weight=CLIMATE_WEIGHT) -> DataFrame:
    """The index with measured climate risk in place of the constant, and each district's rank under both scores.

    ``climate`` has ``city, territory, year, idx_climate``; districts without a row keep the constant. Ranks are
    counted per city and year from the highest score; scores equal to 9 decimals go by name. Null scores have no rank.
    """
    measured = climate.select("city", "territory", "year", F.col("idx_climate").alias("measured_climate"))
    rows = join_on_keys(index, measured, ["city", "territory", "year"], "left")
    risk = F.coalesce("measured_climate", F.lit(float(constant)))
    weights = {name: s["weight"] for name, s in spec.items()}
    rest = sum(F.col(f"idx_{name}") * w for name, w in weights.items())
    rows = rows.withColumns({"measured": F.col("measured_climate").isNotNull(), "idx_climate": risk,
                             "climate_score": (rest + risk * climate_weight) / (sum(weights.values()) + climate_weight)})

    def rank(score):
        order = Window.partitionBy("city", "year").orderBy(F.round(score, 9).desc_nulls_last(), "territory")
        return F.when(F.col(score).isNotNull(), F.row_number().over(order))

    return rows.select("city", "territory", "year", "idx_climate", "measured", "score", "climate_score",
                       rank("score").alias("rank"), rank("climate_score").alias("climate_rank"))


def score_drivers(index: DataFrame, values: DataFrame, matches: DataFrame, spec=INDEX_SPEC, climate_weight=CLIMATE_WEIGHT) -> DataFrame:
    """What each indicator adds to each score, beside the city's mean for it in that year.

    The points of a district and year add up to its score without the constant climate part. Ranks go from
    the highest points; points equal to 9 decimals go by sub-index and indicator.
    """
    key = ["city", "territory", "year"]
    total = sum(s["weight"] for s in spec.values()) + climate_weight
    weight = F.coalesce(*[F.when(F.col("subindex") == name, F.lit(s["weight"] / total)) for name, s in spec.items()])
    rows = join_on_keys(_entering(values, matches).where("entering is not null and subindex is not null"),
                        index.where("score is not null").select(*key), key)
    entering = F.count(F.lit(1)).over(Window.partitionBy(*key, "subindex"))
    rows = rows.withColumn("points", F.col("entering") * weight / entering)
    order = Window.partitionBy(*key).orderBy(F.round("points", 9).desc(), "subindex", "indicator")
    return rows.select(*key, "subindex", "indicator", "value", "points",
                       F.avg("points").over(Window.partitionBy("city", "year", "subindex", "indicator")).alias("city_points"),
                       F.row_number().over(order).alias("rank"))


def rank_robustness(index: DataFrame, spec=INDEX_SPEC, climate_weight=CLIMATE_WEIGHT, top: int = 5) -> DataFrame:
    """The best and worst rank of each district of a city under other weights of the sub-indices.

    Each weight is taken at half, all and one and a half times its size, in every combination; climate keeps its own.
    ``index`` has one row per district. Scores are compared to 9 decimals, and equal ones share a rank.
    """
    n = 3 ** len(spec)
    weights = {name: s["weight"] * (F.floor(F.col("k") / 3**i) % 3 + 1) / 2 for i, (name, s) in enumerate(spec.items())}
    weighted = sum(w * F.col(f"idx_{name}") for name, w in weights.items()) + climate_weight * F.col("idx_climate")
    tried = index.where("score is not null").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    tried = tried.withColumn("tried", F.round(weighted / (sum(weights.values()) + climate_weight), 9))
    tried = tried.withColumn("r", F.rank().over(Window.partitionBy("city", "k").orderBy(F.desc("tried"))))
    return tried.groupBy("city", "territory").agg(
        F.first("score").alias("score"), F.max(F.when(F.col("k") == n // 2, F.col("r"))).alias("rank"),
        F.min("r").alias("best_rank"), F.max("r").alias("worst_rank"), (F.count_if(F.col("r") <= top) / n).alias(f"top{top}_share"))
