"""Boundary features: name resolution, source choice and joins to scores.

Loose name matching ("contains or is contained in") is answered with
equi-joins: every substring of one side is looked up among the whole names
of the other side. Both sides stay partitioned by city and no pair of
feature and candidate is ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.functions import fold_key, strip_accents, strip_ws

# Feature properties that may hold a district code, in the order they are tried.
CODE_KEYS = ("CODIGO", "codigo", "COD_COMUNA", "cod_comuna", "NMG", "nmg", "OBJECTID", "ID_COMUNA")
# Feature properties that may hold a district name, in the order they are tried.
NAME_KEYS = ("NOMBRE", "nombre", "NOM_COM", "nom_com", "NOMB_COM", "nombre_com", "NOMBR", "nombre_comuna")
MISSING = "N/D"


def substrings(c):
    """All non-empty substrings of a string column, as an array."""
    n = F.length(c)
    subs = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(
        F.sequence(i, n), lambda j: F.substring(c, i, j - i + 1))))
    return F.when(n > 0, F.array_distinct(subs)).otherwise(F.array().cast("array<string>"))


def containment_pairs(left: DataFrame, left_text: str, right: DataFrame, right_text: str,
                      on=("city",)) -> DataFrame:
    """Pairs of rows (same ``on`` keys) where one text contains the other.

    Substrings of the left text are joined to whole right texts, and
    substrings of the right text to whole left texts; the union is every
    containment pair, found with equi-joins only.
    """
    on = list(on)
    left_subs = left.withColumn("__sub", F.explode(substrings(F.col(left_text))))
    right_keyed = right.withColumn("__sub", F.col(right_text))
    a = left_subs.join(right_keyed, on + ["__sub"])
    right_subs = right.withColumn("__sub", F.explode(substrings(F.col(right_text))))
    left_keyed = left.withColumn("__sub", F.col(left_text))
    b = left_keyed.join(right_subs, on + ["__sub"])
    return a.unionByName(b).drop("__sub").distinct()


def feature_rows(features: DataFrame, districts: DataFrame) -> DataFrame:
    """Usable features (non-blank geometry) with the city named by the file.

    The city is the district city whose folded name, with spaces as ``_``,
    equals the file-name part after ``limites_`` and before the last ``_``.
    """
    part = F.regexp_extract("file", r"^limites_(.*)_[^_]*$", 1)
    cities = districts.select(F.col("city").alias("__city")).distinct().withColumn(
        "__key", F.regexp_replace(strip_accents(F.lower("__city")), " ", "_"))
    usable = features.filter(F.col("geometry").isNotNull() & (strip_ws("geometry") != ""))
    return (usable.withColumn("__key", part).join(cities, "__key", "left")
            .select("file", F.col("__city").alias("city"), "feature_idx", "properties", "geometry"))


def name_candidates(districts: DataFrame, aliases: DataFrame) -> DataFrame:
    """``city, text, canonical, ordinal``: folded district names and aliases of each city."""
    names = districts.select("city", fold_key("name").alias("text"), F.col("name").alias("canonical"), "ordinal")
    ords = districts.select("city", F.col("name").alias("canonical"), "ordinal")
    al = (aliases.select("city", fold_key("alias").alias("text"), "canonical")
          .join(ords, ["city", "canonical"], "left"))
    return names.unionByName(al).filter(F.col("text") != "").distinct()


def resolve_feature_names(rows: DataFrame, districts: DataFrame, aliases: DataFrame,
                          code_keys=CODE_KEYS, name_keys=NAME_KEYS) -> DataFrame:
    """Canonical district of each feature: by code properties first, then by the first name property.

    A code (trimmed, left-padded with ``0`` to two characters) resolves when it
    equals a district id of the city written with at least two digits; the
    first key that resolves wins. Otherwise the first non-blank name property
    is folded and matched exactly, then loosely, against the city's names and
    aliases in alias-text then ordinal order.
    """
    base = rows.select("file", "city", "feature_idx", "properties")
    codes = F.array(*[F.struct(F.lit(i).alias("prio"),
                               strip_ws(F.try_element_at("properties", F.lit(k))).alias("v"))
                      for i, k in enumerate(code_keys)])
    code_rows = (base.select("file", "city", "feature_idx", F.inline(codes))
                 .filter(F.col("v").isNotNull())
                 .withColumn("code", F.when(F.length("v") < 2, F.lpad("v", 2, "0")).otherwise(F.col("v"))))
    ids = districts.select("city", F.format_string("%02d", "district_id").alias("code"), "name", "ordinal")
    by_code = (code_rows.join(ids, ["city", "code"])
               .groupBy("file", "feature_idx")
               .agg(F.min_by("name", F.struct("prio", "ordinal")).alias("code_territory")))

    first_name = F.coalesce(*[F.when(strip_ws(F.try_element_at("properties", F.lit(k))) != "",
                                     F.try_element_at("properties", F.lit(k))) for k in name_keys])
    named = (base.withColumn("folded", fold_key(first_name))
             .filter(F.col("folded").isNotNull() & (F.col("folded") != ""))
             .select("file", "city", "feature_idx", "folded"))
    cands = name_candidates(districts, aliases)
    exact = (named.join(cands.withColumnRenamed("text", "folded"), ["city", "folded"])
             .withColumn("text", F.col("folded")))
    exact = exact.groupBy("file", "feature_idx").agg(
        F.min_by("canonical", F.struct("text", "ordinal")).alias("exact_territory"))
    partial = containment_pairs(named, "folded", cands, "text")
    partial = partial.groupBy("file", "feature_idx").agg(
        F.min_by("canonical", F.struct("text", "ordinal")).alias("partial_territory"))
    out = (base.select("file", "city", "feature_idx")
           .join(by_code, ["file", "feature_idx"], "left")
           .join(exact, ["file", "feature_idx"], "left")
           .join(partial, ["file", "feature_idx"], "left"))
    territory = F.coalesce("code_territory", "exact_territory", "partial_territory")
    method = (F.when(F.col("code_territory").isNotNull(), "code")
              .when(F.col("exact_territory").isNotNull(), "exact")
              .when(F.col("partial_territory").isNotNull(), "partial"))
    return out.select("file", "city", "feature_idx", territory.alias("territory"), method.alias("method"))


def match_coverage(resolved: DataFrame, good: int = 10, fallback: int = 5) -> DataFrame:
    """Resolved features per file and the chosen source per city.

    The first file in name order with at least ``good`` matches is chosen;
    failing that, the last file if it has at least ``fallback``.
    """
    per_file = resolved.groupBy("file").agg(
        F.first("city", ignorenulls=True).alias("city"),
        F.count(F.lit(1)).alias("n_features"), F.count("territory").alias("n_matched"))
    per_city = per_file.groupBy("city").agg(
        F.min(F.when(F.col("n_matched") >= good, F.col("file"))).alias("first_good"),
        F.max("file").alias("last_file"),
        F.max_by("n_matched", "file").alias("last_n"))
    chosen_file = F.coalesce("first_good", F.when(F.col("last_n") >= fallback, F.col("last_file")))
    per_city = per_city.filter(F.col("city").isNotNull()).select("city", chosen_file.alias("chosen_file"))
    out = per_file.join(per_city, "city", "left")
    return out.select("file", "city", "n_features", "n_matched",
                      F.coalesce(F.col("file") == F.col("chosen_file"), F.lit(False)).alias("chosen"))


def chosen_features(resolved: DataFrame, coverage: DataFrame) -> DataFrame:
    """Resolution rows of the chosen file of each city."""
    return resolved.join(coverage.filter("chosen").select("file"), "file", "left_semi")


def join_scores(chosen: DataFrame, rows: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Attach collapsed scores and tiers by folded name; unmatched features keep null and ``N/D``."""
    s = collapsed.select("city", F.col("name_key").alias("__key"), "score", "tier")
    geo = rows.select("file", "feature_idx", "geometry")
    out = (chosen.withColumn("__key", fold_key("territory"))
           .join(s, ["city", "__key"], "left")
           .join(geo, ["file", "feature_idx"], "left"))
    return out.select("file", "feature_idx", "city", "territory", "score",
                      F.coalesce("tier", F.lit(MISSING)).alias("tier"), "geometry")


def to_geojson_features(scored: DataFrame) -> DataFrame:
    """One GeoJSON ``Feature`` text per row; the geometry text is embedded as JSON, nulls kept."""
    props = F.to_json(F.struct("territory", "score", "tier"), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type": "Feature", "geometry": '), strip_ws("geometry"),
                       F.lit(', "properties": '), props, F.lit("}"))
    return (scored.filter(F.col("geometry").isNotNull() & (strip_ws("geometry") != ""))
            .select("file", "feature_idx", feature.alias("feature")))


def fill_from_matched(features: DataFrame, runs: DataFrame, final_scores: DataFrame) -> DataFrame:
    """Each run's final-year scores on resolved features per policy; gaps take the mean of matched ones."""
    policies = runs.select("run_id", "city", "scenario").distinct()
    grid = features.filter(F.col("territory").isNotNull()) \
        .select("file", "city", "feature_idx", "territory").join(policies, "city")
    s = final_scores.select("run_id", "scenario", "territory", F.col("score").alias("__s"))
    out = grid.join(s, ["run_id", "scenario", "territory"], "left")
    mean = F.avg("__s").over(Window.partitionBy("run_id", "scenario", "file"))
    return out.select("run_id", "scenario", "file", "feature_idx", "territory",
                      F.coalesce(F.col("__s"), mean).alias("score"),
                      F.col("__s").isNull().alias("filled"))


def attach_centroids(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add district coordinates by city and exact name; unmatched rows are dropped."""
    d = districts.select("city", F.col("name").alias("territory"), "lat", "lon")
    return df.join(d, ["city", "territory"])


def overlay_scores(districts: DataFrame, sources: DataFrame, default: float = 0.35) -> DataFrame:
    """Overlay source scores onto every district by loose lower-case name containment.

    Each source targets the first district of its city (by ordinal) whose name
    contains or is contained in the source name; among sources of one
    district, the last name in binary order wins. Others keep ``default``.
    """
    d = districts.select("city", F.col("name").alias("territory"), "ordinal",
                         F.lower("name").alias("d_lc"))
    s = sources.select("city", F.col("territory").alias("source_name"), F.col("score").alias("s_score"),
                       F.lower("territory").alias("s_lc"))
    pairs = containment_pairs(s, "s_lc", d, "d_lc")
    target = (pairs.groupBy("city", "source_name", "s_score")
              .agg(F.min_by("territory", "ordinal").alias("territory")))
    win = (target.groupBy("city", "territory")
           .agg(F.max_by(F.struct("source_name", "s_score"), "source_name").alias("w")))
    out = d.join(win, ["city", "territory"], "left")
    return out.select("city", "territory", F.coalesce(F.col("w.s_score"), F.lit(default)).alias("score"),
                      F.col("w.source_name").alias("source_name"))
