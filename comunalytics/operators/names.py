"""Canonical district names and city resolution from file names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comunalytics.functions import clean_name, fold_key, strip_accents

_NO_ORDINAL = 2 ** 31 - 1


def city_key(c):
    """A city name as it appears in file names: lower case, no accents, spaces as ``_``."""
    return F.regexp_replace(strip_accents(F.lower(c)), " ", "_")


def name_lookup(districts: DataFrame, aliases: DataFrame) -> DataFrame:
    """``city, key, canonical`` for every folded district name and alias of a city.

    When one key stands for several districts, the one with the lowest
    ordinal wins. Both inputs are fixed dimensions.
    """
    by_name = districts.select("city", fold_key("name").alias("key"),
                               F.col("name").alias("canonical"), "ordinal")
    ords = districts.select("city", F.col("name").alias("canonical"), "ordinal")
    by_alias = (aliases.select("city", fold_key("alias").alias("key"), "canonical")
                .join(ords, ["city", "canonical"], "left"))
    both = by_name.unionByName(by_alias)
    return (both.groupBy("city", "key")
            .agg(F.min_by("canonical", F.struct(F.coalesce("ordinal", F.lit(_NO_ORDINAL)),
                                                F.col("canonical"))).alias("canonical")))


def canonicalize(df: DataFrame, districts: DataFrame, aliases: DataFrame,
                 raw_col: str = "raw_territory") -> DataFrame:
    """Add ``key``, ``territory`` and ``matched`` from the raw name in ``raw_col`` and ``city``.

    A matched name takes its canonical spelling; any other keeps the cleaned
    text with its case and accents.
    """
    lookup = name_lookup(districts, aliases)
    out = (df.withColumn("key", fold_key(raw_col))
           .join(lookup, ["city", "key"], "left"))
    return (out.withColumn("matched", F.col("canonical").isNotNull())
            .withColumn("territory", F.coalesce(F.col("canonical"), clean_name(raw_col)))
            .drop("canonical"))


def city_of_files(df: DataFrame, districts: DataFrame, file_col: str = "file") -> DataFrame:
    """Add ``city``: the district city named by the file-name part after the layout prefix."""
    part = F.regexp_extract(F.col(file_col), r"^(?:ecv|iml|ipm_total|ipm_dimensiones)_(.*?)_[0-9]", 1)
    cities = districts.select("city").distinct().withColumn("_city_key", city_key("city"))
    return df.withColumn("_city_key", part).join(cities, "_city_key", "left").drop("_city_key")
