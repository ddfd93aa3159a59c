"""Laws of the survey-to-index jobs on the generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from comunalytics.operators import panel
from comunalytics.plans import survey


def test_observation_keys_are_unique(spark, sf_mid):
    obs = survey.survey_observations(spark, sf_mid)
    keys = ["file", "sheet", "row_idx", "col_idx"]
    assert obs.count() == obs.select(*keys).distinct().count()
    assert obs.filter(F.col("value").isNull() | (F.col("value") == 0)).count() == 0


def test_gap_fill_is_idempotent_and_adds_no_years(spark, sf_mid):
    filled = survey.panel_gap_fill(spark, sf_mid)
    again = panel.fill_gaps(filled.select("city", "territory", "year", "indicator",
                                          F.col("filled").alias("value")))
    pairs = filled.select("city", "territory", "year", "indicator", F.col("filled").alias("first")) \
        .join(again.select("city", "territory", "year", "indicator", F.col("filled").alias("second")),
              ["city", "territory", "year", "indicator"], "full")
    assert pairs.count() == filled.count()
    assert pairs.filter(~F.col("first").eqNullSafe(F.col("second"))).count() == 0
    years = survey.survey_panel_first(spark, sf_mid).select("city", "territory", "year").distinct()
    assert filled.select("city", "territory", "year").distinct().subtract(years).count() == 0


def test_index_values_stay_in_unit_range(spark, sf_large):
    idx = survey.vulnerability_index(spark, sf_large)
    cols = [c for c in idx.columns if c.startswith("idx_")] + ["score"]
    out_of_range = idx.filter(" OR ".join(f"({c} < 0 OR {c} > 1)" for c in cols)).count()
    assert out_of_range == 0
    assert idx.filter(F.col("score").isNotNull()).count() > 0


def test_tiers_cover_every_city_with_three_rows(spark, sf_large):
    counts = survey.tier_counts(spark, sf_large)
    tiers = survey.priority_tiers(spark, sf_large)
    per_city = counts.groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.sum("n_territories").alias("t"))
    expected = tiers.groupBy("city").agg(F.count(F.lit(1)).alias("t"))
    rows = per_city.join(expected, "city").collect()
    assert rows and all(r.n == 3 and r[2] == r[3] for r in rows)


def test_latest_score_gives_every_district_a_row(spark, sf_mid):
    latest = survey.latest_score_per_territory(spark, sf_mid)
    districts = spark.read.parquet(f"{sf_mid}/districts.parquet")
    assert latest.count() == districts.count()
    assert latest.filter(F.col("is_default") & (F.col("score") != 0.35)).count() == 0


def test_wide_panel_round_trips_to_long(spark, sf_mid):
    wide = survey.survey_panel_wide(spark, sf_mid)
    renamed = wide.withColumnsRenamed({"territory": " Comuna ", "year": "AÑO"})
    back = panel.to_long(panel.standardize_keys(renamed))
    first = survey.survey_panel_first(spark, sf_mid).select("city", "territory", "year", "indicator", "value")
    assert back.select(*first.columns).exceptAll(first).count() == 0
    assert first.exceptAll(back.select(*first.columns)).count() == 0


def test_standardize_keys_defaults(spark):
    # Made-up wide rows: no territory header, an unreadable year.
    df = spark.createDataFrame([(" Centro ", "x", 1.0), ("Norte", "2019.0", 2.0)], "nombre string, Periodo string, v double")
    rows = sorted(panel.standardize_keys(df).select("territory", "year").collect())
    assert rows == [("Centro", 2023), ("Norte", 2019)]
