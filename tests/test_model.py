"""Model jobs: fold layout, exact attributions and metrics, on the tables where scores exist."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comunalytics.operators import model as md
from comunalytics.plans import survey


@pytest.fixture(scope="module")
def features(spark, sf_large):
    return md.build_features(survey.index_table(spark, sf_large)).cache()


def test_folds_train_before_test(features):
    folds = md.walk_forward_folds(features)
    bounds = folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("position"))).alias("last_train"),
        F.min(F.when(F.col("role") == "test", F.col("position"))).alias("first_test"),
        F.count_if(F.col("role") == "test").alias("n_test")).collect()
    n = features.count()
    years = features.select("year").distinct().count()
    k = max(2, min(years - 1, 5))
    assert len(bounds) == k
    for b in bounds:
        assert b.last_train < b.first_test and b.n_test == n // (k + 1)


def test_attributions_add_up_to_predictions(spark, features, scratch_dir):
    model = md.fit(features, {"maxIter": 12})
    path = f"{scratch_dir}/model"
    md.save_model(model, path)
    pred = md.predict(md.load_model(path), features).select(*md.KEY, "prediction")
    attr = md.explain_rows(features, md.node_table(spark, path))
    sums = attr.groupBy(*md.KEY).agg((F.sum("attribution") + F.first("base_value")).alias("total"))
    worst = sums.join(pred, md.KEY).select(F.max(F.abs(F.col("total") - F.col("prediction")))).first()[0]
    assert worst < 1e-6
    climate = attr.filter(F.col("feature") == "idx_climate").agg(F.max(F.abs("attribution"))).first()[0]
    assert climate == 0.0


def test_regression_metrics_match_their_formulas(spark):
    rows = [(1, 1.0, 1.5), (1, 2.0, 1.0), (1, 3.0, 3.5), (2, 0.0, 0.0), (2, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "fold int, label double, prediction double")
    got = {r.fold: r for r in md.regression_metrics(df, ("fold",)).collect()}
    err = [0.5, -1.0, 0.5]
    sst = sum((y - 2.0) ** 2 for y in (1.0, 2.0, 3.0))
    assert math.isclose(got[1].rmse, math.sqrt(sum(e * e for e in err) / 3))
    assert math.isclose(got[1].mae, sum(abs(e) for e in err) / 3)
    assert math.isclose(got[1].r2, 1 - sum(e * e for e in err) / sst)
    assert got[2].rmse == 0.0


def test_published_model_meets_its_acceptance_bounds(spark, sf_large, scratch_dir):
    from comunalytics.plans import model as plans

    fit = plans.boosted_model_fit(spark, sf_large, output_path=f"{scratch_dir}/published").cache()
    m = md.regression_metrics(fit.withColumn("fold", F.lit(0)), ("fold",)).first()
    assert m.rmse <= 0.02 and m.r2 >= 0.9
    again = md.predict(md.load_model(f"{scratch_dir}/published"), md.build_features(survey.index_table(spark, sf_large)))
    diff = fit.join(again.select(*md.KEY, F.col("prediction").alias("p2")), md.KEY) \
        .select(F.max(F.abs(F.col("prediction") - F.col("p2")))).first()[0]
    assert diff == 0.0

    gain = plans.gain_importance(spark, sf_large).collect()
    assert math.isclose(sum(r.share for r in gain), 1.0) and all(r.share >= 0 for r in gain)
    assert [r.share for r in gain if r.feature == "idx_climate"] == [0.0]

    latest = plans.latest_year_prediction(spark, sf_large)
    mae = latest.select(F.avg(F.abs(F.col("prediction") - F.col("score")))).first()[0]
    assert mae <= 0.03


def test_fold_report_round_trip_and_summary(spark, sf_large, scratch_dir):
    from comunalytics.plans import model as plans

    folds = plans.fold_metrics(spark, sf_large, output_path=f"{scratch_dir}/metrics").cache()
    rows = sorted(folds.collect())
    assert rows and sum(r.rmse for r in rows) / len(rows) <= 0.05
    for r in rows:
        assert max(r.train_years) <= min(r.test_years)
    summary = plans.cv_summary(spark, sf_large).first()
    assert summary.n_folds == len(rows)
    best = min(rows, key=lambda r: (r.rmse, r.fold))
    assert summary.best_fold == best.fold


def test_whole_years_are_either_seen_or_unseen(spark):
    # made-up districts over seven years, some with several rows a year
    rows = [(f"d{d}", y) for y in range(2010, 2017) for d in range(1 + y % 3)]
    df = spark.createDataFrame(rows, "territory string, year int")
    folds = {}
    for r in md.whole_year_folds(df).collect():
        folds.setdefault((r.fold, r.role), []).append((r.territory, r.year))
    y, k, t = 7, 5, 1
    assert len(folds) == 2 * k
    for i in range(1, k + 1):
        cut = y - (k - i + 1) * t
        for role, years in (("train", range(2010, 2010 + cut)), ("test", range(2010 + cut, 2010 + cut + t))):
            assert sorted(folds[i, role]) == sorted(r for r in rows if r[1] in years)
    assert md.whole_year_folds(df.where("year = 2010")).count() == 0
    assert md.whole_year_folds(df.limit(0)).count() == 0
    assert {r.fold for r in md.whole_year_folds(df.where("year < 2012")).collect()} == {1}


def test_targets_are_next_years_labels(spark):
    df = spark.createDataFrame([("A", "x", 2010, 0.1), ("A", "x", 2011, 0.2), ("A", "y", 2012, 0.3), ("B", "x", 2012, 0.4), ("A", "x", 2013, 0.5)],
                               "city string, territory string, year int, label double")
    got = {(r.city, r.territory, r.year): r.target for r in md.next_year_targets(df).collect()}
    assert got == {("A", "x", 2010): 0.2, ("A", "x", 2011): None, ("A", "y", 2012): None, ("B", "x", 2012): None, ("A", "x", 2013): None}


def test_forecasts_and_their_errors_on_unseen_years(spark, sf_large, scratch_dir):
    from comunalytics.plans import model as plans

    rows = plans.next_year_score_forecast(spark, sf_large, f"{scratch_dir}/forecast", f"{scratch_dir}/errors").cache()
    known = rows.where("target is not null").withColumns({"label": F.col("target"), "fold": F.lit(0)})
    assert md.regression_metrics(known).first().r2 >= 0.2
    assert rows.where("prediction is null").count() == 0 < rows.where("target is null").count()
    errors = spark.read.parquet(f"{scratch_dir}/errors").collect()
    assert errors and all(max(r.train_years) < min(r.test_years) for r in errors)
    for r in errors:
        tested = known.where(F.col("year").isin(r.test_years)).select(F.sqrt(F.avg((F.col("score") - F.col("target")) ** 2))).first()[0]
        assert math.isclose(r.unchanged_rmse, tested, rel_tol=1e-9) and 0 < r.rmse < 1


def test_whole_year_validation_meets_its_bound(spark, sf_large):
    from comunalytics.plans import model as plans

    rows = plans.whole_year_validation(spark, sf_large).collect()
    assert rows and sum(r.rmse for r in rows) / len(rows) <= 0.05
    assert all(max(r.train_years) < min(r.test_years) for r in rows)


def test_attribution_rankings(spark):
    attributions = spark.createDataFrame([("a", 0.5), ("a", -0.1), ("b", 0.4), ("b", -0.4), ("c", 0.0)], "feature string, attribution double")
    ranked = md.mean_abs_attribution(attributions)
    assert [(r.feature, r["rank"]) for r in ranked.orderBy("rank").collect()] == [("b", 1), ("a", 2), ("c", 3)]
