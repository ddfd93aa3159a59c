"""Model jobs: training rows, walk-forward validation, the published model and its explanations.

The fitted model is saved under the session's checkpoint folder (or a given
path) and reused by the scoring and explanation jobs of the same session.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.operators import model as md
from comunalytics.operators.common import checkpoint_dir, materialize
from comunalytics.plans import survey
from comunalytics.sources.metrics import scan_metrics, write_metrics
from comunalytics.sources.tables import output_location, publish

_FITTED: dict = {}


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: six sub-indices, normalised year and the composite score as label."""
    return materialize(md.build_features(survey.index_table(spark, data_dir)))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold and role (train or test) of each training row, in time order."""
    return md.walk_forward_folds(model_features(spark, data_dir)) \
        .select("fold", "city", "territory", "year", "position", "role")


def _empty_like(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def fitted_model_path(spark: SparkSession, features: DataFrame, params=None, output_path: str | None = None) -> str | None:
    """Fit and save the model, once per session and content of ``features``; None when there are no training rows."""
    n, content = features.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*features.columns).cast("decimal(38,0)"))).first()
    if n == 0:
        return None
    key = (spark.sparkContext.applicationId, n, str(content), json.dumps(params or {}, sort_keys=True), output_path)
    if key not in _FITTED:
        path = output_path or "/".join([checkpoint_dir(spark).rstrip("/"), "models",
                                        hashlib.sha1(repr(key).encode()).hexdigest()])
        md.save_model(md.fit(features, params), path)
        _FITTED[key] = path
    return _FITTED[key]


def boosted_model_fit(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Fit and save the model on all training rows; in-sample predictions of the reloaded model."""
    feats = model_features(spark, data_dir)
    path = fitted_model_path(spark, feats, output_path=output_path)
    if path is None:
        return _empty_like(spark, "city string, territory string, year int, label double, prediction double")
    return md.predict(md.load_model(path), feats).select(*md.KEY, "label", "prediction")


def latest_year_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved-model predictions for each city's latest-year districts."""
    feats = model_features(spark, data_dir)
    path = fitted_model_path(spark, feats)
    if path is None:
        return _empty_like(spark, "city string, territory string, year int, score double, prediction double")
    latest = feats.join(feats.groupBy("city").agg(F.max("year").alias("year")), ["city", "year"])
    return md.predict(md.load_model(path), latest) \
        .select(*md.KEY, F.col("label").alias("score"), "prediction")


def _fold_predictions(folds: DataFrame, params=None) -> DataFrame:
    """Predictions of each fold's rows by a model fitted on its training rows; ``folds`` must have some."""
    folds = materialize(folds)
    ks = [r.fold for r in folds.select("fold").distinct().collect()]

    def one(k):
        part = folds.filter(F.col("fold") == k)
        model = md.fit(part.filter(F.col("role") == "train"), params)
        return md.predict(model, part)

    # Folds are independent: fit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, sorted(ks)))


FOLD_SCHEMA = ("fold int, train_years array<int>, test_years array<int>, n_train bigint, n_test bigint, "
               "rmse double, mae double, r2 double")


def _fold_years(pred: DataFrame) -> DataFrame:
    """Years and row counts of the training and test rows of each fold."""
    return pred.groupBy("fold").agg(
        F.array_sort(F.collect_set(F.when(F.col("role") == "train", F.col("year")))).alias("train_years"),
        F.array_sort(F.collect_set(F.when(F.col("role") == "test", F.col("year")))).alias("test_years"),
        F.count_if(F.col("role") == "train").alias("n_train"),
        F.count_if(F.col("role") == "test").alias("n_test"))


def _test_errors(folds: DataFrame) -> DataFrame:
    """Years, row counts and test errors of each fold."""
    pred = materialize(_fold_predictions(folds))
    metrics = md.regression_metrics(pred.filter(F.col("role") == "test"), ("fold",))
    return _fold_years(pred).join(metrics, "fold").select(
        "fold", "train_years", "test_years", "n_train", "n_test", "rmse", "mae", "r2")


def fold_metrics(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """RMSE, MAE and R² of each walk-forward fold's test block.

    The folds are written as one nested JSON report (at ``output_path`` or
    ``fold_metrics.json`` in the session's output folder) and read back flat.
    """
    feats = model_features(spark, data_dir)
    if feats.isEmpty():
        return _empty_like(spark, FOLD_SCHEMA)
    out = _test_errors(md.walk_forward_folds(feats))
    path = output_location(spark, "fold_metrics.json", output_path)
    write_metrics(out, path)
    return scan_metrics(spark, path)


def whole_year_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² on whole years that the fold's model has not seen."""
    folds = materialize(md.whole_year_folds(model_features(spark, data_dir)))
    return _empty_like(spark, FOLD_SCHEMA) if folds.isEmpty() else _test_errors(folds)


def forecast_errors(known: DataFrame) -> DataFrame:
    """How well next year's score is forecast for whole held-out years, beside the guess that it stays as it is.

    ``known`` has feature columns, ``score`` and next year's score as ``label``. Each fold's model is fitted on earlier years only.
    """
    spark = known.sparkSession
    folds = materialize(md.whole_year_folds(known))
    if folds.isEmpty():
        return _empty_like(spark, FOLD_SCHEMA + ", unchanged_rmse double, unchanged_mae double")
    unchanged = md.regression_metrics(folds.where("role = 'test'").withColumn("prediction", F.col("score")), ("fold",))
    return _test_errors(folds).join(unchanged.select(
        "fold", F.col("rmse").alias("unchanged_rmse"), F.col("mae").alias("unchanged_mae")), "fold")


def next_year_score_forecast(spark: SparkSession, data_dir: str, output_path: str | None = None,
                             errors_path: str | None = None) -> DataFrame:
    """Each district's score and its forecast for the following year.

    The model is saved at ``output_path``. A forecast that is good on the rows it was fitted on says little about the next year,
    so the errors on held-out years are published too (at ``errors_path`` or as ``next_year_forecast_errors``).
    """
    rows = materialize(md.next_year_targets(model_features(spark, data_dir)).withColumnRenamed("label", "score"))
    known = materialize(rows.where("target is not null").withColumnRenamed("target", "label"))
    path = fitted_model_path(spark, known, output_path=output_path)
    publish(forecast_errors(known), "next_year_forecast_errors", errors_path)
    predicted = rows.withColumn("prediction", F.lit(None).cast("double")) if path is None else md.predict(md.load_model(path), rows)
    return predicted.select(*md.KEY, "score", "target", "prediction")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of the fold metrics and the best fold."""
    folds = fold_metrics(spark, data_dir)
    return folds.agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("rmse").alias("mean_rmse"), F.stddev_samp("rmse").alias("std_rmse"),
        F.avg("mae").alias("mean_mae"), F.stddev_samp("mae").alias("std_mae"),
        F.avg("r2").alias("mean_r2"), F.stddev_samp("r2").alias("std_r2"),
        F.min_by("fold", F.struct("rmse", "fold")).alias("best_fold"))


def _gains(spark: SparkSession, features: DataFrame) -> DataFrame:
    path = fitted_model_path(spark, features)
    if path is None:
        return _empty_like(spark, "feature string, share double, rank int")
    return md.gain_importance(md.node_table(spark, path), spark)


def _attributions(spark: SparkSession, features: DataFrame) -> DataFrame:
    path = fitted_model_path(spark, features)
    if path is None:
        return _empty_like(spark, "city string, territory string, year int, feature string, "
                                  "attribution double, base_value double")
    return md.explain_rows(features, md.node_table(spark, path))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised split gain per feature of the fitted model."""
    return _gains(spark, model_features(spark, data_dir))


def row_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact additive attribution of every prediction to every feature."""
    return _attributions(spark, model_features(spark, data_dir))


def mean_abs_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global importance as the mean absolute attribution per feature."""
    return md.mean_abs_attribution(row_attributions(spark, data_dir))


def importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain-based and attribution-based rankings side by side."""
    feats = model_features(spark, data_dir)
    return md.compare_importances(_gains(spark, feats), md.mean_abs_attribution(_attributions(spark, feats)))


def model_tuning(spark: SparkSession, data_dir: str, grid: dict[str, list], trees: int = md.DEFAULT_PARAMS["maxIter"]) -> DataFrame:
    """Grid search inside each walk-forward training fold by inner contiguous cross-validation, then refit.

    Inner folds are contiguous blocks in time order, ``max(2, min(3, n // 30))``
    of them. ``grid`` lists the values to try by parameter name. Returns per outer fold the chosen parameters, their inner RMSE and
    the refit model's RMSE on the fold's test block.
    """
    schema = "fold int, params map<string,double>, inner_rmse double, test_rmse double"
    feats = model_features(spark, data_dir)
    if feats.isEmpty():
        return _empty_like(spark, schema)
    folds = materialize(md.walk_forward_folds(feats))
    rows = []
    for k in sorted(r.fold for r in folds.select("fold").distinct().collect()):
        part = folds.filter(F.col("fold") == k)
        train = part.filter(F.col("role") == "train")
        n = train.count()
        inner = max(2, min(3, n // 30))
        train = train.withColumn("inner_fold", F.least(
            F.floor((F.col("position") - 1) * inner / F.lit(n)).cast("int"), F.lit(inner - 1)))
        pipe = md.pipeline({"maxIter": trees})
        gbt = pipe.getStages()[1]
        builder = ParamGridBuilder()
        for name, values in grid.items():
            builder = builder.addGrid(gbt.getParam(name), values)
        maps = builder.build()
        cv = CrossValidator(estimator=pipe, estimatorParamMaps=maps, foldCol="inner_fold",
                            evaluator=RegressionEvaluator(metricName="rmse"), parallelism=4, seed=42)
        cvm = cv.fit(train)
        best = int(min(range(len(maps)), key=lambda i: (cvm.avgMetrics[i], i)))
        pred = md.predict(cvm.bestModel, part.filter(F.col("role") == "test"))
        test = md.regression_metrics(pred.withColumn("fold", F.lit(k)), ("fold",)).first()
        params = {p.name: float(v) for p, v in maps[best].items()}
        rows.append((int(k), params, float(cvm.avgMetrics[best]), float(test.rmse)))
    return spark.createDataFrame(rows, schema)
