"""Nested validation reports: written as one JSON document, read back as one row per fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLD = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("train_years", T.ArrayType(T.IntegerType())),
    T.StructField("test_years", T.ArrayType(T.IntegerType())),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

REPORT = T.StructType([
    T.StructField("n_folds", T.LongType()),
    T.StructField("mean_rmse", T.DoubleType()),
    T.StructField("mean_mae", T.DoubleType()),
    T.StructField("mean_r2", T.DoubleType()),
    T.StructField("folds", T.ArrayType(FOLD)),
])


def write_metrics(folds: DataFrame, path: str) -> None:
    """Write the fold rows as one nested JSON report (summary scalars plus the list of folds)."""
    report = folds.agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("rmse").alias("mean_rmse"),
        F.avg("mae").alias("mean_mae"), F.avg("r2").alias("mean_r2"),
        F.array_sort(F.collect_list(F.struct(*[f.name for f in FOLD.fields]))).alias("folds"))
    report.coalesce(1).write.mode("overwrite").json(path)


def scan_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a nested report back flat, one row per fold."""
    return spark.read.schema(REPORT).json(path).select(F.inline("folds"))
