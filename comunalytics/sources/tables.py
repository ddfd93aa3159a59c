"""Parquet tables with declared schemas, and result writers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from comunalytics import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    A declared schema keeps the scan free of inference and lets Catalyst prune
    columns and push filters into the Parquet reader.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a result table, replacing any earlier one at ``path``.

    CSV output carries a header row; Parquet is the default.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


# Session setting naming the folder (shared storage) where published tables go by default.
OUTPUT_DIR_CONF = "comunalytics.output.dir"


def output_location(spark: SparkSession, name: str, output_path: str | None = None) -> str:
    """Where a job publishes its table: ``output_path`` if given, else a new folder in ``<output dir>/<name>``.

    Each run has a folder of its own there, so that results read from an earlier run stay valid.

    The output folder is the session setting ``comunalytics.output.dir``; without
    it, a ``published`` folder under the session's shared checkpoint folder is used.
    """
    if output_path:
        return output_path
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        from comunalytics.operators.common import checkpoint_dir
        root = f"{checkpoint_dir(spark).rstrip('/')}/published"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def publish(df: DataFrame, name: str, output_path: str | None = None) -> DataFrame:
    """Write ``df`` as the published table ``name`` (replacing any earlier one) and return the written table."""
    spark = df.sparkSession
    path = output_location(spark, name, output_path)
    write_table(df, path)
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a result CSV with a header row (a leading byte-order mark is dropped).

    Header names are trimmed of surrounding white space.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*[c.strip().lstrip("﻿") for c in df.columns])
