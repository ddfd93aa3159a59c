"""A stored log of reading counts that deliveries are added to and that can be merged into few files.

Each delivery adds a part: its valid readings counted per gauge, year and value. Many
small parts make every later read slower, so the log is compacted from time to time.

The log is a series of epochs, each in a folder of its own::

    epochs/            one row for each finished compaction: its number and folder
    <folder>/merged    counts of all earlier deliveries, by year
    <folder>/included  the deliveries merged there
    <folder>/parts     counts of deliveries added since, by delivery
    <folder>/logged    the deliveries added since

A part counts once its delivery is in ``logged``, and a compaction once its row is in ``epochs``. Both are
written last, as a single file. Whatever a stopped job leaves behind is therefore ignored, and the same step can simply
be run again. A log has one writer at a time. Compaction deletes nothing: folders of earlier epochs
may still be read, and can be removed by hand when no job uses them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS = "station_id bigint, year int, p1 double, n bigint, path_city string"
FIRST = "epoch-0"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _epoch(spark: SparkSession, log_dir: str) -> tuple[int, str]:
    """Number and folder of the latest finished compaction."""
    latest = _read(spark, f"{log_dir}/epochs", "epoch int, folder string").agg(F.max(F.struct("epoch", "folder")).alias("e")).first().e
    return (latest.epoch, f"{log_dir}/{latest.folder}") if latest else (0, f"{log_dir}/{FIRST}")


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the deliveries that were added completely since the compaction."""
    logged = _read(spark, f"{folder}/logged", "delivery string")
    return _read(spark, f"{folder}/parts", f"{COUNTS}, delivery string").join(logged, "delivery", "left_semi")


def deliveries(spark: SparkSession, log_dir: str) -> DataFrame:
    """``delivery``: everything the log contains."""
    _, folder = _epoch(spark, log_dir)
    return _read(spark, f"{folder}/included", "delivery string").union(_read(spark, f"{folder}/logged", "delivery string"))


def part_count(spark: SparkSession, log_dir: str) -> int:
    """Deliveries added since the last compaction."""
    return _read(spark, f"{_epoch(spark, log_dir)[1]}/logged", "delivery string").count()


def added(spark: SparkSession, log_dir: str, delivery: str) -> DataFrame:
    """The counts one delivery has added, while it has a part of its own."""
    return _parts(spark, _epoch(spark, log_dir)[1]).where(F.col("delivery") == delivery).drop("delivery")


def counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """``station_id, year, p1, n, path_city``: how many readings have each value; -0.0 is 0.0 and all NaN are one value.

    A filter on ``year`` or ``station_id`` reaches the stored files.
    """
    _, folder = _epoch(spark, log_dir)
    rows = _read(spark, f"{folder}/merged", COUNTS).unionByName(_parts(spark, folder).drop("delivery"))
    return rows.groupBy("station_id", "year", "p1").agg(F.sum("n").alias("n"), F.min("path_city").alias("path_city"))


def add(spark: SparkSession, log_dir: str, new_counts: DataFrame, offered: DataFrame) -> None:
    """Add deliveries; those already in the log are left out.

    ``offered`` lists them as ``delivery``; ``new_counts`` has their counts, with the same column. A delivery is
    always offered whole.
    """
    _, folder = _epoch(spark, log_dir)
    known = deliveries(spark, log_dir)
    # a delivery that an interrupted job had begun is written anew
    (new_counts.join(known, "delivery", "left_anti").repartition("delivery", "station_id", "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{folder}/parts"))
    fresh = offered.select("delivery").distinct().join(known, "delivery", "left_anti")
    fresh.coalesce(1).write.mode("append").parquet(f"{folder}/logged")


def merge_parts(spark: SparkSession, log_dir: str) -> tuple[int, str]:
    """First step of a compaction: write all counts into a new folder, which nothing reads yet."""
    epoch, _ = _epoch(spark, log_dir)
    name = f"epoch-{epoch + 1}-{uuid.uuid4().hex[:12]}"
    counts(spark, log_dir).repartition("year", "station_id").write.partitionBy("year").parquet(f"{log_dir}/{name}/merged")
    deliveries(spark, log_dir).write.parquet(f"{log_dir}/{name}/included")
    return epoch + 1, name


def compact(spark: SparkSession, log_dir: str) -> None:
    """Merge all parts into few files. If this stops halfway, the log is as before."""
    finished = spark.createDataFrame([merge_parts(spark, log_dir)], "epoch int, folder string")
    finished.coalesce(1).write.mode("append").parquet(f"{log_dir}/epochs")
