"""Delivered rain-gauge CSV files: typed scan, tolerant scan and file listing.

Each gauge delivers CSV files named ``Estacion_pluviometrica_<code>_<from>_<to>[_loteNN].csv``
in a folder per city, with the header ``codigo,fecha_hora,p1,p2,calidad``.
The scans read every file of a folder tree in one distributed job with a
declared schema, so nothing is inferred and no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comunalytics import schemas
from comunalytics.operators.common import materialize

READING_GLOB = "Estacion_pluviometrica_*.csv"
_CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, schema: T.StructType, glob: str):
    return (spark.read.schema(schema).option("header", True)
            .option("pathGlobFilter", glob).option("recursiveFileLookup", True))


def _decoded(path) -> Column:
    """A path without its URI escapes. Every row pays for this, so it should be given no more than the needed part."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _with_file(df: DataFrame) -> DataFrame:
    """Add the file's path and modification time from the scan's metadata."""
    return df.withColumns({
        "file_path": F.col("_metadata.file_path"),
        "received_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz")})


def _as_readings(df: DataFrame) -> DataFrame:
    """Rename file columns to reading columns; the path keeps its last two segments (city and file)."""
    return df.select(
        _decoded(F.substring_index("file_path", "/", -2)).alias("source_path"),
        F.col("codigo").alias("station_id"), F.col("fecha_hora").alias("ts_text"),
        "p1", "p2", F.col("calidad").alias("quality"), "received_at")


def scan_readings(spark: SparkSession, root: str, glob: str = READING_GLOB) -> DataFrame:
    """All reading rows below ``root``; ``received_at`` is the file's modification time."""
    return _as_readings(_with_file(_reader(spark, schemas.READING_FILE, glob).csv(root)))


def scan_readings_tolerant(spark: SparkSession, root: str, glob: str = READING_GLOB) -> tuple[DataFrame, DataFrame]:
    """Readings of the files that parse completely, and a report of every file.

    A file with any line that does not fit the schema is skipped whole. The
    report has one row per file: ``file_path``, ``station_id`` (the smallest
    gauge code inside it), the smallest and largest time text, the largest
    value of each sensor, ``n_quality_ok`` (lines with quality 1), ``n_lines``,
    ``n_bad_lines`` and ``status``, which is ``loaded`` or ``rejected``.

    A line is bad when any of its fields does not fit the schema. The CSV
    parser converts only the columns a query needs, so the report aggregates
    every column, and it is computed first and written to the checkpoint
    folder. The rows of rejected files are then removed with an anti-join on
    the file path against that small table.
    """
    schema = T.StructType(schemas.READING_FILE.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (_reader(spark, schema, glob).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT).csv(root))
    raw = _with_file(raw)
    report = (raw.groupBy("file_path")
              .agg(F.min("codigo").alias("station_id"),
                   F.min("fecha_hora").alias("first_time_text"),
                   F.max("fecha_hora").alias("last_time_text"),
                   F.max("p1").alias("max_p1"), F.max("p2").alias("max_p2"),
                   F.count_if(F.col("calidad") == 1).alias("n_quality_ok"),
                   F.count(F.lit(1)).alias("n_lines"),
                   F.count_if(F.col(_CORRUPT).isNotNull()).alias("n_bad_lines"))
              .withColumn("status", F.when(F.col("n_bad_lines") > 0, "rejected").otherwise("loaded")))
    report = materialize(report)
    rejected = report.filter(F.col("status") == "rejected").select("file_path")
    kept = raw.join(rejected, "file_path", "left_anti")
    return _as_readings(kept), report.withColumn("file_path", _decoded(F.col("file_path")))


def file_listing(spark: SparkSession, root: str, glob: str = READING_GLOB) -> DataFrame:
    """Delivered files with size and the gauge code in their name, without reading their content.

    Returns ``source_path`` (city folder and file name), ``station_id`` (the
    digits after ``Estacion_pluviometrica_``, null if absent), ``bytes`` and
    ``modified_at``. The ``binaryFile`` source lists the files in a
    distributed job; the content column is never selected, so it is not read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(root)
             .select(_decoded(F.col("path")).alias("path"),
                     "length", "modificationTime"))
    code = F.regexp_extract("path", r"Estacion_pluviometrica_(\d+)_", 1)
    return files.select(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("source_path"),
                        F.when(code != "", code.cast("long")).alias("station_id"),
                        F.col("length").alias("bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
