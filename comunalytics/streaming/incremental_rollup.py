"""Keep the published station-year roll-up current as new gauge files arrive.

New files are picked up by a Structured Streaming file source, so each file is
processed once and a restarted job resumes where it stopped. Every micro-batch

1. reduces its valid readings to a *value histogram*: one row per station,
   year and distinct ``p1`` with the number of readings holding that value.
   Rain values are quantised, so the histogram is small, and it is an exact,
   mergeable summary: mean, maximum and the exact percentile follow from it.
2. adds the histogram to the log of counts (``streaming.counts_log``), under the number of
   the batch, so a retried batch does not count twice. The log is compacted
   whenever ``COMPACT_AFTER`` batches have been added.
3. rebuilds the years present in the batch from the log and replaces their
   partitions of the published table. Nothing is copied from the published
   table, so a year that a crash left without its partition is whole again
   once the batch is retried or the year is next touched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comunalytics import schemas
from comunalytics.operators import telemetry as tm
from comunalytics.streaming import counts_log

#: Batches added to the log before their parts are merged.
COMPACT_AFTER = 50
PUBLISHED_COLUMNS = ["station_id", "year", "territory", "mean_mm", "max_mm", "p95_mm", "n_readings"]


def value_histogram(readings: DataFrame, *by: str) -> DataFrame:
    """Valid readings counted per station, year and value (and ``by``), with the smallest city folder seen.

    The rows are only counted, with the city among the keys, since the smallest of texts would have each task sort all its rows.
    """
    keys = [*by, "station_id", "year", "p1"]
    counted = tm.valid_readings(readings).groupBy(*keys, tm.city_of_path().alias("path_city")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("path_city").alias("path_city"))


def stats_from_histogram(hist: DataFrame, percentile: float = 0.95) -> DataFrame:
    """Station-year mean, maximum, exact percentile and count from value counts."""
    return (hist.groupBy("station_id", "year")
            .agg((F.sum(F.col("p1") * F.col("n")) / F.sum("n")).alias("mean_mm"),
                 F.max("p1").alias("max_mm"),
                 F.percentile("p1", F.lit(percentile), F.col("n")).alias("p95_mm"),
                 F.sum("n").alias("n_readings"),
                 F.min("path_city").alias("path_city")))


def _paths(state_dir: str) -> dict:
    root = state_dir.rstrip("/")
    return {"log": f"{root}/counts_log", "published": f"{root}/published",
            "checkpoint": f"{root}/checkpoint"}


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def merge_batch(batch: DataFrame, batch_id: int, state_dir: str, gauges: DataFrame,
                districts: DataFrame) -> None:
    """Fold one micro-batch of new reading rows into the log and the published table."""
    spark, paths = batch.sparkSession, _paths(state_dir)
    name = f"batch-{int(batch_id)}"
    counts_log.add(spark, paths["log"], value_histogram(batch).withColumn("delivery", F.lit(name)),
                   spark.createDataFrame([(name,)], "delivery string"))
    # A handful of literal years, so that the scan of the log reads their partitions only. A batch that is
    # already merged has none: it was published before that.
    years = [r.year for r in counts_log.added(spark, paths["log"], name).select("year").distinct().collect()]
    if not years:
        return
    hist = counts_log.counts(spark, paths["log"]).where(F.col("year").isin(years))
    fresh = tm.round_stats(tm.attach_territory(stats_from_histogram(hist), gauges, districts),
                           ["mean_mm", "max_mm", "p95_mm"])
    _overwrite_partitions(fresh.select(*PUBLISHED_COLUMNS), paths["published"], ["year"])
    if counts_log.part_count(spark, paths["log"]) >= COMPACT_AFTER:
        counts_log.compact(spark, paths["log"])


def start_incremental_rollup(spark: SparkSession, landing_dir: str, state_dir: str, gauges: DataFrame,
                             districts: DataFrame, max_files_per_trigger: int = 100,
                             available_now: bool = True) -> StreamingQuery:
    """Start the job over the Parquet delivery files arriving in ``landing_dir``.

    ``state_dir`` (in shared storage) holds the log of counts, the published
    table and the stream checkpoint. With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running.
    """
    paths = _paths(state_dir)
    stream = (spark.readStream.schema(schemas.GAUGE_READINGS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    gauges = gauges.select("station_id", "city", "lat", "lon")
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: merge_batch(df, bid, state_dir, gauges, districts))
              .option("checkpointLocation", paths["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_rollup(spark: SparkSession, state_dir: str) -> DataFrame:
    """The published station-year table."""
    published = _read_if_present(spark, _paths(state_dir)["published"])
    if published is None:
        return spark.createDataFrame([], "station_id bigint, year int, territory string, mean_mm double, "
                                         "max_mm double, p95_mm double, n_readings bigint")
    return published.select(
        "station_id", F.col("year").cast("int").alias("year"), "territory", "mean_mm", "max_mm", "p95_mm",
        F.col("n_readings").cast("long").alias("n_readings"))
