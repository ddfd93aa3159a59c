"""Daily rain per gauge, maintained incrementally as reading rows arrive.

Reading rows arrive in ``received_at`` order. A valid reading counts when it
arrives on time: before its reading day's start plus the allowed lateness
(48 hours by default, i.e. by the end of the following day). Late readings are
ignored, which is an explicit row filter and therefore independent of how rows
are grouped into micro-batches.

State is one running sum and count per open station-day. A row belongs to the
earlier of its reading day and its arrival day, and the watermark on that day
lets Spark close it and append its sums to the output table once no on-time
row for it can arrive any more. Spark treats a key as closed when its event
time is at or below the watermark (latest day seen minus the delay), so with a
delay equal to the allowed lateness day ``d`` closes once a row of day
``d + 2`` has been seen. That row arrived on ``d + 2`` or later, so every later
arrival is past the deadline of day ``d`` (``d + 48 h``). A reading dated in
the future cannot move the watermark past its own arrival. Its day may be
appended in several parts, which are added up when the table is read.

Days still open when the input is exhausted are read from the query's state
(the state data source), so the final table is complete without waiting for
more data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comunalytics import schemas
from comunalytics.functions import parse_reading_time
from comunalytics.operators import telemetry as tm

OUTPUT_COLUMNS = ["station_id", "day", "total_mm", "n_readings"]


def on_time_readings(readings: DataFrame, allowed_lateness_hours: int = 48) -> DataFrame:
    """Valid readings received before their day's start plus the allowed lateness, with ``day``."""
    # Exploded from an array of one, so that the text is parsed once and not in each filter and column that uses the time.
    timed = readings.withColumn("ts", F.explode(F.array(parse_reading_time("ts_text"))))
    valid = timed.filter(tm.validity()).withColumns({"year": F.year("ts"), "day": F.to_date("ts")})
    deadline = F.timestamp_add("HOUR", F.lit(allowed_lateness_hours), F.col("day").cast("timestamp_ntz"))
    return valid.filter(F.col("received_at") < deadline)


def running_daily_totals(readings: DataFrame, allowed_lateness_hours: int = 48) -> DataFrame:
    """Streaming sums of on-time readings per station and day, in one or more parts, closed by an event-time watermark."""
    # Watermarks need a time-zone-aware timestamp: midnight UTC of the day.
    closing = F.least(F.col("day"), F.to_date("received_at"))
    keyed = on_time_readings(readings, allowed_lateness_hours).withColumn(
        "closing_day", F.timestamp_seconds(F.unix_date(closing).cast("long") * 86400))
    return (keyed.withWatermark("closing_day", f"{allowed_lateness_hours} hours")
            .groupBy("station_id", "closing_day", "day")
            .agg(F.sum("p1").alias("total_mm"), F.count(F.lit(1)).alias("n_readings")))


def start_daily_totals(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       allowed_lateness_hours: int = 48, max_files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the job over Parquet reading files arriving in ``landing_dir``.

    Files are taken in arrival (modification time) order. Closed days are
    appended to ``output_dir``; the file sink and the checkpoint make each
    closed day appear exactly once across restarts.
    """
    stream = (spark.readStream.schema(schemas.GAUGE_READINGS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    out = running_daily_totals(stream, allowed_lateness_hours).select(
        "station_id", "day", "total_mm", "n_readings")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_days(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Station-days still held in the query's state after its last committed batch."""
    try:
        state = spark.read.format("statestore").load(checkpoint_dir)
    except AnalysisException:
        return spark.createDataFrame([], "station_id bigint, day date, total_mm double, n_readings bigint")
    # The value holds the aggregation buffers in aggregate order: the sum, then the count.
    return state.selectExpr("key.station_id", "key.day", "value.*") \
        .toDF("station_id", "day", "total_mm", "n_readings")


def final_daily_totals(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Closed days from the output table plus the days still open, totals rounded to 4 places."""
    closed = spark.read.schema("station_id bigint, day date, total_mm double, n_readings bigint") \
        .parquet(output_dir)
    parts = closed.unionByName(open_days(spark, checkpoint_dir))
    return parts.groupBy("station_id", "day").agg(
        F.bround(F.sum("total_mm"), 4).alias("total_mm"), F.sum("n_readings").alias("n_readings"))
