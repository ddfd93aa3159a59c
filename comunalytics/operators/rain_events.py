"""The curated readings table and the storms found in it.

Deliveries repeat and correct readings. The curated table holds one reading per
gauge and time, so that everything derived from it counts each minute of rain
once. Storms are runs of wet readings; flood and landslide risk follows from
their total and from their heaviest hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.functions.time import epoch_micros
from comunalytics.operators import telemetry as tm

HOUR_US = 3_600_000_000
#: Dry hours that end a storm.
GAP_HOURS = 6


def curated_readings(readings: DataFrame, valid_quality=tm.VALID_QUALITY) -> DataFrame:
    """One valid reading per gauge and time: of several, the one received last, then the one with the most rain.

    ``n_deliveries`` counts the valid readings behind a row and ``n_values``
    their distinct values. Deliveries of one value are combined first, so a
    reading that is delivered very often is not gathered in one task, and the
    order of the input rows does not matter.
    """
    winner = F.max(F.struct("received_at", "p1"))
    per_value = (tm.valid_readings(readings, valid_quality).filter(~F.isnan("p1"))
                 .groupBy("station_id", "ts", "p1")
                 .agg(F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("station_id", "ts")
            .agg(winner.alias("w"), F.sum("n").alias("n_deliveries"), F.count(F.lit(1)).alias("n_values"))
            .select("station_id", "ts", "w.p1", "w.received_at", "n_deliveries", "n_values"))


def _rainy_hours(curated: DataFrame) -> DataFrame:
    """One row per gauge and clock hour with rain: first and last wet time, count, total and ``peak_hour_mm``.

    The heaviest 60 minutes start at a wet reading. They take the rest of its
    clock hour and the beginning of the next one, so every wet reading is also
    copied to the hour before its own. Both parts are running sums.
    """
    wet = curated.filter(F.col("p1") > 0).select("station_id", "ts", "p1", epoch_micros(F.col("ts")).alias("us"))
    hour = F.floor(F.col("us") / HOUR_US)
    placed = wet.select("*", F.inline(F.array(F.struct(hour.alias("hour"), F.lit(True).alias("own")),
                                              F.struct((hour - 1).alias("hour"), F.lit(False).alias("own")))))
    block = Window.partitionBy("station_id", "hour")
    rest = F.sum(F.when(F.col("own"), F.col("p1"))).over(
        block.orderBy(F.desc("us")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    beginning = F.sum(F.when(~F.col("own"), F.col("p1"))).over(
        block.orderBy("us").rangeBetween(Window.unboundedPreceding, HOUR_US - 1))
    return (placed.withColumn("hour_mm", rest + F.coalesce(beginning, F.lit(0.0))).filter("own")
            .groupBy("station_id", "hour")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_wet"),
                 F.sum("p1").alias("total_mm"), F.max("hour_mm").alias("peak_hour_mm")))


def storm_events(curated: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Storms of each gauge: longest runs of wet readings with gaps of at most ``gap_hours`` (1 or more).

    A gap that ends a storm is longer than an hour, so no storm begins inside
    a clock hour with rain. Readings are therefore summed up per gauge and
    clock hour first, and only those hours are put in order per gauge: their number is
    bounded by the length of the record, however often a gauge reports.
    """
    if gap_hours < 1:
        raise ValueError("gap_hours must be at least 1")
    in_order = Window.partitionBy("station_id").orderBy("hour")
    gap = epoch_micros(F.col("first_ts")) - epoch_micros(F.lag("last_ts").over(in_order))
    hours = (_rainy_hours(curated).withColumn("begins", F.when(gap > gap_hours * HOUR_US, 1).otherwise(0))
             .withColumn("storm", F.sum("begins").over(in_order)))
    return (hours.groupBy("station_id", "storm")
            .agg(F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"),
                 F.sum("n_wet").alias("n_wet"), F.sum("total_mm").alias("total_mm"),
                 F.max("peak_hour_mm").alias("peak_hour_mm"))
            .drop("storm"))
