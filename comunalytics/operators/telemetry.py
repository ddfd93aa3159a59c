"""Rain-gauge telemetry: validation, station assignment and roll-ups.

Readings arrive one row per line of one CSV file per gauge. A reading is
valid when its quality flag is 1, it has a station and a value, and its
time text is a real ``yyyy-MM-dd HH:mm:ss`` time. All roll-ups aggregate
first and resolve the district of each gauge once, on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.functions import haversine_km, md5_slot, parse_reading_time
from comunalytics.operators.common import materialize
from comunalytics.operators.quantiles import exact_percentile, histogram, single_value_percentile

VALID_QUALITY = (1,)
HASH_SUFFIX = " [HASH]"


def city_of_path(path_col="source_path"):
    """The city folder: the text before the first ``/`` of a delivered file path."""
    return F.substring_index(F.col(path_col), "/", 1)


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add ``ts`` (naive timestamp, null when the text is not a real time)."""
    return readings.withColumn("ts", parse_reading_time("ts_text"))


def validity(valid_quality=VALID_QUALITY):
    """Boolean Column: the reading counts in roll-ups (needs ``ts``); null counts as false.

    The quality test is a plain ``IN`` so that it reaches the Parquet scan as
    a pushed filter and row groups without valid flags are skipped.
    """
    return (F.col("quality").isin(*valid_quality)
            & F.col("station_id").isNotNull()
            & F.col("p1").isNotNull()
            & F.col("ts").isNotNull())


def valid_readings(readings: DataFrame, valid_quality=VALID_QUALITY) -> DataFrame:
    """Valid readings with ``ts`` and ``year``; repeated rows are kept and count each time."""
    return (with_reading_time(readings)
            .filter(validity(valid_quality))
            .withColumn("year", F.year("ts")))


def rejection_reason(valid_quality=VALID_QUALITY):
    """The first reason a reading is ignored, or null for a valid reading (needs ``ts``)."""
    return (F.when(F.col("station_id").isNull(), "no_station")
            .when(~F.coalesce(F.col("quality").isin(*valid_quality), F.lit(False)), "bad_quality")
            .when(F.col("p1").isNull(), "no_value")
            .when(F.col("ts").isNull(), "bad_time"))


def quarantine(readings: DataFrame, valid_quality=VALID_QUALITY) -> DataFrame:
    """Every reading a roll-up ignores, with the reason; input columns are kept."""
    cols = readings.columns
    return (with_reading_time(readings)
            .withColumn("reason", rejection_reason(valid_quality))
            .filter(F.col("reason").isNotNull())
            .select(*cols, "reason"))


def nearest_district(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Nearest district centroid of the same city for each point.

    ``points`` has ``station_id, city, lat, lon``. A tie in distance goes to
    the lower ordinal. A point whose city has no districts keeps null
    territory, ordinal and distance.
    """
    d = districts.select(
        F.col("city").alias("d_city"), F.col("ordinal").alias("d_ordinal"),
        F.col("name").alias("d_name"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    joined = points.join(d, points["city"] == d["d_city"], "left")
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("d_lat"), F.col("d_lon"))
    best = F.min(F.when(F.col("d_name").isNotNull(),
                        F.struct(km.alias("km"), F.col("d_ordinal").alias("ordinal"),
                                 F.col("d_name").alias("name"))))
    return (joined.groupBy("station_id", "city").agg(best.alias("b"))
            .select("station_id", "city",
                    F.col("b.name").alias("territory"),
                    F.col("b.ordinal").alias("ordinal"),
                    F.col("b.km").alias("distance_km")))


def assign_stations(stations: DataFrame, gauges: DataFrame, districts: DataFrame) -> DataFrame:
    """Resolve the district of each station once.

    ``stations`` has one row per ``station_id`` with ``path_city``, the city
    folder of its files. A catalogued gauge gets its nearest district in the
    catalogue's city. Any other gets the district whose ordinal is the MD5
    slot of its id modulo the city's district count, suffixed `` [HASH]``.
    Returns ``station_id, city, territory, distance_km, is_hashed``.
    """
    g = gauges.select("station_id", F.col("city").alias("g_city"), "lat", "lon")
    s = stations.join(g, "station_id", "left")
    catalogued = nearest_district(
        s.filter(F.col("g_city").isNotNull())
         .select("station_id", F.col("g_city").alias("city"), "lat", "lon"),
        districts)
    counts = districts.groupBy("city").agg(F.count(F.lit(1)).alias("n_districts"))
    names = districts.select("city", "ordinal", "name").dropDuplicates(["city", "ordinal"])
    hashed = (s.filter(F.col("g_city").isNull())
              .select("station_id", F.col("path_city").alias("city"))
              .join(counts, "city", "left")
              .withColumn("ordinal", md5_slot("station_id", F.col("n_districts")))
              .join(names, ["city", "ordinal"], "left")
              .select("station_id", "city",
                      F.concat(F.col("name"), F.lit(HASH_SUFFIX)).alias("territory"),
                      F.lit(None).cast("double").alias("distance_km"),
                      F.lit(True).alias("is_hashed")))
    return (catalogued.select("station_id", "city", "territory", "distance_km",
                              F.lit(False).alias("is_hashed"))
            .unionByName(hashed))


def station_cities(readings: DataFrame) -> DataFrame:
    """One row per non-null station with ``path_city`` (the smallest city folder of its files)."""
    return (readings.filter(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(F.min(city_of_path()).alias("path_city")))


# Histogram bucket width for rain values, in mm: finer than the gauges' 0.254 mm step, so every
# bucket holds a single value and the exact percentile needs no second pass over the readings.
P1_BUCKET_MM = 0.001


def station_year_stats(valid: DataFrame, percentile: float = 0.95, bucket_mm: float = P1_BUCKET_MM) -> DataFrame:
    """Mean, maximum, exact percentile and count of ``p1`` per station and year, in one pass.

    The readings are reduced to a value histogram per station-year (an
    ordinary aggregate, combined map-side, so a gauge holding a large share
    of all rows does not skew the shuffle), and the statistics are taken from
    the histogram. Each bucket enters the percentile once with its count as
    frequency, so no buffer grows with the rows. When some bucket holds more
    than one value (continuous readings), the percentile of those
    station-years is recomputed exactly by selection. The smallest city
    folder is carried for district assignment.
    """
    keys = ["station_id", "year"]
    hist = histogram(valid, keys, "p1", bucket_mm, extra=[F.min(city_of_path()).alias("__city")])
    stats = materialize(hist.groupBy(*keys).agg(
        (F.sum("__s") / F.sum("__c")).alias("mean_mm"), F.max("__hi").alias("max_mm"),
        single_value_percentile(percentile).alias("p95_mm"),
        F.sum("__c").alias("n_readings"), F.min("__city").alias("path_city"),
        F.max(F.col("__hi") - F.col("__lo")).alias("__spread")))
    spread = stats.filter(F.col("__spread") > 0).select(*keys)
    if spread.limit(1).count() > 0:
        rows = valid.join(spread, keys, "left_semi")
        exact = exact_percentile(rows, keys, "p1", percentile, bucket_width=bucket_mm, name="__exact")
        stats = (stats.join(exact, keys, "left")
                 .withColumn("p95_mm", F.coalesce(F.col("__exact"), F.col("p95_mm"))))
    return stats.select(*keys, "mean_mm", "max_mm", "p95_mm", "n_readings", "path_city")


def round_stats(df: DataFrame, cols, places: int = 4) -> DataFrame:
    """Round the given columns half to even."""
    return df.withColumns({c: F.bround(c, places) for c in cols})


def attach_territory(stats: DataFrame, gauges: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``territory`` to aggregated rows that carry ``station_id`` and ``path_city``.

    The nearest district of every catalogued gauge is resolved once, from the
    gauge and district dimensions alone; uncatalogued gauges take the MD5 hash
    slot of their code within the city of their files. Only dimension tables are joined to the aggregated rows,
    and the readings are scanned once.
    """
    known = nearest_district(gauges.select("station_id", "city", "lat", "lon"), districts) \
        .select("station_id", F.col("territory").alias("__near"), F.lit(True).alias("__known"))
    counts = districts.groupBy(F.col("city").alias("path_city")).agg(F.count(F.lit(1)).alias("__n"))
    names = districts.select(F.col("city").alias("path_city"), F.col("ordinal").alias("__slot"),
                             F.col("name").alias("__name")).dropDuplicates(["path_city", "__slot"])
    out = (stats.join(known, "station_id", "left")
           .join(counts, "path_city", "left")
           .withColumn("__slot", F.when(F.col("__known").isNull(), md5_slot("station_id", F.col("__n"))))
           .join(names, ["path_city", "__slot"], "left"))
    territory = F.when(F.col("__known"), F.col("__near")).otherwise(
        F.concat(F.col("__name"), F.lit(HASH_SUFFIX)))
    return out.withColumn("territory", territory).drop("__near", "__known", "__n", "__slot", "__name")


def station_year_rollup(readings: DataFrame, gauges: DataFrame, districts: DataFrame,
                        valid_quality=VALID_QUALITY) -> DataFrame:
    """Valid minute readings rolled up to one row per gauge and calendar year, with its district."""
    stats = station_year_stats(valid_readings(readings, valid_quality))
    out = round_stats(attach_territory(stats, gauges, districts), ["mean_mm", "max_mm", "p95_mm"])
    return out.select("station_id", "year", "territory", "mean_mm", "max_mm", "p95_mm", "n_readings")


def daily_totals(valid: DataFrame) -> DataFrame:
    """Unrounded rain total, count and maximum per station and calendar day."""
    return (valid.withColumn("day", F.to_date("ts"))
            .groupBy("station_id", "day")
            .agg(F.sum("p1").alias("total_mm"),
                 F.max("p1").alias("max_mm"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.min(city_of_path()).alias("path_city")))


def daily_station_year_stats(daily: DataFrame, wet_threshold_mm: float = 1.0) -> DataFrame:
    """Station-year statistics over daily totals, so the percentile reflects rainy days."""
    return (daily.withColumn("year", F.year("day"))
            .groupBy("station_id", "year")
            .agg(F.avg("total_mm").alias("mean_mm"),
                 F.max("total_mm").alias("max_mm"),
                 F.percentile("total_mm", 0.95).alias("p95_mm"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.count_if(F.col("total_mm") > wet_threshold_mm).alias("wet_days"),
                 F.min("path_city").alias("path_city")))


def approx_station_year_stats(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Station-year statistics with an approximate 95th percentile (bounded memory per group)."""
    return (valid.groupBy("station_id", "year")
            .agg(F.avg("p1").alias("mean_mm"),
                 F.percentile_approx("p1", 0.95, accuracy).alias("p95_mm"),
                 F.count(F.lit(1)).alias("n_readings")))


def file_inventory(readings: DataFrame, valid_quality=VALID_QUALITY) -> DataFrame:
    """One row per delivered file: gauge code from its name, row counts and valid time range."""
    path_id = F.regexp_extract("source_path", r"Estacion_pluviometrica_([^_]*)", 1).try_cast("long")
    r = with_reading_time(readings).withColumn("path_station_id", path_id)
    ok = validity(valid_quality)
    return (r.groupBy("source_path")
            .agg(F.first(city_of_path()).alias("city"),
                 F.first("path_station_id").alias("path_station_id"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(ok).alias("n_valid"),
                 F.min(F.when(ok, F.col("ts"))).alias("first_ts"),
                 F.max(F.when(ok, F.col("ts"))).alias("last_ts"),
                 F.count_if(F.col("station_id").isNotNull()
                            & ~F.col("station_id").eqNullSafe(F.col("path_station_id")))
                 .alias("n_code_mismatch")))


def catalogue_gaps(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Gauges that report readings but are missing from the catalogue."""
    known = gauges.select("station_id")
    r = with_reading_time(readings.filter(F.col("station_id").isNotNull()))
    return (r.join(known, "station_id", "left_anti")
            .groupBy("station_id")
            .agg(F.min(city_of_path()).alias("city"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def padded_extent(points: DataFrame, by=("city",), share: float = 0.12, margin: float = 0.01) -> DataFrame:
    """Bounding box per group, each side moved out by ``share`` of its span plus ``margin`` degrees."""
    agg = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_gauges"),
        F.min("lat").alias("lo_lat"), F.max("lat").alias("hi_lat"),
        F.min("lon").alias("lo_lon"), F.max("lon").alias("hi_lon"))
    pad_lat = (F.col("hi_lat") - F.col("lo_lat")) * share + margin
    pad_lon = (F.col("hi_lon") - F.col("lo_lon")) * share + margin
    return agg.select(*by, "n_gauges",
                      (F.col("lo_lat") - pad_lat).alias("lat_min"),
                      (F.col("hi_lat") + pad_lat).alias("lat_max"),
                      (F.col("lo_lon") - pad_lon).alias("lon_min"),
                      (F.col("hi_lon") + pad_lon).alias("lon_max"))


def _micros(c):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


# Histogram bucket width for arrival delays, in seconds.
DELAY_BUCKET_S = 1.0


def arrival_lateness(readings: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """How late reading rows arrive per gauge.

    Out-of-order rows are found without sorting a whole gauge in one task:
    rows are cut into arrival hours, and the running maximum reading time is
    taken inside each station-hour. The maximum of all earlier arrival hours
    comes from a per-station-hour table (bounded by the time span, not by the
    row count) and enters each hour as one more row ahead of its readings. Hours rather than
    days keep a high-frequency gauge's window partitions small. The same pass
    counts the rows by delay, and that histogram gives all other figures.
    """
    r = (with_reading_time(readings)
         .filter(F.col("station_id").isNotNull())
         .select("station_id", _micros("ts").alias("ts"), _micros("received_at").alias("recv_us")))
    # Written once, since each pass below would parse all times again, and filtered afterwards, since a filter before would do so too.
    r = materialize(r).filter(F.col("ts").isNotNull())
    delay_s = (F.col("recv_us") - F.col("ts")) / F.lit(1e6)
    hourly = r.withColumn("recv_hour", F.col("recv_us") - F.pmod("recv_us", F.lit(3_600_000_000)))
    before_hour = Window.partitionBy("station_id").orderBy("recv_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (hourly.groupBy("station_id", "recv_hour").agg(F.max("ts").alias("hour_max_ts"))
               .select("station_id", F.max("hour_max_ts").over(before_hour).alias("ts"),
                       (F.col("recv_hour") - 1).alias("recv_us"), "recv_hour")
               .filter(F.col("ts").isNotNull()))
    within = Window.partitionBy("station_id", "recv_hour").orderBy("recv_us") \
        .rangeBetween(Window.unboundedPreceding, -1)
    # Delays are taken after the window, so that its rows are shuffled and sorted without them.
    ordered = (hourly.unionByName(earlier)
               .withColumn("prior_max", F.max("ts").over(within))
               .filter(F.col("recv_us").isNull() | (F.col("recv_us") >= F.col("recv_hour")))
               .withColumn("delay_s", delay_s))
    delays = materialize(histogram(ordered, ["station_id"], "delay_s", DELAY_BUCKET_S, keep_nulls=True, extra=[
        F.count_if(F.col("delay_s") > late_after_s).alias("__late"),
        F.count_if(F.col("ts") < F.col("prior_max")).alias("__out_of_order")]).drop("__s"))
    stats = (delays.groupBy("station_id")
             .agg(F.sum("__c").alias("n_rows"),
                  F.max("__hi").alias("max_delay_s"),
                  F.sum("__late").alias("n_late_1h"),
                  F.sum("__out_of_order").alias("n_out_of_order")))
    # Delays are continuous, so the exact percentile is found by selection, not in one buffer per gauge.
    p99 = exact_percentile(r.withColumn("delay_s", delay_s), ["station_id"], "delay_s", 0.99, bucket_width=DELAY_BUCKET_S,
                           name="p99_delay_s", hist=delays)
    return stats.join(p99, "station_id", "left").select(
        "station_id", "n_rows", "max_delay_s", "p99_delay_s", "n_late_1h", "n_out_of_order")


def climate_subindex(valid: DataFrame, gauges: DataFrame, districts: DataFrame,
                     wet_day_mm: float = 10.0) -> DataFrame:
    """Climate risk sub-index per city, district and year from catalogued gauges' daily rain.

    Mean daily total, its 95th percentile and the share of days above
    ``wet_day_mm`` are min-max scaled within each city and averaged.
    """
    known = gauges.select("station_id")
    daily = daily_totals(valid.join(known, "station_id", "left_semi"))
    where = nearest_district(gauges.select("station_id", "city", "lat", "lon"), districts) \
        .select("station_id", "city", "territory").where("territory is not null")
    per = (daily.join(where, "station_id")
           .withColumn("year", F.year("day"))
           .groupBy("city", "territory", "year")
           .agg(F.avg("total_mm").alias("mean_daily_mm"),
                F.percentile("total_mm", 0.95).alias("p95_daily_mm"),
                F.avg(F.when(F.col("total_mm") > wet_day_mm, 1.0).otherwise(0.0)).alias("wet_share")))
    city = Window.partitionBy("city")
    scaled = []
    for c in ("mean_daily_mm", "p95_daily_mm", "wet_share"):
        lo, hi = F.min(c).over(city), F.max(c).over(city)
        scaled.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return per.withColumn("idx_climate", (scaled[0] + scaled[1] + scaled[2]) / 3)


#: Gauges this near to a district's centroid stand for the district alone.
AT_CENTROID_KM = 0.001


def district_rain(daily: DataFrame, gauges: DataFrame, districts: DataFrame) -> DataFrame:
    """Each district's daily rain as the mean of its city's gauges, weighted by the inverse square of their distance.

    ``daily`` has ``station_id, day, total_mm``; gauges without a position take no part. The weighted totals are summed up before the
    shuffle, so the pairs of gauges and districts never leave their task.
    """
    d = districts.select("city", "ordinal", F.col("name").alias("territory"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("d_lat"), F.col("d_lon"))
    near = gauges.join(d, "city").select("station_id", "city", "ordinal", "territory", km.alias("km"))
    here = F.col("km") <= AT_CENTROID_KM
    weight = F.when(~here, 1 / (F.col("km") * F.col("km")))
    sums = daily.join(near, "station_id").groupBy("city", "ordinal", "territory", "day").agg(
        F.avg(F.when(here, F.col("total_mm"))).alias("at_centroid"),
        (F.sum(weight * F.col("total_mm")) / F.sum(weight)).alias("around"),
        F.count(F.lit(1)).alias("n_gauges"), F.min("km").alias("nearest_km"))
    return sums.select("city", "ordinal", "territory", "day", F.coalesce("at_centroid", "around").alias("rain_mm"), "n_gauges", "nearest_km")
