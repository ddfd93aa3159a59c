"""Rain telemetry jobs: roll-ups, quality checks and gauge catalogue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.operators import rain_events
from comunalytics.operators import telemetry as tm
from comunalytics.operators.profile import profile_columns
from comunalytics.sources.tables import publish, read_table


def _tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def rain_station_year_rollup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Valid minute readings per gauge and calendar year with mean, max, exact p95 and count, and the gauge's district.

    The table is published (written, replacing any earlier one) at
    ``output_path`` or the session's output folder, and the written table is returned.
    """
    readings, gauges, districts = _tables(spark, data_dir, "gauge_readings", "gauges", "districts")
    return publish(tm.station_year_rollup(readings, gauges, districts), "rain_station_year", output_path)


def rain_reading_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every reading row the roll-up ignores, with the first reason that applies, published as the quarantine table."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    return publish(tm.quarantine(readings), "rain_reading_quarantine", output_path)


def rain_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered gauge file with the code in its name, row counts and valid time range."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    return tm.file_inventory(readings)


def station_district_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district of every gauge that reports readings, resolved once per gauge."""
    readings, gauges, districts = _tables(spark, data_dir, "gauge_readings", "gauges", "districts")
    return tm.assign_stations(tm.station_cities(readings), gauges, districts)


def gauge_nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest district centroid of each catalogued gauge, with the distance."""
    gauges, districts = _tables(spark, data_dir, "gauges", "districts")
    return tm.nearest_district(gauges.select("station_id", "city", "lat", "lon"), districts)


def rain_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rain per gauge and calendar day."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    daily = tm.daily_totals(tm.valid_readings(readings))
    return daily.select("station_id", "day", F.bround("total_mm", 4).alias("total_mm"),
                        "max_mm", "n_readings")


def rain_daily_station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year statistics on daily totals, with wet-day counts and the gauge's district."""
    readings, gauges, districts = _tables(spark, data_dir, "gauge_readings", "gauges", "districts")
    stats = tm.daily_station_year_stats(tm.daily_totals(tm.valid_readings(readings)))
    out = tm.round_stats(tm.attach_territory(stats, gauges, districts), ["mean_mm", "max_mm", "p95_mm"])
    return out.select("station_id", "year", "territory", "mean_mm", "max_mm", "p95_mm", "n_days", "wet_days")


def rain_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year statistics with an approximate 95th percentile of bounded memory."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    return tm.approx_station_year_stats(tm.valid_readings(readings)) \
        .select("station_id", "year", "mean_mm", "p95_mm", "n_readings")


def district_climate_subindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate risk sub-index per city, district and year from catalogued gauges."""
    readings, gauges, districts = _tables(spark, data_dir, "gauge_readings", "gauges", "districts")
    return tm.climate_subindex(tm.valid_readings(readings), gauges, districts)


def district_rain_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain of every district, also of those without a gauge, from the gauges of its city."""
    gauges, districts = _tables(spark, data_dir, "gauges", "districts")
    return tm.district_rain(rain_daily_totals(spark, data_dir), gauges, districts)


def reading_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay and out-of-order counts per gauge, to size the allowed lateness of incremental jobs."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    return tm.arrival_lateness(readings)


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column profile of the readings table."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    return profile_columns(readings)


def gauge_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded bounding box of each city's catalogued gauges, for map display."""
    (gauges,) = _tables(spark, data_dir, "gauges")
    return tm.padded_extent(gauges)


def gauge_catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauges that report readings but have no catalogued position."""
    readings, gauges = _tables(spark, data_dir, "gauge_readings", "gauges")
    return tm.catalogue_gaps(readings, gauges)


def rain_readings_curated(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The curated readings table: one valid reading per gauge and time, corrections applied, published."""
    (readings,) = _tables(spark, data_dir, "gauge_readings")
    return publish(rain_events.curated_readings(readings), "rain_readings_curated", output_path)


def rain_storm_events(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Storms of every gauge with their total and heaviest hour, from the curated readings (published at ``output_path``)."""
    return rain_events.storm_events(rain_readings_curated(spark, data_dir, output_path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states what the job of the same name returns; the tests
# compare the Spark job with it.

_VALID_READINGS = r"""
  parsed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM (SELECT *, regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS t FROM gauge_readings)),
  valid AS (
    SELECT * FROM parsed
    WHERE quality = 1 AND station_id IS NOT NULL AND p1 IS NOT NULL AND ts IS NOT NULL)"""

NEAREST_CTE = r"""
  near AS (
    SELECT station_id, city, territory, ordinal, km FROM (
      SELECT g.station_id, g.city, d.name AS territory, d.ordinal,
             2 * 6371.0 * asin(sqrt(
               sin(radians(d.lat - g.lat) / 2) * sin(radians(d.lat - g.lat) / 2)
               + cos(radians(g.lat)) * cos(radians(d.lat))
                 * sin(radians(d.lon - g.lon) / 2) * sin(radians(d.lon - g.lon) / 2))) AS km,
             row_number() OVER (PARTITION BY g.station_id ORDER BY km, d.ordinal) AS rn
      FROM gauges g JOIN districts d ON d.city = g.city) WHERE rn = 1)"""

_ASSIGN = r"""
  n_per_city AS (SELECT city, count(*) AS n FROM districts GROUP BY city),
  assigned AS (
    SELECT s.station_id, coalesce(near.territory, d.name || ' [HASH]') AS territory
    FROM stations s
    LEFT JOIN gauges g ON g.station_id = s.station_id
    LEFT JOIN near ON near.station_id = s.station_id
    LEFT JOIN n_per_city c ON g.station_id IS NULL AND c.city = s.path_city
    LEFT JOIN districts d ON d.city = c.city
         AND d.ordinal = CAST(('0x' || md5(CAST(s.station_id AS VARCHAR)))::UHUGEINT % CAST(c.n AS UHUGEINT) AS INTEGER))"""

RAIN_STATION_YEAR_ROLLUP_SQL = f"""
WITH {_VALID_READINGS},
  stations AS (SELECT station_id, min(split_part(source_path, '/', 1)) AS path_city FROM valid GROUP BY 1),
  {NEAREST_CTE},
  {_ASSIGN}
SELECT v.station_id, CAST(year(v.ts) AS INTEGER) AS year, a.territory,
       round_even(avg(v.p1), 4) AS mean_mm, round_even(max(v.p1), 4) AS max_mm,
       round_even(quantile_cont(v.p1, 0.95), 4) AS p95_mm, count(*) AS n_readings
FROM valid v JOIN assigned a USING (station_id)
GROUP BY v.station_id, year(v.ts), a.territory
"""

RAIN_READING_QUARANTINE_SQL = f"""
WITH {_VALID_READINGS}
SELECT * FROM (
  SELECT source_path, station_id, ts_text, p1, p2, quality, received_at,
         CASE WHEN station_id IS NULL THEN 'no_station'
              WHEN quality IS DISTINCT FROM 1 THEN 'bad_quality'
              WHEN p1 IS NULL THEN 'no_value'
              WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM parsed) WHERE reason IS NOT NULL
"""

RAIN_FILE_INVENTORY_SQL = f"""
WITH {_VALID_READINGS},
  files AS (
    SELECT p.*, TRY_CAST(regexp_extract(source_path, 'Estacion_pluviometrica_([^_]*)', 1) AS BIGINT) AS path_station_id,
           (quality = 1 AND station_id IS NOT NULL AND p1 IS NOT NULL AND ts IS NOT NULL) AS ok
    FROM parsed p)
SELECT source_path, min(split_part(source_path, '/', 1)) AS city, min(path_station_id) AS path_station_id,
       count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_valid,
       min(ts) FILTER (WHERE ok) AS first_ts, max(ts) FILTER (WHERE ok) AS last_ts,
       count(*) FILTER (WHERE station_id IS NOT NULL AND station_id IS DISTINCT FROM path_station_id) AS n_code_mismatch
FROM files GROUP BY source_path
"""

STATION_DISTRICT_ASSIGNMENT_SQL = f"""
WITH stations AS (
    SELECT station_id, min(split_part(source_path, '/', 1)) AS path_city
    FROM gauge_readings WHERE station_id IS NOT NULL GROUP BY 1),
  {NEAREST_CTE},
  n_per_city AS (SELECT city, count(*) AS n FROM districts GROUP BY city)
SELECT s.station_id, coalesce(g.city, s.path_city) AS city,
       CASE WHEN g.station_id IS NOT NULL THEN near.territory ELSE d.name || ' [HASH]' END AS territory,
       CASE WHEN g.station_id IS NOT NULL THEN near.km END AS distance_km,
       g.station_id IS NULL AS is_hashed
FROM stations s
LEFT JOIN gauges g ON g.station_id = s.station_id
LEFT JOIN near ON near.station_id = s.station_id
LEFT JOIN n_per_city c ON g.station_id IS NULL AND c.city = s.path_city
LEFT JOIN districts d ON d.city = c.city
     AND d.ordinal = CAST(('0x' || md5(CAST(s.station_id AS VARCHAR)))::UHUGEINT % CAST(c.n AS UHUGEINT) AS INTEGER)
"""

GAUGE_NEAREST_DISTRICT_SQL = f"""
WITH {NEAREST_CTE}
SELECT g.station_id, g.city, near.territory, near.ordinal, near.km AS distance_km
FROM gauges g LEFT JOIN near USING (station_id)
"""

RAIN_DAILY_TOTALS_SQL = f"""
WITH {_VALID_READINGS}
SELECT station_id, CAST(ts AS DATE) AS day, round_even(sum(p1), 4) AS total_mm,
       max(p1) AS max_mm, count(*) AS n_readings
FROM valid GROUP BY station_id, CAST(ts AS DATE)
"""

RAIN_DAILY_STATION_YEAR_STATS_SQL = f"""
WITH {_VALID_READINGS},
  daily AS (SELECT station_id, CAST(ts AS DATE) AS day, sum(p1) AS total_mm,
                   min(split_part(source_path, '/', 1)) AS path_city
            FROM valid GROUP BY station_id, CAST(ts AS DATE)),
  stations AS (SELECT station_id, min(path_city) AS path_city FROM daily GROUP BY 1),
  {NEAREST_CTE},
  {_ASSIGN}
SELECT d.station_id, CAST(year(d.day) AS INTEGER) AS year, a.territory,
       round_even(avg(total_mm), 4) AS mean_mm, round_even(max(total_mm), 4) AS max_mm,
       round_even(quantile_cont(total_mm, 0.95), 4) AS p95_mm, count(*) AS n_days,
       count(*) FILTER (WHERE total_mm > 1.0) AS wet_days
FROM daily d JOIN assigned a USING (station_id)
GROUP BY d.station_id, year(d.day), a.territory
"""

CLIMATE_CTES = f"""{_VALID_READINGS},
  {NEAREST_CTE},
  daily AS (SELECT station_id, CAST(ts AS DATE) AS day, sum(p1) AS total_mm
            FROM valid WHERE station_id IN (SELECT station_id FROM gauges)
            GROUP BY station_id, CAST(ts AS DATE)),
  per AS (
    SELECT n.city, n.territory, CAST(year(d.day) AS INTEGER) AS year,
           avg(total_mm) AS mean_daily_mm, quantile_cont(total_mm, 0.95) AS p95_daily_mm,
           avg(CASE WHEN total_mm > 10.0 THEN 1.0 ELSE 0.0 END) AS wet_share
    FROM daily d JOIN near n USING (station_id)
    GROUP BY n.city, n.territory, year(d.day)),
  scaled AS (
    SELECT *,
      CASE WHEN max(mean_daily_mm) OVER c = min(mean_daily_mm) OVER c THEN 0.0
           ELSE (mean_daily_mm - min(mean_daily_mm) OVER c) / (max(mean_daily_mm) OVER c - min(mean_daily_mm) OVER c) END AS s1,
      CASE WHEN max(p95_daily_mm) OVER c = min(p95_daily_mm) OVER c THEN 0.0
           ELSE (p95_daily_mm - min(p95_daily_mm) OVER c) / (max(p95_daily_mm) OVER c - min(p95_daily_mm) OVER c) END AS s2,
      CASE WHEN max(wet_share) OVER c = min(wet_share) OVER c THEN 0.0
           ELSE (wet_share - min(wet_share) OVER c) / (max(wet_share) OVER c - min(wet_share) OVER c) END AS s3
    FROM per WINDOW c AS (PARTITION BY city)),
  climate AS (
    SELECT city, territory, year, mean_daily_mm, p95_daily_mm, wet_share, (s1 + s2 + s3) / 3 AS idx_climate
    FROM scaled)"""

DISTRICT_CLIMATE_SUBINDEX_SQL = f"""
WITH {CLIMATE_CTES}
SELECT * FROM climate
"""

READING_ARRIVAL_LATENESS_SQL = f"""
WITH {_VALID_READINGS},
  rows_ AS (SELECT station_id, ts, received_at,
                   (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_s
            FROM parsed WHERE station_id IS NOT NULL AND ts IS NOT NULL),
  per_arrival AS (SELECT station_id, received_at, max(ts) AS mx FROM rows_ GROUP BY 1, 2),
  prior AS (SELECT station_id, received_at,
                   max(mx) OVER (PARTITION BY station_id ORDER BY received_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
            FROM per_arrival)
SELECT r.station_id, count(*) AS n_rows, max(delay_s) AS max_delay_s,
       quantile_cont(delay_s, 0.99) AS p99_delay_s,
       count(*) FILTER (WHERE delay_s > 3600) AS n_late_1h,
       count(*) FILTER (WHERE r.ts < p.prior_max) AS n_out_of_order
FROM rows_ r JOIN prior p USING (station_id, received_at)
GROUP BY r.station_id
"""

GAUGE_EXTENT_SQL = """
SELECT city, count(*) AS n_gauges,
       min(lat) - ((max(lat) - min(lat)) * 0.12 + 0.01) AS lat_min,
       max(lat) + ((max(lat) - min(lat)) * 0.12 + 0.01) AS lat_max,
       min(lon) - ((max(lon) - min(lon)) * 0.12 + 0.01) AS lon_min,
       max(lon) + ((max(lon) - min(lon)) * 0.12 + 0.01) AS lon_max
FROM gauges GROUP BY city
"""

GAUGE_CATALOGUE_GAPS_SQL = f"""
WITH {_VALID_READINGS}
SELECT station_id, min(split_part(source_path, '/', 1)) AS city, count(*) AS n_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM gauges)
GROUP BY station_id
"""

_PROFILE_NUMERIC = """
  SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, count(*) - count({c}) AS n_null,
         count(DISTINCT {c}) AS n_distinct, CAST(min({c}) AS DOUBLE) AS min_value,
         CAST(max({c}) AS DOUBLE) AS max_value, avg(CAST({c} AS DOUBLE)) AS mean_value,
         stddev_samp(CAST({c} AS DOUBLE)) AS stddev_value
  FROM gauge_readings"""
_PROFILE_OTHER = """
  SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, count(*) - count({c}) AS n_null,
         count(DISTINCT {c}) AS n_distinct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value,
         CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS stddev_value
  FROM gauge_readings"""

READINGS_PROFILE_SQL = " UNION ALL ".join(
    [_PROFILE_OTHER.format(c="source_path", t="string"),
     _PROFILE_NUMERIC.format(c="station_id", t="bigint"),
     _PROFILE_OTHER.format(c="ts_text", t="string"),
     _PROFILE_NUMERIC.format(c="p1", t="double"),
     _PROFILE_NUMERIC.format(c="p2", t="double"),
     _PROFILE_NUMERIC.format(c="quality", t="int"),
     _PROFILE_OTHER.format(c="received_at", t="timestamp_ntz")])

_CURATED = f"""{_VALID_READINGS},
  curated AS (
    SELECT station_id, ts, first(p1 ORDER BY received_at DESC, p1 DESC) AS p1, max(received_at) AS received_at,
           count(*) AS n_deliveries, count(DISTINCT p1) AS n_values
    FROM valid WHERE NOT isnan(p1) GROUP BY station_id, ts)"""

RAIN_READINGS_CURATED_SQL = f"""
WITH {_CURATED}
SELECT station_id, ts, p1, received_at, n_deliveries, n_values FROM curated
"""

RAIN_STORM_EVENTS_SQL = f"""
WITH {_CURATED},
  wet AS (
    SELECT station_id, ts, p1,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY station_id ORDER BY ts) > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS begins,
           sum(p1) OVER (PARTITION BY station_id ORDER BY ts
                         RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING) AS hour_mm
    FROM curated WHERE p1 > 0),
  numbered AS (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY ts) AS storm FROM wet)
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_wet, sum(p1) AS total_mm,
       max(hour_mm) AS peak_hour_mm
FROM numbered GROUP BY station_id, storm
"""

DISTRICT_RAIN_ESTIMATE_SQL = f"""
WITH {_VALID_READINGS},
  daily AS (SELECT station_id, CAST(ts AS DATE) AS day, round_even(sum(p1), 4) AS total_mm FROM valid
            GROUP BY station_id, CAST(ts AS DATE)),
  near AS (
    SELECT g.station_id, d.city, d.ordinal, d.name AS territory,
           2 * 6371.0 * asin(sqrt(
             pow(sin(radians(d.lat - g.lat) / 2), 2)
             + cos(radians(g.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - g.lon) / 2), 2))) AS km
    FROM gauges g JOIN districts d ON d.city = g.city)
SELECT city, ordinal, territory, day,
       coalesce(avg(total_mm) FILTER (WHERE km <= 0.001),
                sum(total_mm / (km * km)) FILTER (WHERE km > 0.001) / sum(1 / (km * km)) FILTER (WHERE km > 0.001)) AS rain_mm,
       count(*) AS n_gauges, min(km) AS nearest_km
FROM daily JOIN near USING (station_id) GROUP BY city, ordinal, territory, day
"""
