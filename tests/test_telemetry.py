"""Telemetry operators on small reading tables built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from comunalytics.operators import telemetry as tm


def _readings(spark, values):
    # Made-up readings: two gauges, continuous values, plus invalid and repeated rows.
    rows = []
    for i, v in enumerate(values):
        rows.append(("Villa/Estacion_pluviometrica_7_20200101_20200102.csv", 7,
                     f"2020-01-01 {i // 60 % 24:02d}:{i % 60:02d}:00", v, None, 1))
        rows.append(("Villa/Estacion_pluviometrica_8_20210101_20210102.csv", 8,
                     f"2021-03-01 {i // 60 % 24:02d}:{i % 60:02d}:00", v * 3.1, None, 1))
    rows += [("Villa/x.csv", 7, "2020-02-30 10:00:00", 5.0, None, 1),
             ("Villa/x.csv", 7, "2020-01-02 10:00:00", 99.0, None, 2),
             ("Villa/x.csv", None, "2020-01-02 10:00:00", 1.0, None, 1),
             rows[0]]
    return spark.createDataFrame(
        [r + (None,) for r in rows],
        "source_path string, station_id bigint, ts_text string, p1 double, p2 double, quality int, "
        "received_at timestamp_ntz")


def _check(spark, values):
    valid = tm.valid_readings(_readings(spark, values))
    got = {(r.station_id, r.year): r for r in tm.station_year_stats(valid).collect()}
    want = {(r.station_id, r.year): r for r in valid.groupBy("station_id", "year").agg(
        F.avg("p1").alias("mean_mm"), F.max("p1").alias("max_mm"),
        F.percentile("p1", 0.95).alias("p95_mm"), F.count(F.lit(1)).alias("n")).collect()}
    assert got.keys() == want.keys() == {(7, 2020), (8, 2021)}
    for k, w in want.items():
        g = got[k]
        assert g.n_readings == w.n and g.max_mm == w.max_mm
        assert math.isclose(g.mean_mm, w.mean_mm, rel_tol=1e-12)
        assert math.isclose(g.p95_mm, w.p95_mm, rel_tol=1e-12, abs_tol=1e-12)


def test_station_year_stats_on_quantised_values(spark):
    _check(spark, [0.254 * (i % 7) for i in range(300)])


def test_station_year_stats_on_continuous_values(spark):
    _check(spark, [((i * 7919) % 1000) / 997.0 for i in range(300)])
