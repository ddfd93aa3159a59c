"""Incremental jobs on small delivery files built here, stopped and restarted between deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from comunalytics import schemas
from comunalytics.streaming import counts_log, daily_totals, incremental_rollup

PATH = "Villa/Estacion_pluviometrica_7_20200101_20200105.csv"


def _rows(day: int, hours, received_delay_h: float, value: float):
    # Made-up readings of one gauge: one per listed hour of a January 2020 day.
    out = []
    for h in hours:
        ts = dt.datetime(2020, 1, day, h, 0, 0)
        out.append((PATH, 7, ts.strftime("%Y-%m-%d %H:%M:%S"), value, None, 1, ts + dt.timedelta(hours=received_delay_h)))
    return out


def _deliver(spark, rows, folder, name, stamp):
    df = spark.createDataFrame(rows, schemas.GAUGE_READINGS).coalesce(1)
    tmp = os.path.join(folder, "_staging", name)
    df.write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    target = os.path.join(folder, "landing", f"{name}.parquet")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.link(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def test_daily_totals_survive_a_restart_and_ignore_late_rows(spark, scratch_dir):
    first = _rows(1, range(0, 6), 0.1, 0.254) + _rows(2, range(0, 3), 0.1, 0.508)
    # Day 1 rows arriving 50 hours late are ignored; day 2 rows 30 hours late still count.
    second = _rows(1, range(6, 8), 50, 1.0) + _rows(2, range(3, 5), 30, 0.254) + _rows(4, range(0, 2), 0.1, 0.0)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _deliver(spark, first, scratch_dir, "a", 1_700_000_000)
    daily_totals.start_daily_totals(spark, os.path.join(scratch_dir, "landing"), out, ck).awaitTermination()
    _deliver(spark, second, scratch_dir, "b", 1_700_000_010)
    daily_totals.start_daily_totals(spark, os.path.join(scratch_dir, "landing"), out, ck).awaitTermination()
    got = {(r.day.day, r.n_readings, r.total_mm) for r in daily_totals.final_daily_totals(spark, out, ck).collect()}
    assert got == {(1, 6, round(6 * 0.254, 4)), (2, 5, round(3 * 0.508 + 2 * 0.254, 4)), (4, 2, 0.0)}


def test_a_future_dated_reading_does_not_close_later_days(spark, scratch_dir):
    # Made up: on 2 January one reading dated 20 January arrives; the days in between must stay open.
    early = _rows(20, [5], -18 * 24, 1.0)
    deliveries = [_rows(1, range(3), 0.1, 0.254), _rows(2, range(3), 0.1, 0.254) + early,
                  _rows(5, range(4), 0.1, 0.508), _rows(9, range(2), 0.1, 0.254), _rows(20, [6], 0.1, 2.0), _rows(25, [1], 0.1, 0.0)]
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, scratch_dir, f"f{i}", 1_700_000_000 + i)
    daily_totals.start_daily_totals(spark, landing, out, ck).awaitTermination()
    got = {(r.day.day, r.n_readings, r.total_mm) for r in daily_totals.final_daily_totals(spark, out, ck).collect()}
    assert got == {(1, 3, 0.762), (2, 3, 0.762), (5, 4, 2.032), (9, 2, 0.508), (20, 2, 3.0), (25, 1, 0.0)}


def test_incremental_rollup_restores_a_missing_year_partition(spark, scratch_dir):
    gauges = spark.createDataFrame([(7, "Villa", 1.0, 1.0), (8, "Villa", 1.0, 1.0)], schemas.GAUGES)
    districts = spark.createDataFrame([("Villa", 0, 1, "Centro", 1.0, 1.0)], schemas.DISTRICTS)
    seven = _rows(1, range(4), 0.1, 0.254)
    eight = [(r[0].replace("_7_", "_8_"), 8, *r[2:]) for r in seven]
    state = os.path.join(scratch_dir, "state")
    frame = lambda rows: spark.createDataFrame(rows, schemas.GAUGE_READINGS)
    incremental_rollup.merge_batch(frame(seven), 0, state, gauges, districts)
    # As a crash while publishing leaves it: the year's partition is gone.
    os.rename(os.path.join(state, "published", "year=2020"), os.path.join(scratch_dir, "lost"))
    incremental_rollup.merge_batch(frame(eight), 1, state, gauges, districts)
    incremental_rollup.merge_batch(frame(eight), 1, state, gauges, districts)
    incremental_rollup.merge_batch(frame([]), 2, state, gauges, districts)
    got = {(r.station_id, r.n_readings) for r in incremental_rollup.published_rollup(spark, state).collect()}
    assert got == {(7, 4), (8, 4)}


def test_incremental_rollup_equals_the_batch_rollup(spark, scratch_dir):
    gauges = spark.createDataFrame([(7, "Villa", 1.0, 1.0)], schemas.GAUGES)
    districts = spark.createDataFrame([("Villa", 0, 1, "Centro", 1.0, 1.0), ("Villa", 1, 2, "Norte", 2.0, 2.0)],
                                      schemas.DISTRICTS)
    first = _rows(1, range(0, 10), 0.1, 0.254)
    second = _rows(2, range(0, 4), 0.1, 2.032) + first[:2]
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    _deliver(spark, first, scratch_dir, "a", 1_700_000_000)
    incremental_rollup.start_incremental_rollup(spark, landing, state, gauges, districts).awaitTermination()
    _deliver(spark, second, scratch_dir, "b", 1_700_000_010)
    incremental_rollup.start_incremental_rollup(spark, landing, state, gauges, districts).awaitTermination()
    row = incremental_rollup.published_rollup(spark, state).collect()
    assert len(row) == 1
    r = row[0]
    values = [0.254] * 12 + [2.032] * 4
    assert (r.station_id, r.year, r.territory, r.n_readings) == (7, 2020, "Centro", 16)
    assert r.max_mm == 2.032 and abs(r.mean_mm - round(sum(values) / 16, 4)) < 1e-12
    batch = spark.createDataFrame(first + second, schemas.GAUGE_READINGS)
    p95 = batch.agg(F.percentile("p1", 0.95)).first()[0]
    assert abs(r.p95_mm - round(p95, 4)) < 1e-12


def test_the_log_of_counts_survives_every_interruption(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "log")
    nan = float("nan")
    # made-up counts of three deliveries, zeros of both signs and missing numbers among them
    made_up = {"a": [(7, 2020, 0.0, 3, "V"), (7, 2020, nan, 1, "V")], "b": [(7, 2020, -0.0, 2, "V"), (8, 2021, 0.254, 5, "V")], "c": [(7, 2020, nan, 1, "V")]}
    want = {(7, 2020, "0.0"): 5, (7, 2020, "nan"): 2, (8, 2021, "0.254"): 5}

    def offered(*names):
        rows = [(n, *r) for n in names for r in made_up[n]]
        return (spark.createDataFrame(rows, "delivery string, station_id long, year int, p1 double, n long, path_city string"),
                spark.createDataFrame([(n,) for n in (*names, "no valid reading")], "delivery string"))

    def found():
        return {(r.station_id, r.year, str(abs(r.p1))): r.n for r in counts_log.counts(spark, log_dir).collect()}

    assert found() == {}
    counts_log.compact(spark, log_dir)
    counts_log.add(spark, log_dir, *offered("a"))
    # as a job leaves it that stopped before its delivery was logged
    offered("b")[0].write.partitionBy("delivery").mode("append").parquet(f"{counts_log._epoch(spark, log_dir)[1]}/parts")
    assert found() == {(7, 2020, "0.0"): 3, (7, 2020, "nan"): 1}
    counts_log.add(spark, log_dir, *offered("b", "a"))
    counts_log.merge_parts(spark, log_dir)
    counts_log.add(spark, log_dir, *offered("c"))
    assert found() == want and counts_log.part_count(spark, log_dir) == 4
    for _ in range(2):
        counts_log.compact(spark, log_dir)
        counts_log.add(spark, log_dir, *offered("c", "a", "b"))
        assert found() == want and counts_log.part_count(spark, log_dir) == 0
    assert counts_log.deliveries(spark, log_dir).count() == 4


def test_incremental_rollup_goes_on_after_compactions(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental_rollup, "COMPACT_AFTER", 2)
    gauges = spark.createDataFrame([(7, "Villa", 1.0, 1.0)], schemas.GAUGES)
    districts = spark.createDataFrame([("Villa", 0, 1, "Centro", 1.0, 1.0)], schemas.DISTRICTS)
    state = os.path.join(scratch_dir, "state")
    for batch in (0, 1, 1, 2, 3, 3, 4):
        rows = spark.createDataFrame(_rows(batch + 1, range(batch + 1), 0.1, 0.254), schemas.GAUGE_READINGS)
        incremental_rollup.merge_batch(rows, batch, state, gauges, districts)
    assert [r.n_readings for r in incremental_rollup.published_rollup(spark, state).collect()] == [15]
    assert counts_log.part_count(spark, f"{state}/counts_log") == 1
