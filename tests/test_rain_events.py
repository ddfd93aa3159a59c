"""The curated readings and storms of small made-up readings, against a plain computation."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from comunalytics.operators import rain_events

SCHEMA = ("source_path string, station_id bigint, ts_text string, p1 double, p2 double, quality int, "
          "received_at timestamp_ntz")
START = dt.datetime(2021, 12, 30, 20, 0, 0)


def _made_up_readings():
    """Two gauges over the turn of a year, with repeats, corrections, zeros, junk and one very long storm."""
    rng = random.Random(5)
    rows = []
    for station in (7, 8):
        t = START
        for _ in range(400):
            t += dt.timedelta(seconds=rng.choice([20, 60, 60, 600, 3600, 6 * 3600, 6 * 3600 + 1]))
            p1 = rng.choice([0.0, -0.0, 0.254, 0.508, 3.1])
            for k in range(rng.choice([1, 1, 1, 2, 4])):
                value = p1 if k % 2 == 0 else rng.choice([p1, 0.1, math.nan, None])
                received = t + dt.timedelta(hours=rng.choice([0, 1, 1]))
                rows.append(("Villa/x.csv", station, f" {t:%Y-%m-%d %H:%M:%S}", value, None, rng.choice([1, 1, 1, 2]), received))
    rows += [("Villa/x.csv", None, "2021-12-31 00:00:00", 1.0, None, 1, START), ("Villa/x.csv", 7, "2021-02-30 00:00:00", 1.0, None, 1, START),
             ("Villa/x.csv", 7, None, 1.0, None, 1, START), *rows[:20]]
    return rows


def _plain_curated(rows):
    found = {}
    for _, station, text, p1, _, quality, received in rows:
        try:
            ts = dt.datetime.strptime((text or "").strip(), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if quality == 1 and station is not None and p1 is not None and not math.isnan(p1):
            found.setdefault((station, ts), []).append((received, p1))
    return {k: (max(v)[1], max(v)[0], len(v), len({p for _, p in v})) for k, v in found.items()}


@pytest.fixture(scope="module")
def rows():
    return _made_up_readings()


def test_curated_readings_equal_a_plain_computation(spark, rows):
    want = _plain_curated(rows)
    shuffled = random.Random(1).sample(rows, len(rows))
    for given in (rows, shuffled):
        got = rain_events.curated_readings(spark.createDataFrame(given, SCHEMA)).collect()
        assert len(got) == len(want)
        assert {(r.station_id, r.ts): (r.p1, r.received_at, r.n_deliveries, r.n_values) for r in got} == want


def test_another_delivery_of_a_row_changes_only_the_count(spark, rows):
    readings = spark.createDataFrame(rows, SCHEMA)
    once = rain_events.curated_readings(readings)
    twice = rain_events.curated_readings(readings.union(readings))
    assert sorted(once.withColumn("n_deliveries", F.col("n_deliveries") * 2).collect()) == sorted(twice.collect())


def test_storms_equal_a_plain_computation(spark, rows):
    curated = rain_events.curated_readings(spark.createDataFrame(rows, SCHEMA))
    want = []
    wet = sorted((s, t, v[0]) for (s, t), v in _plain_curated(rows).items() if v[0] > 0)
    storms = []
    for station, t, p1 in wet:
        if not storms or storms[-1][-1][0] != station or t - storms[-1][-1][1] > dt.timedelta(hours=6):
            storms.append([])
        storms[-1].append((station, t, p1))
    for storm in storms:
        peak = max(sum(p for _, u, p in storm if t <= u < t + dt.timedelta(hours=1)) for _, t, _ in storm)
        want.append((storm[0][0], storm[0][1], storm[-1][1], len(storm), sum(p for *_, p in storm), peak))
    got = sorted(map(tuple, rain_events.storm_events(curated).collect()))
    assert len(got) == len(want) > 20
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert g[4:] == pytest.approx(w[4:])


def test_no_readings_give_no_storms(spark):
    curated = rain_events.curated_readings(spark.createDataFrame([], SCHEMA))
    assert curated.count() == 0 and rain_events.storm_events(curated).count() == 0
