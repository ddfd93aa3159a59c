"""Jobs over the readings table keep their passes and their memory small."""

from __future__ import annotations

from datetime import datetime

from comunalytics import schemas
from comunalytics.operators import telemetry
from comunalytics.operators.common import materialize
from comunalytics.operators.profile import profile_columns
from comunalytics.operators.telemetry import arrival_lateness
from comunalytics.streaming.daily_totals import running_daily_totals
from comunalytics.streaming.incremental_rollup import value_histogram


def readings(spark, folder):
    at = datetime(2024, 5, 1, 10)
    rows = [("A/x.csv", 1, f"2024-05-01 0{h}:00:00", 0.5 * (h % 3), None, 1, at.replace(minute=h)) for h in range(6)]
    spark.createDataFrame(rows, schemas.GAUGE_READINGS).write.parquet(f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_profile_does_not_repeat_rows_for_distinct_counts(spark, scratch_dir):
    profile = profile_columns(readings(spark, scratch_dir))
    assert not [line for line in plan(profile) if "Expand" in line]
    assert {r.column_name: (r.n_distinct, r.n_null) for r in profile.collect()} == {
        "source_path": (1, 0), "station_id": (1, 0), "ts_text": (6, 0), "p1": (3, 0), "p2": (0, 6), "quality": (1, 0), "received_at": (6, 0)}


def test_lateness_parses_the_readings_once(spark, scratch_dir):
    late = arrival_lateness(readings(spark, scratch_dir))
    assert not [f for f in late.inputFiles() if scratch_dir in f]
    assert late.first().n_rows == 6


def test_lateness_counts_delays_and_order_in_one_pass(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(telemetry, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    at = datetime(2024, 5, 1, 10)
    # Made-up readings: gauge 1 reports an earlier time in the same hour and one two hours on, and repeats a row; two have no arrival or no real time.
    rows = [("A/x.csv", 1, "2024-05-01 10:00:00", 0.0, None, 1, at.replace(minute=1)),
            ("A/x.csv", 1, "2024-05-01 09:00:00", 0.0, None, 1, at.replace(minute=2)),
            ("A/x.csv", 1, "2024-05-01 09:30:00", 0.0, None, 1, at.replace(hour=12)),
            ("A/x.csv", 1, "2024-05-01 09:30:00", 0.0, None, 1, at.replace(hour=12)),
            ("A/x.csv", 1, "2024-02-30 09:30:00", 0.0, None, 1, at),
            ("A/x.csv", None, "2024-05-01 09:30:00", 0.0, None, 1, at),
            ("A/y.csv", 2, "2024-05-01 10:00:00", 0.0, None, 1, None)]
    late = arrival_lateness(spark.createDataFrame(rows, schemas.GAUGE_READINGS))
    assert sorted(map(tuple, late.collect())) == [(1, 4, 9000.0, 9000.0, 3, 3), (2, 1, None, None, 0, 0)]
    parsed = set(written[0].inputFiles())
    assert len(written) == 2 and not parsed & set(late.inputFiles())


def test_value_counts_do_not_sort_the_readings(spark, scratch_dir):
    counts = value_histogram(readings(spark, scratch_dir))
    first = [line for line in plan(counts) if "Aggregate" in line][-1]
    assert "HashAggregate" in first
    assert {(r.p1, r.n, r.path_city) for r in counts.collect()} == {(0.0, 2, "A"), (0.5, 2, "A"), (1.0, 2, "A")}


def test_daily_totals_parse_each_time_once(spark, scratch_dir):
    totals = running_daily_totals(readings(spark, scratch_dir))
    assert "\n".join(plan(totals)).count("try_cast") == 1
    assert [(r.n_readings, r.total_mm) for r in totals.collect()] == [(6, 3.0)]
