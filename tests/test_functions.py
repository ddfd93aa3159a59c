"""Column helpers on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from comunalytics.functions import fold_key, haversine_km, md5_slot, parse_measure, parse_reading_time


@pytest.mark.parametrize("n", [1, 3, 16, 20, 21, 25])
def test_md5_slot_uses_the_whole_digest(spark, n):
    ids = [0, 1, 7, 10, 127, 1003, 99999, 2**40 + 17]
    got = {r.i: r.slot for r in spark.createDataFrame([(i,) for i in ids], "i bigint")
           .select("i", md5_slot("i", n).alias("slot")).collect()}
    assert got == {i: int(hashlib.md5(str(i).encode()).hexdigest(), 16) % n for i in ids}


def test_reading_time_accepts_only_real_times(spark):
    texts = ["2021-03-04 05:06:07", "  2021-03-04 05:06:07 ", "2021-02-30 10:00:00", "2021-2-3 10:00:00",
             "not-a-date", "", "NaT", None, "2020-02-29 23:59:59", "2021-03-04 05:06:60", "2021-03-04T05:06:07"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select("t", parse_reading_time("t").alias("ts")).collect()
    got = {r.t: r.ts for r in rows}
    assert got["2021-03-04 05:06:07"] == dt.datetime(2021, 3, 4, 5, 6, 7)
    assert got["  2021-03-04 05:06:07 "] == dt.datetime(2021, 3, 4, 5, 6, 7)
    assert got["2020-02-29 23:59:59"] == dt.datetime(2020, 2, 29, 23, 59, 59)
    for bad in ["2021-02-30 10:00:00", "2021-2-3 10:00:00", "not-a-date", "", "NaT", None,
                "2021-03-04 05:06:60", "2021-03-04T05:06:07"]:
        assert got[bad] is None, bad


def test_reading_time_ignores_white_space_around_it_only(spark):
    # Made-up texts; the last ones have the digits of another script, the year zero, a time zone and a fraction.
    good = ["\u00a02021-03-04 05:06:07", "2021-03-04 05:06:07\n", "\t 2021-03-04 05:06:07\u3000"]
    bad = [" 2021-03-04 05:06:0", "2021-03-04  05:06:7", "2021-03-04 05:06:07 x", "   ", "202\u0661-03-04 05:06:07",
           "0000-03-04 05:06:07", "2021-03-04 05:06:1Z", "2021-03-04 05:06:07.5"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(parse_reading_time("t").alias("ts")).collect()
    assert [r.ts for r in rows] == [dt.datetime(2021, 3, 4, 5, 6, 7)] * len(good) + [None] * len(bad)


def test_reading_time_trims_only_texts_longer_than_a_time(spark):
    parsed = spark.createDataFrame([("2021-03-04 05:06:07",)], "t string").select(parse_reading_time("t").alias("ts"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == plan.count("(octet_length(t") > 0


def test_haversine_matches_the_closed_form(spark):
    pts = [(6.25, -75.56, 6.25, -75.56), (0.0, 0.0, 0.0, 1.0), (4.6, -74.08, 6.25, -75.56)]
    rows = spark.createDataFrame(pts, "a double, b double, c double, d double") \
        .select(haversine_km("a", "b", "c", "d").alias("km")).collect()

    def ref(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(h))

    for r, p in zip(rows, pts):
        assert math.isclose(r.km, ref(*p), rel_tol=1e-12, abs_tol=1e-12)


def test_fold_key_removes_case_accents_and_spacing(spark):
    # Made-up district spellings with accents, no-break spaces and dashes.
    names = ["  Nuñez del   Río ", "NUÑEZ DEL RIO", "Santa—Lucía", None, "Hǎḍơ Ǹấ"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(fold_key("n").alias("k")).collect()
    assert rows[0].k == rows[1].k == "nunez del rio"
    assert rows[3].k is None and rows[4].k == "hado na"


def test_parse_measure_reads_decimal_commas_and_drops_zero_and_markers(spark):
    cells = ["1,5", "2.25", "0", "N.D.", "nd", "x", "-", "", None, " 3,0 "]
    rows = spark.createDataFrame([(c,) for c in cells], "c string") \
        .select("c", parse_measure("c").alias("v")).collect()
    got = [r.v for r in rows]
    assert got[0] == 1.5 and got[1] == 2.25 and got[-1] == 3.0
    assert all(v is None for v in got[2:9])


def test_exact_percentile_by_selection_matches_the_aggregate(spark):
    from comunalytics.operators.quantiles import exact_percentile

    # Made-up groups: one large and spread, one of a single value, one with repeats and a null.
    rows = [("a", float(i) * 0.37 % 11.0) for i in range(500)] + [("b", 4.2)] + \
           [("c", v) for v in (1.0, 1.0, 1.0, 2.5, 2.5, 9.0, None)]
    df = spark.createDataFrame(rows, "g string, x double")
    for p in (0.0, 0.5, 0.95, 0.99, 1.0):
        got = {r.g: r.q for r in exact_percentile(df, ["g"], "x", p, bucket_width=0.5, name="q").collect()}
        want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("x", p).alias("q")).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-12, abs_tol=1e-12) for k in got), p
