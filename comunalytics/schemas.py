"""Declared schemas of the input tables, so no job relies on schema inference."""

from pyspark.sql import types as T

DISTRICTS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("city", T.StringType()),
])

GAUGES = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

GAUGE_READINGS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("ts_text", T.StringType()),
    T.StructField("p1", T.DoubleType()),
    T.StructField("p2", T.DoubleType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Columns of one delivered gauge CSV file, in file order.
READING_FILE = T.StructType([
    T.StructField("codigo", T.LongType()),
    T.StructField("fecha_hora", T.StringType()),
    T.StructField("p1", T.DoubleType()),
    T.StructField("p2", T.DoubleType()),
    T.StructField("calidad", T.IntegerType()),
])

SURVEY_CELLS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SCENARIO_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("territory", T.StringType()),
    T.StructField("score_initial", T.DoubleType()),
    T.StructField("investment", T.DoubleType()),
    T.StructField("wellbeing", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("capacity", T.DoubleType()),
])

BOUNDARY_FEATURES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("feature_idx", T.IntegerType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StringType()),
])

TABLES = {
    "districts": DISTRICTS,
    "name_aliases": NAME_ALIASES,
    "gauges": GAUGES,
    "gauge_readings": GAUGE_READINGS,
    "survey_cells": SURVEY_CELLS,
    "scenario_runs": SCENARIO_RUNS,
    "boundary_features": BOUNDARY_FEATURES,
}
