"""Boundary polygons and GeoJSON exports on small made-up shapes."""

from __future__ import annotations

import json
import os

from comunalytics.operators import boundaries
from comunalytics.sources import features as ff

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]
SHAPES = {
    "ring": {"type": "Polygon", "coordinates": [SQUARE, HOLE]},
    "two": {"type": "MultiPolygon", "coordinates": [[[[10, 0], [12, 0], [11, 2], [10, 0]]], [[[10, 3], [12, 3], [12, 4], [10, 3]]]]},
    "slope": {"type": "Polygon", "coordinates": [[[20.1, 0.1], [20.4, 0.2], [20.1, 0.5], [20.1, 0.1]]]},
    "dent": {"type": "Polygon", "coordinates": [[[30, 0], [34, 0, 7], [34, 4], [32, 2], [30, 4], [30, 0]]]},
    "dot": {"type": "Point", "coordinates": [2, 2]},
}
# position: the shapes it lies in
POINTS = {
    (0.5, 0.5): ["ring"], (2, 2): [], (1, 2): ["ring"], (3, 3): ["ring"], (4, 2): ["ring"], (0, 0): ["ring"], (5, 2): [], (-1, 0): [],
    (4, 4): ["ring"], (0.5, 1): ["ring"], (2, 1.5): [], (11, 1): ["two"], (11.9, 3.5): ["two"], (11, 2.5): [], (10, 0.5): [],
    (20.2, 0.1333333333): [], (20.25, 0.15): ["slope"], (20.2, 0.4): ["slope"], (20.3, 0.3): ["slope"], (20.31, 0.3): [],
    (32, 3): [], (31, 3): ["dent"], (30.5, 2): ["dent"], (33, 2): ["dent"], (32, 2): ["dent"], (35, 2): [],
}


def test_points_lie_in_the_right_shapes(spark):
    shapes = spark.createDataFrame([("Villa", k, json.dumps(v)) for k, v in SHAPES.items()], "city string, name string, geometry string")
    points = spark.createDataFrame([("Villa", i, float(y), float(x)) for i, (x, y) in enumerate(POINTS)]
                                   + [("Villa", 99, float("nan"), 1.0), ("Otra", 98, 0.5, 0.5)],
                                   "city string, point int, lat double, lon double")
    got = {}
    for r in boundaries.points_in_features(points, shapes, ["point"], ["name"], "city").collect():
        got.setdefault(r.point, []).append(r.name)
    assert got == {i: names for i, names in enumerate(POINTS.values()) if names}


def test_check_names_every_status(spark):
    gauges = spark.createDataFrame([(1, "Villa", 0.5, 0.5), (2, "Villa", 0.5, 3.5), (3, "Villa", 9.0, 9.0), (4, "Otra", 0.5, 0.5)],
                                   "station_id long, city string, lat double, lon double")
    nearest = spark.createDataFrame([(1, "Centro"), (2, "Norte"), (3, "Centro"), (4, "Sur")], "station_id long, territory string")
    shape = json.dumps(SHAPES["ring"])
    found = spark.createDataFrame([("Villa", "Centro", "f", 0, shape), ("Villa", "Alto", "f", 1, shape)],
                                  "city string, territory string, file string, feature_idx int, geometry string")
    rows = {r.station_id: (r.boundary_territories, r.status) for r in
            boundaries.boundary_check(gauges, nearest, found, found.select("city")).collect()}
    assert rows == {1: (["Alto", "Centro"], "agrees"), 2: (["Alto", "Centro"], "differs"), 3: ([], "outside"), 4: ([], "no_boundary")}


def test_exported_features_are_read_back_unchanged(spark, scratch_dir):
    pretty = json.dumps(SHAPES["two"], indent=1)
    odd = {"CODIGO": "08", "NOMBRE": ' "Ñandú"\r\n\tAlto \\ 1 ', "vacío": "", "nada": None, 'a"b': "{}", "n": "1.50", " ": "\u0085\u0001"}
    kept = [("a.geojson", 0, odd, pretty), ("a.geojson", 3, {}, json.dumps(SHAPES["slope"])), ('b "2".geojson', 1, {"x": "null"}, json.dumps(SHAPES["dot"]))]
    dropped = [("a.geojson", 10 + i, odd, g) for i, g in enumerate(
        [None, "", "  ", "no", "[1, 2]", "{}", '{"type": "Point"}', '{"type": "Point", "coordinates": null}', '{"type": "Point", "coordinates": [1'])]
    rows = spark.createDataFrame(kept + dropped, "file string, feature_idx int, properties map<string,string>, geometry string")
    once = None
    for turn in ("first", "second"):
        path = os.path.join(scratch_dir, turn)
        ff.write_features(ff.feature_lines(rows), path)
        for line in spark.read.text(path).collect():
            feature = json.loads(line.value)
            assert feature["type"] == "Feature" and isinstance(feature["geometry"], dict)
        rows = ff.with_coordinates(ff.scan_feature_lines(spark, path))
        got = {(r.file, r.feature_idx): r for r in rows.collect()}
        assert got.keys() == {k[:2] for k in kept}
        for file, idx, properties, geometry in kept:
            r = got[file, idx]
            assert r.properties == properties
            assert json.loads(r.geometry) == json.loads(geometry)
            assert r.geometry_type == json.loads(geometry)["type"]
            assert r.coordinates == [float(x) for x in json.dumps(json.loads(geometry)["coordinates"]).replace("[", " ").replace("]", " ").replace(",", " ").split()]
        once = once or got
        assert got == once


def test_collections_of_other_tools_are_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "made_up.geojson")
    with open(path, "w", encoding="utf-8") as out:
        json.dump({"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"CODIGO": 8}, "geometry": SHAPES["ring"]}]}, out, indent=2)
    (row,) = ff.scan_features(spark, path).collect()
    assert (row.file, row.feature_idx, row.properties) == ("made_up.geojson", 0, {"CODIGO": "8"})
    assert json.loads(row.geometry) == SHAPES["ring"]
