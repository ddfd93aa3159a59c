"""Points in boundary polygons, with Spark functions only.

A point is inside a polygon when a ray from it crosses the polygon's rings an
odd number of times. Only edges at the point's own latitude can be crossed, so
edges are put into narrow latitude bands and points meet the edges of
their band by an ordinary equi-join: a polygon may have any number
of edges, and no point is compared with all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Height of a latitude band in degrees.
BAND = 0.01
#: Coordinates are compared as decimals with 12 places (a tenth of a micrometre), so "on the edge" is exact.
DEGREES = "decimal(15,12)"


def polygon_edges(features: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ring edge of every polygon: ``keys, polygon, x1, y1, x2, y2``.

    ``geometry`` is GeoJSON text. Polygons and multipolygons have edges, other
    geometries none. Holes are rings like any other.
    """
    text = F.get_json_object("geometry", "$.coordinates")
    kind = F.get_json_object("geometry", "$.type")
    polygons = F.when(kind == "Polygon", F.array(F.from_json(text, f"array<array<array<{DEGREES}>>>"))).when(
        kind == "MultiPolygon", F.from_json(text, f"array<array<array<array<{DEGREES}>>>>"))
    rings = features.select(*keys, F.posexplode(polygons).alias("polygon", "rings")).select(
        *keys, "polygon", F.explode("rings").alias("ring"))
    corners = rings.select(*keys, "polygon", "ring", F.posexplode("ring").alias("i", "a"))
    b = F.get("ring", (F.col("i") + 1) % F.size("ring"))
    return corners.select(*keys, "polygon", F.get("a", F.lit(0)).alias("x1"), F.get("a", F.lit(1)).alias("y1"),
                          F.get(b, F.lit(0)).alias("x2"), F.get(b, F.lit(1)).alias("y2"))


def _band(y):
    return F.floor(F.greatest(F.lit(-90.0), F.least(F.lit(90.0), y.cast("double"))) / BAND)


def points_in_features(points: DataFrame, features: DataFrame, point_keys: list[str], feature_keys: list[str],
                       on: str) -> DataFrame:
    """Distinct ``point_keys, feature_keys`` of points inside or on the edge of a feature of the same ``on``.

    ``points`` has ``lat, lon``; ``features`` has ``geometry``, GeoJSON text in
    longitude and latitude. Edges are straight lines in degrees.
    """
    edges = polygon_edges(features, [on, *feature_keys])
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    edges = edges.where("x1 is not null and y1 is not null and x2 is not null and y2 is not null").withColumn(
        "band", F.explode(F.sequence(_band(low), _band(high))))
    at = points.select(on, *point_keys, F.col("lon").try_cast(DEGREES).alias("x"), F.col("lat").try_cast(DEGREES).alias("y"))
    near = at.where("x is not null and y is not null").withColumn("band", _band(F.col("y"))).join(edges, [on, "band"])
    # above 0 where the point lies left of the edge, looking from its first corner to its second
    side = (F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) - (F.col("x") - F.col("x1")) * (F.col("y2") - F.col("y1"))
    touches = ((side == 0) & F.col("x").between(F.least("x1", "x2"), F.greatest("x1", "x2"))
               & F.col("y").between(low, high))
    crossed = (((F.col("y1") <= F.col("y")) & (F.col("y") < F.col("y2")) & (side > 0))
               | ((F.col("y2") <= F.col("y")) & (F.col("y") < F.col("y1")) & (side < 0)))
    hits = near.groupBy(*point_keys, *feature_keys, "polygon").agg(
        F.max(touches).alias("touches"), F.count_if(crossed).alias("crossings"))
    return hits.where("touches or crossings % 2 = 1").select(*point_keys, *feature_keys).distinct()


def boundary_check(gauges: DataFrame, nearest: DataFrame, boundaries: DataFrame, covered_cities: DataFrame) -> DataFrame:
    """Each gauge's nearest-centroid district beside the districts whose boundary it lies in.

    ``nearest`` has the gauges' ``station_id, territory``; ``boundaries`` has ``city,
    territory, file, feature_idx, geometry``; ``covered_cities`` lists the cities with a boundary file.
    ``status`` tells whether the two agree.
    """
    inside = points_in_features(gauges, boundaries, ["station_id"], ["file", "feature_idx", "territory"], "city")
    found = inside.groupBy("station_id").agg(F.array_sort(F.collect_set("territory")).alias("found"))
    rows = (gauges.select("station_id", "city")
            .join(nearest.select("station_id", F.col("territory").alias("nearest_territory")), "station_id", "left")
            .join(covered_cities.select("city", F.lit(True).alias("covered")).distinct(), "city", "left")
            .join(found, "station_id", "left"))
    territories = F.coalesce("found", F.array().cast("array<string>"))
    status = (F.when(F.col("covered").isNull(), "no_boundary").when(F.col("found").isNull(), "outside")
              .when(F.array_contains("found", F.col("nearest_territory")), "agrees").otherwise("differs"))
    return rows.select("station_id", "city", "nearest_territory", territories.alias("boundary_territories"),
                       status.alias("status"))
