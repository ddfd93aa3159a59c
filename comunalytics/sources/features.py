"""GeoJSON boundary files in and newline-delimited GeoJSON features out.

Exported files hold one ``Feature`` object per line. Beside the members that GeoJSON
defines, each line names the boundary file and position the feature came
from, in the members ``file`` and ``feature_idx``, so that an export can be read back as the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One feature as read: properties as text values, geometry kept as JSON text.
FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StringType()),
])
FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])
FEATURE_LINE = T.StructType([*FEATURE.fields, T.StructField("file", T.StringType()),
                             T.StructField("feature_idx", T.IntegerType())])

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of the GeoJSON documents under ``path``: ``file, feature_idx, properties, geometry``.

    Each file holds one ``FeatureCollection``. Files are read in parallel with a declared schema; the position of a
    feature in its file is kept as ``feature_idx``.
    """
    raw = (spark.read.schema(FEATURE_COLLECTION).option("multiLine", True)
           .json(path).select("*", F.col("_metadata.file_name").alias("file")))
    return raw.select("file", F.posexplode("features").alias("feature_idx", "f")) \
        .select("file", F.col("feature_idx").cast("int"), F.col("f.properties").alias("properties"),
                F.col("f.geometry").alias("geometry"))


def scan_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of newline-delimited GeoJSON under ``path``, with the columns of ``scan_features``.

    Lines are read in parallel, also those of one large file. Lines of other
    tools may lack ``file`` and ``feature_idx``: the file's own name then stands in
    for the first, and the second is null. Lines that hold no feature are left out.
    """
    raw = spark.read.schema(FEATURE_LINE).json(path).where("type = 'Feature'")
    return raw.select(F.coalesce("file", "_metadata.file_name").alias("file"), "feature_idx", "properties", "geometry")


def _geometry_object(geometry: str) -> Column:
    """The parsed geometry where its text is a GeoJSON object with coordinates, else null."""
    parsed = F.try_parse_json(F.col(geometry))
    return F.when(F.try_variant_get(parsed, "$.coordinates", "array<variant>").isNotNull(), parsed)


def feature_lines(features: DataFrame) -> DataFrame:
    """``feature``: the GeoJSON text of every row whose geometry is a GeoJSON object with coordinates.

    ``properties`` keeps its keys and text values as they are, nulls included;
    the geometry becomes a JSON object inside the feature, not quoted text.
    """
    nulls = {"ignoreNullFields": "false"}
    rows = features.withColumn("geometry", F.to_json(_geometry_object("geometry"))).where("geometry is not null")
    return rows.select(F.concat(
        F.lit('{"type": "Feature", "file": '), F.coalesce(_json_text("file"), F.lit("null")),
        F.lit(', "feature_idx": '), F.coalesce(F.col("feature_idx").cast("string"), F.lit("null")),
        F.lit(', "properties": '), F.coalesce(F.to_json("properties", nulls), F.lit("null")),
        F.lit(', "geometry": '), F.col("geometry"), F.lit("}")).alias("feature"))


def _json_text(column: str) -> Column:
    """A text column as a quoted JSON string."""
    return F.to_json(F.col(column).cast("variant"))


def write_features(features: DataFrame, path: str, column: str = "feature") -> None:
    """Write one GeoJSON feature text per line into the folder ``path`` (replacing it)."""
    features.select(column).write.mode("overwrite").text(path)


def with_coordinates(features: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and ``coordinates``, every number of the geometry's coordinates in order."""
    numbers = F.regexp_extract_all(F.get_json_object("geometry", "$.coordinates"), F.lit(_NUMBER), 0)
    return features.withColumns({"geometry_type": F.get_json_object("geometry", "$.type"),
                                 "coordinates": numbers.cast("array<double>")})
