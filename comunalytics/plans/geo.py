"""Map-ready tables: boundary features resolved to districts and joined to scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.operators import boundaries, geo
from comunalytics.operators import scenarios as sc
from comunalytics.operators.telemetry import nearest_district
from comunalytics.plans import survey, telemetry
from comunalytics.sources.features import feature_lines, scan_feature_lines, with_coordinates, write_features
from comunalytics.operators.common import materialize
from comunalytics.sources.tables import output_location, read_table


def _rows(spark, data_dir):
    return geo.feature_rows(read_table(spark, data_dir, "boundary_features"),
                            read_table(spark, data_dir, "districts"))


def boundary_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable boundary features with their city."""
    return _rows(spark, data_dir)


def feature_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical district of each usable boundary feature, and how it was found."""
    return geo.resolve_feature_names(_rows(spark, data_dir), read_table(spark, data_dir, "districts"),
                                     read_table(spark, data_dir, "name_aliases"))


def feature_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved features per boundary file and the chosen source per city."""
    return geo.match_coverage(feature_name_resolution(spark, data_dir))


def _chosen(spark, data_dir):
    resolved = feature_name_resolution(spark, data_dir)
    return geo.chosen_features(resolved, geo.match_coverage(resolved))


def feature_scores_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores and tiers on the chosen boundary features, unmatched kept."""
    collapsed = survey.score_name_collapse(spark, data_dir)
    return geo.join_scores(_chosen(spark, data_dir), _rows(spark, data_dir), collapsed)


def boundary_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Scored boundary features as GeoJSON feature texts, written one per line.

    The lines go to the text folder ``output_path`` (or ``boundary_features.geojsonl``
    in the session's output folder); the rows are computed once and returned.
    """
    out = materialize(geo.to_geojson_features(feature_scores_join(spark, data_dir)))
    write_features(out, output_location(spark, "boundary_features.geojsonl", output_path))
    return out


def feature_scenario_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-year scenario scores on the chosen boundary features, gaps filled with matched means."""
    runs = read_table(spark, data_dir, "scenario_runs")
    final = sc.final_rows(sc.merge_runs(runs))
    return geo.fill_from_matched(_chosen(spark, data_dir), runs, final)


def district_centroid_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-year scenario rows with district centroids for point maps."""
    final = sc.final_rows(sc.merge_runs(read_table(spark, data_dir, "scenario_runs")))
    out = geo.attach_centroids(final, read_table(spark, data_dir, "districts"))
    return out.select("run_id", "scenario", "city", "territory", "score", "wellbeing", "lat", "lon")


def score_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey scores overlaid on a default score list by loose name containment."""
    latest = survey.latest_score_per_territory(spark, data_dir).filter(~F.col("is_default"))
    return geo.overlay_scores(read_table(spark, data_dir, "districts"), latest)


def feature_export_round_trip(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Boundary features written as newline-delimited GeoJSON and read back from the written files.

    Features without a usable geometry are left out. The lines go to the text folder
    ``output_path`` (or ``boundaries.geojsonl`` in the session's output folder).
    """
    path = output_location(spark, "boundaries.geojsonl", output_path)
    write_features(feature_lines(read_table(spark, data_dir, "boundary_features")), path)
    return with_coordinates(scan_feature_lines(spark, path))


def gauge_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogued gauge's nearest-centroid district checked against the boundary it really lies in."""
    gauges, districts = read_table(spark, data_dir, "gauges"), read_table(spark, data_dir, "districts")
    resolved = materialize(feature_name_resolution(spark, data_dir))
    coverage = geo.match_coverage(resolved)
    chosen = geo.chosen_features(resolved, coverage).where("territory is not null")
    shapes = read_table(spark, data_dir, "boundary_features").select("file", "feature_idx", "geometry")
    return boundaries.boundary_check(
        gauges, nearest_district(gauges, districts), chosen.join(shapes, ["file", "feature_idx"]),
        coverage.where("chosen").select("city"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states what the job of the same name returns; the tests
# compare the Spark job with it.

_FEATURE_ROWS = r"""
  feature_cities AS (SELECT DISTINCT city, replace(strip_accents(lower(city)), ' ', '_') AS key FROM districts),
  feature_rows AS (
    SELECT f.file, c.city, f.feature_idx, f.properties, f.geometry
    FROM boundary_features f
    LEFT JOIN feature_cities c ON c.key = regexp_extract(f.file, '^limites_(.*)_[^_]*$', 1)
    WHERE f.geometry IS NOT NULL AND trim(f.geometry) <> '')"""

_FOLD = "strip_accents(lower(trim(regexp_replace(regexp_replace({x}, '[–—]', ' ', 'g'), '\\s+', ' ', 'g'))))"

_RESOLVED = rf"""
  code_keys AS (SELECT * FROM (VALUES (0, 'CODIGO'), (1, 'codigo'), (2, 'COD_COMUNA'), (3, 'cod_comuna'),
                                      (4, 'NMG'), (5, 'nmg'), (6, 'OBJECTID'), (7, 'ID_COMUNA')) t(prio, k)),
  name_keys AS (SELECT * FROM (VALUES (0, 'NOMBRE'), (1, 'nombre'), (2, 'NOM_COM'), (3, 'nom_com'),
                                      (4, 'NOMB_COM'), (5, 'nombre_com'), (6, 'NOMBR'), (7, 'nombre_comuna')) t(prio, k)),
  codes AS (
    SELECT f.file, f.feature_idx, arg_min(d.name, k.prio * 1000000 + d.ordinal) AS code_territory
    FROM feature_rows f CROSS JOIN code_keys k
    JOIN districts d ON d.city = f.city AND printf('%02d', d.district_id) =
         CASE WHEN length(trim(f.properties[k.k])) < 2 THEN lpad(trim(f.properties[k.k]), 2, '0')
              ELSE trim(f.properties[k.k]) END
    WHERE f.properties[k.k] IS NOT NULL
    GROUP BY f.file, f.feature_idx),
  first_name AS (
    SELECT file, feature_idx, city, folded FROM (
      SELECT f.file, f.feature_idx, f.city, {_FOLD.format(x="f.properties[k.k]")} AS folded,
             row_number() OVER (PARTITION BY f.file, f.feature_idx ORDER BY k.prio) AS rn
      FROM feature_rows f CROSS JOIN name_keys k
      WHERE f.properties[k.k] IS NOT NULL AND trim(f.properties[k.k]) <> '')
    WHERE rn = 1 AND folded <> ''),
  cands AS (
    SELECT DISTINCT city, text, canonical, ordinal FROM (
      SELECT city, {_FOLD.format(x="name")} AS text, name AS canonical, ordinal FROM districts
      UNION ALL
      SELECT a.city, {_FOLD.format(x="a.alias")} AS text, a.canonical, d.ordinal
      FROM name_aliases a LEFT JOIN districts d ON d.city = a.city AND d.name = a.canonical)
    WHERE text <> ''),
  exact AS (
    SELECT n.file, n.feature_idx, first(c.canonical ORDER BY c.ordinal NULLS FIRST) AS exact_territory
    FROM first_name n JOIN cands c ON c.city = n.city AND c.text = n.folded
    GROUP BY n.file, n.feature_idx),
  partial AS (
    SELECT n.file, n.feature_idx, first(c.canonical ORDER BY c.text, c.ordinal NULLS FIRST) AS partial_territory
    FROM first_name n JOIN cands c ON c.city = n.city
         AND (contains(n.folded, c.text) OR contains(c.text, n.folded))
    GROUP BY n.file, n.feature_idx),
  resolved AS (
    SELECT f.file, f.city, f.feature_idx,
           coalesce(code_territory, exact_territory, partial_territory) AS territory,
           CASE WHEN code_territory IS NOT NULL THEN 'code' WHEN exact_territory IS NOT NULL THEN 'exact'
                WHEN partial_territory IS NOT NULL THEN 'partial' END AS method
    FROM feature_rows f LEFT JOIN codes USING (file, feature_idx) LEFT JOIN exact USING (file, feature_idx)
    LEFT JOIN partial USING (file, feature_idx))"""

_COVERAGE = """
  per_file AS (SELECT file, min(city) AS city, count(*) AS n_features, count(territory) AS n_matched
               FROM resolved GROUP BY file),
  per_city AS (
    SELECT city, coalesce(min(file) FILTER (WHERE n_matched >= 10),
                          CASE WHEN arg_max(n_matched, file) >= 5 THEN max(file) END) AS chosen_file
    FROM per_file WHERE city IS NOT NULL GROUP BY city),
  coverage AS (
    SELECT p.file, p.city, p.n_features, p.n_matched, coalesce(p.file = c.chosen_file, false) AS chosen
    FROM per_file p LEFT JOIN per_city c USING (city))"""

BOUNDARY_FEATURE_ROWS_SQL = f"""
WITH {_FEATURE_ROWS}
SELECT file, city, feature_idx, properties, geometry FROM feature_rows
"""

FEATURE_NAME_RESOLUTION_SQL = f"""
WITH {_FEATURE_ROWS}, {_RESOLVED}
SELECT file, city, feature_idx, territory, method FROM resolved
"""

FEATURE_MATCH_COVERAGE_SQL = f"""
WITH {_FEATURE_ROWS}, {_RESOLVED}, {_COVERAGE}
SELECT * FROM coverage
"""

FEATURE_SCENARIO_FILL_SQL = f"""
WITH {_FEATURE_ROWS}, {_RESOLVED}, {_COVERAGE},
  merged AS (SELECT run_id, scenario, year, territory, avg(score) AS score
             FROM scenario_runs GROUP BY run_id, scenario, year, territory),
  final AS (SELECT m.* FROM merged m
            JOIN (SELECT run_id, max(year) AS y FROM scenario_runs GROUP BY run_id) r
              ON r.run_id = m.run_id AND m.year = r.y),
  policies AS (SELECT DISTINCT run_id, city, scenario FROM scenario_runs),
  grid AS (
    SELECT p.run_id, p.scenario, r.file, r.feature_idx, r.territory, f.score
    FROM resolved r JOIN coverage c ON c.file = r.file AND c.chosen
    JOIN policies p ON p.city = r.city
    LEFT JOIN final f ON f.run_id = p.run_id AND f.scenario = p.scenario AND f.territory = r.territory
    WHERE r.territory IS NOT NULL)
SELECT run_id, scenario, file, feature_idx, territory,
       coalesce(score, avg(score) OVER (PARTITION BY run_id, scenario, file)) AS score,
       score IS NULL AS filled
FROM grid
"""

DISTRICT_CENTROID_ATTACH_SQL = """
WITH merged AS (
    SELECT run_id, scenario, year, territory, min(city) AS city, avg(score) AS score, avg(wellbeing) AS wellbeing
    FROM scenario_runs GROUP BY run_id, scenario, year, territory),
  final AS (SELECT m.* FROM merged m
            JOIN (SELECT run_id, max(year) AS y FROM scenario_runs GROUP BY run_id) r
              ON r.run_id = m.run_id AND m.year = r.y)
SELECT f.run_id, f.scenario, f.city, f.territory, f.score, f.wellbeing, d.lat, d.lon
FROM final f JOIN districts d ON d.city = f.city AND d.name = f.territory
"""

FEATURE_SCORES_JOIN_SQL = f"""
WITH {survey.INDEX_CTES}, {_FEATURE_ROWS}, {_RESOLVED}, {_COVERAGE},
  collapsed AS (
    SELECT city, {survey.fold_sql('territory')} AS name_key, avg(score) AS score, arg_min(tier, territory) AS tier
    FROM tiers GROUP BY city, {survey.fold_sql('territory')})
SELECT r.file, r.feature_idx, r.city, r.territory, c.score, coalesce(c.tier, 'N/D') AS tier, f.geometry
FROM resolved r JOIN coverage v ON v.file = r.file AND v.chosen
LEFT JOIN collapsed c ON c.city = r.city AND c.name_key = {survey.fold_sql('r.territory')}
LEFT JOIN feature_rows f ON f.file = r.file AND f.feature_idx = r.feature_idx
"""

SCORE_OVERLAY_SQL = f"""
WITH {survey.INDEX_CTES},
  sources AS (SELECT city, territory AS source_name, score FROM latest_score WHERE NOT is_default),
  targets AS (
    SELECT s.city, s.source_name, s.score, first(d.name ORDER BY d.ordinal) AS territory
    FROM sources s JOIN districts d ON d.city = s.city
         AND (contains(lower(d.name), lower(s.source_name)) OR contains(lower(s.source_name), lower(d.name)))
    GROUP BY s.city, s.source_name, s.score),
  winners AS (SELECT city, territory, arg_max(score, source_name) AS score, max(source_name) AS source_name
              FROM targets GROUP BY city, territory)
SELECT d.city, d.name AS territory, coalesce(w.score, 0.35) AS score, w.source_name
FROM districts d LEFT JOIN winners w ON w.city = d.city AND w.territory = d.name
"""

# On the edge: no distance to it in degrees, up to rounding. Inside: an odd number of edges to the right.
GAUGE_BOUNDARY_CHECK_SQL = f"""
WITH {_FEATURE_ROWS}, {_RESOLVED}, {_COVERAGE}, {telemetry.NEAREST_CTE},
  shapes AS (
    SELECT r.city, r.file, r.feature_idx, r.territory, json_extract_string(f.geometry, '$.type') AS kind,
           json_extract(f.geometry, '$.coordinates') AS c
    FROM resolved r JOIN coverage v ON v.file = r.file AND v.chosen
    JOIN feature_rows f ON f.file = r.file AND f.feature_idx = r.feature_idx
    WHERE r.territory IS NOT NULL),
  polygons AS (
    SELECT * EXCLUDE (kind, c), generate_subscripts(p, 1) AS polygon, unnest(p) AS rings FROM (
      SELECT *, CASE kind WHEN 'Polygon' THEN [CAST(c AS DOUBLE[][][])]
                          WHEN 'MultiPolygon' THEN CAST(c AS DOUBLE[][][][]) END AS p FROM shapes)),
  rings AS (SELECT * EXCLUDE (rings), unnest(rings) AS ring FROM polygons),
  corners AS (SELECT *, generate_subscripts(ring, 1) AS i FROM rings),
  edges AS (SELECT * EXCLUDE (ring), ring[i][1] AS x1, ring[i][2] AS y1, ring[i % len(ring) + 1][1] AS x2,
                   ring[i % len(ring) + 1][2] AS y2 FROM corners),
  hits AS (
    SELECT g.station_id, e.territory,
           bool_or(abs((x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1)) < 1e-15 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS touches,
           count(*) FILTER (WHERE (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) AS crossings
    FROM gauges g JOIN edges e ON e.city = g.city GROUP BY g.station_id, e.file, e.feature_idx, e.territory, e.polygon),
  found AS (SELECT station_id, list_sort(list_distinct(list(territory))) AS t FROM hits
            WHERE touches OR crossings % 2 = 1 GROUP BY station_id)
SELECT g.station_id, g.city, n.territory AS nearest_territory, coalesce(f.t, []) AS boundary_territories,
       CASE WHEN g.city NOT IN (SELECT city FROM coverage WHERE chosen) THEN 'no_boundary' WHEN f.t IS NULL THEN 'outside'
            WHEN list_contains(f.t, n.territory) THEN 'agrees' ELSE 'differs' END AS status
FROM gauges g LEFT JOIN near n ON n.station_id = g.station_id LEFT JOIN found f ON f.station_id = g.station_id
"""
