"""Jobs behind decisions: where a budget should go, what drives a score, and how far a ranking can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comunalytics.operators import indices as ix
from comunalytics.operators import ranking
from comunalytics.operators.allocation import investment_plan
from comunalytics.operators.common import materialize
from comunalytics.plans import scenarios, survey, telemetry
from comunalytics.sources.tables import publish


def city_investment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's best policy over ten years, and what every district gets and gains under it."""
    return investment_plan(scenarios.policy_projection(spark, data_dir))


def climate_vulnerability_index(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The vulnerability score with measured rain risk, and how it moves each district's rank, published."""
    index = ix.with_measured_climate(survey.index_table(spark, data_dir), telemetry.district_climate_subindex(spark, data_dir))
    return publish(index, "climate_vulnerability_index", output_path)


def score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each survey indicator adds to each district's vulnerability score."""
    values = materialize(survey.panel_median_impute(spark, data_dir))
    matches = ix.match_indicators(values)
    return ix.score_drivers(ix.composite_index(values, matches), values, matches)


def priority_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each district's rank in the latest year depends on the weights of the index."""
    return ix.rank_robustness(ranking.latest_period(survey.index_table(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

CITY_INVESTMENT_PLAN_SQL = f"""WITH RECURSIVE {scenarios.PROJECTION_CTES},
  means AS (SELECT city, scenario, round(avg(wellbeing), 9) AS m FROM proj WHERE year = 10 GROUP BY city, scenario),
  best AS (
    SELECT city, scenario FROM means
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY m DESC,
                               list_position(['focalizado', 'distribuido', 'adaptativo'], scenario)) = 1)
SELECT city, territory, scenario, sum(investment) FILTER (WHERE year = 1) AS investment_first,
       sum(investment) FILTER (WHERE year > 0) AS investment_total, min(score_initial) AS score_initial,
       min(score) FILTER (WHERE year = 10) AS score_final, min(wellbeing) FILTER (WHERE year = 10) AS wellbeing_final
FROM proj JOIN best USING (city, scenario) GROUP BY city, territory, scenario
"""

CLIMATE_VULNERABILITY_INDEX_SQL = f"""
WITH {survey.INDEX_CTES}, {telemetry.CLIMATE_CTES},
  both_ AS (
    SELECT v.city, v.territory, v.year, coalesce(c.idx_climate, 0.5) AS idx_climate, c.idx_climate IS NOT NULL AS measured, v.score,
           (v.idx_unemployment + v.idx_housing + v.idx_education + 0.5 * coalesce(c.idx_climate, 0.5)
            + v.idx_poverty + v.idx_social) / 5.5 AS climate_score
    FROM vindex v LEFT JOIN climate c ON c.city = v.city AND c.territory = v.territory AND c.year = v.year)
SELECT *,
       CASE WHEN score IS NOT NULL THEN CAST(row_number() OVER
         (PARTITION BY city, year ORDER BY round(score, 9) DESC NULLS LAST, territory) AS INTEGER) END AS rank,
       CASE WHEN climate_score IS NOT NULL THEN CAST(row_number() OVER
         (PARTITION BY city, year ORDER BY round(climate_score, 9) DESC NULLS LAST, territory) AS INTEGER) END AS climate_rank
FROM both_
"""

SCORE_DRIVERS_SQL = f"""
WITH {survey.INDEX_CTES},
  limits AS (SELECT city, indicator, min(value) AS lo, max(value) AS hi FROM imputed GROUP BY city, indicator),
  parts AS (
    SELECT i.city, i.territory, i.year, m.subindex, i.indicator, i.value,
           abs(CAST(m.inverted AS INTEGER) - CASE WHEN b.hi = b.lo THEN 0 ELSE (i.value - b.lo) / (b.hi - b.lo) END) AS x
    FROM imputed i JOIN matches m USING (indicator)
    JOIN limits b ON b.city IS NOT DISTINCT FROM i.city AND b.indicator = i.indicator
    JOIN vindex v ON v.city IS NOT DISTINCT FROM i.city AND v.territory = i.territory AND v.year = i.year AND v.score IS NOT NULL
    WHERE i.value IS NOT NULL),
  pointed AS (SELECT * EXCLUDE (x), x / count(*) OVER (PARTITION BY city, territory, year, subindex) / 5.5 AS points FROM parts)
SELECT *, avg(points) OVER (PARTITION BY city, year, subindex, indicator) AS city_points,
       CAST(row_number() OVER (PARTITION BY city, territory, year ORDER BY round(points, 9) DESC, subindex, indicator) AS INTEGER) AS rank
FROM pointed
"""

PRIORITY_ROBUSTNESS_SQL = f"""
WITH {survey.INDEX_CTES},
  w AS (SELECT unnest([0.5::DOUBLE, 1, 1.5]) AS w),
  weightings AS (SELECT a.w AS a, b.w AS b, c.w AS c, d.w AS d, e.w AS e FROM w a, w b, w c, w d, w e),
  latest AS (SELECT v.* FROM vindex v JOIN latest_rows l USING (city, territory, year) WHERE v.score IS NOT NULL),
  tried AS (
    SELECT city, territory, score, a, b, c, d, e,
           rank() OVER (PARTITION BY city, a, b, c, d, e ORDER BY round(
             (a * idx_unemployment + b * idx_housing + c * idx_education + d * idx_poverty + e * idx_social + 0.5 * idx_climate)
             / (a + b + c + d + e + 0.5), 9) DESC) AS r
    FROM latest, weightings)
SELECT city, territory, min(score) AS score, CAST(min(r) FILTER (WHERE a = 1 AND b = 1 AND c = 1 AND d = 1 AND e = 1) AS INTEGER) AS rank,
       CAST(min(r) AS INTEGER) AS best_rank, CAST(max(r) AS INTEGER) AS worst_rank, count(*) FILTER (WHERE r <= 5) / 243 AS top5_share
FROM tried GROUP BY city, territory
"""
