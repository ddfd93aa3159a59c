"""Scenario reports over recorded allocation runs, and allocation jobs from the latest index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.operators import allocation as al
from comunalytics.operators import scenarios as sc
from comunalytics.plans import survey
from comunalytics.sources.tables import read_table

BUDGET = 1_000_000.0


def _merged(spark, data_dir):
    return sc.merge_runs(read_table(spark, data_dir, "scenario_runs"))


def improvement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored yearly wellbeing improvement per run, policy and district."""
    return sc.improvement_rate(_merged(spark, data_dir)) \
        .select("run_id", "scenario", "territory", "year", "wellbeing", "rate")


def next_year_adaptive_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each adaptive run's budget for the year after its last year, from its final state and rates."""
    runs = read_table(spark, data_dir, "scenario_runs").filter(F.col("scenario") == al.ADAPTIVE)
    rated = sc.improvement_rate(sc.merge_runs(runs))
    last = rated.groupBy("run_id").agg(F.max("year").alias("last_year"))
    final = rated.join(last, "run_id").filter(F.col("year") == F.col("last_year"))
    out = al.allocate_adaptive(final, budget="budget", group=("run_id",))
    return out.select("run_id", "city", "territory", "score", "rate", "investment")


def scenario_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """District by policy matrix of final-year scores per run."""
    return sc.scenario_matrix(_merged(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of wellbeing and score from year 1 to the final year."""
    return sc.period_change(_merged(spark, data_dir))


def scenario_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean and spread per run and policy."""
    return sc.trajectory(_merged(spark, data_dir))


def trajectory_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories with a pre-investment base-year row."""
    return sc.trajectory_with_baseline(_merged(spark, data_dir))


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-year score distribution per run and policy."""
    return sc.summary(_merged(spark, data_dir))


def scenario_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key figures per run and policy."""
    return sc.scorecard(_merged(spark, data_dir))


def best_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best policy per run, runner-up and margin over the equal split."""
    return sc.best_scenario(_merged(spark, data_dir))


def top_improvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest wellbeing gains per run under its best policy."""
    return sc.top_improvers(_merged(spark, data_dir))


def top_per_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest remaining scores per run and policy in the final year."""
    return sc.top_per_scenario(_merged(spark, data_dir))


def cumulative_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running investment per run, policy and district."""
    return sc.cumulative_investment(_merged(spark, data_dir))


def budget_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """District shares of yearly spending in years 1, 5 and 10."""
    return sc.budget_share(_merged(spark, data_dir))


def scenario_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies ranked per run and metric."""
    return sc.leaders(_merged(spark, data_dir))


def policy_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each policy wins over all recorded runs of a city, and by how much."""
    return sc.policy_verdict(read_table(spark, data_dir, "scenario_runs"))


def horizon_slice(spark: SparkSession, data_dir: str, until: int = 2029) -> DataFrame:
    """Scenario rows on calendar years up to ``until``."""
    return sc.horizon_slice(read_table(spark, data_dir, "scenario_runs"), until=until)


def baseline_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial wellbeing and capacity of every listed district from its latest score."""
    latest = survey.latest_score_per_territory(spark, data_dir)
    return al.baseline_state(latest).select("city", "territory", "score", "wellbeing", "capacity")


def allocate_targeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted split of each city's budget."""
    return al.allocate_targeted(baseline_state(spark, data_dir), BUDGET) \
        .select("city", "territory", "score", "investment", "priority")


def allocate_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal split of each city's budget."""
    return al.allocate_equal(baseline_state(spark, data_dir), BUDGET).select("city", "territory", "investment")


def allocate_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-proportional split of each city's budget (no improvement history yet)."""
    return al.allocate_adaptive(baseline_state(spark, data_dir), BUDGET) \
        .select("city", "territory", "score", "investment")


def investment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected one-year effect of each policy's allocation."""
    state = baseline_state(spark, data_dir)
    parts = [al.allocate_targeted(state, BUDGET).drop("priority").withColumn("scenario", F.lit(al.TARGETED)),
             al.allocate_equal(state, BUDGET).withColumn("scenario", F.lit(al.EQUAL)),
             al.allocate_adaptive(state, BUDGET).drop("rate").withColumn("scenario", F.lit(al.ADAPTIVE))]
    allocated = reduce(DataFrame.unionByName, parts)
    out = al.investment_impact(allocated, BUDGET, group=("scenario", "city"))
    return out.select("scenario", "city", "territory", "investment", "wellbeing", "score", "capacity")


def policy_projection(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """Ten-year projection of every city under the three policies."""
    return al.project_policies(baseline_state(spark, data_dir), BUDGET, years)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states what the job of the same name returns; the tests
# compare the Spark job with it.

_MERGED = """
  merged AS (
    SELECT run_id, scenario, year, territory, min(city) AS city, avg(budget) AS budget,
           avg(score_initial) AS score_initial, avg(investment) AS investment, avg(wellbeing) AS wellbeing,
           avg(score) AS score, avg(capacity) AS capacity
    FROM scenario_runs GROUP BY run_id, scenario, year, territory),
  runs AS (SELECT run_id, min(city) AS city, avg(budget) AS budget, max(year) AS last_year,
                  min(year) AS first_year, count(DISTINCT year) AS n_years
           FROM merged GROUP BY run_id),
  final AS (SELECT m.* FROM merged m JOIN runs r ON r.run_id = m.run_id AND m.year = r.last_year)"""

_RATED = """
  rated AS (
    SELECT m.*, CASE WHEN p.wellbeing IS NOT NULL AND m.wellbeing IS NOT NULL
                     THEN greatest(0.01, m.wellbeing - p.wellbeing) END AS rate
    FROM merged m LEFT JOIN merged p ON p.run_id = m.run_id AND p.scenario = m.scenario
         AND p.territory = m.territory AND p.year = m.year - 1)"""

_CHANGE = """
  change AS (
    SELECT f.run_id, f.scenario, f.territory, f.wellbeing - s.wellbeing AS wellbeing_change,
           f.score - s.score AS score_change
    FROM final f JOIN merged s ON s.run_id = f.run_id AND s.scenario = f.scenario
         AND s.territory = f.territory AND s.year = 1)"""

_TRAJECTORY = """
  trajectory AS (
    SELECT run_id, scenario, year, avg(score) AS mean_score, stddev_samp(score) AS std_score,
           avg(score) - stddev_samp(score) AS band_low, avg(score) + stddev_samp(score) AS band_high,
           avg(wellbeing) AS mean_wellbeing, stddev_samp(wellbeing) AS std_wellbeing,
           avg(capacity) AS mean_capacity
    FROM merged GROUP BY run_id, scenario, year)"""

_BEST = """
  w AS (SELECT run_id, scenario, avg(wellbeing) AS w FROM final GROUP BY run_id, scenario),
  ordered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY w DESC NULLS LAST,
      CASE scenario WHEN 'focalizado' THEN 1 WHEN 'distribuido' THEN 2 WHEN 'adaptativo' THEN 3 ELSE 4 END) AS pos
    FROM w),
  best AS (
    SELECT run_id, max(scenario) FILTER (WHERE pos = 1) AS best, max(scenario) FILTER (WHERE pos = 2) AS runner_up,
           max(w) FILTER (WHERE pos = 1) AS best_wellbeing,
           max(w) FILTER (WHERE pos = 1) - max(w) FILTER (WHERE scenario = 'distribuido') AS margin_vs_equal
    FROM ordered GROUP BY run_id)"""

IMPROVEMENT_RATE_SQL = f"""
WITH {_MERGED}, {_RATED}
SELECT run_id, scenario, territory, year, wellbeing, rate FROM rated
"""

NEXT_YEAR_ADAPTIVE_ALLOCATION_SQL = f"""
WITH {_MERGED}, {_RATED},
  last AS (SELECT r.* FROM rated r
           WHERE r.scenario = 'adaptativo'
             AND r.year = (SELECT max(year) FROM merged x WHERE x.run_id = r.run_id AND x.scenario = 'adaptativo')),
  weighted AS (SELECT l.*, CASE WHEN rate IS NULL THEN score ELSE score / (1 + 5 * rate) END AS weight FROM last l)
SELECT run_id, city, territory, score, rate,
       CASE WHEN sum(weight) OVER (PARTITION BY run_id) = 0 THEN 0.0
            ELSE budget * weight / sum(weight) OVER (PARTITION BY run_id) END AS investment
FROM weighted
"""

SCENARIO_MATRIX_SQL = f"""
WITH {_MERGED}
SELECT f.run_id, min(f.city) AS city, f.territory,
       max(score) FILTER (WHERE scenario = 'focalizado') AS focalizado,
       max(score) FILTER (WHERE scenario = 'distribuido') AS distribuido,
       max(score) FILTER (WHERE scenario = 'adaptativo') AS adaptativo
FROM final f JOIN runs r USING (run_id) GROUP BY f.run_id, f.territory
"""

PERIOD_CHANGE_SQL = f"""
WITH {_MERGED}, {_CHANGE}
SELECT * FROM change
"""

SCENARIO_TRAJECTORY_SQL = f"""
WITH {_MERGED}, {_TRAJECTORY}
SELECT * FROM trajectory
"""

TRAJECTORY_WITH_BASELINE_SQL = f"""
WITH {_MERGED}, {_TRAJECTORY},
  initial AS (SELECT run_id, territory, avg(score_initial) AS s FROM merged GROUP BY run_id, territory),
  base AS (
    SELECT run_id, avg(s) AS mean_score, stddev_samp(s) AS std_score,
           avg(s) - stddev_samp(s) AS band_low, avg(s) + stddev_samp(s) AS band_high,
           avg(least(greatest(1 - s, 0.0), 1.0)) AS mean_wellbeing,
           stddev_samp(least(greatest(1 - s, 0.0), 1.0)) AS std_wellbeing,
           avg(least(greatest(1 - s, 0.1), 0.9)) AS mean_capacity
    FROM initial GROUP BY run_id),
  scen AS (SELECT DISTINCT run_id, scenario FROM merged)
SELECT * FROM trajectory
UNION ALL
SELECT s.run_id, s.scenario, 0 AS year, b.mean_score, b.std_score, b.band_low, b.band_high,
       b.mean_wellbeing, b.std_wellbeing, b.mean_capacity
FROM scen s JOIN base b USING (run_id)
"""

SCENARIO_SUMMARY_SQL = f"""
WITH {_MERGED},
  s AS (SELECT run_id, scenario, count(*) AS n_territories, avg(score) AS mean_score, min(score) AS min_score,
               max(score) AS max_score, stddev_samp(score) AS std_score, avg(wellbeing) AS mean_wellbeing,
               avg(score_initial) AS base
        FROM final GROUP BY run_id, scenario)
SELECT run_id, scenario, n_territories, mean_score, min_score, max_score, std_score,
       CASE WHEN mean_score = 0 THEN 0.0 ELSE std_score / mean_score END AS cv, mean_wellbeing,
       CASE WHEN base = 0 THEN NULL ELSE 100 * (base - mean_score) / base END AS reduction_pct
FROM s
"""

SCENARIO_SCORECARD_SQL = f"""
WITH {_MERGED}, {_CHANGE},
  improved AS (SELECT run_id, scenario, count(*) FILTER (WHERE wellbeing_change > 0.05) AS n_improved
               FROM change GROUP BY run_id, scenario),
  s AS (SELECT run_id, scenario, avg(wellbeing) AS mean_wellbeing, avg(capacity) AS mean_capacity
        FROM final GROUP BY run_id, scenario),
  scen AS (SELECT DISTINCT run_id, scenario FROM merged)
SELECT c.run_id, c.scenario, s.mean_wellbeing, s.mean_capacity, coalesce(i.n_improved, 0) AS n_improved,
       s.mean_wellbeing / (r.budget * r.n_years / 1e9) AS cost_effectiveness
FROM scen c JOIN runs r USING (run_id)
LEFT JOIN s USING (run_id, scenario) LEFT JOIN improved i USING (run_id, scenario)
"""

BEST_SCENARIO_SQL = f"""
WITH {_MERGED}, {_BEST}
SELECT run_id, best, runner_up, best_wellbeing, margin_vs_equal FROM best
"""

TOP_IMPROVERS_SQL = f"""
WITH {_MERGED}, {_CHANGE}, {_BEST},
  initial AS (SELECT run_id, territory, avg(score_initial) AS score_initial FROM merged GROUP BY run_id, territory),
  ranked AS (
    SELECT c.run_id, c.scenario, CAST(row_number() OVER (PARTITION BY c.run_id
             ORDER BY c.wellbeing_change DESC, c.territory) AS INTEGER) AS rank,
           c.territory, c.wellbeing_change
    FROM change c JOIN best b ON b.run_id = c.run_id AND b.best = c.scenario
    WHERE c.wellbeing_change IS NOT NULL)
SELECT r.run_id, r.scenario, r.rank, r.territory, r.wellbeing_change, i.score_initial
FROM ranked r JOIN initial i USING (run_id, territory) WHERE r.rank <= 5
"""

TOP_PER_SCENARIO_SQL = f"""
WITH {_MERGED}
SELECT * FROM (
  SELECT run_id, scenario, CAST(row_number() OVER (PARTITION BY run_id, scenario
           ORDER BY score DESC, territory) AS INTEGER) AS rank, territory, score
  FROM final) WHERE rank <= 5
"""

CUMULATIVE_INVESTMENT_SQL = f"""
WITH {_MERGED}
SELECT run_id, scenario, territory, year, investment,
       sum(investment) OVER (PARTITION BY run_id, scenario, territory ORDER BY year
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_investment
FROM merged
"""

BUDGET_SHARE_SQL = f"""
WITH {_MERGED}
SELECT run_id, scenario, year, territory, investment,
       CASE WHEN sum(investment) OVER g = 0 THEN NULL ELSE 100 * investment / sum(investment) OVER g END AS share_pct
FROM merged WHERE year IN (1, 5, 10)
WINDOW g AS (PARTITION BY run_id, scenario, year)
"""

SCENARIO_LEADERS_SQL = f"""
WITH {_MERGED},
  per AS (
    SELECT m.run_id, m.scenario,
           avg(score) FILTER (WHERE m.year = r.last_year) - avg(score) FILTER (WHERE m.year = r.first_year) AS score_change,
           (avg(score) FILTER (WHERE m.year = r.last_year) - avg(score) FILTER (WHERE m.year = r.first_year))
             / min(r.n_years) AS score_rate,
           avg(wellbeing) FILTER (WHERE m.year = r.last_year) AS final_wellbeing,
           avg(capacity) FILTER (WHERE m.year = r.last_year) AS final_capacity
    FROM merged m JOIN runs r USING (run_id) GROUP BY m.run_id, m.scenario),
  long AS (
    SELECT run_id, 'score_change' AS metric, scenario, score_change AS value, 1 AS lower_better FROM per
    UNION ALL SELECT run_id, 'score_rate', scenario, score_rate, 1 FROM per
    UNION ALL SELECT run_id, 'final_wellbeing', scenario, final_wellbeing, 0 FROM per
    UNION ALL SELECT run_id, 'final_capacity', scenario, final_capacity, 0 FROM per)
SELECT run_id, metric, scenario, value,
       CAST(CASE WHEN lower_better = 1
                 THEN dense_rank() OVER (PARTITION BY run_id, metric ORDER BY value ASC NULLS LAST)
                 ELSE dense_rank() OVER (PARTITION BY run_id, metric ORDER BY value DESC NULLS LAST) END AS INTEGER) AS rank
FROM long
"""

HORIZON_SLICE_SQL = """
SELECT run_id, city, budget, scenario, year, CAST(2024 + year AS INTEGER) AS calendar_year, territory,
       score_initial, investment, wellbeing, score, capacity
FROM scenario_runs WHERE 2024 + year <= 2029
"""

_STATE = f"""{survey.INDEX_CTES},
  state AS (
    SELECT city, territory, score, least(greatest(1 - score, 0.0), 1.0) AS wellbeing,
           least(greatest(1 - score, 0.1), 0.9) AS capacity
    FROM latest_score),
  targeted AS (
    SELECT *, CASE WHEN n > 5 THEN (CASE WHEN pos <= 5 THEN 0.8 * 1000000.0 / 5 ELSE 0.2 * 1000000.0 / (n - 5) END)
                   ELSE 1000000.0 / n END AS investment, pos <= 5 AS priority
    FROM (SELECT *, count(*) OVER (PARTITION BY city) AS n,
                 row_number() OVER (PARTITION BY city ORDER BY score DESC, territory) AS pos FROM state)),
  equal AS (SELECT *, 1000000.0 / count(*) OVER (PARTITION BY city) AS investment FROM state),
  adaptive AS (
    SELECT *, CASE WHEN sum(score) OVER (PARTITION BY city) = 0 THEN 0.0
                   ELSE 1000000.0 * score / sum(score) OVER (PARTITION BY city) END AS investment
    FROM state)"""

BASELINE_STATE_SQL = f"WITH {_STATE}\nSELECT * FROM state\n"
ALLOCATE_TARGETED_SQL = f"WITH {_STATE}\nSELECT city, territory, score, investment, priority FROM targeted\n"
ALLOCATE_EQUAL_SQL = f"WITH {_STATE}\nSELECT city, territory, investment FROM equal\n"
ALLOCATE_ADAPTIVE_SQL = f"WITH {_STATE}\nSELECT city, territory, score, investment FROM adaptive\n"
INVESTMENT_IMPACT_SQL = f"""WITH {_STATE},
  allocated AS (
    SELECT 'focalizado' AS scenario, city, territory, investment, wellbeing, score, capacity FROM targeted
    UNION ALL SELECT 'distribuido', city, territory, investment, wellbeing, score, capacity FROM equal
    UNION ALL SELECT 'adaptativo', city, territory, investment, wellbeing, score, capacity FROM adaptive),
  r AS (SELECT *, investment / (1000000.0 / count(*) OVER (PARTITION BY scenario, city)) AS r FROM allocated)
SELECT scenario, city, territory, investment,
       least(greatest(wellbeing + 0.15 * r * (1 - wellbeing), 0.0), 1.0) AS wellbeing,
       greatest(0.0, score * (1 - 0.05 * r)) AS score,
       least(1.0, greatest(0.0, capacity - 0.03) + 0.10 * r) AS capacity
FROM r
"""

PROJECTION_CTES = f"""{_STATE},
  proj(city, scenario, year, territory, score_initial, investment, wellbeing, score, capacity,
       cumulative_investment, prev_wellbeing) AS (
    SELECT s.city, p.scenario, 0, s.territory, s.score, CAST(NULL AS DOUBLE), CAST(s.wellbeing AS DOUBLE),
           CAST(s.score AS DOUBLE), CAST(s.capacity AS DOUBLE), CAST(0.0 AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM state s CROSS JOIN (VALUES ('focalizado'), ('distribuido'), ('adaptativo')) p(scenario)
    UNION ALL
    SELECT city, scenario, year, territory, score_initial, investment,
           least(greatest(wellbeing + 0.15 * r * (1 - wellbeing), 0.0), 1.0),
           greatest(0.0, score * (1 - 0.05 * r)),
           least(1.0, greatest(0.0, capacity - 0.03) + 0.10 * r),
           cumulative_investment + investment, wellbeing
    FROM (
      SELECT *, investment / (1000000.0 / n) AS r FROM (
        SELECT *, CASE scenario
                    WHEN 'focalizado' THEN CASE WHEN n > 5 THEN (CASE WHEN pos <= 5 THEN 0.8 * 1000000.0 / 5
                                                                      ELSE 0.2 * 1000000.0 / (n - 5) END)
                                                ELSE 1000000.0 / n END
                    WHEN 'distribuido' THEN 1000000.0 / n
                    ELSE CASE WHEN sum(weight) OVER g = 0 THEN 0.0 ELSE 1000000.0 * weight / sum(weight) OVER g END
                  END AS investment
        FROM (
          SELECT city, scenario, year + 1 AS year, territory, score_initial, wellbeing, score, capacity,
                 cumulative_investment,
                 count(*) OVER (PARTITION BY city, scenario) AS n,
                 row_number() OVER (PARTITION BY city, scenario ORDER BY round(score, 12) DESC, territory) AS pos,
                 CASE WHEN prev_wellbeing IS NOT NULL AND wellbeing IS NOT NULL
                      THEN score / (1 + 5 * greatest(0.01, wellbeing - prev_wellbeing)) ELSE score END AS weight
          FROM proj WHERE year < 10)
        WINDOW g AS (PARTITION BY city, scenario))))"""

POLICY_PROJECTION_SQL = f"""WITH RECURSIVE {PROJECTION_CTES}
SELECT city, scenario, CAST(year AS INTEGER) AS year, territory, score_initial, investment, wellbeing, score,
       capacity, cumulative_investment
FROM proj WHERE year >= 1
"""

POLICY_VERDICT_SQL = """
WITH merged AS (SELECT city, run_id, scenario, year, territory, avg(wellbeing) AS wellbeing FROM scenario_runs
                GROUP BY city, run_id, scenario, year, territory),
  final AS (
    SELECT m.city, m.run_id, m.scenario, avg(m.wellbeing) AS w
    FROM merged m JOIN (SELECT city, run_id, max(year) AS y FROM merged GROUP BY city, run_id) r
      ON r.city = m.city AND r.run_id = m.run_id AND m.year = r.y
    WHERE m.scenario IN ('focalizado', 'distribuido', 'adaptativo') GROUP BY m.city, m.run_id, m.scenario HAVING w IS NOT NULL),
  complete AS (
    SELECT *, count(*) OVER r AS n, max(w) FILTER (WHERE scenario = 'distribuido') OVER r AS base,
           row_number() OVER (PARTITION BY city, run_id
                              ORDER BY round(w, 9) DESC, list_position(['focalizado', 'distribuido', 'adaptativo'], scenario)) AS place
    FROM final WINDOW r AS (PARTITION BY city, run_id)),
  per AS (
    SELECT city, scenario, count(*) AS n_runs, count(*) FILTER (WHERE place = 1) AS n_best, avg(w) AS mean_wellbeing,
           avg(w - base) AS mean_margin, stddev_samp(w - base) / sqrt(count(*)) AS margin_se
    FROM complete WHERE n = 3 GROUP BY city, scenario)
SELECT *, CASE WHEN scenario = 'distribuido' THEN 'baseline' WHEN mean_margin > 1.96 * margin_se THEN 'better'
               WHEN mean_margin < -1.96 * margin_se THEN 'worse' ELSE 'unclear' END AS verdict
FROM per
"""
