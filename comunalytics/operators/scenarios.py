"""Reports over budget-allocation scenario results.

Input rows: ``run_id, city, budget, scenario, year, territory`` and the
measures ``score_initial, investment, wellbeing, score, capacity``. Repeated
rows for one run, scenario, year and district are first merged by averaging
each measure over its non-null values. Every report groups by run, so one
job covers any number of runs; no window spans more than one run and policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCENARIOS = ("focalizado", "distribuido", "adaptativo")
MEASURES = ("score_initial", "investment", "wellbeing", "score", "capacity")
RUN_KEY = ["run_id", "scenario", "year", "territory"]
BASE_YEAR = 2024


def merge_runs(runs: DataFrame) -> DataFrame:
    """One row per run, scenario, year and district; measures averaged over non-null values."""
    return runs.groupBy(*RUN_KEY).agg(
        F.min("city").alias("city"), F.avg("budget").alias("budget"),
        *[F.avg(m).alias(m) for m in MEASURES])


def with_final_year(merged: DataFrame) -> DataFrame:
    """Add ``final_year``, the greatest year of each run (over all its policies)."""
    return merged.withColumn("final_year", F.max("year").over(Window.partitionBy("run_id")))


def final_rows(merged: DataFrame) -> DataFrame:
    """Rows in the run's greatest year."""
    return with_final_year(merged).filter(F.col("year") == F.col("final_year"))


def scenario_order(col="scenario"):
    """List order of the policies (unknown policies last)."""
    c = F.col(col)
    return F.when(c == SCENARIOS[0], 0).when(c == SCENARIOS[1], 1).when(c == SCENARIOS[2], 2).otherwise(3)


def improvement_rate(merged: DataFrame, lag: int = 1, floor: float = 0.01) -> DataFrame:
    """``max(floor, wellbeing - wellbeing lag years earlier)``; null without that history."""
    w = Window.partitionBy("run_id", "scenario", "territory").orderBy("year")
    prev_year = F.lag("year", lag).over(w)
    prev_w = F.lag("wellbeing", lag).over(w)
    ok = (prev_year == F.col("year") - lag) & F.col("wellbeing").isNotNull() & prev_w.isNotNull()
    return merged.withColumn("rate", F.when(ok, F.greatest(F.lit(floor), F.col("wellbeing") - prev_w)))


def scenario_matrix(merged: DataFrame, measure: str = "score") -> DataFrame:
    """District by policy matrix of a measure in each run's final year."""
    f = final_rows(merged)
    return f.groupBy("run_id", "territory").agg(
        F.min("city").alias("city"),
        *[F.max(F.when(F.col("scenario") == s, F.col(measure))).alias(s) for s in SCENARIOS]) \
        .select("run_id", "city", "territory", *SCENARIOS)


def period_change(merged: DataFrame, start_year: int = 1) -> DataFrame:
    """Final-year minus start-year wellbeing and score per run, policy and district (paired by key)."""
    f = with_final_year(merged)
    at_start = F.col("year") == start_year
    at_end = F.col("year") == F.col("final_year")
    g = f.groupBy("run_id", "scenario", "territory").agg(
        F.count_if(at_start).alias("n_start"), F.count_if(at_end).alias("n_end"),
        F.max(F.when(at_start, F.col("wellbeing"))).alias("w0"),
        F.max(F.when(at_end, F.col("wellbeing"))).alias("w1"),
        F.max(F.when(at_start, F.col("score"))).alias("s0"),
        F.max(F.when(at_end, F.col("score"))).alias("s1"))
    return (g.filter((F.col("n_start") > 0) & (F.col("n_end") > 0))
            .select("run_id", "scenario", "territory",
                    (F.col("w1") - F.col("w0")).alias("wellbeing_change"),
                    (F.col("s1") - F.col("s0")).alias("score_change")))


def _spread(col):
    return F.avg(col), F.stddev_samp(col)


def trajectory(merged: DataFrame) -> DataFrame:
    """Yearly mean and sample deviation of score and wellbeing, with the one-deviation band."""
    g = merged.groupBy("run_id", "scenario", "year").agg(
        F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("std_score"),
        F.avg("wellbeing").alias("mean_wellbeing"), F.stddev_samp("wellbeing").alias("std_wellbeing"),
        F.avg("capacity").alias("mean_capacity"))
    return _with_band(g)


def _with_band(g: DataFrame) -> DataFrame:
    return g.select("run_id", "scenario", "year", "mean_score", "std_score",
                    (F.col("mean_score") - F.col("std_score")).alias("band_low"),
                    (F.col("mean_score") + F.col("std_score")).alias("band_high"),
                    "mean_wellbeing", "std_wellbeing", "mean_capacity")


def baseline_rows(merged: DataFrame, year: int = 0) -> DataFrame:
    """One pre-investment row per run and policy, from one initial score per district of the run."""
    per_district = merged.groupBy("run_id", "territory").agg(F.avg("score_initial").alias("s"))
    w0 = F.least(F.greatest(1 - F.col("s"), F.lit(0.0)), F.lit(1.0))
    c0 = F.least(F.greatest(1 - F.col("s"), F.lit(0.1)), F.lit(0.9))
    base = per_district.groupBy("run_id").agg(
        F.avg("s").alias("mean_score"), F.stddev_samp("s").alias("std_score"),
        F.avg(w0).alias("mean_wellbeing"), F.stddev_samp(w0).alias("std_wellbeing"),
        F.avg(c0).alias("mean_capacity"))
    policies = merged.select("run_id", "scenario").distinct()
    return _with_band(policies.join(base, "run_id").withColumn("year", F.lit(year)))


def trajectory_with_baseline(merged: DataFrame) -> DataFrame:
    """Trajectories with a base-year row prepended per run and policy."""
    return trajectory(merged).unionByName(baseline_rows(merged))


def summary(merged: DataFrame) -> DataFrame:
    """Final-year distribution of scores per run and policy, with the reduction from the initial mean."""
    f = final_rows(merged)
    g = f.groupBy("run_id", "scenario").agg(
        F.count(F.lit(1)).alias("n_territories"),
        F.avg("score").alias("mean_score"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.stddev_samp("score").alias("std_score"),
        F.avg("wellbeing").alias("mean_wellbeing"), F.avg("score_initial").alias("base"))
    cv = F.when(F.col("mean_score") == 0, F.lit(0.0)).otherwise(F.col("std_score") / F.col("mean_score"))
    red = F.when(F.col("base") != 0, F.lit(100.0) * (F.col("base") - F.col("mean_score")) / F.col("base"))
    return g.select("run_id", "scenario", "n_territories", "mean_score", "min_score", "max_score",
                    "std_score", cv.alias("cv"), "mean_wellbeing", red.alias("reduction_pct"))


def scorecard(merged: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Final wellbeing and capacity, markedly improved districts and cost-effectiveness per run and policy."""
    run = Window.partitionBy("run_id")
    end = F.col("year") == F.col("final_year")
    # one pass: per district, then per policy, with the run's own figures carried along
    rows = with_final_year(merged).withColumns({"n_years": F.size(F.collect_set("year").over(run)), "run_budget": F.avg("budget").over(run)})
    districts = rows.groupBy("run_id", "scenario", "territory").agg(
        F.max(F.when(end, F.col("wellbeing"))).alias("w1"), F.max(F.when(F.col("year") == 1, F.col("wellbeing"))).alias("w0"),
        F.max(F.when(end, F.col("capacity"))).alias("c1"), F.first("n_years").alias("n_years"), F.first("run_budget").alias("budget"))
    out = districts.groupBy("run_id", "scenario").agg(
        F.avg("w1").alias("mean_wellbeing"), F.avg("c1").alias("mean_capacity"),
        F.count_if(F.col("w1") - F.col("w0") > threshold).alias("n_improved"),
        F.first("n_years").alias("n_years"), F.first("budget").alias("budget"))
    ce = F.col("mean_wellbeing") / (F.col("budget") * F.col("n_years") / F.lit(1e9))
    return out.select("run_id", "scenario", "mean_wellbeing", "mean_capacity",
                      "n_improved",
                      ce.alias("cost_effectiveness"))


def best_scenario(merged: DataFrame, baseline: str = "distribuido") -> DataFrame:
    """Per run, the policy with the highest final mean wellbeing, the runner-up and the margin over ``baseline``."""
    f = final_rows(merged)
    g = f.groupBy("run_id", "scenario").agg(F.avg("wellbeing").alias("w"))
    w = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("w"), scenario_order(), "scenario")
    ranked = g.withColumn("pos", F.row_number().over(w))
    return ranked.groupBy("run_id").agg(
        F.max(F.when(F.col("pos") == 1, F.col("scenario"))).alias("best"),
        F.max(F.when(F.col("pos") == 2, F.col("scenario"))).alias("runner_up"),
        F.max(F.when(F.col("pos") == 1, F.col("w"))).alias("best_wellbeing"),
        (F.max(F.when(F.col("pos") == 1, F.col("w")))
         - F.max(F.when(F.col("scenario") == baseline, F.col("w")))).alias("margin_vs_equal"))


def top_improvers(merged: DataFrame, k: int = 5) -> DataFrame:
    """Per run, the k largest wellbeing gains under the run's best policy."""
    best = best_scenario(merged).select("run_id", F.col("best").alias("scenario"))
    ch = period_change(merged).join(best, ["run_id", "scenario"]) \
        .filter(F.col("wellbeing_change").isNotNull())
    w = Window.partitionBy("run_id").orderBy(F.desc("wellbeing_change"), F.asc("territory"))
    initial = merged.groupBy("run_id", "territory").agg(F.avg("score_initial").alias("score_initial"))
    return (ch.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .join(initial, ["run_id", "territory"], "left")
            .select("run_id", "scenario", "rank", "territory", "wellbeing_change", "score_initial"))


def top_per_scenario(merged: DataFrame, k: int = 5) -> DataFrame:
    """The k highest final-year scores per run and policy."""
    w = Window.partitionBy("run_id", "scenario").orderBy(F.desc("score"), F.asc("territory"))
    return (final_rows(merged).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("run_id", "scenario", "rank", "territory", "score"))


def cumulative_investment(merged: DataFrame) -> DataFrame:
    """Running total of investment per run, policy and district over the years."""
    w = Window.partitionBy("run_id", "scenario", "territory").orderBy("year") \
        .rangeBetween(Window.unboundedPreceding, 0)
    return merged.select("run_id", "scenario", "territory", "year", "investment",
                         F.sum("investment").over(w).alias("cumulative_investment"))


def budget_share(merged: DataFrame, years=(1, 5, 10)) -> DataFrame:
    """Each district's percentage of its policy's spending in the given years."""
    w = Window.partitionBy("run_id", "scenario", "year")
    total = F.sum("investment").over(w)
    return (merged.filter(F.col("year").isin(*years))
            .select("run_id", "scenario", "year", "territory", "investment",
                    F.when(total != 0, F.lit(100.0) * F.col("investment") / total).alias("share_pct")))


LEADER_METRICS = (("score_change", True), ("score_rate", True),
                  ("final_wellbeing", False), ("final_capacity", False))


def leaders(merged: DataFrame) -> DataFrame:
    """Per run and metric, policies ranked by dense rank (lower is better for score changes)."""
    f = merged.join(merged.groupBy("run_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1")),
                    "run_id")
    g = f.groupBy("run_id", "scenario").agg(
        F.avg(F.when(F.col("year") == F.col("y1"), F.col("score"))).alias("s1"),
        F.avg(F.when(F.col("year") == F.col("y0"), F.col("score"))).alias("s0"),
        F.count_distinct("year").alias("n_years"),
        F.avg(F.when(F.col("year") == F.col("y1"), F.col("wellbeing"))).alias("final_wellbeing"),
        F.avg(F.when(F.col("year") == F.col("y1"), F.col("capacity"))).alias("final_capacity"))
    g = (g.withColumn("score_change", F.col("s1") - F.col("s0"))
         .withColumn("score_rate", F.col("score_change") / F.col("n_years")))
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                                 F.lit(asc).alias("asc")) for m, asc in LEADER_METRICS])
    long = g.select("run_id", "scenario", F.inline(entries))
    key = F.when(F.col("asc"), F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("run_id", "metric").orderBy(key.asc_nulls_last())
    return long.withColumn("rank", F.dense_rank().over(w)).select("run_id", "metric", "scenario", "value", "rank")


def horizon_slice(runs: DataFrame, until: int | None = None, at: int | None = None,
                  base_year: int = BASE_YEAR) -> DataFrame:
    """Scenario rows on calendar years (``base_year + year``), up to ``until`` or at ``at``."""
    out = runs.withColumn("calendar_year", (F.lit(base_year) + F.col("year")).cast("int"))
    if until is not None:
        out = out.filter(F.col("calendar_year") <= until)
    if at is not None:
        out = out.filter(F.col("calendar_year") == at)
    cols = [c for c in runs.columns]
    cols.insert(cols.index("year") + 1, "calendar_year")
    return out.select(*cols)


def policy_verdict(runs: DataFrame, baseline: str = "distribuido", scenarios=SCENARIOS) -> DataFrame:
    """How often each policy is best over all runs of a city, and its margin over ``baseline`` with its standard error.

    A run is a ``run_id`` in one city; it counts when every policy has a mean wellbeing in the run's greatest year.
    Policies equal to 9 decimals go in the order of ``scenarios``. A margin of more than 1.96 standard errors
    is called better or worse, any other unclear.
    """
    run = ["city", "run_id"]
    merged = runs.groupBy(*run, "scenario", "year", "territory").agg(F.avg("wellbeing").alias("wellbeing"))
    yearly = merged.groupBy(*run, "scenario", "year").agg(F.avg("wellbeing").alias("w"))
    final = yearly.withColumn("last", F.max("year").over(Window.partitionBy(*run))).where("year = last")
    each = final.groupBy(*run).agg(*[F.max(F.when(F.col("scenario") == s, F.col("w"))).alias(s) for s in scenarios])
    each = each.dropna(subset=list(scenarios))
    top = F.greatest(*[F.round(s, 9) for s in scenarios])
    best = F.coalesce(*[F.when(F.round(s, 9) == top, F.lit(s)) for s in scenarios])
    rows = each.withColumns({"best": best, "base": F.col(baseline)}).select(
        "city", "best", "base", F.inline(F.array(*[F.struct(F.lit(s).alias("scenario"), F.col(s).alias("w")) for s in scenarios])))
    margin = F.col("w") - F.col("base")
    out = rows.groupBy("city", "scenario").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("best") == F.col("scenario")).alias("n_best"),
        F.avg("w").alias("mean_wellbeing"), F.avg(margin).alias("mean_margin"),
        (F.stddev_samp(margin) / F.sqrt(F.count(F.lit(1)))).alias("margin_se"))
    verdict = (F.when(F.col("scenario") == baseline, "baseline")
               .when(F.col("mean_margin") > 1.96 * F.col("margin_se"), "better")
               .when(F.col("mean_margin") < -1.96 * F.col("margin_se"), "worse").otherwise("unclear"))
    return out.withColumn("verdict", verdict)
