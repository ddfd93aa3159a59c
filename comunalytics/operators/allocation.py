"""Budget allocation policies and their expected one-year impact.

Each operator is a single pass over a table of districts with group keys
(for example city, or city and policy), so many budgets are allocated in
one job. Windows are partitioned by the group, which holds one city's
districts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.operators.common import materialize

DEFAULT_BUDGET = 1_000_000.0
TARGETED, EQUAL, ADAPTIVE = "focalizado", "distribuido", "adaptativo"
POLICIES = (TARGETED, EQUAL, ADAPTIVE)


def _num(x) -> Column:
    return x if isinstance(x, Column) else F.col(x) if isinstance(x, str) else F.lit(float(x))


def _clamp(c, lo, hi):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def baseline_state(scores: DataFrame) -> DataFrame:
    """Initial wellbeing ``clamp(1 - score, 0, 1)`` and capacity ``clamp(1 - score, 0.1, 0.9)``."""
    return (scores.withColumn("wellbeing", _clamp(1 - F.col("score"), 0.0, 1.0))
            .withColumn("capacity", _clamp(1 - F.col("score"), 0.1, 0.9)))


def targeted_amount(budget, group, k: int = 5, share: float = 0.8, decimals: int | None = None) -> tuple[Column, Column]:
    """Investment and priority flag of the targeted policy.

    The k highest scores (ties by name) share ``share`` of the budget equally
    and the rest share the remainder; with k or fewer districts all get an equal part.
    With ``decimals`` scores are compared at so many decimals, so values that are equal
    but for floating-point rounding in earlier steps count as ties.
    """
    g = Window.partitionBy(*group)
    score = F.col("score") if decimals is None else F.round("score", decimals)
    pos = F.row_number().over(Window.partitionBy(*group).orderBy(score.desc(), F.asc("territory")))
    n = F.count(F.lit(1)).over(g)
    b = _num(budget)
    amount = (F.when(n > k, F.when(pos <= k, F.lit(share) * b / k)
                     .otherwise(F.lit(1 - share) * b / (n - k)))
              .otherwise(b / n))
    return amount, pos <= k


def equal_amount(budget, group) -> Column:
    """Investment of the equal policy: the budget divided by the group's district count."""
    return _num(budget) / F.count(F.lit(1)).over(Window.partitionBy(*group))


def adaptive_amount(budget, group, rate: str = "rate", damping: float = 5.0) -> Column:
    """Investment of the adaptive policy: proportional to ``score / (1 + 5·rate)`` (``score`` without a rate).

    All-zero weights allocate nothing.
    """
    weight = F.when(F.col(rate).isNull(), F.col("score")) \
        .otherwise(F.col("score") / (1 + F.lit(damping) * F.col(rate)))
    total = F.sum(weight).over(Window.partitionBy(*group))
    return F.when(total == 0, F.lit(0.0)).otherwise(_num(budget) * weight / total)


def allocate_targeted(state: DataFrame, budget=DEFAULT_BUDGET, group=("city",), k: int = 5,
                      share: float = 0.8) -> DataFrame:
    amount, priority = targeted_amount(budget, group, k, share)
    return state.withColumn("investment", amount).withColumn("priority", priority)


def allocate_equal(state: DataFrame, budget=DEFAULT_BUDGET, group=("city",)) -> DataFrame:
    return state.withColumn("investment", equal_amount(budget, group))


def allocate_adaptive(state: DataFrame, budget=DEFAULT_BUDGET, group=("city",), rate: str = "rate") -> DataFrame:
    if rate not in state.columns:
        state = state.withColumn(rate, F.lit(None).cast("double"))
    return state.withColumn("investment", adaptive_amount(budget, group, rate))


def policy_amount(policy_col: str, budget, group, rate: str = "rate") -> Column:
    """Investment under the policy named in ``policy_col``; an unknown policy is an error."""
    targeted, _ = targeted_amount(budget, group, decimals=12)
    p = F.col(policy_col)
    return (F.when(p == TARGETED, targeted)
            .when(p == EQUAL, equal_amount(budget, group))
            .when(p == ADAPTIVE, adaptive_amount(budget, group, rate))
            .otherwise(F.raise_error(F.concat(F.lit("unknown allocation policy: "), p))))


def impact_columns(budget, group, factor=None) -> dict:
    """Expected state after one allocation, with ``r = investment / (budget / n)``.

    wellbeing' = clamp(w + 0.15·r·(1 - w)·factor, 0, 1); score' = max(0, s·(1 - 0.05·r));
    capacity' = min(1, max(0, c - 0.03) + 0.10·r).
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*group))
    r = F.col("investment") / (_num(budget) / n)
    w, s, c = F.col("wellbeing"), F.col("score"), F.col("capacity")
    gain = F.lit(0.15) * r * (1 - w)
    if factor is not None:
        gain = gain * _num(factor)
    return {
        "wellbeing": _clamp(w + gain, 0.0, 1.0),
        "score": F.greatest(F.lit(0.0), s * (1 - F.lit(0.05) * r)),
        "capacity": F.least(F.lit(1.0), F.greatest(F.lit(0.0), c - 0.03) + F.lit(0.10) * r),
    }


def investment_impact(allocated: DataFrame, budget=DEFAULT_BUDGET, group=("city",), factor=None) -> DataFrame:
    """Replace wellbeing, score and capacity by their expected values after the allocation."""
    return allocated.withColumns(impact_columns(budget, group, factor))


def project_policies(state: DataFrame, budget=DEFAULT_BUDGET, years: int = 10, group=("city",),
                     policies=POLICIES, floor: float = 0.01) -> DataFrame:
    """Project each group forward under each policy, allocating and applying the impact year after year.

    The adaptive policy's rate is ``max(floor, wellbeing(t-1) - wellbeing(t-2))``,
    null in the first year. Each year's state is materialized so the plan
    does not grow with the horizon.
    """
    keys = list(group) + ["scenario"]
    policy_rows = F.explode(F.array(*[F.lit(p) for p in policies]))
    cur = (state.select(*group, "territory", F.col("score").alias("score_initial"),
                        "score", "wellbeing", "capacity")
           .withColumn("scenario", policy_rows)
           .withColumn("prev_wellbeing", F.lit(None).cast("double"))
           .withColumn("cumulative_investment", F.lit(0.0)))
    out = []
    for t in range(1, years + 1):
        rate = F.when(F.col("prev_wellbeing").isNotNull() & F.col("wellbeing").isNotNull(),
                      F.greatest(F.lit(floor), F.col("wellbeing") - F.col("prev_wellbeing")))
        step = (cur.withColumn("rate", rate)
                .withColumn("investment", policy_amount("scenario", budget, keys)))
        step = (step.withColumn("prev_wellbeing", F.col("wellbeing"))
                .withColumns(impact_columns(budget, keys))
                .withColumn("cumulative_investment", F.col("cumulative_investment") + F.col("investment"))
                .withColumn("year", F.lit(t))
                .drop("rate"))
        cur = materialize(step)
        out.append(cur)
    result = reduce(DataFrame.unionByName, out)
    return result.select(*group, "scenario", "year", "territory", "score_initial", "investment",
                         "wellbeing", "score", "capacity", "cumulative_investment")


def investment_plan(projection: DataFrame, year: int = 10, policies=POLICIES) -> DataFrame:
    """What every district of a city gets and gains under the city's best policy.

    The best policy has the highest mean wellbeing over districts in ``year``. Means
    that are equal to 9 decimals are a tie, won by the policy listed first.
    """
    listed = F.array_position(F.array(*[F.lit(p) for p in policies]), F.col("scenario"))
    final = projection.filter(F.col("year") == year)
    means = final.groupBy("city", "scenario").agg(F.round(F.avg("wellbeing"), 9).alias("mean"))
    best = means.groupBy("city").agg(F.min_by("scenario", F.struct(-F.col("mean"), listed)).alias("scenario"))
    return (projection.filter(F.col("year") <= year).join(best, ["city", "scenario"])
            .groupBy("city", "territory", "scenario")
            .agg(F.max(F.when(F.col("year") == 1, F.col("investment"))).alias("investment_first"),
                 F.sum("investment").alias("investment_total"), F.max("score_initial").alias("score_initial"),
                 F.max(F.when(F.col("year") == year, F.col("score"))).alias("score_final"),
                 F.max(F.when(F.col("year") == year, F.col("wellbeing"))).alias("wellbeing_final")))
