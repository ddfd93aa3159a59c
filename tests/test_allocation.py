"""Allocation policies and their impact on small district tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comunalytics.operators import allocation as al

# Made-up districts of two cities; city B has fewer districts than the targeted top five.
ROWS = [("A", f"d{i:02d}", s) for i, s in enumerate([0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3])] + \
       [("B", "x", 0.5), ("B", "y", 0.2), ("B", "z", 0.0)]


@pytest.fixture()
def state(spark):
    scores = spark.createDataFrame(ROWS, "city string, territory string, score double")
    return al.baseline_state(scores)


def _by_city(df):
    return {r.city: r.total for r in df.groupBy("city").agg(F.sum("investment").alias("total")).collect()}


def test_baseline_state_clamps(state):
    rows = {r.territory: r for r in state.collect()}
    assert math.isclose(rows["d00"].wellbeing, 0.1) and math.isclose(rows["d00"].capacity, 0.1)
    assert rows["z"].wellbeing == 1.0 and rows["z"].capacity == 0.9


@pytest.mark.parametrize("policy", ["targeted", "equal", "adaptive"])
def test_budgets_are_spent_in_every_city(state, policy):
    fn = {"targeted": al.allocate_targeted, "equal": al.allocate_equal, "adaptive": al.allocate_adaptive}[policy]
    totals = _by_city(fn(state, budget=1000.0))
    assert all(math.isclose(v, 1000.0) for v in totals.values())


def test_targeted_gives_top_five_eighty_percent_with_ties_by_name(state):
    rows = {r.territory: r for r in al.allocate_targeted(state, budget=1000.0).filter("city = 'A'").collect()}
    top = {t for t, r in rows.items() if r.priority}
    assert top == {"d00", "d01", "d02", "d03", "d04"}
    assert all(math.isclose(rows[t].investment, 160.0) for t in top)
    assert all(math.isclose(r.investment, 200.0 / 3) for t, r in rows.items() if t not in top)


def test_adaptive_with_all_zero_weights_allocates_nothing(spark):
    zero = al.baseline_state(spark.createDataFrame([("C", "a", 0.0), ("C", "b", 0.0)],
                                                   "city string, territory string, score double"))
    assert _by_city(al.allocate_adaptive(zero, budget=500.0)) == {"C": 0.0}


def test_adaptive_damps_by_rate(spark):
    st = spark.createDataFrame([("C", "a", 0.5, 0.2), ("C", "b", 0.5, None)],
                               "city string, territory string, score double, rate double")
    rows = {r.territory: r.investment for r in al.allocate_adaptive(st, budget=100.0).collect()}
    wa, wb = 0.5 / 2.0, 0.5
    assert math.isclose(rows["a"], 100 * wa / (wa + wb)) and math.isclose(rows["b"], 100 * wb / (wa + wb))


def test_impact_stays_in_range_and_improves_funded_districts(state):
    after = al.investment_impact(al.allocate_equal(state, budget=1000.0), budget=1000.0)
    before = {r.territory: r for r in state.collect()}
    for r in after.collect():
        assert 0.0 <= r.wellbeing <= 1.0 and 0.0 <= r.score <= 1.0 and 0.0 <= r.capacity <= 1.0
        assert r.wellbeing >= before[r.territory].wellbeing
        assert r.score <= before[r.territory].score


def test_projection_spends_each_budget_every_year(state):
    proj = al.project_policies(state, budget=1000.0, years=3)
    sums = proj.groupBy("city", "scenario", "year").agg(F.sum("investment").alias("s")).collect()
    assert len(sums) == 2 * 3 * 3
    assert all(math.isclose(r.s, 1000.0) for r in sums)


def test_unknown_policy_is_an_error(spark, state):
    bad = state.withColumn("scenario", F.lit("otro"))
    with pytest.raises(Exception):
        bad.withColumn("investment", al.policy_amount("scenario", 1000.0, ["city"])).collect()
