"""Jobs against their reference SQL (telemetry, survey, index, allocation, scenarios, boundaries).

Run on generated and on odd tables.
"""

from __future__ import annotations

import os

import pytest

from comunalytics.plans import decisions, geo, scenarios, survey, telemetry
from oracle import assert_same_rows

TELEMETRY = ["rain_station_year_rollup", "rain_reading_quarantine", "rain_file_inventory",
             "station_district_assignment", "gauge_nearest_district", "rain_daily_totals",
             "rain_daily_station_year_stats", "district_climate_subindex", "reading_arrival_lateness",
             "readings_profile", "gauge_extent", "gauge_catalogue_gaps", "rain_readings_curated", "rain_storm_events",
             "district_rain_estimate"]
SCENARIOS = ["improvement_rate", "next_year_adaptive_allocation", "scenario_matrix", "period_change",
             "scenario_trajectory", "trajectory_with_baseline", "scenario_summary", "scenario_scorecard",
             "best_scenario", "top_improvers", "top_per_scenario", "cumulative_investment", "budget_share",
             "scenario_leaders", "horizon_slice", "policy_verdict"]
GEO = ["boundary_feature_rows", "feature_name_resolution", "feature_match_coverage", "feature_scenario_fill",
       "district_centroid_attach", "feature_scores_join", "score_overlay", "gauge_boundary_check"]
SURVEY = ["survey_indicator_blocks", "survey_territory_blocks", "survey_year_columns", "survey_indicator_columns",
          "survey_observations", "district_name_canonical", "survey_panel_first", "panel_gap_fill",
          "panel_median_impute", "indicator_subindex_match", "vulnerability_index", "territory_ranking",
          "top_territories", "top_territory_history", "latest_score_per_territory", "latest_year_scores",
          "priority_tiers", "tier_counts", "overview_kpis", "score_bands", "score_name_collapse",
          "formatted_scorecard", "indices_profile", "survey_value_conflicts"]
ALLOCATION = ["baseline_state", "allocate_targeted", "allocate_equal", "allocate_adaptive", "investment_impact",
              "policy_projection"]
DECISIONS = ["city_investment_plan", "climate_vulnerability_index", "score_drivers", "priority_robustness"]
CASES = ([(telemetry, n) for n in TELEMETRY] + [(scenarios, n) for n in SCENARIOS] + [(geo, n) for n in GEO]
         + [(survey, n) for n in SURVEY] + [(scenarios, n) for n in ALLOCATION] + [(decisions, n) for n in DECISIONS])


# Scores exist for every district-year only at sf0.1, so the index chain is also checked there.
AT_LARGE = set(SURVEY[10:] + ALLOCATION + DECISIONS + ["feature_scores_join", "score_overlay"])
PARAMS = ([(folder, m, n) for folder in ("sf0.01", "odd") for m, n in CASES]
          + [("sf0.1", m, n) for m, n in CASES if n in AT_LARGE])


@pytest.mark.parametrize("folder,module,name", PARAMS, ids=[f"{n}-{f}" for f, _, n in PARAMS])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, data_dir), sql, data_dir)
