"""Every query with an SQL statement of its result, against DuckDB over the same tables.

Runs on the smallest landed folder and on the folder of odd rows (NULLs,
repeated rows, repeated keys).
"""

import pytest
from compare import assert_same_rows
from conftest import duck_for

from lapforge.jobs import ingest
from lapforge.plans import analytics, enrich, history, models, quality, races, repair, reports, steps
from lapforge.plans.sql import (
    CIRCUIT_ENRICH_SQL,
    DUPLICATE_LAP_RECORDS_SQL,
    ENRICHED_LAPS_SQL,
    ENRICHED_QUALIFYING_LAPS_SQL,
    EVENT_NAME_VARIANTS_SQL,
    SCAN_SCHEDULE_SQL,
    SCAN_WEATHER_SQL,
    TRACK_ID_SQL,
)

PAIRS = {
    "enriched_laps": (enrich.run_enriched_laps, ENRICHED_LAPS_SQL),
    "enriched_qualifying_laps": (enrich.run_enriched_qualifying_laps, ENRICHED_QUALIFYING_LAPS_SQL),
    "race_summary": (reports.run_race_summary, reports.RACE_SUMMARY_SQL),
    "dataset_overview": (reports.run_dataset_overview, reports.DATASET_OVERVIEW_SQL),
    "quality_rates": (reports.run_quality_rates, reports.QUALITY_RATES_SQL),
    "lap_time_stats": (reports.run_lap_time_stats, reports.LAP_TIME_STATS_SQL),
    "compound_distribution": (reports.run_compound_distribution, reports.COMPOUND_DISTRIBUTION_SQL),
    "season_breakdown": (reports.run_season_breakdown, reports.SEASON_BREAKDOWN_SQL),
    "clean_lap_overview": (reports.run_clean_lap_overview, reports.CLEAN_LAP_OVERVIEW_SQL),
    "validation_report": (reports.run_validation_report, reports.VALIDATION_REPORT_SQL),
    "scan_laps": (steps.run_scan_laps, steps.SCAN_LAPS_SQL),
    "conventional_events": (steps.run_conventional_events, steps.CONVENTIONAL_EVENTS_SQL),
    "season_filter": (steps.run_season_filter, steps.SEASON_FILTER_SQL),
    "scheduled_laps": (steps.run_scheduled_laps, steps.SCHEDULED_LAPS_SQL),
    "valid_laps": (steps.run_valid_laps, steps.VALID_LAPS_SQL),
    "clean_laps": (steps.run_clean_laps, steps.CLEAN_LAPS_SQL),
    "duration_seconds": (steps.run_duration_seconds, steps.DURATION_SECONDS_SQL),
    "compound_normalized": (steps.run_compound_normalized, steps.COMPOUND_NORMALIZED_SQL),
    "stint_lap": (steps.run_stint_lap, steps.STINT_LAP_SQL),
    "safety_car_flag": (steps.run_safety_car_flag, steps.SAFETY_CAR_FLAG_SQL),
    "outlier_flag": (steps.run_outlier_flag, steps.OUTLIER_FLAG_SQL),
    "weather_asof": (steps.run_weather_asof, steps.WEATHER_ASOF_SQL),
    "fuel_estimate": (steps.run_fuel_estimate, steps.FUEL_ESTIMATE_SQL),
    "driver_session_pace": (analytics.run_driver_session_pace, analytics.DRIVER_SESSION_PACE_SQL),
    "stint_summary": (analytics.run_stint_summary, analytics.STINT_SUMMARY_SQL),
    "tyre_degradation_curve": (analytics.run_tyre_degradation_curve, analytics.TYRE_DEGRADATION_CURVE_SQL),
    "fastest_lap_per_session": (analytics.run_fastest_lap_per_session, analytics.FASTEST_LAP_PER_SESSION_SQL),
    "top_laps_per_track": (analytics.run_top_laps_per_track, analytics.TOP_LAPS_PER_TRACK_SQL),
    "theoretical_best_lap": (analytics.run_theoretical_best_lap, analytics.THEORETICAL_BEST_LAP_SQL),
    "pit_stop_laps": (analytics.run_pit_stop_laps, analytics.PIT_STOP_LAPS_SQL),
    "session_weather_summary": (analytics.run_session_weather_summary, analytics.SESSION_WEATHER_SUMMARY_SQL),
    "rain_pace_split": (analytics.run_rain_pace_split, analytics.RAIN_PACE_SPLIT_SQL),
    "driver_consistency": (analytics.run_driver_consistency, analytics.DRIVER_CONSISTENCY_SQL),
    "team_pace_gap": (analytics.run_team_pace_gap, analytics.TEAM_PACE_GAP_SQL),
    "track_pace_by_season": (analytics.run_track_pace_by_season, analytics.TRACK_PACE_BY_SEASON_SQL),
    "safety_car_lap_counts": (analytics.run_safety_car_lap_counts, analytics.SAFETY_CAR_LAP_COUNTS_SQL),
    "gap_to_leader": (analytics.run_gap_to_leader, analytics.GAP_TO_LEADER_SQL),
    "driver_season_summary": (analytics.run_driver_season_summary, analytics.DRIVER_SEASON_SUMMARY_SQL),
    "compound_stint_lengths": (analytics.run_compound_stint_lengths, analytics.COMPOUND_STINT_LENGTHS_SQL),
    "qualifying_order": (analytics.run_qualifying_order, analytics.QUALIFYING_ORDER_SQL),
    "race_classification": (races.run_race_classification, races.RACE_CLASSIFICATION_SQL),
    "safety_car_periods": (races.run_safety_car_periods, races.SAFETY_CAR_PERIODS_SQL),
    "undercut_outcomes": (races.run_undercut_outcomes, races.UNDERCUT_OUTCOMES_SQL),
    "on_track_passes": (races.run_on_track_passes, races.ON_TRACK_PASSES_SQL),
    "pit_loss_measured": (races.run_pit_loss_measured, races.PIT_LOSS_MEASURED_SQL),
    "lap_record_repair": (repair.run_lap_record_repair, repair.LAP_RECORD_REPAIR_SQL),
    "race_summary_history": (history.run_race_summary_history, history.RACE_SUMMARY_HISTORY_SQL),
    "track_pace_change": (history.run_track_pace_change, history.TRACK_PACE_CHANGE_SQL),
    "dropped_laps_report": (quality.run_dropped_laps_report, quality.DROPPED_LAPS_REPORT_SQL),
    "orphan_sessions": (quality.run_orphan_sessions, quality.ORPHAN_SESSIONS_SQL),
    "schedule_anomalies": (quality.run_schedule_anomalies, quality.SCHEDULE_ANOMALIES_SQL),
    "late_arrivals": (quality.run_late_arrivals, quality.LATE_ARRIVALS_SQL),
    "lap_gap_report": (quality.run_lap_gap_report, quality.LAP_GAP_REPORT_SQL),
    "weather_gap_report": (quality.run_weather_gap_report, quality.WEATHER_GAP_REPORT_SQL),
    "session_lap_counts": (quality.run_session_lap_counts, quality.SESSION_LAP_COUNTS_SQL),
    "session_status": (quality.run_session_status, quality.SESSION_STATUS_SQL),
    "parquet_roundtrip": (ingest.run_parquet_roundtrip, ENRICHED_LAPS_SQL),
    "table_roundtrip": (ingest.run_table_roundtrip, ENRICHED_LAPS_SQL),
    "track_id": (steps.run_track_id, TRACK_ID_SQL),
    "event_name_variants": (quality.run_event_name_variants, EVENT_NAME_VARIANTS_SQL),
    "scan_schedule": (steps.run_scan_schedule, SCAN_SCHEDULE_SQL),
    "scan_weather": (steps.run_scan_weather, SCAN_WEATHER_SQL),
    "circuit_enrich": (steps.run_circuit_enrich, CIRCUIT_ENRICH_SQL),
    "duplicate_lap_records": (quality.run_duplicate_lap_records, DUPLICATE_LAP_RECORDS_SQL),
    "tyre_degradation_fit": (models.run_tyre_degradation_fit, models.TYRE_DEGRADATION_FIT_SQL),
    "pace_model": (models.run_pace_model, models.PACE_MODEL_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_statement(spark, folder, name):
    run, sql = PAIRS[name]
    got = run(spark, folder).toPandas()
    expected = duck_for(folder).execute(sql).df()
    assert_same_rows(got, expected)
