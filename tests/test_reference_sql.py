"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from railspark import jobs
from railspark.operators import causes, distribution, live, model, network, punctuality, quality, reports, routes, stops
from railspark.plans import store, versions, warehouse
from railspark.sources import bronze, landing, staging

from conftest import data_dir
from oracle import assert_same, duck

CASES = {
    "read_runs": landing.READ_RUNS_VIEW_SQL,
    "select_days": landing.SELECT_DAYS_SQL,
    "load_plan": landing.LOAD_PLAN_SQL,
    "expired_inputs": landing.EXPIRED_INPUTS_SQL,
    "flatten_stops": stops.FLATTEN_STOPS_SQL,
    "parse_times": stops.PARSE_TIMES_SQL,
    "valid_stops": stops.VALID_STOPS_SQL,
    "dedupe_stops": stops.DEDUPE_STOPS_SQL,
    "raw_fact_stops": model.RAW_FACT_STOPS_SQL,
    "fact_stops": model.FACT_STOPS_SQL,
    "measured_arrivals": model.MEASURED_ARRIVALS_SQL,
    "dim_stations": model.DIM_STATIONS_SQL,
    "dim_trains": model.DIM_TRAINS_SQL,
    "dim_date": model.DIM_DATE_SQL,
    "station_punctuality": punctuality.STATION_PUNCTUALITY_SQL,
    "daily_punctuality": punctuality.DAILY_PUNCTUALITY_SQL,
    "station_daily": punctuality.STATION_DAILY_SQL,
    "overview": punctuality.OVERVIEW_SQL,
    "category_punctuality": punctuality.CATEGORY_PUNCTUALITY_SQL,
    "operator_punctuality": punctuality.OPERATOR_PUNCTUALITY_SQL,
    "commuter_line_punctuality": punctuality.COMMUTER_LINE_PUNCTUALITY_SQL,
    "cause_breakdown": causes.CAUSE_BREAKDOWN_SQL,
    "cause_station_breakdown": causes.CAUSE_STATION_BREAKDOWN_SQL,
    "station_hourly_profile": punctuality.STATION_HOURLY_PROFILE_SQL,
    "station_date_range": punctuality.STATION_DATE_RANGE_SQL,
    "route_punctuality": live.ROUTE_PUNCTUALITY_SQL,
    "network_kpis": reports.NETWORK_KPIS_SQL,
    "weekday_profile": reports.WEEKDAY_PROFILE_SQL,
    "daily_trend": reports.DAILY_TREND_SQL,
    "station_report": reports.STATION_REPORT_SQL,
    "best_stations": reports.BEST_STATIONS_SQL,
    "worst_stations": reports.WORST_STATIONS_SQL,
    "station_labels": reports.STATION_LABELS_SQL,
    "station_names": reports.STATION_NAMES_SQL,
    "station_detail": reports.STATION_DETAIL_SQL,
    "delay_sample": distribution.DELAY_SAMPLE_SQL,
    "delay_stats": distribution.DELAY_STATS_SQL,
    "delay_histogram": distribution.DELAY_HISTOGRAM_SQL,
    "delay_cdf": distribution.DELAY_CDF_SQL,
    "current_runs": live.CURRENT_RUNS_SQL,
    "run_summary": live.RUN_SUMMARY_SQL,
    "running_trains": live.RUNNING_TRAINS_SQL,
    "worst_delay": live.WORST_DELAY_SQL,
    "read_cause_codes": live.READ_CAUSE_CODES_SQL,
    "resolve_causes": live.RESOLVE_CAUSES_SQL,
    "resolve_station_names": live.RESOLVE_STATION_NAMES_SQL,
    "disruptions": live.DISRUPTIONS_SQL,
    "disruption_status": live.DISRUPTION_STATUS_SQL,
    "read_positions": live.READ_POSITIONS_SQL,
    "speed_band": live.SPEED_BAND_SQL,
    "live_trains": live.LIVE_TRAINS_SQL,
    "filter_live": live.FILTER_LIVE_SQL,
    "orphan_positions": live.ORPHAN_POSITIONS_SQL,
    "train_number_history": live.TRAIN_NUMBER_HISTORY_SQL,
    "run_preview": live.RUN_PREVIEW_SQL,
    "station_coords": routes.STATION_COORDS_SQL,
    "first_calls": routes.FIRST_CALLS_SQL,
    "locate_stops": routes.LOCATE_STOPS_SQL,
    "route_stops": routes.ROUTE_STOPS_SQL,
    "delay_band": routes.DELAY_BAND_SQL,
    "route_path": routes.ROUTE_PATH_SQL,
    "delay_buildup": routes.DELAY_BUILDUP_SQL,
    "network_components": network.NETWORK_COMPONENTS_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": quality.CHECK_RELATIONSHIPS_SQL,
    "station_coverage": quality.STATION_COVERAGE_SQL,
    "validate_run_files": quality.VALIDATE_RUN_FILES_SQL,
    "late_landings": quality.LATE_LANDINGS_SQL,
    "range_volume_checks": quality.RANGE_VOLUME_CHECKS_SQL,
    "read_stations": bronze.INGEST_STATIONS_SQL,
}

STORED = {
    "ingest_runs_bronze": bronze.INGEST_RUNS_BRONZE_SQL,
    "read_bronze": bronze.INGEST_RUNS_BRONZE_SQL,
    "rerun_bronze_day": bronze.RERUN_BRONZE_DAY_SQL,
    "ingest_stations": bronze.INGEST_STATIONS_SQL,
    "write_staging": staging.WRITE_STAGING_SQL,
    "update_warehouse_days": store.UPDATE_WAREHOUSE_DAYS_SQL,
    "merge_run_versions": versions.MERGE_RUN_VERSIONS_SQL,
    "refresh_raw_warehouse": warehouse.REFRESH_RAW_WAREHOUSE_SQL,
    "publish_silver": warehouse.PUBLISH_SILVER_SQL,
    "publish_gold": warehouse.PUBLISH_GOLD_SQL,
    "build_warehouse": warehouse.BUILD_WAREHOUSE_SQL,
    "quality_report": warehouse.QUALITY_REPORT_SQL,
    "layer_counts": warehouse.LAYER_COUNTS_SQL,
}

# On the odd-rows copy some records tie on every ordering key while differing in
# other fields; any pick is allowed there, so only queries unaffected by the pick
# are compared on it.
ODD_SAFE = [
    "read_runs", "select_days", "load_plan", "expired_inputs", "flatten_stops", "parse_times", "valid_stops",
    "fact_stops", "measured_arrivals", "dim_stations", "dim_trains", "dim_date", "station_punctuality",
    "daily_punctuality", "overview", "network_kpis", "weekday_profile", "delay_stats", "delay_histogram",
    "delay_cdf", "read_positions", "speed_band", "read_cause_codes", "station_coords", "check_unique",
    "validate_run_files", "late_landings", "check_not_null", "check_accepted_values", "read_stations",
    "orphan_positions", "station_coverage", "ingest_runs_bronze", "read_bronze", "rerun_bronze_day",
    "write_staging", "ingest_stations",
]


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001"), duck(data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, small, name):
    folder, con = small
    assert_same(getattr(jobs, name)(spark, folder), con, CASES[name], name)


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_query_matches_reference_sql(spark, small, name):
    folder, con = small
    assert_same(getattr(jobs, name)(spark, folder), con, STORED[name], name)


@pytest.mark.parametrize("name", ODD_SAFE)
def test_odd_rows_match_reference_sql(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), CASES.get(name) or STORED[name], name)
