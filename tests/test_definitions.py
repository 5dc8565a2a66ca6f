"""Tests that every report with an exact result matches its reference SQL query."""

import re

import pytest

from skymart import settings
from skymart.definitions import build_definition_sql
from skymart.reports import discover_reports
from tests.comparison import assert_same_rows, get_query_plan, run_sql

REPORTS = discover_reports()

# Maps report names to reference query names where the two differ.
REFERENCE_QUERY_NAMES = {
    "airport_master_repair": "airport_master",
    "approx_delay_quantiles": "departure_delay_quantiles",
    "approx_late_route_hotspots": "late_route_hotspots",
    "csv_type_inference": "inferred_column_types",
    "epidemic_csv_positional": "series_by_position",
    "epidemic_header_drift": "header_drift",
    "epidemic_landing_latest": "current_series",
    "epidemic_revision_history": "revision_history",
    "epidemic_revision_impact": "revision_impact",
    "epidemic_series_merge": "merged_series",
    "flight_corrections_upsert": "current_flights",
    "flight_validation": "flight_faults",
    "landing_file_manifest": "file_manifest",
    "mart_corrected_publish": "corrected_mart",
    "mart_external_table": "dashboard_mart",
    "mart_from_extracts": "published_mart",
    "mart_from_tables": "published_mart",
    "mart_incremental_refresh": "refreshed_mart",
    "mart_release_diff": "release_changes",
    "ontime_csv_ingest": "ontime_records",
    "sql_passenger_bridge": "passenger_bridge",
    "traffic_csv_ingest": "traffic_records",
    "traffic_validation": "traffic_scorecard",
}

# Approximations, samples, fitted models and a multi-job pipeline, all tested separately.
REPORTS_WITHOUT_REFERENCE = {
    "airport_rank",
    "airport_recovery_clusters",
    "approx_active_fleet",
    "cancellation_risk_model",
    "epidemic_causal_effect",
    "late_arrival_model",
    "lost_passengers_counterfactual",
    "mart_from_landing",
    "occupancy_case_regression",
    "passenger_forecast",
    "stratified_flight_sample",
}

# Reports that switch query plans when a group is too large for one task or a lookup table is too large to broadcast.
ADAPTIVE_REPORTS = (
    "aircraft_turnarounds",
    "airport_master_repair",
    "airport_reachability",
    "carrier_network_components",
    "delay_propagation_chains",
    "epidemic_csv_positional",
    "epidemic_header_drift",
    "epidemic_revision_history",
    "flight_validation",
    "landing_file_manifest",
    "mart_from_tables",
    "missed_connections",
    "outbreak_earliest_arrival",
    "passenger_trip_delay",
    "traffic_csv_ingest",
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in REPORTS_WITHOUT_REFERENCE]
)
def test_report_matches_reference_query(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    report = REPORTS[name](spark, data_dir)
    assert_same_rows(
        report,
        run_sql(build_definition_sql(REFERENCE_QUERY_NAMES.get(name, name)), data_dir),
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(report)
    )


@pytest.mark.parametrize("name", ADAPTIVE_REPORTS)
def test_large_data_plan_matches_reference_query(spark, configure, awkward_dir, name):
    for setting in (
        settings.BROADCAST_BYTES,
        settings.GROUP_ROWS,
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        configure(setting, -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(
        REPORTS[name](spark, awkward_dir),
        run_sql(
            build_definition_sql(REFERENCE_QUERY_NAMES.get(name, name)), awkward_dir
        ),
    )


@pytest.mark.parametrize("name", sorted(REPORTS_WITHOUT_REFERENCE))
def test_empty_input_returns_empty_report(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []
