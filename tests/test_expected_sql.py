"""Each plan returns exactly the rows of its expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from fleetpulse.plans import decoding, monitoring, network, vehicles

LOAD_TIME = dt.datetime(2026, 3, 9, 6, 0, tzinfo=dt.timezone.utc)
TERMINAL = "TERM. PRAÇA IMPERIAL"

CASES = {
    "silver_positions": (decoding.silver_positions, decoding.SILVER_POSITIONS_SQL),
    "silver_lines": (decoding.silver_lines, decoding.SILVER_LINES_SQL),
    "rename_line_fields": (decoding.rename_line_fields, decoding.RENAME_LINE_FIELDS_SQL),
    "join_positions_lines": (decoding.join_positions_lines, decoding.JOIN_POSITIONS_LINES_SQL),
    "gold_latest_position": (lambda s, t: decoding.gold_latest_position(s, t, LOAD_TIME),
                             decoding.GOLD_LATEST_POSITION_SQL),
    "latest_per_key": (decoding.latest_per_key, decoding.LATEST_PER_KEY_SQL),
    "parse_update_time": (decoding.parse_update_time, decoding.PARSE_UPDATE_TIME_SQL),
    "weekday_name": (decoding.weekday_name, decoding.WEEKDAY_NAME_SQL),
    "hour_minute": (decoding.hour_minute, decoding.HOUR_MINUTE_SQL),
    "day_period": (decoding.day_period, decoding.DAY_PERIOD_SQL),
    "clock_time": (decoding.clock_time, decoding.CLOCK_TIME_SQL),
    "yes_no": (decoding.yes_no, decoding.YES_NO_SQL),
    "direction_name": (decoding.direction_name, decoding.DIRECTION_NAME_SQL),
    "coordinate_label": (decoding.coordinate_label, decoding.COORDINATE_LABEL_SQL),
    "line_type_name": (decoding.line_type_name, decoding.LINE_TYPE_NAME_SQL),
    "full_sign": (decoding.full_sign, decoding.FULL_SIGN_QUERY_SQL),
    "headsign": (decoding.headsign, decoding.HEADSIGN_QUERY_SQL),
    "route_label": (decoding.route_label, decoding.ROUTE_LABEL_SQL),
    "load_stamp": (lambda s, t: decoding.load_stamp(s, t, LOAD_TIME), decoding.LOAD_STAMP_SQL),
    "ingest_date_parts": (decoding.ingest_date_parts, decoding.INGEST_DATE_PARTS_SQL),
    "dashboard_view": (network.dashboard_view, network.DASHBOARD_VIEW_SQL),
    "line_terminals": (network.line_terminals, network.LINE_TERMINALS_SQL),
    "lines_at_terminal": (lambda s, t: network.lines_at_terminal(s, t, TERMINAL),
                          network.LINES_AT_TERMINAL_SQL),
    "search_lines_by_zone": (network.search_lines_by_zone, network.SEARCH_LINES_BY_ZONE_SQL),
    "join_on_line_number": (network.join_on_line_number, network.JOIN_ON_LINE_NUMBER_SQL),
    "positions_per_line": (network.positions_per_line, network.POSITIONS_PER_LINE_SQL),
    "zone_overlap_lines": (network.zone_overlap_lines, network.ZONE_OVERLAP_LINES_SQL),
    "line_catalog_changes": (network.line_catalog_changes, network.LINE_CATALOG_CHANGES_SQL),
    "silent_lines": (network.silent_lines, network.SILENT_LINES_SQL),
    "unmatched_position_signs": (network.unmatched_position_signs, network.UNMATCHED_POSITION_SIGNS_SQL),
    "terminal_transfer_components": (network.terminal_transfer_components,
                                     network.TERMINAL_TRANSFER_COMPONENTS_SQL),
    "line_history": (lambda s, t: network.line_history(s, t, LOAD_TIME), network.LINE_HISTORY_SQL),
    "reading_line_version": (lambda s, t: network.reading_line_version(s, t, LOAD_TIME), network.READING_LINE_VERSION_SQL),
    "line_headways": (vehicles.line_headways, vehicles.LINE_HEADWAYS_SQL),
    "line_itineraries": (vehicles.line_itineraries, vehicles.LINE_ITINERARIES_SQL),
    "daily_active_lines": (monitoring.daily_active_lines, monitoring.DAILY_ACTIVE_LINES_SQL),
    "readings_by_weekday_period": (monitoring.readings_by_weekday_period,
                                   monitoring.READINGS_BY_WEEKDAY_PERIOD_SQL),
    "accessible_share_by_line": (monitoring.accessible_share_by_line, monitoring.ACCESSIBLE_SHARE_BY_LINE_SQL),
    "hourly_line_activity": (monitoring.hourly_line_activity, monitoring.HOURLY_LINE_ACTIVITY_SQL),
    "reading_lag_profile": (monitoring.reading_lag_profile, monitoring.READING_LAG_PROFILE_SQL),
    "bronze_quality_profile": (monitoring.bronze_quality_profile, monitoring.BRONZE_QUALITY_PROFILE_SQL),
    "dedupe_readings": (monitoring.dedupe_readings, monitoring.DEDUPE_READINGS_SQL),
    "poll_completeness": (monitoring.poll_completeness, monitoring.POLL_COMPLETENESS_SQL),
    "zone_daily_activity": (monitoring.zone_daily_activity, monitoring.ZONE_DAILY_ACTIVITY_SQL),
    "line_direction_balance": (monitoring.line_direction_balance, monitoring.LINE_DIRECTION_BALANCE_SQL),
    "gold_store_audit": (monitoring.gold_store_audit, monitoring.GOLD_STORE_AUDIT_SQL),
    "reading_gaps_per_line": (monitoring.reading_gaps_per_line, monitoring.READING_GAPS_PER_LINE_SQL),
    "zone_coverage_by_hour": (monitoring.zone_coverage_by_hour, monitoring.ZONE_COVERAGE_BY_HOUR_SQL),
    "late_reading_share_by_line": (monitoring.late_reading_share_by_line,
                                   monitoring.LATE_READING_SHARE_BY_LINE_SQL),
}

ORDERED = {
    "lines_per_zone": (network.lines_per_zone, network.LINES_PER_ZONE_SQL),
    "circular_share_by_zone": (network.circular_share_by_zone, network.CIRCULAR_SHARE_BY_ZONE_SQL),
    "top_origin_destination": (network.top_origin_destination, network.TOP_ORIGIN_DESTINATION_SQL),
    "direction_by_zone": (network.direction_by_zone, network.DIRECTION_BY_ZONE_SQL),
    "lines_per_type": (network.lines_per_type, network.LINES_PER_TYPE_SQL),
    "busiest_lines": (network.busiest_lines, network.BUSIEST_LINES_SQL),
}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    plan, sql = CASES[name]
    assert_same_rows(plan(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_reports_match_expected_sql_in_order(spark, request, which, name):
    folder = request.getfixturevalue(which)
    plan, sql = ORDERED[name]
    assert_same_rows(plan(spark, folder), duck(folder), sql, ordered=True)
