"""Physical plans: pushed filters, pruned columns, broadcast dimensions, map-side
aggregation before every big shuffle, and no Python evaluation anywhere."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetpulse.plans import decoding, monitoring, network, vehicles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

ALL_PLANS = [
    decoding.silver_positions, decoding.silver_lines, decoding.join_positions_lines,
    decoding.latest_per_key, network.dashboard_view, network.top_origin_destination,
    network.search_lines_by_zone, network.join_on_line_number, network.busiest_lines,
    network.silent_lines, network.unmatched_position_signs, network.line_catalog_changes,
    network.zone_overlap_lines, monitoring.bronze_quality_profile, monitoring.dedupe_readings,
    monitoring.reading_lag_quantiles, monitoring.approx_distinct_signs_per_day,
    monitoring.poll_completeness, monitoring.daily_active_lines, vehicles.line_headways,
    vehicles.line_speed_by_hour, vehicles.line_itineraries,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan(spark, tables):
    text = plan_text(decoding.gold_latest_position(spark, tables, "2026-03-09T06:00:00Z"))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(codigo_linha)]" in text
    assert "partial_max" in text
    readings_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "codigo_linha" in line]
    assert readings_schema and all("hr_referencia" not in line and "ingested_at" not in line
                                   for line in readings_schema)


@pytest.mark.parametrize("plan", ALL_PLANS, ids=lambda p: p.__name__)
def test_no_python_in_plans(spark, tables, plan):
    text = plan_text(plan(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_reading_aggregates_combine_before_the_shuffle(spark, tables):
    for plan in (monitoring.bronze_quality_profile, monitoring.dedupe_readings, network.positions_per_line,
                 decoding.latest_per_key):
        text = plan_text(plan(spark, tables))
        assert "partial_" in text, plan.__name__


def test_trips_shuffle_and_sort_the_readings_once(spark, tables):
    text = plan_text(vehicles.vehicle_trips(spark, tables))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.count("Sort (") == 1
