"""Silent zones, hours, lines and directions show as zeros. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse import schemas
from fleetpulse.operators import activity

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def readings(spark):
    def row(sign, direction, day, hour, minute):
        at = dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)
        return (sign, direction, -23.5, -46.6, "00:00", f"{at:%Y-%m-%dT%H:%M:%SZ}", True, 2026, 3, day, at)
    return spark.createDataFrame([row("A-10", 1, 2, 6, 0), row("A-10", None, 2, 6, 10), row("A-10", 3, 2, 7, 0),
                                  row("B-10", 2, 4, 9, 0), row("A-10", 1, 4, 9, 30)], schemas.POSITION_READINGS)


@pytest.fixture(scope="module")
def hits(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    line = lambda zone, number, direction: (zone, "t", at, 1, False, number, direction, 10, "P", "S")
    return spark.createDataFrame([line("north", "A", 1), line("south", "B", 2), line("east", "C", 1)], schemas.LINE_SEARCH_HITS)


@pytest.fixture(scope="module")
def catalog(spark):
    line = lambda cl, number, direction: (cl, False, number, direction, 10, "P", "S")
    return spark.createDataFrame([line(1, "A", 1), line(2, "A", 2), line(3, "B", 2), line(4, "C", 1)], schemas.LINE_CATALOG)


def test_silent_zone_and_day(readings, hits):
    got = {(r.zona, r.dia_leitura.day): (r.readings, r.active_signs)
           for r in activity.zone_daily_activity(readings, hits).collect()}
    assert got == {("north", 2): (3, 1), ("north", 3): (0, 0), ("north", 4): (1, 1),
                   ("south", 2): (0, 0), ("south", 3): (0, 0), ("south", 4): (1, 1),
                   ("east", 2): (0, 0), ("east", 3): (0, 0), ("east", 4): (0, 0)}


def test_silent_hours(readings, hits):
    got = {(r.zona, r.hora): r.reporting_lines for r in activity.zone_coverage_by_hour(readings, hits).collect()}
    assert len(got) == 3 * 24
    assert {k for k, n in got.items() if n} == {("north", 6), ("north", 7), ("north", 9), ("south", 9)}


def test_silent_direction(readings, catalog):
    got = {r[0]: tuple(r)[1:] for r in activity.line_direction_balance(catalog, readings).collect()}
    assert got == {"A-10": (True, True, 2, 0, 2), "B-10": (False, True, 0, 1, 0), "C-10": (True, False, 0, 0, 0)}


def test_silent_line(readings, catalog):
    got = {(r.codigo_linha, r.sentido, r.dia): (r.polls_seen, r.longest_gap_polls)
           for r in activity.reading_gaps_per_line(catalog, readings).collect()}
    assert got == {("A-10", "Ida", 2): (1, 6), ("A-10", "Volta", 2): (2, 4), ("B-10", "Volta", 2): (0, 7), ("C-10", "Ida", 2): (0, 7),
                   ("A-10", "Ida", 4): (1, 3), ("A-10", "Volta", 4): (0, 4), ("B-10", "Volta", 4): (1, 3), ("C-10", "Ida", 4): (0, 4)}
