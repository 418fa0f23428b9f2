"""How far a rider gets by bus, against one pass over all readings in time order."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from fleetpulse.operators import reach
from fleetpulse.plans import vehicles
from fleetpulse.session import work_table

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 5, 11, tzinfo=UTC)
SCHEMA = "prefixo long, started_at timestamp, hr_atualizacao timestamp, cell_lat long, cell_lon long"


def earliest_arrivals(readings, cell, start_at):
    """Reading by reading: who is aboard arrives, then who is there boards."""
    seconds = int(start_at.timestamp())
    arrived, aboard = {cell: seconds}, set()
    rows = sorted((int(r[2].timestamp()), r[0], r[1], (r[3], r[4])) for r in readings)
    for at, now in groupby((r for r in rows if seconds <= r[0] < (seconds // 86_400 + 1) * 86_400), key=lambda r: r[0]):
        now = list(now)
        for _, vehicle, trip, place in now:
            if (vehicle, trip) in aboard:
                arrived.setdefault(place, at)
        aboard |= {(vehicle, trip) for _, vehicle, trip, place in now if place in arrived}
    return {(*place, at, at - seconds) for place, at in arrived.items()}


def result(df):
    rows = [(r.cell_lat, r.cell_lon, int(r.arrived_at.timestamp()), r.seconds) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_random_rides_match_one_ordered_pass(spark):
    rnd = random.Random(4)
    rows = []
    for vehicle in range(150):
        at, lat, lon = START + dt.timedelta(minutes=rnd.randint(-60, 500)), rnd.randint(-3, 3), rnd.randint(-3, 3)
        trip = at
        for _ in range(rnd.randint(1, 7)):
            rows.append((vehicle, trip, at, lat, lon))
            at += dt.timedelta(minutes=rnd.choice([10, 10, 20]))
            lat, lon = lat + rnd.randint(-1, 1), lon + rnd.randint(-1, 1)
    readings = spark.createDataFrame(rows, SCHEMA)
    sizes = []
    for cell in [(0, 0), (-3, 2), (3, 3), (40, 40)]:  # no bus ever calls at the last one
        want = earliest_arrivals(rows, cell, START)
        assert result(reach.reachable_area(readings, cell, START)) == want
        sizes.append(len(want))
    assert min(sizes[:3]) > 20 and sizes[-1] == 1


def test_changes_at_the_same_moment_and_midnight(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    rows = [(1, at(-10), at(-10), 0, 0), (1, at(-10), at(0), 0, 0), (1, at(-10), at(10), 0, 1),
            (2, at(10), at(10), 0, 1), (2, at(10), at(20), 0, 2),  # leaves at the moment of arrival
            (3, at(5), at(5), 0, 1), (3, at(5), at(15), 0, 3),  # gone before
            (4, at(770), at(770), 0, 2), (4, at(770), at(779), 0, 4), (4, at(770), at(780), 0, 5)]  # the next day
    got = {r.cell_lon: r.seconds for r in reach.reachable_area(spark.createDataFrame(rows, SCHEMA), (0, 0), START).collect()}
    assert got == {0: 0, 1: 600, 2: 1200, 4: 779 * 60}


def test_stored_readings_match_one_ordered_pass(spark, tables):
    readings = work_table(reach.readings_in_cells(vehicles.vehicle_tracks(spark, tables)), "trip-cells")
    rows = readings.collect()
    want = earliest_arrivals(rows, reach.busiest_cell(readings), START)
    assert len(want) > 10 and result(vehicles.reachable_area(spark, tables, START)) == want


def test_no_readings_reach_nothing(spark):
    assert reach.busiest_cell(spark.createDataFrame([], SCHEMA)) is None
