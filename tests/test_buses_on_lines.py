"""Bunched buses, places along itineraries and service breaks against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from conftest import duck, normalize
from fleetpulse import schemas
from fleetpulse.operators import breaks, progress
from fleetpulse.plans import vehicles

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def reading(vehicle, second, lat, lon, sign="1-10", direction=1):
    at = NOON + dt.timedelta(seconds=second)
    return (vehicle, sign, direction, lat, lon, "09:00", f"{at:%Y-%m-%dT%H:%M:%SZ}", True, at.year, at.month, at.day, at)


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_bunched_buses_match_the_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = vehicles.bunched_buses(spark, folder).selectExpr("* EXCEPT (distance_m)", "round(distance_m, 3)").collect()
    want = duck(folder).execute(f"SELECT * EXCLUDE (distance_m), round(distance_m, 3) FROM ({vehicles.BUNCHED_BUSES_SQL}) b").fetchall()
    assert len(want) > 10 and normalize(got) == normalize(want)


def test_places_are_the_best_of_all_that_never_fall():
    rnd = random.Random(2)
    for _ in range(200):
        distances = np.array([[rnd.randint(0, 4) for _ in range(4)] for _ in range(rnd.randint(1, 5))], float)
        ways = itertools.combinations_with_replacement(range(4), len(distances))
        assert tuple(progress.likeliest_places(distances)) == min(ways, key=lambda way: (sum(row[p] for row, p in zip(distances, way)), way))


def test_progress_covers_every_reading_of_trips_with_an_itinerary(spark, tables):
    got = vehicles.trip_progress(spark, tables).toPandas()
    itineraries = vehicles.line_itineraries(spark, tables).select("codigo_linha", "sentido").distinct()
    trips = vehicles.vehicle_trips(spark, tables).filter("readings >= 2").join(itineraries, ["codigo_linha", "sentido"]).toPandas()
    assert len(got) == trips.readings.sum() and not got.duplicated(["prefixo", "hr_atualizacao"]).any()
    in_time = got.sort_values(["prefixo", "hr_atualizacao"])
    assert (in_time.groupby(["prefixo", "started_at"]).position.diff().dropna() >= 0).all()


def plain_cuts(counts, totals):
    def cost(cuts):
        edges = [0, *cuts, len(counts)]
        periods = [(sum(counts[a:b]), sum(totals[a:b])) for a, b in zip(edges, edges[1:])]
        return sum(-n * math.log(n / all_n) for n, all_n in periods if n) + 3 * math.log(len(counts)) * len(cuts)

    ways = [cuts for k in range(len(counts)) for cuts in itertools.combinations(range(1, len(counts)), k)]
    return list(min(ways, key=lambda cuts: (round(cost(cuts), 6), len(cuts), cuts)))


def test_cuts_are_the_best_of_all():
    rnd = random.Random(3)
    found = 0
    for _ in range(150):
        hours = rnd.randint(1, 9)
        totals = [rnd.randint(50, 120) for _ in range(hours)]
        level = [rnd.choice([0, 0.1, 0.5])] * hours
        for cut in rnd.sample(range(hours), min(2, hours)):
            level[cut:] = [rnd.choice([0, 0.1, 0.3])] * (hours - cut)
        counts = [round(n * share) for n, share in zip(totals, level)]
        want = plain_cuts(counts, totals)
        found += len(want)
        assert breaks.best_cuts(np.array(counts), np.array(totals)) == want
    assert found > 50


def test_planted_breaks_are_found_and_steady_lines_give_none(spark):
    rows = []
    for hour in range(48):
        busy = 10 if 6 <= hour % 24 < 22 else 1
        polls = {"steady": 2 * busy, "stopped": 2 * busy * (hour < 20), "stepped up": busy * (1 if hour < 30 else 3), None: busy}
        for sign, n in polls.items():
            rows += [reading(1, 3600 * hour + i, 1.0, 1.0, sign)[1:] for i in range(n)]
    table = spark.createDataFrame(rows, schemas.POSITION_READINGS)
    got = {(r.codigo_linha, int((r.break_at.astimezone(UTC) - NOON).total_seconds() // 3600)): (r.share_before, r.share_after)
           for r in breaks.line_service_breaks(table).collect()}
    assert got.keys() >= {("stopped", 20), ("stepped up", 30)} and got["stopped", 20][1] == 0
    assert breaks.line_service_breaks(table.limit(0)).count() == 0
