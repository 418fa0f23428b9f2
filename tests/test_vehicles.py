"""Tracks, trips, forecasts, line versions, terminals and the day backfill on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest

from conftest import duck
from fleetpulse import schemas
from fleetpulse.operators import catalog, forecast
from fleetpulse.plans import jobs, vehicles
from fleetpulse.sources import scan_parquet

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
DEGREE_M = 2 * math.pi * 6_371_000 / 360


def reading(vehicle, minute, lat=1.0, sign="1-10", direction=1, polled=None, text=None):
    at = NOON + dt.timedelta(minutes=minute)
    poll = NOON + dt.timedelta(minutes=minute if polled is None else polled)
    return (vehicle, sign, direction, lat, 0.0, "09:00", text or f"{at:%Y-%m-%dT%H:%M:%SZ}", True,
            poll.year, poll.month, poll.day, poll)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_tracks_and_trips_match_the_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.prefixo, r.hr_atualizacao.timestamp()): r for r in vehicles.vehicle_tracks(spark, folder).collect()}
    want = duck(folder).execute(vehicles.VEHICLE_TRACKS_SQL).fetchall()
    assert len(got) == len(want)
    for row in want:
        mine = got[row[0], row[1].timestamp()]
        assert tuple(mine)[2:7] == row[2:7]
        assert tuple(mine)[7:] == (row[7:] if row[7] is None else pytest.approx(row[7:], abs=1e-3))
    trips = vehicles.vehicle_trips(spark, folder).selectExpr("prefixo", "unix_seconds(started_at)", "readings").collect()
    assert {tuple(t) for t in trips} == set(duck(folder).execute(
        f"SELECT DISTINCT prefixo, CAST(epoch(started_at) AS BIGINT), trip_readings "
        f"FROM ({vehicles.TRIP_READINGS_SQL}) r").fetchall())


def trip(day, hour, seconds, sign="1-10", readings=3):
    start = dt.datetime(2026, 3, day, hour, tzinfo=UTC)
    return (day * 100 + hour, start, start + dt.timedelta(seconds=seconds), sign, 1, readings, seconds, 0.0)


TRIP_COLUMNS = ("prefixo bigint, started_at timestamp, ended_at timestamp, codigo_linha string, sentido bigint, "
                "readings bigint, duration_seconds bigint, distance_m double")


def test_forecast_follows_the_hour_and_covers_unknown_lines(spark):
    earlier = [trip(d, h, s) for d in (2, 3) for h, s in ((6, 1000), (8, 2000), (10, 1000))]
    today = [trip(4, 6, 1100), trip(4, 8, 5), trip(4, 8, 9, sign="new"), trip(4, 20, 9), trip(4, 9, 0, readings=1)]
    result = forecast.trip_time_forecast(spark.createDataFrame(earlier + today, TRIP_COLUMNS)).collect()
    assert {(r.codigo_linha, r.started_at.astimezone(UTC).hour): r.predicted_seconds for r in result} == {
        ("1-10", 6): 1000, ("1-10", 8): 2000, ("new", 8): 2000, ("1-10", 20): 1000}
    assert forecast.trip_time_forecast(spark.createDataFrame(today, TRIP_COLUMNS)).count() == 0
    assert forecast.trip_time_forecast(spark.createDataFrame([], TRIP_COLUMNS)).count() == 0


def test_forecast_beats_the_median_of_the_line(spark, tables):
    trips = vehicles.vehicle_trips(spark, tables).filter("readings >= 2").toPandas()
    result = vehicles.trip_time_forecast(spark, tables).toPandas()
    earlier = trips[trips.ended_at < result.started_at.min().normalize()]
    medians = earlier.groupby(["codigo_linha", "sentido"]).duration_seconds.median().rename("median")
    known = result.join(medians, on=["codigo_linha", "sentido"])
    plain = known["median"].fillna(earlier.duration_seconds.median())
    assert len(result) >= 300
    assert (known.duration_seconds - known.predicted_seconds).abs().mean() < \
        0.9 * (known.duration_seconds - plain).abs().mean()


def test_line_history_versions(spark):
    day = [NOON + dt.timedelta(days=d) for d in range(5)]
    line = (True, "1", 1, 10)
    hits = spark.createDataFrame(
        [("z", "t", day[0], 1, *line, "A", None), ("z", "u", day[0], 1, *line, "A", None),
         ("z", "t", day[0], 1, *line, "B", None),                       # a second state at one time
         ("z", "t", day[1], 1, *line, "A", None), ("z", "t", day[2], 1, *line, "C", None),
         ("z", "t", day[0], 2, *line, "A", "B"), ("z", "t", day[4], 2, *line, "X", "B"),
         ("z", "t", day[0], None, *line, "A", "B")], schemas.LINE_SEARCH_HITS)
    today = spark.createDataFrame([(1, *line, "C", None), (3, None, None, None, None, None, None)], schemas.LINE_CATALOG)
    rows = catalog.line_history(hits, today, day[4]).orderBy("cl", "valid_from").collect()
    assert [(r.cl, r.tp, r.valid_from.astimezone(UTC), r.valid_to and r.valid_to.astimezone(UTC)) for r in rows] == [
        (1, "A", day[0], day[2]), (1, "C", day[2], None), (2, "A", day[0], day[4]), (3, None, day[4], None)]


def test_terminal_directory_joins_spellings(spark):
    names = [("PRAÇA  DO SOL", "Praca do Sol "), ("PRAÇA  DO SOL", None), (unicodedata.normalize("NFD", "praça do sol"), "STRASSE"),
             ("Straße", " "), ("PRAÇA-DO SOL", "")]
    lines = spark.createDataFrame([(i, None, None, None, None, *n) for i, n in enumerate(names)], schemas.LINE_CATALOG)
    assert {tuple(r) for r in catalog.terminal_directory(lines).collect()} == {
        ("PRAÇA  DO SOL", 3, 3, 1, 3), ("STRASSE", 2, 1, 1, 2), ("PRAÇA-DO SOL", 1, 1, 0, 1)}


def test_backfill_replaces_one_day_and_can_run_again(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    stored = [reading(0, m)[1:] for m in (0, 0, 1440, 1440)]
    spark.createDataFrame(stored, schemas.POSITION_READINGS).write.partitionBy(*schemas.DATE_PARTITIONS).parquet(bronze)
    body = '{"hr": "09:00", "l": [{"c": "2-10", "sl": 1, "vs": [{"py": 1.5, "px": 2.5}]}]}'
    replies = spark.createDataFrame(
        [(1, NOON, 200, body), (2, NOON, 200, body), (3, NOON + dt.timedelta(minutes=10), 200, body),
         (4, NOON + dt.timedelta(days=2), 200, body), (5, NOON, 500, "busy")], schemas.POSITION_RESPONSES)
    for _ in range(2):
        jobs.backfill_bronze_day(replies, bronze, NOON.date())
        rows = scan_parquet(spark, bronze, schemas.POSITION_READINGS).groupBy("dia", "codigo_linha").count().collect()
        assert {tuple(r) for r in rows} == {(2, "2-10", 2), (3, "1-10", 2)}
    jobs.backfill_bronze_day(replies.filter("status = 500"), bronze, NOON.date())
    assert scan_parquet(spark, bronze, schemas.POSITION_READINGS).count() == 4
