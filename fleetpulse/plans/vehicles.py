"""Vehicle tracks and trips, and what they tell about the lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import breaks, forecast, progress, reach, tracks
from fleetpulse.plans.decoding import PARSED_TIME_SQL
from fleetpulse.session import work_table
from fleetpulse.sources import read_table


def vehicle_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Every vehicle's readings in time order, with distance and speed between them."""
    return tracks.vehicle_tracks(read_table(spark, tables, "vehicle_readings"))


def vehicle_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Each run of a vehicle along a line in one direction, with start, end and length."""
    return tracks.vehicle_trips(vehicle_tracks(spark, tables))


def line_headways(spark: SparkSession, tables: str) -> DataFrame:
    """Time between departures per line, direction and day, and the mean wait of a rider."""
    return tracks.line_headways(vehicle_trips(spark, tables))


def line_speed_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Travel speed per line, direction and UTC hour, against the line's usual speed."""
    return tracks.line_speed_by_hour(vehicle_tracks(spark, tables))


def line_itineraries(spark: SparkSession, tables: str) -> DataFrame:
    """The map cells each line passes, in order."""
    return tracks.line_itineraries(vehicle_tracks(spark, tables))


def trip_time_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast and real duration of each trip of the latest day."""
    return forecast.trip_time_forecast(work_table(vehicle_trips(spark, tables), "vehicle-trips"))


def bunched_buses(spark: SparkSession, tables: str) -> DataFrame:
    """Buses of one line and direction that run within 200 m and two minutes of each other."""
    return tracks.bunched_buses(vehicle_tracks(spark, tables))


def trip_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading of a trip with its place on the line's itinerary, also where the fix is wrong."""
    return progress.trip_progress(work_table(vehicle_tracks(spark, tables), "vehicle-tracks"))


def line_service_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Hours at which a line's service was cut back, stepped up, stopped or resumed."""
    return breaks.line_service_breaks(read_table(spark, tables, "vehicle_readings"))


def reachable_area(spark: SparkSession, tables: str, start_at: dt.datetime, cell: tuple[int, int] | None = None) -> DataFrame:
    """Where a rider gets by bus from one map cell on the day of ``start_at``, and when; by default from the busiest cell."""
    readings = work_table(reach.readings_in_cells(vehicle_tracks(spark, tables)), "trip-cells")
    cell = cell or reach.busiest_cell(readings)
    if cell is None:  # no bus anywhere
        return spark.createDataFrame([], "cell_lat long, cell_lon long, arrived_at timestamp, seconds long")
    return reach.reachable_area(readings, cell, start_at)


# Expected results as DuckDB SQL over the stored tables registered as views under their names.

def great_circle_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371000 * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ** 2 + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2))))")


VEHICLE_TRACKS_SQL = f"""
WITH usable AS (
  SELECT prefixo, {PARSED_TIME_SQL} AS t, codigo_linha, sentido, latitude, longitude, ingested_at
  FROM vehicle_readings
  WHERE prefixo IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND (latitude <> 0 OR longitude <> 0)),
once AS (
  SELECT * FROM usable WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY prefixo, t ORDER BY ingested_at, latitude, longitude,
                             sentido NULLS LAST, codigo_linha NULLS LAST) = 1),
steps AS (
  SELECT *, CAST(epoch(t) - epoch(lag(t) OVER v) AS BIGINT) AS seconds,
         2 * 6371000 * asin(least(1, sqrt(
           sin(radians(latitude - lag(latitude) OVER v) / 2) ** 2 + cos(radians(latitude))
           * cos(radians(lag(latitude) OVER v)) * sin(radians(longitude - lag(longitude) OVER v) / 2) ** 2))) AS m,
         lag(t) OVER v IS NOT NULL AS moved
  FROM once WINDOW v AS (PARTITION BY prefixo ORDER BY t))
SELECT prefixo, t AS hr_atualizacao, codigo_linha, sentido, latitude, longitude, seconds,
       CASE WHEN moved THEN m END AS distance_m, CASE WHEN moved THEN m / seconds * 3.6 END AS speed_kmh
FROM steps
"""

TRIP_READINGS_SQL = f"""
WITH rows AS (SELECT * FROM ({VEHICLE_TRACKS_SQL}) x WHERE codigo_linha IS NOT NULL AND sentido IN (1, 2)),
marked AS (
  SELECT *, CASE WHEN lag(codigo_linha) OVER v = codigo_linha AND lag(sentido) OVER v = sentido
                  AND epoch(hr_atualizacao) - epoch(lag(hr_atualizacao) OVER v) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM rows WINDOW v AS (PARTITION BY prefixo ORDER BY hr_atualizacao)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY prefixo ORDER BY hr_atualizacao) AS trip FROM marked)
SELECT *, min(hr_atualizacao) OVER (PARTITION BY prefixo, trip) AS started_at,
       count(*) OVER (PARTITION BY prefixo, trip) AS trip_readings
FROM numbered
"""

LINE_HEADWAYS_SQL = f"""
WITH departures AS (
  SELECT codigo_linha, sentido, CAST(timezone('UTC', started_at) AS DATE) AS service_date,
         CAST(epoch(started_at) AS BIGINT) AS departure
  FROM ({TRIP_READINGS_SQL}) r WHERE starts = 1 AND trip_readings >= 2),
gaps AS (
  SELECT *, departure - lag(departure) OVER (PARTITION BY codigo_linha, sentido, service_date ORDER BY departure) AS gap
  FROM departures)
SELECT codigo_linha, sentido, service_date, count(*) AS departures, avg(gap) AS mean_headway_seconds,
       max(gap) AS longest_headway_seconds,
       CASE WHEN sum(gap) = 0 THEN 0 ELSE sum(gap * gap) / (2 * sum(gap)) END AS mean_wait_seconds
FROM gaps GROUP BY ALL
"""

LINE_ITINERARIES_SQL = f"""
WITH passes AS (
  SELECT codigo_linha, sentido, CAST(floor(latitude * 128) AS BIGINT) AS cell_lat,
         CAST(floor(longitude * 128) AS BIGINT) AS cell_lon, prefixo, started_at,
         min(epoch(hr_atualizacao) - epoch(started_at)) AS after
  FROM ({TRIP_READINGS_SQL}) r WHERE trip_readings >= 2 GROUP BY ALL),
cells AS (
  SELECT codigo_linha, sentido, cell_lat, cell_lon, count(*) AS trips, avg(after) AS mean_seconds
  FROM passes GROUP BY ALL HAVING count(*) >= 2)
SELECT *, row_number() OVER (PARTITION BY codigo_linha, sentido ORDER BY mean_seconds, cell_lat, cell_lon) AS position
FROM cells
"""

BUNCHED_BUSES_SQL = f"""
WITH ends AS (
  SELECT *, first_value(latitude) OVER t AS lat1, first_value(longitude) OVER t AS lon1,
         last_value(latitude) OVER t AS lat2, last_value(longitude) OVER t AS lon2
  FROM ({TRIP_READINGS_SQL}) r
  WINDOW t AS (PARTITION BY prefixo, started_at ORDER BY hr_atualizacao ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
under_way AS (
  SELECT * FROM ends WHERE {great_circle_sql("latitude", "longitude", "lat1", "lon1")} > 500
    AND {great_circle_sql("latitude", "longitude", "lat2", "lon2")} > 500)
SELECT a.codigo_linha, a.sentido, a.prefixo, a.hr_atualizacao, b.prefixo AS other_prefixo,
       b.hr_atualizacao AS other_hr_atualizacao, a.latitude, a.longitude,
       {great_circle_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_m
FROM under_way a JOIN under_way b
  ON a.codigo_linha = b.codigo_linha AND a.sentido = b.sentido AND a.prefixo < b.prefixo
 AND abs(epoch(a.hr_atualizacao) - epoch(b.hr_atualizacao)) <= 120
WHERE {great_circle_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 200
"""
