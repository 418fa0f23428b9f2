"""Where along its line's itinerary each bus was, also where a fix is wrong."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from fleetpulse.functions import EARTH_RADIUS_M, great_circle_m
from fleetpulse.operators.tracks import CELLS_PER_DEGREE, TRIP_COLUMNS, line_itineraries, trip_readings


def likeliest_places(distances: np.ndarray) -> list[int]:
    """For each row a column, never one further left than before, with the least sum of distances.

    The sums are built from the last row back, so walking forward the first of equal columns is
    the smaller place at the first reading that differs.
    """
    sums = distances.copy()
    for i in range(len(sums) - 2, -1, -1):
        sums[i] += np.minimum.accumulate(sums[i + 1][::-1])[::-1]
    places, at = [], 0
    for row in sums:
        at += int(np.argmin(row[at:]))
        places.append(at)
    return places


def _distances(lat: np.ndarray, lon: np.ndarray, cell_lat: np.ndarray, cell_lon: np.ndarray) -> np.ndarray:
    """Metres from each reading to each cell's centre, on a sphere."""
    lat1, lon1 = np.radians(lat)[:, None], np.radians(lon)[:, None]
    lat2, lon2 = (np.radians((c + 0.5) / CELLS_PER_DEGREE) for c in (cell_lat, cell_lon))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(h), 1))


@F.pandas_udf(ArrayType(IntegerType()))
def _places(lat: pd.Series, lon: pd.Series, cell_lat: pd.Series, cell_lon: pd.Series) -> pd.Series:
    return pd.Series([likeliest_places(_distances(*trip)) for trip in zip(lat, lon, cell_lat, cell_lon)], dtype=object)


def trip_progress(tracks: DataFrame) -> DataFrame:
    """Each reading of a trip with its place on the line's itinerary, and how far off it was measured.

    Along a trip the places never fall, and the sum of distances to them is the least possible. So
    a wrong fix lands between its neighbours. Trips of one reading and lines without an itinerary
    are left out. ``tracks`` is read twice; store it first if it's costly to compute.
    """
    line = ["codigo_linha", "sentido"]
    field = lambda rows, name: F.transform(rows, lambda r: r[name])
    trips = trip_readings(tracks).groupBy(*TRIP_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("hr_atualizacao", "latitude", "longitude"))).alias("readings")).filter("size(readings) >= 2")
    itineraries = line_itineraries(tracks).groupBy(*line).agg(
        F.sort_array(F.collect_list(F.struct("position", "cell_lat", "cell_lon"))).alias("cells"))
    places = _places(field("readings", "latitude"), field("readings", "longitude"), field("cells", "cell_lat"), field("cells", "cell_lon"))
    placed = F.zip_with("readings", "places", lambda r, at: F.struct(r.alias("r"), F.get("cells", at).alias("c")))
    centre = lambda c: (F.col(c) + 0.5) / CELLS_PER_DEGREE
    return trips.join(itineraries, line).withColumn("places", places).select(*TRIP_COLUMNS, F.inline(placed)).select(
        "prefixo", "r.hr_atualizacao", "started_at", *line, "c.position",
        great_circle_m("r.latitude", "r.longitude", centre("c.cell_lat"), centre("c.cell_lon")).alias("off_route_m"))
