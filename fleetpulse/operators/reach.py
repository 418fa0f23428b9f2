"""How far a rider gets by bus from one place, changing between lines.

Each round finds the trips that can be boarded where the rider arrives earlier than known so far,
and where these lead. So the rounds are as many as the rides of the longest way, not as the
readings. Every round is written to the session's work folder; a lost executor costs one at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.tracks import CELLS_PER_DEGREE, trip_readings
from fleetpulse.session import work_table

CELL = ["cell_lat", "cell_lon"]
TRIP = ["prefixo", "started_at"]


def readings_in_cells(tracks: DataFrame) -> DataFrame:
    """The readings of all trips, each with the map cell it lies in."""
    return trip_readings(tracks).select(*TRIP, "hr_atualizacao", *(
        F.floor(F.col(place) * CELLS_PER_DEGREE).alias(cell) for place, cell in zip(("latitude", "longitude"), CELL)))


def busiest_cell(readings: DataFrame) -> tuple[int, int] | None:
    """The cell with the most readings; of equal ones the most southern, then the most western. None without readings."""
    top = readings.groupBy(*CELL).count().orderBy(F.desc("count"), *CELL).first()
    return top and (top.cell_lat, top.cell_lon)


def reachable_area(readings: DataFrame, cell: tuple[int, int], start_at: dt.datetime) -> DataFrame:
    """``cell_lat, cell_lon, arrived_at, seconds``: the earliest arrival in each cell until the end of the start's UTC date.

    ``readings`` are those of ``readings_in_cells``. A trip can be boarded at any of its readings
    in a cell, from the rider's arrival there on, and leads to the cells of its later readings.
    Changing takes no time, and nobody walks to another cell. ``start_at`` has a time zone.
    """
    midnight = dt.datetime.combine(start_at.astimezone(dt.timezone.utc).date() + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    rides = work_table(readings.filter((F.col("hr_atualizacao") >= F.lit(start_at)) & (F.col("hr_atualizacao") < F.lit(midnight))), "rides")
    start = [F.lit(value).cast("long").alias(name) for name, value in zip(CELL, cell)]
    reached = readings.sparkSession.range(1).select(*start, F.lit(start_at).alias("arrived_at"), F.lit(True).alias("earlier"))
    while True:
        boarded = rides.join(reached.filter("earlier"), CELL).filter("hr_atualizacao >= arrived_at") \
            .groupBy(*TRIP).agg(F.min("hr_atualizacao").alias("boarded_at"))
        arrivals = rides.join(boarded, TRIP).filter("hr_atualizacao > boarded_at") \
            .groupBy(*CELL).agg(F.min("hr_atualizacao").alias("arrived_at"))
        known = reached.select(*CELL, "arrived_at", F.col("arrived_at").alias("before"))
        reached = work_table(
            known.unionByName(arrivals, allowMissingColumns=True).groupBy(*CELL)
            .agg(F.min("arrived_at").alias("arrived_at"), F.max("before").alias("before"))
            .select(*CELL, "arrived_at", (~F.col("arrived_at").eqNullSafe(F.col("before"))).alias("earlier")), "reached")
        if reached.filter("earlier").isEmpty():
            return reached.select(*CELL, "arrived_at", (F.unix_seconds("arrived_at") - F.unix_seconds(F.lit(start_at))).alias("seconds"))
