"""Forecast of trip times from what is known when a trip starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import utc_hour

_LINE = ["codigo_linha", "sentido"]


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def trip_time_forecast(trips: DataFrame) -> DataFrame:
    """Forecast the duration of each trip of the latest UTC day from trips that ended before it.

    All lines share a profile of the day: for each hour, how long trips take against their line's
    median. The forecast is the line's typical duration, with the profile taken out, times the
    profile of the starting hour. A line without earlier trips counts as a typical one, an hour
    without any as an average one. Trips of a single reading have no duration and are left out;
    without earlier trips there are no rows. ``trips`` is read several times, so store it first.
    """
    timed = trips.filter("readings >= 2").withColumn("hour", utc_hour("started_at"))
    latest = timed.agg(F.max(F.unix_seconds("started_at"))).first()[0]
    midnight = F.lit(dt.datetime.fromtimestamp((latest or 0) // 86_400 * 86_400, dt.timezone.utc))
    earlier = timed.filter(F.col("ended_at") < midnight)

    medians = earlier.groupBy(*_LINE).agg(_median("duration_seconds").alias("median"))
    profile = earlier.join(medians, _LINE).groupBy("hour") \
        .agg(_median(F.col("duration_seconds") / F.col("median")).alias("factor"))
    levelled = earlier.join(profile, "hour").withColumn("level", F.col("duration_seconds") / F.col("factor"))
    lines = levelled.groupBy(*_LINE).agg(_median("level").alias("typical"))
    any_line = levelled.agg(_median("level")).first()[0]

    return timed.filter(F.col("started_at") >= midnight) \
        .join(lines, _LINE, "left").join(profile, "hour", "left") \
        .select("prefixo", "started_at", *_LINE, "duration_seconds",
                (F.coalesce("typical", F.lit(any_line).cast("double")) * F.coalesce("factor", F.lit(1.0)))
                .alias("predicted_seconds")) \
        .filter(F.col("predicted_seconds").isNotNull())
