"""Time decoding: reading times, UTC calendar fields, load stamps.

The service writes reading times as ``yyyy-MM-ddTHH:mm:ssZ``. Anything
else (fractions, offsets, a space for the ``T``, lowercase letters, junk)
is treated as missing, so a malformed time never fails a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions._cols import as_col

# The only accepted shape of a reading time.
READING_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Portuguese weekday names, Sunday to Saturday. A missing time falls back to
# the last one, as the reports always did.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

# Periods of the day by UTC hour: 0-5, 6-11, 12-17, and the rest.
DAY_PERIODS = (("Madrugada", 0, 5), ("Manha", 6, 11), ("Tarde", 12, 17))
LATE_PERIOD = "Noite"

_SECONDS_PER_DAY = 86400


def parse_update_time(text: Column | str) -> Column:
    """Reading time text as a UTC instant; NULL unless exactly ``yyyy-MM-ddTHH:mm:ssZ``.

    The shape check rejects what the cast would accept (fractions, offsets,
    bare dates); the cast rejects impossible dates and times.
    """
    c = as_col(text)
    return F.when(c.rlike(READING_TIME_SHAPE), c.try_cast("timestamp"))


def _epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(as_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(_epoch_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(_epoch_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_minute(ts: Column | str) -> Column:
    return F.floor(F.pmod(_epoch_seconds(ts), F.lit(3600)) / 60).cast("int")


def utc_second(ts: Column | str) -> Column:
    return F.pmod(_epoch_seconds(ts), F.lit(60)).cast("int")


def hour_minute(ts: Column | str) -> tuple[Column, Column]:
    """UTC hour (0-23) and minute (0-59); both NULL for a NULL time."""
    return utc_hour(ts), utc_minute(ts)


def weekday_name(ts: Column | str) -> Column:
    """Portuguese weekday of the UTC date; Sabado for Saturday and for a NULL time."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.coalesce(F.try_element_at(names, F.dayofweek(utc_date(ts))), F.lit(WEEKDAY_NAMES[-1]))


def day_period(hour: Column | str) -> Column:
    """Madrugada 0-5, Manha 6-11, Tarde 12-17, otherwise (NULL too) Noite."""
    h = as_col(hour)
    expr = None
    for name, lo, hi in DAY_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LATE_PERIOD))


def clock_time(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of the UTC time; NULL for a NULL time."""
    t = as_col(ts)
    text = F.format_string("%02d:%02d:%02d", utc_hour(t), utc_minute(t), utc_second(t))
    return F.when(t.isNotNull(), text)


def ingest_date_parts(ts: Column | str) -> tuple[Column, Column, Column, Column]:
    """UTC year, month and day (unpadded integers) and a ``yyyyMMdd_HHmmss`` batch label."""
    t = as_col(ts)
    d = utc_date(t)
    label = F.concat(F.date_format(d, "yyyyMMdd"), F.lit("_"),
                     F.format_string("%02d%02d%02d", utc_hour(t), utc_minute(t), utc_second(t)))
    return (F.year(d).cast("int"), F.month(d).cast("int"), F.dayofmonth(d).cast("int"),
            F.when(t.isNotNull(), label))


def load_stamp(at: dt.datetime | str | None = None) -> Column:
    """One load time for every row of a run.

    ``None`` takes the query's start time (evaluated once per query); a
    naive datetime or ISO text is read as UTC.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at).cast("timestamp")
