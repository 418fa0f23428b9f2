"""Network reports over a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import struct
from decimal import Decimal

import pytest

from fleetpulse import schemas
from fleetpulse.functions import double_text

AT = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)

# zone, line id, circular, sign number, direction, type, terminals
HITS = [
    ("norte", 1, True, "8012", 1, 10, "A", "B"),
    ("norte", 1, True, "8012", 1, 10, "A", "B"),  # the same hit twice
    ("norte", 2, False, "8012", 2, 10, "A", "B"),
    ("norte", 3, None, "9001", None, 21, "A", None),
    ("norte", 4, False, None, 3, 21, None, "b"),
    ("sul", 1, False, "8012", 1, 10, "A", "B"),
    ("sul", 5, True, "7", 1, 99, "a", "B"),
    ("leste", None, True, "7", 1, 99, "A", "B"),  # no line id
]


@pytest.fixture(scope="module")
def hits(spark):
    return spark.createDataFrame([(zone, "termo", AT, *rest) for zone, *rest in HITS], schemas.LINE_SEARCH_HITS)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [("8012", -23.5, -46.0), ("8012", None, 0.0), ("7", None, None), ("7", 1e-5, 12345678.0),
            ("8012-10", 1.0, 1.0), ("8012-10", 1.0, 1.0), ("8012-10", 1.0, 1.0), (None, 1.0, 1.0), (None, 1.0, 1.0)]
    return spark.createDataFrame([(sign, 1, lat, lon, "09:00", None, True, 2026, 3, 8, AT) for sign, lat, lon in rows],
                                 schemas.POSITION_READINGS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def unordered(df):
    return sorted(rows(df), key=repr)


def test_numbers_of_any_size_are_written_in_full(spark):
    rnd = random.Random(6)
    values = [0.0, -0.0, 1e-320, 3e-300, -1.7976931348623157e308, 1e-20, 1.5e-21, 1e7, 1.2345678912e7, 100.0, 1e22, 1.05e10, -2.0e-4]
    values += [v for v in (struct.unpack("d", rnd.randbytes(8))[0] for _ in range(3000)) if v == v and abs(v) != float("inf")]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v")).collect()
    for value, text in got:
        plain = format(Decimal(repr(value)), "f")
        if abs(value) < 1e16:
            assert text == (plain if "." in plain else plain + ".0")
        else:  # Java may give a digit more than needed
            assert float(text) == value and "E" not in text
