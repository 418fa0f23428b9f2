"""Property tests on generated rows dense in ties and NULLs: the aggregate-based latest-row
operators equal a brute-force window ranking, silver keeps every row, and gold has one row per key."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse import schemas
from fleetpulse.operators import gold, silver

SIGNS = ["1-10", "1", "2-21", None]
TIMES = ["2024-01-08T06:00:00Z", "2024-01-08T06:00:01Z", "2024-01-13T23:59:59Z", "bad", None]
COORDS = [-23.5, -23.25, 0.0, None]

reading = st.tuples(st.sampled_from(SIGNS), st.sampled_from([1, 2, 3, None]), st.sampled_from(COORDS),
                    st.sampled_from(COORDS), st.sampled_from(TIMES), st.sampled_from([True, False, None]))
line = st.tuples(st.sampled_from(["1", "2", None]), st.sampled_from([1, 2, None]),
                 st.sampled_from([10, 21, None]), st.sampled_from(["A", "B", None]), st.sampled_from(["C", None]),
                 st.sampled_from([True, None]))

LOAD = dt.datetime(2026, 3, 9, 6, tzinfo=dt.timezone.utc)


def _frames(spark, readings, lines):
    bronze = spark.createDataFrame(
        [(c, s, la, lo, "09:00", t, a, 2024, 1, 8) for c, s, la, lo, t, a in readings], schemas.BRONZE_POSITIONS)
    hits = spark.createDataFrame([("z", i, lc, lt, sl, tl, tp, ts) for i, (lt, sl, tl, tp, ts, lc) in enumerate(lines)],
                                 schemas.BRONZE_LINES)
    return silver.silver_positions(bronze), silver.silver_lines(hits)


def _ranked(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(reading, min_size=1, max_size=30), lines=st.lists(line, min_size=1, max_size=8))
def test_gold_equals_brute_force(spark, readings, lines):
    pos, sl = _frames(spark, readings, lines)
    assert pos.count() == len(readings)
    fast = gold.gold_latest_position(pos, sl, LOAD)
    assert fast.groupBy(*schemas.GOLD_KEY).count().filter("count > 1").count() == 0
    slow = _ranked(gold.join_positions_lines(pos, sl), schemas.GOLD_KEY, gold.GOLD_ORDER)
    assert _same(fast.drop("data_ingestao"), slow)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(reading, min_size=1, max_size=30))
def test_latest_per_key_equals_brute_force(spark, readings):
    pos, _ = _frames(spark, readings, [("1", 1, 10, "A", "C", True)])
    keys = ["codigo_linha", "sentido"]
    order = ["hr_atualizacao", "latitude", "longitude"] + [c for c in pos.columns if c not in keys + [
        "hr_atualizacao", "latitude", "longitude"]]
    assert _same(gold.latest_per_key(pos), _ranked(pos, keys, order))


def _shortest_plain(v: float) -> str:
    """Python's shortest round-trip form of ``v``, written without an exponent."""
    from decimal import Decimal
    text = repr(v)
    if "e" in text:
        text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
    return text


def test_double_text_is_shortest_round_trip(spark):
    import random
    from fleetpulse.functions import double_text
    rnd = random.Random(11)
    values = ([rnd.uniform(-90, 90) for _ in range(8000)]
              + [round(rnd.uniform(-180, 180), rnd.randint(0, 8)) for _ in range(8000)]
              + [rnd.uniform(1e-12, 1e-3) for _ in range(2000)] + [rnd.uniform(1e7, 1e15) for _ in range(2000)])
    rows = spark.createDataFrame([(v,) for v in values], "x DOUBLE").select("x", double_text("x").alias("s")).collect()
    bad = [(r.x, r.s) for r in rows if r.s != _shortest_plain(r.x)]
    assert not bad, bad[:5]
