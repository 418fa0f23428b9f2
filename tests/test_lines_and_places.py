"""Rides between terminals, day summaries, reply keys and tables stored by place against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from conftest import duck
from fleetpulse import schemas, sinks
from fleetpulse.operators import graph, periods
from fleetpulse.plans import refresh

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def plain_distances(links):
    beside = defaultdict(set)
    for a, b in links:
        beside[a].add(b)
        beside[b].add(a)
    found = {}
    for start in beside:
        seen, waiting = {start: 0}, deque([start])
        while waiting:
            at = waiting.popleft()
            for node in beside[at] - seen.keys():
                seen[node] = seen[at] + 1
                waiting.append(node)
        found |= {(start, node): n for node, n in seen.items() if n}
    return found


def test_transfers_match_a_plain_search_on_chains_hubs_and_islands(spark):
    rnd = random.Random(1)
    chain = [(f"C{i}", f"C{i + 1}") for i in range(70)]
    dense = [(f"D{rnd.randrange(25)}", f"D{rnd.randrange(25)}") for _ in range(60)]
    hub = [("C0", f"H{i}") for i in range(20)]
    links = [(a, b) for a, b in chain + dense + hub if a != b]
    names = links + [("c0", "ISLAND"), ("ILHÉU", "ilheu "), (None, "C1"), ("C1", "C1"), ("", "C2")]
    lines = spark.createDataFrame([(i, None, None, None, None, *n) for i, n in enumerate(names)], schemas.LINE_CATALOG)
    got = [tuple(r) for r in graph.terminal_transfers(lines).collect()]
    want = plain_distances(links + [("C0", "ISLAND")])
    assert len(got) == len(want) and {(a, b): n for a, b, n in got} == want
    assert graph.terminal_transfers(lines.limit(0)).count() == 0


def test_periods_match_the_readings_and_new_days_leave_others_alone(spark, tables, tmp_path):
    path = str(tmp_path / "summaries")
    readings = spark.read.schema(schemas.POSITION_READINGS).parquet(f"{tables}/position_readings.parquet")
    last = readings.agg(F.max(F.to_date("ingested_at"))).first()[0]
    periods.store_day_summaries(readings.filter(F.to_date("ingested_at") < F.lit(last)), path)
    before = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files}
    periods.store_day_summaries(readings.filter(F.to_date("ingested_at") == F.lit(last)), path)
    after = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files}
    assert before.items() <= after.items() and len(after) > len(before)

    con = duck(tables)
    con.execute("""CREATE TABLE r AS SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, codigo_linha,
        CASE WHEN regexp_full_match(hr_atualizacao, '[0-9-]{10}T[0-9:]{8}Z')
        THEN epoch(ingested_at) - epoch(timezone('UTC', try_strptime(hr_atualizacao, '%Y-%m-%dT%H:%M:%SZ'))) END AS lag FROM position_readings""")
    rows = periods.period_activity(periods.read_day_summaries(spark, path)).collect()
    days = con.execute("SELECT count(DISTINCT day) FROM r").fetchone()[0]
    assert len(rows) == days * (days + 1) // 2
    for row in rows:
        n, signs, *bounds = con.execute(
            """SELECT count(*), count(DISTINCT codigo_linha), quantile_disc(lag, 0.49), quantile_disc(lag, 0.51),
               quantile_disc(lag, 0.94), quantile_disc(lag, 0.96) FROM r WHERE day BETWEEN ? AND ?""", [row.first_day, row.last_day]).fetchone()
        assert row.readings == n and abs(row.signs - signs) <= 0.05 * signs
        assert bounds[0] <= row.p50_lag_seconds <= bounds[1] and bounds[2] <= row.p95_lag_seconds <= bounds[3]


def test_a_day_without_valid_times_has_no_lag(spark):
    rows = [(None, 1, 1.0, 1.0, "09:00", "bad", True, 2026, 3, 2, DAY)] * 3
    got = periods.period_activity(periods.summarize_days(spark.createDataFrame(rows, schemas.POSITION_READINGS))).collect()
    assert [tuple(r) for r in got] == [(DAY.date(), DAY.date(), 3, 0, None, None)]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_a_look_at_the_map_reads_few_files(spark, request, tmp_path, which):
    folder, path = request.getfixturevalue(which), str(tmp_path / "by-place")
    stored = refresh.cluster_positions(spark, folder, path)
    source = spark.read.schema(schemas.POSITION_READINGS).parquet(f"{folder}/position_readings.parquet")
    assert stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
    boxes = [tuple(r)[1:] for r in stored.groupBy(F.input_file_name()).agg(
        F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).collect()]
    assert len(boxes) >= 100
    places = [tuple(r) for r in source.select("latitude", "longitude").dropna().collect()]
    rnd = random.Random(1)
    worst = 0
    for lat, lon in rnd.sample(places, 300):
        south, west = lat - rnd.random() * 0.01, lon - rnd.random() * 0.01
        if sum(south <= a <= south + 0.01 and west <= b <= west + 0.01 for a, b in places) <= 0.01 * len(places):
            worst = max(worst, sum(b[0] is not None and b[0] <= south + 0.01 and b[1] >= south and b[2] <= west + 0.01 and b[3] >= west for b in boxes))
    assert worst <= len(boxes) / 5


def test_storing_by_place_can_rewrite_its_own_table(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [("1", 1, lat, 2.0, "09:00", None, True, 2026, 3, 2, DAY) for lat in (1.0, None, float("nan"), 0.0, 91.0)]
    sinks.store_by_place(spark, spark.createDataFrame(rows, schemas.POSITION_READINGS), path)
    sinks.store_by_place(spark, spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 5
