"""The scheduled jobs end to end on the smallest stored tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from fleetpulse import schemas, session, sinks
from fleetpulse.operators import gold, silver
from fleetpulse.plans import jobs
from fleetpulse.sources import read_table, scan_partitioned

LOAD = dt.datetime(2026, 3, 9, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_refresh_writes_parquet_and_identical_csv(spark, small):
    out = tempfile.mkdtemp(prefix="fleetpulse-job-test-")
    positions = silver.silver_positions(read_table(spark, small, "position_readings"))
    lines = silver.silver_lines(read_table(spark, small, "line_search_hits"))
    for _ in range(2):  # the second day's run replaces both outputs
        written = jobs.refresh_gold(spark, positions, lines, f"{out}/gold", f"{out}/csv", LOAD)
    csv = sinks.read_csv(spark, f"{out}/csv/{jobs.GOLD_CSV_NAME}", schemas.GOLD_LATEST_POSITION)
    _same(written, csv)
    _same(written, gold.gold_latest_position(positions, lines, LOAD))
    assert "_SUCCESS" not in os.listdir(f"{out}/gold")
    assert [f for f in os.listdir(f"{out}/csv") if not f.startswith(".")] == [jobs.GOLD_CSV_NAME]


def test_gold_upsert_replaces_matched_keys_and_keeps_the_rest(spark, small):
    out = tempfile.mkdtemp(prefix="fleetpulse-job-test-") + "/gold"
    store = read_table(spark, small, "latest_position_store")
    store.write.parquet(out)
    positions = silver.silver_positions(read_table(spark, small, "position_readings"))
    lines = silver.silver_lines(read_table(spark, small, "line_search_hits"))
    merged = jobs.upsert_gold(spark, positions, lines, out, LOAD)
    today = gold.gold_latest_position(positions, lines, LOAD)
    expected = store.join(today.select(*schemas.GOLD_KEY), schemas.GOLD_KEY, "left_anti").unionByName(today) \
        .select(*schemas.GOLD_LATEST_POSITION.fieldNames())
    assert spark.read.parquet(out).columns == schemas.GOLD_LATEST_POSITION.fieldNames()
    _same(merged, expected)
    _same(jobs.upsert_gold(spark, positions, lines, out, LOAD), expected)


def test_silver_refresh_of_chosen_dates_keeps_the_others(spark, small):
    out = tempfile.mkdtemp(prefix="fleetpulse-job-test-")
    readings = read_table(spark, small, "position_readings")
    readings.drop("ingested_at").write.partitionBy("ano", "mes", "dia").parquet(f"{out}/bronze")
    jobs.refresh_silver_positions(spark, f"{out}/bronze", f"{out}/silver")
    first = spark.read.parquet(f"{out}/silver").select(*schemas.SILVER_POSITIONS.fieldNames()).collect()
    day = readings.select("ano", "mes", "dia").distinct().orderBy("ano", "mes", "dia").first()
    # Change that day in bronze, then refresh only that day.
    changed = readings.filter((F.col("ano") == day.ano) & (F.col("mes") == day.mes) & (F.col("dia") == day.dia)) \
        .withColumn("sentido", F.lit(1).cast("bigint")).drop("ingested_at")
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("ano", "mes", "dia").parquet(f"{out}/bronze")
    jobs.refresh_silver_positions(spark, f"{out}/bronze", f"{out}/silver", dates=[tuple(day)])
    back = spark.read.schema(schemas.SILVER_POSITIONS).parquet(f"{out}/silver") \
        .select(*schemas.SILVER_POSITIONS.fieldNames())
    is_day = (F.col("ano") == day.ano) & (F.col("mes") == day.mes) & (F.col("dia") == day.dia)
    _same(back.filter(is_day), silver.silver_positions(changed))
    _same(back.filter(~is_day), spark.createDataFrame(first, schemas.SILVER_POSITIONS).filter(~is_day))


def test_bronze_is_readable_after_every_poll(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    body = '{"hr": "21:00", "l": [{"c": "2-10", "sl": 1, "vs": [{"py": 1.5, "px": 2.5}, {"py": null}]}]}'
    polls = [[], [(500, "busy")], [(200, '{"l": null}')], [(200, body), (200, "{")], [(200, "{}")], [(200, body)]]
    total = 0
    for i, replies in enumerate(polls):
        at = start + dt.timedelta(hours=10 * i)
        table = spark.createDataFrame([(1, at, status, text) for status, text in replies], schemas.POSITION_RESPONSES)
        total += jobs.ingest_poll(table, bronze, at)
        back = scan_partitioned(spark, bronze, schemas.BRONZE_POSITIONS)
        assert back.count() == total and back.schema == schemas.BRONZE_POSITIONS
        assert len(list((tmp_path / "bronze").rglob("part-*.parquet"))) == i + 1
    assert total == 4


def test_polls_can_be_ingested_at_the_same_time(spark, tmp_path):
    """One poll's end must not take away the unfinished files of another. The replies are made up for the test."""
    bronze = str(tmp_path / "bronze")
    body = '{"hr": "10:00", "l": [{"c": "1-10", "sl": 1, "vs": [{"py": -23.5, "px": -46.6, "ta": "x", "a": true}]}]}'

    def ingest(minute):
        at = dt.datetime(2026, 3, 8, 10, minute, tzinfo=dt.timezone.utc)
        rows = [(minute, at, 200, body if minute % 4 else "[]")]
        return jobs.ingest_poll(spark.createDataFrame(rows, schemas.POSITION_RESPONSES), bronze, at)

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(ingest, range(24))) == [int(minute % 4 > 0) for minute in range(24)]
    assert scan_partitioned(spark, bronze, schemas.BRONZE_POSITIONS).count() == 18
    assert len(list((tmp_path / "bronze").rglob("part-*.parquet"))) == 24 and len(list(tmp_path.iterdir())) == 1


def test_temporary_work_is_removed_and_other_folders_stay(spark):
    kept = session.new_run_dir(spark, "kept")
    with session.temporary_work(spark):
        numbers = session.work_table(spark.range(3), "numbers")
        folder = numbers.inputFiles()[0].rsplit("/", 1)[0]
        numbers.write.parquet(kept)
        assert sinks.fs.exists(spark, folder)
    assert not sinks.fs.exists(spark, folder) and spark.read.parquet(kept).count() == 3
