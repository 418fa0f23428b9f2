"""Writers: appends, empty polls, zone refreshes, overwrites, compaction, CSV, upserts, JDBC."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from fleetpulse import schemas, sinks
from fleetpulse.sources import scan_parquet, scan_partitioned

UTC = dt.timezone.utc


def fresh() -> str:
    return tempfile.mkdtemp(prefix="fleetpulse-sink-test-")


def data_files(folder: str) -> list[str]:
    out = []
    for root, _, files in os.walk(folder):
        out += [os.path.join(root, f) for f in files if not f.startswith((".", "_"))]
    return out


def bronze_row(sign, day, poll="23:50"):
    return (sign, 1, -23.5, -46.6, poll, "2026-03-02T23:49:00Z", True, 2026, 3, day)


def test_append_keeps_earlier_files_and_unpadded_dates(spark):
    path = fresh() + "/bronze"
    first = spark.createDataFrame([bronze_row("A-1", 2)], schemas.BRONZE_POSITIONS)
    second = spark.createDataFrame([bronze_row("B-1", 3, "00:00")], schemas.BRONZE_POSITIONS)
    for batch in (first, second, second):
        sinks.append_by_ingest_date(batch, path)
    assert sorted(os.listdir(f"{path}/ano=2026/mes=3")) == ["dia=2", "dia=3"]
    assert len(data_files(f"{path}/ano=2026/mes=3/dia=3")) == 2
    assert sorted(r.codigo_linha for r in scan_partitioned(spark, path).collect()) == ["A-1", "B-1", "B-1"]


def test_append_polls_writes_one_file_per_poll(spark):
    path = fresh() + "/bronze"
    polls = [dt.datetime(2026, 3, 2, 23, 40, tzinfo=UTC) + dt.timedelta(minutes=10 * i) for i in range(5)]
    rows = [bronze_row(f"L{i}-{j}", p.day) + (p,) for i, p in enumerate(polls) for j in range(3)]
    df = spark.createDataFrame(rows, schemas.POSITION_READINGS)
    sinks.append_polls(spark, df, path)
    assert len(data_files(path)) == len(polls)
    assert scan_partitioned(spark, path).count() == 15


def test_empty_poll_leaves_a_readable_typed_file(spark):
    path = fresh() + "/bronze"
    sinks.write_empty_snapshot(spark, path, 2026, 3, 2)
    back = scan_partitioned(spark, path)
    assert back.count() == 0 and back.schema == schemas.BRONZE_POSITIONS
    sinks.append_by_ingest_date(spark.createDataFrame([bronze_row("A-1", 2)], schemas.BRONZE_POSITIONS), path)
    assert [tuple(r) for r in scan_partitioned(spark, path).collect()] == [bronze_row("A-1", 2)]


def line(zona, cl):
    return (zona, cl, False, "1", 1, 10, "A", "B")


def test_replace_zones_only_touches_zones_with_rows(spark):
    path = fresh() + "/lines"
    spark.createDataFrame([line("A", 1), line("B", 2)], schemas.BRONZE_LINES).write.partitionBy("zona").parquet(path)
    sinks.replace_zones(spark.createDataFrame([line("A", 3), line("A", 4)], schemas.BRONZE_LINES), path)
    got = sorted((r.zona, r.cl) for r in scan_parquet(spark, path, schemas.BRONZE_LINES).collect())
    assert got == [("A", 3), ("A", 4), ("B", 2)]


def test_overwrite_partitioned_drops_missing_partitions(spark):
    path = fresh() + "/silver"
    both = spark.createDataFrame([bronze_row("A-1", 1), bronze_row("A-1", 2)], schemas.BRONZE_POSITIONS)
    sinks.overwrite_partitioned(both, path)
    sinks.overwrite_partitioned(both.filter("dia = 2"), path)
    assert [r.dia for r in scan_partitioned(spark, path).collect()] == [2]
    assert not any(f == "_SUCCESS" for _, _, fs in os.walk(path) for f in fs)


def test_overwrite_table_without_marker(spark):
    path = fresh() + "/t"
    spark.range(5).write.parquet(path)
    sinks.overwrite_table(spark.range(2), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1]
    assert "_SUCCESS" not in os.listdir(path)


def test_compact_partitions_one_file_per_date(spark):
    path = fresh() + "/silver"
    rows = [bronze_row(f"S{i}", 1 + i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, schemas.BRONZE_POSITIONS)
    df.repartition(4).write.partitionBy("ano", "mes", "dia").parquet(path)
    sinks.compact_partitions(spark, path, schemas.BRONZE_POSITIONS)
    for d in (1, 2, 3):
        assert len(data_files(f"{path}/ano=2026/mes=3/dia={d}")) == 1
    back = scan_partitioned(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert not any(n.startswith("silver.staging") for n in os.listdir(os.path.dirname(path)))


def test_compaction_writes_dates_without_a_sort(spark, monkeypatch):
    """A sort before the write would take memory for all rows of a task."""
    path = fresh() + "/silver"
    spark.createDataFrame([bronze_row("S", 1)], schemas.BRONZE_POSITIONS).write.partitionBy("ano", "mes", "dia").parquet(path)
    plans = []

    def explain(spark, df, path, columns):
        df.createOrReplaceTempView("to_compact")
        spark.sql(f"CREATE TABLE compacted USING parquet PARTITIONED BY (ano, mes, dia) LOCATION '{path}.other' AS SELECT * FROM to_compact LIMIT 0")
        plans.append(spark.sql("EXPLAIN INSERT INTO compacted SELECT * FROM to_compact").first()[0])
        spark.sql("DROP TABLE compacted")

    monkeypatch.setattr(sinks.tables, "replace_table", explain)
    sinks.compact_partitions(spark, path, schemas.BRONZE_POSITIONS)
    assert "Exchange" in plans[0] and "Sort" not in plans[0]


# Made-up text that is hard for CSV: separators, quotes, accents, spaces, empty text, NULL.
TRICKY = [("a,b", 'he said "hi"', "ação", "  spaced  "), ("", None, "x" * 500, "line\nbreak")]


def test_export_single_csv_round_trip(spark):
    folder = fresh()
    df = spark.createDataFrame(TRICKY, "a STRING, b STRING, c STRING, d STRING")
    target = f"{folder}/view.csv"
    sinks.export_single_csv(spark, df, target)
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == ["view.csv"]
    with open(target, encoding="utf-8") as fh:
        assert fh.readline().strip() == "a,b,c,d"
    back = sinks.read_csv(spark, target, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(TRICKY, key=repr)
    # The next day's export replaces the file under the same name.
    sinks.export_single_csv(spark, df.limit(1).select(F.lit("new").alias("a"), "b", "c", "d"), target)
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == ["view.csv"]
    assert [r.a for r in sinks.read_csv(spark, target, df.schema).collect()] == ["new"]


def test_csv_keeps_microseconds(spark):
    rows = [(1, dt.datetime(2026, 3, 8, 1, 2, 3, 456789, tzinfo=UTC)), (2, dt.datetime(2026, 3, 8, tzinfo=UTC)), (3, None)]
    df = spark.createDataFrame(rows, "k INT, t TIMESTAMP")
    target = fresh() + "/times.csv"
    sinks.export_single_csv(spark, df, target)
    back = sinks.read_csv(spark, target, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_single_file_writers_compute_their_input_in_parallel(spark, monkeypatch):
    plans = []
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", lambda writer, path: plans.append(
        writer._df._jdf.queryExecution().executedPlan().toString()))
    readings = spark.range(0, 100, 1, 4).selectExpr("1 ano", "1 mes", "1 dia", "id")
    sinks.append_by_ingest_date(readings.filter("id > 3"), fresh())
    assert "Exchange SinglePartition" in plans[0] or "Exchange RoundRobinPartitioning(1)" in plans[0]


def test_export_zone_csv_one_file_per_zone(spark):
    folder = fresh()
    rows = [("z1", "t", dt.datetime(2026, 3, 8, tzinfo=UTC), 1, True, "A", 1, 10, "X, \"Y\"", ""),
            ("z2", "t", None, 2, None, " B ", None, None, None, "ção")]
    df = spark.createDataFrame(rows, schemas.LINE_SEARCH_HITS)
    sinks.export_zone_csv(df, [f"{folder}/a", f"{folder}/b"])
    for dest in ("a", "b"):
        assert sorted(os.listdir(f"{folder}/{dest}")) == ["zona=z1", "zona=z2"]
        for z in ("z1", "z2"):
            assert len(data_files(f"{folder}/{dest}/zona={z}")) == 1
    back = sinks.read_csv(spark, f"{folder}/b", schemas.LINE_SEARCH_HITS)
    got = [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_write_if_absent(spark):
    path = fresh() + "/seed"
    sinks.write_if_absent(spark.createDataFrame([(1, "a")], "k BIGINT, v STRING"), path)
    sinks.write_if_absent(spark.createDataFrame([(2, "b")], "k BIGINT, v STRING"), path)
    assert [tuple(r) for r in sinks.read_csv(spark, path, schemas._schema("k BIGINT, v STRING")).collect()] == [(1, "a")]


SCHEMA = "k STRING, t TIMESTAMP, v STRING"


def _t(h):
    return None if h is None else dt.datetime(2026, 3, 9, h, tzinfo=UTC)


def _read(spark, path):
    return sorted((r.k, r.t.astimezone(UTC).hour if r.t else None, r.v) for r in spark.read.parquet(path).collect())


def test_upsert_unconditional_and_keep_newer(spark):
    target = [("a", _t(1), "a0"), ("b", _t(5), "b0"), ("n", None, "n0")]
    source = [("b", _t(3), "b1"), ("c", _t(2), "c1"), ("n", _t(1), "n1")]
    for newer, expected in (
            (None, [("a", 1, "a0"), ("b", 3, "b1"), ("c", 2, "c1"), ("n", 1, "n1")]),
            (["t"], [("a", 1, "a0"), ("b", 5, "b0"), ("c", 2, "c1"), ("n", 1, "n1")])):
        path = fresh() + "/gold"
        spark.createDataFrame(target, SCHEMA).write.parquet(path)
        src = spark.createDataFrame(source, SCHEMA)
        sinks.upsert_table(spark, src, path, ["k"], newer_by=newer)
        assert _read(spark, path) == expected
        sinks.upsert_table(spark, src, path, ["k"], newer_by=newer)
        assert _read(spark, path) == expected


def test_upsert_creates_missing_table_and_rejects_repeated_keys(spark):
    path = fresh() + "/gold"
    sinks.upsert_table(spark, spark.createDataFrame([("a", _t(1), "x")], SCHEMA), path, ["k"])
    assert _read(spark, path) == [("a", 1, "x")]
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.upsert_table(spark, spark.createDataFrame([("b", _t(1), "y"), ("b", _t(2), "z")], SCHEMA),
                           path, ["k"])
    assert _read(spark, path) == [("a", 1, "x")]


@pytest.mark.parametrize("failing", [1, 2])
def test_upsert_survives_a_failed_swap(spark, monkeypatch, failing):
    """The run stops at the first or second rename; the next run finds every old and new row."""
    path = fresh() + "/gold"
    spark.createDataFrame([("a", _t(1), "a0"), ("b", _t(1), "b0")], SCHEMA).write.parquet(path)
    calls, rename = [], sinks.fs.rename

    def stopping(*args):
        calls.append(args)
        if len(calls) == failing:
            raise OSError("stopped for the test")
        rename(*args)

    source = spark.createDataFrame([("b", _t(2), "b1"), ("c", _t(2), "c1")], SCHEMA)
    monkeypatch.setattr(sinks.fs, "rename", stopping)
    with pytest.raises(OSError):
        sinks.upsert_table(spark, source, path, ["k"])
    monkeypatch.setattr(sinks.fs, "rename", rename)
    sinks.upsert_table(spark, source, path, ["k"])
    assert _read(spark, path) == [("a", 1, "a0"), ("b", 2, "b1"), ("c", 2, "c1")]


def test_stale_partition_is_gone_after_full_refresh(spark):
    from fleetpulse.plans import refresh
    path = fresh() + "/silver"
    stale = spark.createDataFrame([bronze_row("OLD", 1)], schemas.BRONZE_POSITIONS).withColumn("ano", F.lit(1999))
    stale.write.partitionBy("ano", "mes", "dia").parquet(path)
    assert refresh.silver_positions_refresh(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), path) \
        .filter("ano = 1999").count() == 0
