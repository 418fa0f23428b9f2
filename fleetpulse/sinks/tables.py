"""Parquet table writers.

Bronze positions are append-only and partitioned by ingestion date
(``ano=/mes=/dia=`` with unpadded values). Silver and gold are replaced
wholesale. Zone-partitioned line hits are replaced zone by zone. Upserts
and in-place compaction build the complete new table beside the old one and
swap the two by renaming; the next run finishes a swap that was cut short.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse import schemas
from fleetpulse.operators.joins import broadcast_if_small
from fleetpulse.session import new_run_dir, settings, work_table
from fleetpulse.sinks import fs

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class DuplicateKeyError(ValueError):
    """A merge source holds two rows with the same key."""


def append_by_ingest_date(batch: DataFrame, path: str, single_file: bool = True) -> None:
    """Append a batch of bronze rows under ``ano=/mes=/dia=``, keeping every earlier file.

    A poll is small, so by default each date it touches gets exactly one
    new file; pass ``single_file=False`` for large backfills.
    """
    rows = batch.repartition(1) if single_file else batch  # the batch itself is computed in parallel
    rows.write.mode("append").partitionBy(*schemas.DATE_PARTITIONS).parquet(path)


def append_polls(spark: SparkSession, polls: DataFrame, path: str, poll: str = "ingested_at",
                 poll_times: DataFrame | None = None) -> None:
    """Append many polls in one job, each poll as exactly one new file under its date folder.

    Polls are numbered in time order and each goes to the partition of its
    number, so one task writes each poll's file and the polls are written
    in parallel. The ``poll`` column is not stored.
    ``poll_times`` (a frame with the ``poll`` column) lists the polls when
    they are cheaper to get elsewhere than from ``polls`` itself; polls
    without rows write nothing.
    """
    order = (polls if poll_times is None else poll_times).select(poll).distinct()
    n = order.count()
    if n == 0:
        return
    slots = broadcast_if_small(order.select(poll, (F.row_number().over(Window.orderBy(poll)) - 1).alias("slot")))
    placed = polls.join(slots, poll).repartitionById(n, "slot").drop("slot", poll)
    placed.write.mode("append").partitionBy(*schemas.DATE_PARTITIONS).parquet(path)


def _date_folder(path: str, ano: int, mes: int, dia: int) -> str:
    return f"{path.rstrip('/')}/ano={ano}/mes={mes}/dia={dia}"


# The zero-row file of each application and schema, written once and copied from then on.
_empty_files: dict[tuple[str, str], str] = {}


def write_empty_snapshot(spark: SparkSession, path: str, ano: int, mes: int, dia: int,
                         schema: StructType = schemas.BRONZE_POSITIONS) -> None:
    """Leave a typed zero-row file in the date folder of a poll that produced no rows.

    A partitioned write of no rows creates no file, so a zero-row file is copied into the date
    folder; the folder then stays readable with the declared types even if it holds nothing
    else. Only the first call runs a Spark job.
    """
    key = (spark.sparkContext.applicationId, schema.json())
    if key not in _empty_files:
        folder = new_run_dir(spark, "empty-poll")
        spark.createDataFrame([], schema).coalesce(1).write.options(**NO_SUCCESS_MARKER).parquet(folder)
        _empty_files[key] = f"{folder}/{next(n for n in fs.list_files(spark, folder) if n.endswith('.parquet'))}"
    fs.copy_file(spark, _empty_files[key], f"{_date_folder(path, ano, mes, dia)}/part-empty-{uuid.uuid4().hex}.parquet")


def replace_zones(lines: DataFrame, path: str) -> None:
    """Replace the stored rows of every zone present in ``lines``; other zones are untouched."""
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("zona").parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, columns: tuple[str, ...] = tuple(schemas.DATE_PARTITIONS),
                          compression: str = "snappy") -> None:
    """Replace the whole table, partitioned by ``columns``; partitions absent from ``df`` disappear."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .option("compression", compression).options(**NO_SUCCESS_MARKER) \
        .partitionBy(*columns).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, columns: tuple[str, ...] = tuple(schemas.DATE_PARTITIONS),
                         compression: str = "snappy") -> None:
    """Replace only the partitions present in ``df``; all other partitions stay.

    Spark writes the new partitions to a staging area and swaps each one in
    at job commit, so a failed job leaves the old partitions in place.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .option("compression", compression).options(**NO_SUCCESS_MARKER) \
        .partitionBy(*columns).parquet(path)


def overwrite_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace an unpartitioned table in full, without success marker files."""
    df.write.mode("overwrite").option("compression", compression).options(**NO_SUCCESS_MARKER).parquet(path)


# Tables that this process has put in place itself; only their old versions are removed.
_placed: set[str] = set()


def finish_swap(spark: SparkSession, path: str) -> None:
    """Put the new table in place if an earlier run stopped between the two renames of a swap."""
    path = path.rstrip("/")
    if not fs.exists(spark, path):
        complete = set(fs.siblings(spark, path, ".new-")) & set(fs.siblings(spark, path, ".previous-"))
        if complete:
            fs.rename(spark, f"{path}.new-{max(complete)}", path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df``, which may read the table at ``path``, as the new version of that table.

    The new version is complete before the old one moves aside, to
    ``<path>.previous-<run>``. That folder is removed only if this process
    wrote it; an older one stays for whoever keeps the storage tidy.
    """
    path = path.rstrip("/")
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    df.write.options(**NO_SUCCESS_MARKER).partitionBy(*partition_by).parquet(f"{path}.new-{run}")
    replaces = fs.exists(spark, path)
    if replaces:
        fs.rename(spark, path, f"{path}.previous-{run}")
    fs.rename(spark, f"{path}.new-{run}", path)
    if replaces and path in _placed:
        fs.remove_own(spark, f"{path}.previous-{run}")
    _placed.add(path)


# Files that one task of a compaction writes at a time.
OPEN_FILES = 8


def compact_partitions(spark: SparkSession, path: str, schema: StructType,
                       columns: tuple[str, ...] = tuple(schemas.DATE_PARTITIONS)) -> None:
    """Rewrite a partitioned table so each partition holds exactly one data file, rows unchanged.

    Rows are shuffled once, by the partition columns, so one task writes each partition's file.
    A task keeps the files of its partitions open and doesn't sort its rows first, which would take
    memory for all of them; only a task with more partitions than ``OPEN_FILES`` sorts the rest.
    """
    finish_swap(spark, path)
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        replace_table(spark, spark.read.schema(schema).parquet(path).repartition(*columns), path, columns)


# Files of a table stored by place: at least so many, and more beyond so many rows a file.
PLACE_FILES = 160
ROWS_A_PLACE_FILE = 4_000_000


def place_order(lat: str = "latitude", lon: str = "longitude") -> Column:
    """A number that is close for places that are close: the bits of both coordinates in turn (Z-order).

    NULL where there is no position on earth.
    """
    def spread(share: Column) -> Column:
        """Put a zero bit before each of 31 bits."""
        bits = F.floor(share * (2**31 - 1))
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    on_earth = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    return F.when(on_earth, F.shiftleft(spread((F.col(lat) + 90) / 180), 1).bitwiseOR(spread((F.col(lon) + 180) / 360)))


def store_by_place(spark: SparkSession, df: DataFrame, path: str, tie_break: str = "ingested_at") -> None:
    """Replace the table at ``path`` by ``df``, with rows of one neighbourhood in the same few files.

    Files hold about equal numbers of rows, since ``tie_break`` splits places where many rows lie.
    Readers skip the files whose smallest and largest coordinates miss their part of the map.
    """
    files = max(PLACE_FILES, -(-df.count() // ROWS_A_PLACE_FILE))
    finish_swap(spark, path)
    replace_table(spark, df.repartitionByRange(files, place_order(), tie_break).sortWithinPartitions(place_order()), path)


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys: list[str],
                 newer_by: list[str] | None = None) -> None:
    """Merge ``source`` into the Parquet table at ``path`` on ``keys``.

    Keys only in the target stay, keys only in the source are inserted.
    For a key in both, the source row replaces the target row; with
    ``newer_by`` (columns ordered most significant first, each compared
    descending with NULL lowest) only when it ranks strictly first, so a
    full tie keeps the target and applying a source twice changes nothing.
    A missing table becomes the source. A source with a repeated key is
    rejected before anything is written. The source is computed once.
    """
    source = work_table(source, "merge-source")
    finish_swap(spark, path)
    dupes = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dupes:
        raise DuplicateKeyError(f"merge source repeats a key of {keys}")
    schema = source.schema
    if not fs.exists(spark, path):
        replace_table(spark, source, path)
        return
    target = spark.read.schema(schema).parquet(path)
    if newer_by is None:
        merged = target.join(source.select(*keys), keys, "left_anti").unionByName(source) \
            .select(*schema.fieldNames())
    else:
        order_t = F.struct(*[F.col(f"t.{c}") for c in newer_by])
        order_s = F.struct(*[F.col(f"s.{c}") for c in newer_by])
        t_present = F.col("t._present").isNotNull()
        take_source = ~t_present | (F.col("s._present").isNotNull() & (order_s > order_t))
        joined = target.withColumn("_present", F.lit(True)).alias("t").join(
            source.withColumn("_present", F.lit(True)).alias("s"),
            [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys], "full")
        merged = joined.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                                 for c in schema.fieldNames()])
    replace_table(spark, merged, path)
