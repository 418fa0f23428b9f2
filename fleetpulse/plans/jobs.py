"""The scheduled jobs of the pipeline, each reading and writing explicit paths.

* position ingest: captured position replies -> bronze positions (append)
* poll ingest: the replies of a single poll, as one file
* day backfill: one day of bronze positions rebuilt from its captured replies
* line ingest: captured line-search replies -> bronze lines (zone refresh) + CSV per zone
* silver refreshes: bronze -> silver positions / silver lines (full overwrite)
* gold refresh: silver -> gold latest position (overwrite) + one CSV file
* gold upsert: today's gold merged into the stored gold table
* dashboard refresh: bronze lines -> dashboard view loaded over JDBC
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse import schemas, sinks, sources
from fleetpulse.functions import ingest_date_parts
from fleetpulse.operators import bronze, gold, reports, silver
from fleetpulse.session import work_table
from fleetpulse.sources import scan_parquet, scan_partitioned

log = logging.getLogger("fleetpulse.jobs")

GOLD_CSV_NAME = "view_ultima_posicao.csv"


def ingest_position_replies(spark: SparkSession, replies: DataFrame, bronze_path: str,
                            quarantine_path: str | None = None) -> dict[str, int]:
    """Flatten captured position replies and append them to bronze under their ingestion date.

    The batch is written in one job, one file per task and date, so a
    backfill of many polls gives few, large files (use ``sinks.append_polls``
    for one file per poll). Failed and unreadable replies are skipped
    and counted (and written with their bodies to ``quarantine_path`` when
    given). A poll that yields no rows still leaves a typed zero-row file
    in its date folder. Returns the record counts per poll (batch label)
    and in total, which are logged.
    """
    loadable = sources.position_reply_is_loadable(F.col("status"), F.col("body"))
    flat = work_table(bronze.flatten_positions(sources.read_position_snapshots(replies), keep=("ingested_at",)), "positions")
    sinks.append_by_ingest_date(bronze.bronze_positions(flat), bronze_path, single_file=False)

    # Per-poll bookkeeping: one small aggregate, one row per poll.
    per_poll_rows = flat.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("records"))
    ano, mes, dia, lote = ingest_date_parts("ingested_at")
    polls = replies.groupBy("ingested_at").agg(
        F.sum(F.when(loadable, 0).otherwise(1)).alias("skipped")) \
        .join(per_poll_rows, "ingested_at", "left") \
        .select(ano.alias("ano"), mes.alias("mes"), dia.alias("dia"), lote.alias("lote"),
                "skipped", F.coalesce("records", F.lit(0)).alias("records"))
    counts: dict[str, int] = {}
    for p in polls.collect():
        counts[p["lote"]] = p["records"]
        if p["skipped"]:
            log.warning("poll %s: %d replies skipped", p["lote"], p["skipped"])
        if p["records"] == 0:
            sinks.write_empty_snapshot(spark, bronze_path, p["ano"], p["mes"], p["dia"])
    counts["total"] = sum(counts.values())
    log.info("position records: %s", counts)
    if quarantine_path:
        sources.reply_quarantine(replies, None).write.mode("append").partitionBy("source").parquet(quarantine_path)
    return counts


def ingest_poll(replies: DataFrame, bronze_path: str, polled_at: dt.datetime) -> int:
    """Append one poll's captured replies to bronze as one file, and return its rows.

    A poll without vehicles leaves a typed zero-row file, so bronze can be read after any poll. A
    poll is small, so one task parses its replies, counts the rows and writes them, in one job. The
    file is moved into bronze when it is complete, so many polls can be ingested at a time.
    """
    spark, staging = replies.sparkSession, f"{bronze_path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    written = Observation()
    flat = bronze.flatten_positions(sources.read_position_snapshots(replies), keep=("ingested_at",)) \
        .coalesce(1).observe(written, F.count(F.lit(1)).alias("rows"))
    sinks.append_by_ingest_date(bronze.bronze_positions(flat), staging, single_file=False)
    sinks.fs.move_files(spark, staging, bronze_path)
    sinks.fs.remove_own(spark, staging)
    rows = written.get["rows"]
    if not rows:
        day = polled_at.astimezone(dt.timezone.utc)
        sinks.write_empty_snapshot(spark, bronze_path, day.year, day.month, day.day)
    return rows


def backfill_bronze_day(replies: DataFrame, bronze_path: str, day: dt.date) -> None:
    """Replace the bronze positions of one UTC ingestion date by those in its captured replies.

    A reply captured twice in one poll counts once. Other dates aren't touched, and the date keeps
    its old rows until the new ones are complete, or for good if the replies hold none; so the
    job can be run again at any time. Bronze keeps the poll time as ``ingested_at``.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    of_day = replies.filter((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(start + dt.timedelta(1))))
    once = of_day.dropDuplicates(["ingested_at", "status", "body"])
    flat = bronze.flatten_positions(sources.read_position_snapshots(once), keep=("ingested_at",))
    sinks.overwrite_partitions(bronze.bronze_positions(flat, keep_poll=True), bronze_path)


def ingest_line_replies(spark: SparkSession, replies: DataFrame, bronze_lines_path: str,
                        csv_destinations: tuple[str, ...] | list[str] = (),
                        quarantine_path: str | None = None) -> DataFrame:
    """Load today's line-search replies into bronze lines, replacing only zones that got rows.

    Each non-empty zone is also exported as one CSV file per destination.
    Failed or unparseable replies are skipped and counted. Returns the
    record counts per zone plus a total row (zona NULL).
    """
    parsed = work_table(sources.read_line_responses(replies), "lines")
    sinks.replace_zones(parsed, bronze_lines_path)
    if csv_destinations:
        sinks.export_zone_csv(parsed, list(csv_destinations))
    skipped = replies.filter(~sources.line_reply_is_loadable(F.col("status"), F.col("body"))).count()
    if skipped:
        log.warning("%d line replies skipped", skipped)
    if quarantine_path:
        sources.reply_quarantine(None, replies).write.mode("append").partitionBy("source").parquet(quarantine_path)
    counts = bronze.ingest_counts(parsed, "zona")
    log.info("line records per zone: %s", [tuple(r) for r in counts.collect()])
    return counts


def refresh_silver_positions(spark: SparkSession, bronze_path: str, silver_path: str,
                             dates: list[tuple[int, int, int]] | None = None) -> None:
    """Decode bronze into the silver position table.

    Without ``dates`` all of bronze is decoded and the whole table replaced
    (dates missing from bronze disappear). With ``dates`` (``(ano, mes, dia)``
    tuples) only those ingestion dates are read, through partition pruning,
    and only their partitions are replaced, so a daily run touches one day.
    """
    bronze_df = scan_partitioned(spark, bronze_path, schemas.BRONZE_POSITIONS)
    if dates is None:
        sinks.overwrite_partitioned(silver.silver_positions(bronze_df), silver_path)
        return
    wanted = None
    for ano, mes, dia in dates:
        cond = (F.col("ano") == ano) & (F.col("mes") == mes) & (F.col("dia") == dia)
        wanted = cond if wanted is None else wanted | cond
    if wanted is not None:
        sinks.overwrite_partitions(silver.silver_positions(bronze_df.filter(wanted)), silver_path)


def refresh_silver_lines(spark: SparkSession, bronze_lines_path: str, silver_path: str,
                         schema: StructType = schemas.BRONZE_LINES) -> None:
    """Decode all bronze lines and replace the unpartitioned silver line table."""
    sinks.overwrite_table(silver.silver_lines(scan_parquet(spark, bronze_lines_path, schema)), silver_path)


def refresh_gold(spark: SparkSession, silver_positions: DataFrame, silver_lines: DataFrame,
                 gold_path: str, csv_folder: str, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Compute gold once, overwrite the gold table, and export the written rows as one CSV file.

    The CSV is produced from the Parquet just written, so both hold the
    same rows and the same load time. Returns the gold table read back.
    """
    latest = gold.gold_latest_position(silver_positions, silver_lines, loaded_at)
    sinks.overwrite_table(latest, gold_path)
    written = spark.read.schema(schemas.GOLD_LATEST_POSITION).parquet(gold_path)
    sinks.export_single_csv(spark, written, f"{csv_folder.rstrip('/')}/{GOLD_CSV_NAME}")
    return written


def upsert_gold(spark: SparkSession, silver_positions: DataFrame, silver_lines: DataFrame,
                gold_path: str, loaded_at: dt.datetime | str | None = None,
                keep_newer: bool = False) -> DataFrame:
    """Merge today's latest positions into the gold table on (DescricaoCompleto, Sentido).

    By default a source row replaces its key whatever the times; with
    ``keep_newer`` it does so only when it ranks first in the gold order.
    """
    latest = gold.gold_latest_position(silver_positions, silver_lines, loaded_at)
    sinks.upsert_table(spark, latest, gold_path, schemas.GOLD_KEY,
                       newer_by=gold.GOLD_ORDER if keep_newer else None)
    return spark.read.schema(schemas.GOLD_LATEST_POSITION).parquet(gold_path)


def refresh_dashboard(spark: SparkSession, bronze_lines: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None, view_name: str = "dashboard_view") -> DataFrame:
    """Rebuild the dashboard view, load it over JDBC, and register the loaded table as a view."""
    sinks.load_table_jdbc(reports.dashboard_view(bronze_lines), url, table, properties)
    loaded = sinks.read_table_jdbc(spark, url, table, properties, split_by="total_ocorrencias")
    loaded.createOrReplaceTempView(view_name)
    return loaded
