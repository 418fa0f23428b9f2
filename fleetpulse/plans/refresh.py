"""Table refreshes over a folder of stored tables, writing into a fresh run folder.

Each function runs one scheduled job on the stored tables and returns what
it wrote, read back with the declared schema. Output folders default to a
new folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas, sinks
from fleetpulse.operators import periods, silver
from fleetpulse.plans import jobs
from fleetpulse.session import new_run_dir
from fleetpulse.sources import read_table, scan_partitioned


def position_poll_ingest(spark: SparkSession, tables: str, bronze_path: str | None = None) -> DataFrame:
    """Land every captured position reply in a bronze folder and return the appended rows."""
    path = bronze_path or new_run_dir(spark, "bronze-positions")
    jobs.ingest_position_replies(spark, read_table(spark, tables, "position_responses"), path)
    return scan_partitioned(spark, path, schemas.BRONZE_POSITIONS)


def silver_positions_refresh(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Decode all stored readings, replace the silver position table and read it back."""
    path = silver_path or new_run_dir(spark, "silver-positions")
    sinks.overwrite_partitioned(silver.silver_positions(read_table(spark, tables, "position_readings")), path)
    return scan_partitioned(spark, path, schemas.SILVER_POSITIONS)


def silver_lines_refresh(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Decode all stored line hits, replace the silver line table and read it back."""
    path = silver_path or new_run_dir(spark, "silver-lines")
    sinks.overwrite_table(silver.silver_lines(read_table(spark, tables, "line_search_hits")), path)
    return spark.read.schema(schemas.SILVER_LINES).parquet(path)


def gold_latest_position_refresh(spark: SparkSession, tables: str,
                                 loaded_at: dt.datetime | str | None = None,
                                 out: str | None = None) -> DataFrame:
    """The daily gold job: overwrite the gold table and export it as one CSV file."""
    out = out or new_run_dir(spark, "gold")
    positions = silver.silver_positions(read_table(spark, tables, "position_readings"))
    lines = silver.silver_lines(read_table(spark, tables, "line_search_hits"))
    return jobs.refresh_gold(spark, positions, lines, f"{out}/ultima_posicao", f"{out}/csv", loaded_at)


def export_zone_csv(spark: SparkSession, tables: str, destinations: list[str] | None = None) -> DataFrame:
    """Export the stored line hits as one CSV per zone to two folders; read the first one back."""
    if destinations is None:
        root = new_run_dir(spark, "zone-csv")
        destinations = [f"{root}/primary", f"{root}/replica"]
    sinks.export_zone_csv(read_table(spark, tables, "line_search_hits"), destinations)
    return sinks.read_csv(spark, destinations[0], schemas.LINE_SEARCH_HITS)


def period_activity(spark: SparkSession, tables: str, summaries_path: str | None = None) -> DataFrame:
    """Store a summary of each day's readings, then report on every range of days from the summaries alone."""
    path = summaries_path or new_run_dir(spark, "day-summaries")
    periods.store_day_summaries(read_table(spark, tables, "position_readings"), path)
    return periods.period_activity(periods.read_day_summaries(spark, path))


def cluster_positions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Store the readings by place, so that a look at one part of the map reads few files, and read them back."""
    path = out or new_run_dir(spark, "positions-by-place")
    sinks.store_by_place(spark, read_table(spark, tables, "position_readings"), path)
    return spark.read.schema(schemas.POSITION_READINGS).parquet(path)
