"""Table writers: appends, zone refreshes, overwrites, compaction, CSV exports, upserts, JDBC."""

from fleetpulse.sinks import fs

from fleetpulse.sinks.csv import CSV_OPTIONS, export_single_csv, export_zone_csv, read_csv, write_if_absent
from fleetpulse.sinks.tables import (
    DuplicateKeyError,
    append_by_ingest_date,
    append_polls,
    compact_partitions,
    overwrite_partitioned,
    overwrite_partitions,
    overwrite_table,
    replace_zones,
    store_by_place,
    upsert_table,
    write_empty_snapshot,
)

__all__ = [
    "fs", "CSV_OPTIONS", "DuplicateKeyError", "append_by_ingest_date", "append_polls", "compact_partitions",
    "export_single_csv", "export_zone_csv", "overwrite_partitioned", "overwrite_partitions",
    "overwrite_table", "read_csv", "store_by_place", "upsert_table",
    "write_empty_snapshot", "write_if_absent",
]
