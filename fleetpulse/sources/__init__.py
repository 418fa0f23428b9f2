"""Typed readers for stored tables and captured service replies."""
from fleetpulse.sources.tables import read_table, scan_parquet, scan_partitioned

__all__ = [
    
     "read_table", "scan_parquet",
    "scan_partitioned",
]
