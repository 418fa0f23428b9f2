"""Readers for stored Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetpulse import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_partitioned(spark: SparkSession, path: str,
                     schema: StructType = schemas.BRONZE_POSITIONS) -> DataFrame:
    """Read a folder partitioned as ``ano=/mes=/dia=`` as one typed table.

    Partition values come from the folder names, typed by ``schema``; a
    filter on them prunes whole folders before any file is opened.
    """
    return spark.read.schema(schema).parquet(path)


def scan_parquet(spark: SparkSession, path: str,
                 schema: StructType = schemas.LINE_SEARCH_HITS) -> DataFrame:
    """Read every Parquet file of a folder (and its partition folders) as one typed table."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
